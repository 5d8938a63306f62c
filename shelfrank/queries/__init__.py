"""Predefined queries over a folder of source tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries never modify the source folder. Any writes go to a new warehouse in the cluster's shared
folder; for persistent output, call the job in :mod:`shelfrank.plans` or :mod:`shelfrank.streaming`.

A ``*_SQL`` constant next to a query defines its expected result in DuckDB SQL, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.queries import changes, pages, statistics, streams

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            pages,
            statistics,
            changes,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
