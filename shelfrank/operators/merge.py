"""Updates, inserts and deletes implemented as joins. Tables may have duplicates; changes have one row per key."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.skew import spread_join


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def matching_rows(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose key appears in ``changes``."""
    return spread_join(table, changes.select(*keys), keys, "left_semi").select(
        table.columns
    )


def delete_rows(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove all rows whose key appears in ``changes``. Rows with a null in any key column are kept."""
    return spread_join(table, changes.select(*keys), keys, "left_anti").select(
        table.columns
    )


def append_rows(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append ``new_rows`` to ``table``, filling missing columns with null."""
    return union_by_name(table, new_rows).select(table.columns)


def get_rows_to_insert(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes whose key does not exist in ``table``.

    Filtering the table to the changed keys first avoids shuffling it when there are few changes.
    """
    existing_keys = matching_rows(table.select(*keys), changes, keys).distinct()
    return changes.join(existing_keys, list(keys), "left_anti")


def update_rows(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the non-null values of each change to every row with the same key."""
    value_columns = [name for name in changes.columns if name not in keys]
    new_values = changes.withColumnsRenamed(
        {name: f"_new_{name}" for name in value_columns}
    )
    update_exprs = {name: F.coalesce(f"_new_{name}", name) for name in value_columns}
    return (
        spread_join(table, new_values, keys, "left")
        .withColumns(update_exprs)
        .select(table.columns)
    )


def upsert_rows(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update all rows with a matching key and insert one row for each new key."""
    return append_rows(
        update_rows(table, changes, keys), get_rows_to_insert(table, changes, keys)
    )
