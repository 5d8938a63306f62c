"""Persist intermediate results in the shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfrank.sources.files import resolve_hadoop_path

P = ParamSpec("P")
Job = Callable[Concatenate[DataFrame, P], DataFrame]

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of this setting's previous values, one per active write, oldest first.
_saved_shuffle_settings: dict[SparkSession, list[str]] = {}
_writes_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="shelfrank-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    folder = f"{get_checkpoint_dir(spark)}/shelfrank-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, using the ``spark`` session if given.

    This truncates the lineage like a checkpoint. It also enables downstream column pruning and gives the
    optimizer accurate size statistics, which all broadcast decisions in this project rely on. Upstream shuffle
    files are freed as soon as the write completes.
    """
    spark = spark or rows.sparkSession
    return _written(rows, spark, new_scratch_path(spark))


def measured(rows: DataFrame, *aggregates: Column) -> tuple[DataFrame, list[Any]]:
    """:func:`materialize` ``rows`` and collect ``aggregates`` as observed metrics, avoiding an extra Spark job."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(f"m{n}") for n, expr in enumerate(aggregates))
        )
    )
    # The optimizer may drop the observation when it eliminates an empty plan.
    if observation._jo.getRow().length() != len(aggregates):
        return materialized_df, list(materialized_df.agg(*aggregates).first())
    return materialized_df, list(observation.get.values())


def _written(rows: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query ends instead of waiting for garbage collection.

    Writes may run concurrently, so only the last one to finish restores the session's original setting.
    """
    with _writes_lock:
        previous_values = _saved_shuffle_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _writes_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_values.pop())
            if not previous_values:
                del _saved_shuffle_settings[spark]


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


class RollingCheckpoint:
    """A checkpoint for iterative jobs that retains only the latest state on disk."""

    def __init__(self) -> None:
        self._table: tuple[SparkSession, str] | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """:func:`materialize` the next state, then delete the table returned by the previous call."""
        spark = rows.sparkSession
        folder = new_scratch_path(spark)
        materialized_df = _written(rows, spark, folder)
        self.clear()
        self._table = spark, folder
        return materialized_df

    def clear(self) -> None:
        """Delete the table last written by :meth:`advance`."""
        if self._table is not None:
            _delete_folder(*self._table)
        self._table = None


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit.

    DataFrames built in the block may read those folders, so write or consume them before leaving it.
    """
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            _delete_folder(spark, folder)


def self_cleaning(job: Job[P]) -> Job[P]:
    """Decorate a job to materialize its result and immediately delete its intermediate scratch data."""

    @wraps(job)
    def wrapper(df: DataFrame, /, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = df.sparkSession
        folder = new_scratch_path(spark)
        with scratch_scope(spark):
            return _written(job(df, *args, **kwargs), spark, folder)

    return wrapper
