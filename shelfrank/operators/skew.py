"""Skew-aware joins and shuffles, for data in which one key holds a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which is
not the case after an aggregation on the join key. These helpers salt the hot keys explicitly.
"""

import json
import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.ids import all_not_null
from shelfrank.session import run_concurrently, get_parallelism

# A hot key is split into salt buckets of a quarter of the average rows per task, with this minimum size.
MIN_PIECE_ROWS = 20_000
PIECES_PER_TASK = 4
SAMPLED_ROWS_PER_PIECE = 200
# There cannot be more hot keys than buckets, so tracking this many keys per bucket finds them all.
TRACKED_KEYS_PER_PIECE = 8
MIN_TRACKED_KEYS = 10_000
MAX_TRACKED_KEYS = 1_000_000


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the optimiser's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def choose_task_count(df: DataFrame) -> int:
    """Return the task count for expensive work on ``df``: one per core, or more if it is large."""
    spark = df.sparkSession
    return (
        spark.sparkContext.defaultParallelism
        if is_broadcastable(df)
        else get_parallelism(spark)
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a broadcastable DataFrame to one partition so it can be aggregated or sorted without a shuffle."""
    return df.coalesce(1) if is_broadcastable(df) else df


def run_concurrently_if_small(df: DataFrame, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently if ``df`` is small, otherwise sequentially to limit peak disk usage."""
    return (
        run_concurrently(df.sparkSession, *steps)
        if is_broadcastable(df)
        else [step() for step in steps]
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    A frequent-items sketch over a sample finds them in one pass, without a shuffle. A DataFrame that is small
    enough to broadcast cannot overload a task and is not scanned.
    """
    if is_broadcastable(df):
        return {}
    fraction = min(1.0, SAMPLED_ROWS_PER_PIECE / MIN_PIECE_ROWS)
    hashes = (
        df.select(*keys).sample(fraction, seed=0).select(F.xxhash64(*keys).alias("key"))
    )
    n_buckets = min(
        PIECES_PER_TASK * get_parallelism(df.sparkSession),
        MAX_TRACKED_KEYS // TRACKED_KEYS_PER_PIECE,
    )
    n_tracked = max(MIN_TRACKED_KEYS, n_buckets * TRACKED_KEYS_PER_PIECE)
    top_keys, n_sampled = hashes.agg(
        F.expr(f"approx_top_k(key, {n_buckets}, {n_tracked})"), F.count("*")
    ).first()
    bucket_size = max(MIN_PIECE_ROWS * fraction, n_sampled / n_buckets)
    return {
        key: math.ceil(count / bucket_size)
        for key, count in top_keys
        if count > bucket_size
    }


def repartition_with_salt(
    df: DataFrame, keys: Sequence[str], *, skew_of: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` and a new ``_salt`` column, which varies only within a hot key."""
    hot_keys = find_hot_keys(df if skew_of is None else skew_of, keys)
    if not hot_keys:
        return df.withColumn("_salt", F.lit(0)).repartition(*keys)
    with_counts = _with_join_salt_counts(
        df, keys, _build_salt_count_table(df.sparkSession, hot_keys, {})
    )
    return with_counts.select(
        *df.columns, _salt(df, "_left").alias("_salt")
    ).repartition(*keys, "_salt")


def with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> DataFrame:
    """Add ``_pieces``: the key's salt bucket count from :func:`find_hot_keys`, or 1 if the key is not hot."""
    if not hot_keys:
        return df.withColumn("_pieces", F.lit(1).cast("long"))
    with_counts = _with_join_salt_counts(
        df, keys, _build_salt_count_table(df.sparkSession, hot_keys, {})
    )
    return with_counts.select(*df.columns, F.col("_left").alias("_pieces"))


def repartition_skew_aware(
    df: DataFrame, keys: Sequence[str], *, skew_of: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, splitting each hot key across several partitions."""
    return repartition_with_salt(df, keys, skew_of=skew_of).drop("_salt")


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    right_repeats: bool = False,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Return ``left.join(right, on, how)`` with hot keys salted; ``how`` is inner, left, left_semi or left_anti.

    A small right side is joined directly so Spark can broadcast it. Otherwise the left rows of each hot key
    are salted and its right rows are replicated to every salt bucket. Set ``right_repeats`` if a key may
    be hot on the right too: that side is then salted as well, so that the buckets form a grid.

    Detecting hot keys takes an extra scan of the left side. If that is expensive, pass as ``skew_of`` a cheaper
    DataFrame with the same hot keys. It affects only the partitioning, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot salt a join of type {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(right):
        return left.join(right, keys, how)

    right = right.filter(all_not_null(*keys))
    if right_repeats and how in ("left_semi", "left_anti"):
        right = right.select(keys).distinct()
        right_repeats = False
    left_hot_keys = find_hot_keys(left if skew_of is None else skew_of, keys)
    right_hot_keys = find_hot_keys(right, keys) if right_repeats else {}
    unsalted_join = left.join(right, keys, how)
    if not left_hot_keys and not right_hot_keys:
        return unsalted_join

    salt_counts = _build_salt_count_table(
        left.sparkSession, left_hot_keys, right_hot_keys
    )
    # Each left record is hashed to one grid row and replicated to every column; right records do the reverse.
    salted_left = _with_join_salt_counts(left, keys, salt_counts).withColumn(
        "_row", _salt(left, "_left")
    )
    salted_left = salted_left.withColumn("_column", _explode_salts("_right"))
    salted_right = _with_join_salt_counts(right, keys, salt_counts).withColumn(
        "_column", _salt(right, "_right")
    )
    salted_right = salted_right.select(
        *right.columns, "_column", _explode_salts("_left").alias("_row")
    )
    joined = salted_left.join(
        salted_right.withColumn("_matched", F.lit(True)),
        [*keys, "_row", "_column"],
        how,
    )
    if how == "left":
        # A key that is hot on the right always has matches, so drop its unmatched left replicas.
        joined = joined.filter(F.col("_matched") | (F.col("_right") == 1))
    return joined.select(unsalted_join.columns)


def _build_salt_count_table(
    spark: SparkSession, left: dict[int, int], right: dict[int, int]
) -> DataFrame:
    rows = json.dumps(
        [
            {"_key": key, "_left": left.get(key, 1), "_right": right.get(key, 1)}
            for key in left | right
        ]
    )
    salt_counts = F.from_json(
        F.lit(rows), "array<struct<_key: long, _left: long, _right: long>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(salt_counts))


def _with_join_salt_counts(
    df: DataFrame, keys: Sequence[str], salt_counts: DataFrame
) -> DataFrame:
    # Safe to broadcast: the salt count table has at most 2 * PIECES_PER_TASK rows per task.
    with_counts = df.withColumn("_key", F.xxhash64(*keys)).join(
        F.broadcast(salt_counts), "_key", "left"
    )
    return with_counts.fillna(1, ["_left", "_right"])


def _salt(df: DataFrame, salt_count_col: str) -> Column:
    # The partition id separates duplicate rows. The salt is independent of row order, so it is stable on task retry.
    return F.pmod(
        F.xxhash64(F.spark_partition_id(), *df.columns), F.col(salt_count_col)
    )


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(salt_count_col) - 1))
