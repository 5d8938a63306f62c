"""Top-k selection, row numbering and pagination without sorting a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.ids import nulls_last
from shelfrank.operators.skew import find_hot_keys, coalesce_if_small, spread_join
from shelfrank.sources.scratch import measured

PAGE_SIZE = 30

# ``monotonically_increasing_id`` stores a row's index within its partition in the lower 33 bits.
_ROW_INDEX_BITS = 33


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in column ``rank``.

    Spark limits each task's output to ``k`` rows per key before the shuffle, so a hot key is never shuffled
    in full. That optimisation only applies to small ``k``; for larger values the limit is applied explicitly.
    """

    def limit_per_group(candidates: DataFrame, *partition_columns: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order)
        )
        return candidates.withColumn(rank, row_number).filter(F.col(rank) <= k)

    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        ).drop("_task", rank)
    return limit_per_group(df, *keys)


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, keeping the first row when ordered by the other columns, nulls last."""
    order = nulls_last(*(name for name in df.columns if name != key))
    return top_k_per_key(df, [key], order, 1, "_place").drop("_place")


def top_k(
    df: DataFrame, order: Sequence[Column | str], k: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows by ascending ``order`` values, numbered from 1 in column ``rank``."""
    entry = F.struct(
        F.struct(*order).alias("order"), F.struct(*df.columns).alias("row")
    )
    ordered = (
        df.orderBy(*order)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return ordered.select(F.posexplode("entries.row")).select(
        (F.col("pos") + 1).alias(rank), "col.*"
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Number all rows from 0 in the given order.

    The rows are range-partitioned and sorted, and each partition is offset by the total size of those
    before it. Only the partition sizes are collected to the driver. The input partition id is the final
    sort key, so that a long run of equal rows can span several ranges.
    """
    ordered = df.withColumn("_task", F.spark_partition_id()).orderBy(*order, "_task")
    partition_id = F.shiftright("_place", _ROW_INDEX_BITS).cast("int")
    row_id = F.monotonically_increasing_id().alias("_place")
    indexed, (max_partition_id,) = measured(
        ordered.select(*df.columns, row_id), F.max(partition_id)
    )
    sizes = (
        dict(coalesce_if_small(indexed).groupBy(partition_id).count().collect())
        if max_partition_id
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[partition_id]
    return indexed.select(
        *df.columns,
        (offset + F.col("_place") % (1 << _ROW_INDEX_BITS)).alias(output_column),
    )


def rank_descending(
    df: DataFrame, key: str, value: str, rank: str = "rank"
) -> DataFrame:
    """Compute SQL ``RANK()`` for every row within each non-null key, by descending value with nulls last.

    Regular keys use a window function. A window would sort a hot key in a single task, so its rows are
    numbered across range partitions instead, and the rank is derived from the offset between the key's
    first row and its first row with the same value.
    """
    order = F.desc_nulls_last(value)
    window_rank = F.rank().over(Window.partitionBy(key).orderBy(order))
    hot_keys = find_hot_keys(df, [key])
    if not hot_keys:
        return df.withColumn(rank, window_rank)

    is_hot = F.xxhash64(key).isin(list(hot_keys))
    # Wrap the value in a struct to make the join null-safe.
    numbered = number_rows(df.filter(is_hot), [key, order], "_number").withColumn(
        "_tie", F.struct(value)
    )
    tie_starts = numbered.groupBy(key, "_tie").agg(F.min("_number").alias("_tie_start"))
    hot_key_starts = numbered.groupBy(key).agg(F.min("_number").alias("_key_start"))
    hot_rows = spread_join(numbered, tie_starts, [key, "_tie"]).join(
        F.broadcast(hot_key_starts), key
    )
    hot_rank = (F.col("_tie_start") - F.col("_key_start") + 1).cast("int")
    regular_rows = df.filter(~is_hot).withColumn(rank, window_rank)
    return regular_rows.unionByName(hot_rows.select(*df.columns, hot_rank.alias(rank)))


def paginate(df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add a 0-based ``page`` and a 1-based ``position`` within it, ordering by all columns."""
    numbered = number_rows(df, nulls_last(*df.columns), "_number")
    return numbered.select(
        F.expr(f"_number div {page_size:d}").alias("page"),
        (F.col("_number") % page_size + 1).cast("int").alias("position"),
        *df.columns,
    )


def get_page(df: DataFrame, page: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one page of :func:`paginate` without a full sort. Intended for the first few pages."""
    return (
        df.orderBy(*nulls_last(*df.columns)).offset(page * page_size).limit(page_size)
    )
