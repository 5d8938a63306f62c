"""Exact deduplication by Grace hashing.

Records are hash-partitioned on disk by text, and each bucket that fits in memory is deduplicated with an
open-addressing hash table that compares full texts. An oversized bucket may hold many copies of a single text,
which rehashing cannot split, so it is first salted into parts that fit in memory and partially aggregated. The
partial results are spilled to shared storage and repartitioned with a different hash until every bucket fits.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import (
    nest_passthrough_columns,
    deduplicate_by_id,
    stage_to_storage,
)
from shelfrank.llm.kernels.hash_table import find_first_occurrences
from shelfrank.operators.skew import spread_join
from shelfrank.session import get_parallelism
from shelfrank.sources.scratch import self_cleaning

BUCKET_BYTES = 16 << 20
# Lower bound when the bucket size is reduced to give each task several buckets.
MIN_BUCKET_BYTES = 256 << 10
RECORD_OVERHEAD_BYTES = 64
# A bucket can hold this many records regardless of their size, so every recursion level makes progress.
MIN_BUCKET_RECORDS = 8

_RESULT = ("keep_id", "group_size", "kept")


@self_cleaning
def group_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group exact duplicates, adding ``keep_id``, ``group_size`` and ``kept`` to each row and dropping ``text``.

    Rows with byte-identical text of any length form a group, with null treated as empty. Exactly one row per
    group is marked ``kept``: one with the largest ``doc_id``. Null IDs rank lowest, and duplicate rows are counted
    separately. The new columns overwrite input columns of the same name. Empty input returns an empty result.
    """
    records = nest_passthrough_columns(docs, "text", replaced=_RESULT).select(
        F.col("carried").alias("origin"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.xxhash64("doc_id", F.spark_partition_id()).alias("salt"),
    )
    return _resolve(records, bucket_bytes, level=0).select("origin.*", *_RESULT)


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the documents kept by :func:`group_copies`. See :func:`deduplicate_by_id` for null and duplicate IDs."""
    docs = deduplicate_by_id(docs)
    canonical_docs = group_copies(docs.select("doc_id", "text"), bucket_bytes).filter(
        "kept"
    )
    return docs.join(canonical_docs, "doc_id", "left_semi")


def _resolve(records: DataFrame, bucket_bytes: int, level: int) -> DataFrame:
    """Recursively resolve the group of each ``origin``: an input row or a partial group from the previous level."""
    record_bytes = F.octet_length("text").cast("long") + RECORD_OVERHEAD_BYTES
    total_bytes = records.agg(F.sum(record_bytes)).first()[0] or 1
    capacity = min(
        bucket_bytes,
        max(
            MIN_BUCKET_BYTES, total_bytes // (2 * get_parallelism(records.sparkSession))
        ),
    )
    n_buckets = math.ceil(2 * total_bytes / capacity)
    bucketed = records.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(level), "text"), F.lit(n_buckets))
    )

    load = F.sum(F.least(record_bytes / capacity, F.lit(1 / MIN_BUCKET_RECORDS)))
    oversized = stage_to_storage(
        bucketed.groupBy("bucket")
        .agg(F.ceil(load).alias("n_parts"))
        .filter("n_parts > 1")
    )
    salted = spread_join(bucketed, oversized, "bucket", "left").fillna(1, ["n_parts"])
    salted = salted.withColumns(
        {"part": F.pmod("salt", "n_parts"), "hash": F.xxhash64("text")}
    )
    schema = records.select("origin", "keep_id", "group_size").schema.toNullable()
    schema = (
        schema.add("kept", "boolean")
        .add("partial_group", "string")
        .add("text", "string")
    )
    spilled = stage_to_storage(
        salted.groupBy("bucket", "part").applyInArrow(_deduplicate_bucket_part, schema)
    )

    resolved = spilled.filter(F.col("partial_group").isNull()).select(
        "origin", *_RESULT
    )
    if oversized.isEmpty():
        return resolved
    pending = spilled.filter(F.col("partial_group").isNotNull())
    partials = pending.filter("kept").select(
        F.col("partial_group").alias("origin"),
        "text",
        "keep_id",
        "group_size",
        F.xxhash64("partial_group").alias("salt"),
    )
    merged = stage_to_storage(
        _resolve(partials, bucket_bytes, level + 1).withColumnRenamed(
            "origin", "partial_group"
        )
    )
    members = spread_join(
        pending.select("origin", "partial_group", F.col("kept").alias("led")),
        merged,
        "partial_group",
    )
    return resolved.unionByName(
        members.withColumn("kept", F.col("kept") & F.col("led")).select(
            resolved.columns
        )
    )


def _deduplicate_bucket_part(part: pa.Table) -> pa.Table:
    """Group duplicates in a bucket or one part of an oversized bucket. Only the latter emits its distinct texts."""
    part = part.sort_by([("keep_id", "descending")]).combine_chunks()
    first_indices = find_first_occurrences(
        part["text"].chunk(0), part["hash"].to_numpy()
    )
    is_canonical = first_indices == np.arange(len(part))
    is_partial = part["n_parts"].to_numpy() > 1
    group_ids = pc.binary_join_element_wise(
        f"{part['bucket'][0]}/{part['part'][0]}",
        pc.cast(first_indices, pa.string()),
        "/",
    )
    return pa.table(
        {
            "origin": part["origin"],
            "keep_id": part["keep_id"].take(first_indices),
            "group_size": np.bincount(
                first_indices, part["group_size"].to_numpy()
            ).astype(np.int64)[first_indices],
            "kept": is_canonical,
            "partial_group": pc.if_else(is_partial, group_ids, None),
            "text": pc.if_else(is_partial & is_canonical, part["text"], None),
        }
    )
