"""Cluster near-duplicate documents with HyperMinHash sketches, verifying every match on the full shingle sets.

1. Documents with identical word sequences are deduplicated to one representative.
2. LSH banding of the compressed registers puts similar documents into shared buckets. The member with the most
   collisions is a bucket's *pivot*, and buckets that share a pivot form a *star*. Every candidate pair belongs
   to at least one star.
3. Each star is partitioned into blocks of bounded size, with the pivot replicated to all of them. A task
   matches a block's documents by estimated and then exact similarity, and emits one edge per document rather
   than all pairs.
4. A large cluster of near-duplicates is now connected through its pivot. Documents not connected to the pivot
   are compared with the star's other blocks, except those where an exact filter rules out any match.

The cost is linear in the size of a duplicate cluster, or of a group that shares only one passage. It is
quadratic, though evenly distributed, for a group whose similarities all fall just below the threshold.
"""

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import (
    deduplicate_by_id,
    with_shuffle_join_hint,
    stage_to_storage,
)
from shelfrank.llm.kernels.batches import (
    limit_batch_bytes,
    lengths_to_bounds,
    run_bounds,
    rebatch_by_key,
)
from shelfrank.llm.kernels.hyperminhash import Banding, choose_banding
from shelfrank.llm.kernels.shingles import ShingleSets
from shelfrank.operators.components import label_connected_components
from shelfrank.operators.skew import spread_join
from shelfrank.session import get_parallelism
from shelfrank.sources.scratch import self_cleaning

# Upper bounds on the average block size. The minimum document count takes precedence over the word limit.
BLOCK_DOCUMENTS = 256
BLOCK_WORDS = 250_000
MIN_BLOCK_DOCUMENTS = 4


class _SimilarityConfig(NamedTuple):
    shingle_words: int
    threshold: Fraction
    miss_rate: float


@self_cleaning
def group_near_copies(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster near-duplicates and return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents match if the Jaccard similarity of their word shingle sets, after ASCII lowercasing, is at
    least ``threshold``. Each connected component is labelled with its smallest id, and that document is kept.
    Banding and estimation each have a false negative rate of about ``miss_rate`` for pairs at the threshold.

    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank texts have no shingles and
    form singleton components. Texts are never truncated. Null and duplicate ids are handled by
    :func:`deduplicate_by_id`, other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "shingle_words must be positive, and threshold and miss_rate between 0 and 1"
        )
    similarity = _SimilarityConfig(
        shingle_words, Fraction(threshold).limit_denominator(), miss_rate
    )
    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    compute_signatures = partial(
        _compute_signatures,
        width=shingle_words,
        banding=choose_banding(threshold, miss_rate),
    )
    signatures = stage_to_storage(
        texts.mapInArrow(
            compute_signatures,
            "doc_id long, n_words long, n_shingles long, digest binary, bands array<long>",
        )
    )
    representative_aggs = (
        F.min("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.first("bands").alias("bands"),
    )
    representatives = stage_to_storage(
        signatures.filter("n_words > 0").groupBy("digest").agg(*representative_aggs)
    )

    labels = label_connected_components(
        _find_duplicate_edges(
            _build_candidate_stars(representatives), texts, similarity
        )
    ).toDF("doc_id", "label")
    component_ids = stage_to_storage(
        labels.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    )
    component_col = F.coalesce("component_id", "doc_id").alias("component_id")
    components_by_digest = stage_to_storage(
        representatives.join(
            spread_join(labels, component_ids, "label"), "doc_id", "left"
        ).select("digest", component_col)
    )
    result = spread_join(signatures, components_by_digest, "digest", "left").select(
        "doc_id", "n_shingles", component_col
    )
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents that :func:`group_near_copies` keeps, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = group_near_copies(docs, shingle_words, threshold).filter("NOT kept")
    return docs.join(with_shuffle_join_hint(duplicates), "doc_id", "left_anti")


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], width: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches):
        shingle_sets = ShingleSets(batch["text"], width)
        words, has_shingles = shingle_sets.words, shingle_sets.sizes > 0
        digests = [
            hashlib.sha256(text).digest()
            for text in words.joined(words.bounds[:-1], words.counts).to_pylist()
        ]
        band_keys = banding.keys(shingle_sets.registers[has_shingles])
        bands = pa.ListArray.from_arrays(
            lengths_to_bounds(has_shingles * banding.n_bands), band_keys.ravel()
        )
        yield pa.record_batch(
            [batch["doc_id"], words.counts, shingle_sets.sizes, digests, bands],
            ["doc_id", "n_words", "n_shingles", "digest", "bands"],
        )


def _build_candidate_stars(representatives: DataFrame) -> DataFrame:
    """Return one row per ``star`` and colliding document, with its fraction of a block's capacity as ``load``."""
    doc_buckets = representatives.select(
        "doc_id", "n_words", F.explode("bands").alias("bucket")
    )
    shared_buckets = stage_to_storage(
        doc_buckets.groupBy("bucket").count().filter("count > 1")
    )
    collision_aggs = F.sum("count").alias("collisions"), F.collect_list("bucket").alias(
        "buckets"
    )
    candidates = stage_to_storage(
        spread_join(doc_buckets, shared_buckets, "bucket")
        .groupBy("doc_id", "n_words")
        .agg(*collision_aggs)
    )

    members = candidates.select(
        "doc_id", "n_words", "collisions", F.explode("buckets").alias("bucket")
    )
    pivots = stage_to_storage(
        members.groupBy("bucket").agg(
            F.max(F.struct("collisions", "doc_id"))["doc_id"].alias("star")
        )
    )
    load = F.least(
        F.greatest(F.col("n_words") / BLOCK_WORDS, F.lit(1 / BLOCK_DOCUMENTS)),
        F.lit(1 / MIN_BLOCK_DOCUMENTS),
    )
    return stage_to_storage(
        spread_join(members, pivots, "bucket")
        .select("star", "doc_id", load.alias("load"))
        .distinct()
    )


def _find_duplicate_edges(
    stars: DataFrame, texts: DataFrame, similarity: _SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) that yield the same connected components as all matching pairs within the stars."""
    block_counts = stage_to_storage(
        stars.groupBy("star")
        .agg(F.ceil(F.sum("load")).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    members = texts.join(
        with_shuffle_join_hint(
            spread_join(stars, block_counts, "star", "left").fillna(1, ["n_blocks"])
        ),
        "doc_id",
    )
    block_members = _assign_blocks(stage_to_storage(members))
    block_links = stage_to_storage(
        _link_tiles(
            block_members,
            F.xxhash64("star", "block"),
            F.col("n_blocks") > 1,
            similarity,
        )
    )
    edges = block_links.select("doc_id", "root")
    if not block_counts.isEmpty():
        edges = edges.unionByName(
            _link_across_blocks(block_members, block_links, similarity).select(
                "doc_id", "root"
            )
        )
    return edges.toDF("a", "b")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one ``block`` of its star, and replicate the pivot to every block in parallel."""
    needs_replication = (F.col("doc_id") == F.col("star")) & (F.col("n_blocks") > 1)
    n_tasks = get_parallelism(members.sparkSession)
    last_block = F.col("n_blocks") - 1
    initial_replicas = members.filter(needs_replication).withColumn(
        "block",
        F.explode(F.sequence(F.lit(0), F.least(last_block, F.lit(n_tasks - 1)))),
    )
    pivot_replicas = initial_replicas.repartition(n_tasks, "block").withColumn(
        "block", F.explode(F.sequence("block", last_block, F.lit(n_tasks)))
    )
    return (
        members.filter(~needs_replication)
        .withColumn("block", _hash_bucket("n_blocks", "star"))
        .unionByName(pivot_replicas)
    )


def _link_across_blocks(
    block_members: DataFrame, block_links: DataFrame, similarity: _SimilarityConfig
) -> DataFrame:
    """Compare documents not connected to their pivot with other blocks that share a filter key (``telltale``)."""
    doc_keys = block_links.withColumn("telltale", F.explode("telltales"))
    block_keys = stage_to_storage(
        doc_keys.select("star", "telltale", "block").distinct()
    )
    unmatched_keys = doc_keys.filter("stray").select(
        "star", "telltale", "doc_id", "load", F.col("block").alias("home")
    )
    probes = spread_join(unmatched_keys, block_keys, ["star", "telltale"]).filter(
        "block != home"
    )
    probes = stage_to_storage(
        probes.select("star", "block", "doc_id", "load").distinct()
    )

    # Split the documents probing each block into groups no larger than a block.
    group_counts = stage_to_storage(
        probes.groupBy("star", "block").agg(F.ceil(F.sum("load")).alias("n_parties"))
    )
    group_ids = F.explode(F.sequence(F.lit(0), F.col("n_parties") - 1))
    replicated_members = block_members.join(group_counts, ["star", "block"]).withColumn(
        "party", group_ids
    )
    probe_docs = spread_join(probes, group_counts, ["star", "block"]).withColumn(
        "party", _hash_bucket("n_parties", "star", "block")
    )
    probe_docs = probe_docs.join(
        block_members.filter("doc_id != star").drop("block", "load"), ["star", "doc_id"]
    )
    return _link_tiles(
        replicated_members.unionByName(probe_docs),
        F.xxhash64("star", "block", "party"),
        F.lit(False),
        similarity,
    )


def _hash_bucket(n_buckets_col: str, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", *salt_cols), n_buckets_col)


def _link_tiles(
    members: DataFrame,
    tile_key: Column,
    emit_filter_keys: Column,
    similarity: _SimilarityConfig,
) -> DataFrame:
    """Find each member's component ``root`` within its tile. ``stray`` flags members outside the pivot's component."""
    tile_members = members.select(
        tile_key.alias("tile"),
        emit_filter_keys.alias("wanted"),
        "star",
        "block",
        "doc_id",
        "load",
        "text",
    )
    # Use a fixed partition count because this stage is compute-heavy relative to its input size.
    partitioned = tile_members.repartition(
        get_parallelism(tile_members.sparkSession), "tile"
    )
    return partitioned.sortWithinPartitions(
        "tile", F.col("doc_id") != F.col("star"), "doc_id"
    ).mapInArrow(
        partial(_link_batches, similarity=similarity),
        "star long, block long, doc_id long, load double, root long, stray boolean, telltales array<long>",
    )


def _link_batches(
    batches: Iterable[pa.RecordBatch], similarity: _SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    width, threshold, miss_rate = similarity
    for batch in rebatch_by_key(limit_batch_bytes(batches), "tile"):
        shingle_sets, tile_bounds = ShingleSets(batch["text"], width), run_bounds(
            batch["tile"].to_numpy()
        )
        roots = np.concatenate(
            [
                shingle_sets.components(np.arange(*bounds), threshold, miss_rate)
                for bounds in pairwise(tile_bounds)
            ]
        )
        pivots = np.repeat(tile_bounds[:-1], np.diff(tile_bounds))
        filter_keys = [
            (
                shingle_sets.telltales(row, pivot, threshold)
                if emit_keys and row != pivot
                else None
            )
            for row, (pivot, emit_keys) in enumerate(
                zip(pivots, batch["wanted"].to_pylist())
            )
        ]
        columns = {name: batch[name] for name in ("star", "block", "doc_id", "load")}
        columns |= {
            "root": batch["doc_id"].take(roots),
            "stray": roots != roots[pivots],
        }
        yield pa.record_batch(
            columns | {"telltales": pa.array(filter_keys, pa.list_(pa.int64()))}
        )
