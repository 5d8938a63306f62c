"""Detect benchmark contamination in documents using approximate word-level matching.

An item that allows ``k`` word edits is split into ``k + 1`` pieces. By the pigeonhole principle, every match
contains at least one unchanged piece, so exact piece lookups find all candidates. The words around each hit
are then verified with a bit-parallel edit distance. The corpus is scanned without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import with_shuffle_join_hint, stage_to_storage
from shelfrank.llm.kernels.batches import limit_batch_bytes, merge_ranges, run_bounds
from shelfrank.llm.kernels.edit_distance import best_match
from shelfrank.llm.kernels.words import (
    RangeHasher,
    TokenizedTexts,
    split_words,
    window_starts,
)
from shelfrank.operators.ranking import top_k_per_key
from shelfrank.operators.skew import spread_join

ERROR_RATE = 0.2
MIN_WORDS = 5
SHARD_BYTES = 16 << 20

_MATCH_COLUMNS = ("doc_id", "item_id", "distance", "start", "end")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the best match, if any, of each item (``item_id``, ``text``) in each document (``doc_id``, ``text``).

    Words are lowercased runs of letters and digits. An item of ``n`` words matches if it needs at most
    ``floor(error_rate * n)`` word insertions, deletions or substitutions. To avoid false positives, an item
    with fewer than ``min_words`` words must match the entire document exactly. Returns ``doc_id``,
    ``item_id``, ``distance`` and the half-open word range ``start`` to ``end``.

    The benchmark is split by size into shards of about ``shard_bytes``. Each shard is sent to the tasks and costs
    one corpus scan. Texts are never truncated, and texts without words never match. Rows are searched independently,
    so null and duplicate IDs pass through. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    text = F.make_valid_utf8("text").alias("text")
    items = benchmark.select(F.col("item_id").cast("long"), text).distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / shard_bytes
    )
    texts = docs.select(F.col("doc_id").cast("long"), text)
    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)

    def search_shard(shard: int) -> DataFrame:
        shard_items = items.where(
            F.col("text").isNotNull()
            & (F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard)
        )
        index = _PieceIndex(shard_items.toArrow(), error_rate, min_words)
        return stage_to_storage(
            texts.mapInArrow(partial(_search_batches, index=index), schema)
        )

    return reduce(DataFrame.unionByName, map(search_shard, range(n_shards)))


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched and the closest leak for each row of ``docs``."""
    closest = top_k_per_key(
        leaks, ["doc_id"], ["distance", "item_id", "start", "end"], 1
    ).drop("rank")
    summary = closest.join(
        leaks.groupBy("doc_id").agg(
            F.count_distinct(F.struct("item_id")).alias("n_items")
        ),
        "doc_id",
    )
    joined = spread_join(docs.select("doc_id"), summary, "doc_id", "left").fillna(
        0, ["n_items"]
    )
    return joined.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        *_MATCH_COLUMNS[1:],
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents whose ID appears in ``leaks``. Rows with a null ID cannot be verified and are also dropped."""
    contaminated_ids = with_shuffle_join_hint(leaks.select("doc_id").distinct())
    return docs.where(F.col("doc_id").isNotNull()).join(
        contaminated_ids, "doc_id", "left_anti"
    )


def _normalize_and_tokenize(texts: pa.Array) -> TokenizedTexts:
    def is_delimiter(data: np.ndarray) -> np.ndarray:
        return (
            (data < 0x80)
            & ((data < ord("a")) | (data > ord("z")))
            & ((data < ord("0")) | (data > ord("9")))
        )

    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "),
        is_delimiter,
    )


class _PieceIndex:
    """Word hashes for one benchmark shard, with an inverted index from piece hash to item and word offset."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        words = _normalize_and_tokenize(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_pylist()
        self.min_words = min_words
        self.words = words.hashes()
        self.bounds = words.bounds
        self.budgets = (
            np.where(words.counts < min_words, 0, words.counts * error_rate + 1e-9)
            .astype(int)
            .tolist()
        )

        pieces = [
            (item, start, end - start)
            for item, (n_words, max_edits) in enumerate(
                zip(words.counts.tolist(), self.budgets)
            )
            for start, end in pairwise(
                n_words * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            if n_words
        ]
        item_indices, offsets, lengths = np.array(pieces, np.int64).reshape(-1, 3).T
        hashes = RangeHasher(self.words)(self.bounds[item_indices] + offsets, lengths)
        order = np.argsort(hashes)
        self.lengths = np.unique(lengths).tolist()
        self.places = np.column_stack([item_indices, offsets])[order]
        self.place_bounds = run_bounds(hashes[order])
        self.pieces = pd.Index(hashes[order][self.place_bounds[:-1]])

    def hits(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[int, list[tuple[int, int]]]:
        """Return exact piece matches as (word offset, piece index) pairs, keyed by document index."""
        hasher = RangeHasher(hashes)
        hits_by_doc = defaultdict(list)
        for length in self.lengths:
            starts, doc_indices = window_starts(bounds, length)
            piece_indices = self.pieces.get_indexer(hasher(starts, length))
            for i in np.flatnonzero(piece_indices >= 0):
                hits_by_doc[doc_indices[i]].append(
                    (starts[i] - bounds[doc_indices[i]], piece_indices[i])
                )
        return hits_by_doc

    def verify(
        self, word_hashes: np.ndarray, hits: list[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Verify candidate hits and yield (item ID, distance, start, end) for each item's best match."""
        alignments = defaultdict(set)
        for position, piece in hits:
            for item, offset in self.places[
                self.place_bounds[piece] : self.place_bounds[piece + 1]
            ].tolist():
                alignments[item].add(position - offset)

        for item, candidate_starts in alignments.items():
            pattern, max_edits = (
                self.words[self.bounds[item] : self.bounds[item + 1]].tolist(),
                self.budgets[item],
            )
            if len(pattern) < self.min_words and len(pattern) != len(word_hashes):
                continue
            starts = np.fromiter(candidate_starts, np.int64)
            regions = zip(
                *merge_ranges(
                    np.maximum(starts - max_edits, 0), starts + len(pattern) + max_edits
                )
            )
            matches = [
                (match[0], region_start + match[1], region_start + match[2])
                for region_start, region_end in regions
                if (
                    match := best_match(
                        pattern,
                        word_hashes[region_start:region_end].tolist(),
                        max_edits,
                    )
                )
            ]
            if matches:
                yield self.item_ids[item], *min(matches)


def _search_batches(
    batches: Iterable[pa.RecordBatch], index: _PieceIndex
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches):
        words = _normalize_and_tokenize(batch["text"])
        hashes = words.hashes()
        matches = [
            (batch["doc_id"][doc_index].as_py(), *match)
            for doc_index, hits in index.hits(hashes, words.bounds).items()
            for match in index.verify(
                hashes[words.bounds[doc_index] : words.bounds[doc_index + 1]], hits
            )
        ]
        if matches:
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*matches)],
                list(_MATCH_COLUMNS),
            )
