"""Substring deduplication: use recompression to find and remove passages that occur in an earlier document.

1. Rounds of run and pair compression give identical passages identical interior symbols. Each window of words is
   anchored to one such symbol, and the few windows around one anchor form a *segment*.
2. Windows whose anchor occurs in only one document are pruned. This filters most of a corpus using integers alone.
3. The remaining segments are shuffled by anchor along with their words, and their windows are compared exactly.

Hashes only partition the work, so a collision between two passages never removes a word.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import (
    nest_passthrough_columns,
    deduplicate_by_id,
    with_shuffle_join_hint,
    stage_to_storage,
)
from shelfrank.llm.kernels.batches import (
    limit_batch_bytes,
    merge_ranges,
    expand_ranges,
    run_bounds,
    text_slices,
)
from shelfrank.llm.kernels.recompression import MAX_WINDOW, find_anchored_segments
from shelfrank.llm.kernels.words import (
    RangeHasher,
    combine_hashes,
    factorize_values,
    factorize_rows,
    split_words,
    window_starts,
)
from shelfrank.operators.skew import spread_join
from shelfrank.sources.scratch import self_cleaning

# An anchor with more segments than this is a hot key: each of its windows is partitioned by its own hash.
MAX_STRETCHES_PER_ANCHOR = 256

Batches = Iterable[pa.RecordBatch]


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also occur in a document with a smaller id.

    Returns the columns of ``docs`` with ``text`` deduplicated, plus ``n_words`` and ``n_removed`` for the input text
    and the half-open word ranges ``removed``. These replace input columns of the same names. A word is removed with
    its trailing whitespace; all other whitespace is preserved. Windows are matched against the original input, and
    repeats within one document are kept. Null texts and texts of fewer than ``window`` words are unchanged. Long
    texts are never truncated. Null and duplicate ids follow :func:`deduplicate_by_id`. Empty input gives empty output.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be between 1 and {MAX_WINDOW}")
    unique_docs = nest_passthrough_columns(
        deduplicate_by_id(docs), "text", replaced=("n_words", "n_removed", "removed")
    )
    spans = _find_repeated_spans(unique_docs.select("doc_id", "text"), window)
    result_schema = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    dedup_result = F.arrow_udf(_remove_spans, result_schema)("text", "spans")
    joined = unique_docs.join(with_shuffle_join_hint(spans), "doc_id", "left")
    return joined.select("carried", dedup_result.alias("cut")).select(
        "carried.*", "cut.*"
    )


@self_cleaning
def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the word ranges covered by repeated windows, per affected document. Ranges may overlap."""
    candidates = stage_to_storage(
        texts.join(
            with_shuffle_join_hint(_find_shared_segments(texts, window)), "doc_id"
        )
    )
    schema = "key long, doc_id long, starts array<int>, n int, words binary"
    keyed_segments = candidates.mapInArrow(
        partial(_assign_shuffle_keys, window=window), schema
    )
    sorted_segments = keyed_segments.repartition("key").sortWithinPartitions(
        "key", "doc_id"
    )
    spans = sorted_segments.mapInArrow(
        partial(_find_repeated_windows, window=window),
        "doc_id long, start int, end int",
    )
    return stage_to_storage(_collect_per_document(spans, "spans"))


@self_cleaning
def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's segments whose anchor also occurs in another document."""
    segments = stage_to_storage(
        texts.mapInArrow(
            partial(_compute_anchors, window=window),
            "anchor long, doc_id long, start int, n int",
        )
    )
    anchor_stats = segments.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.count("*") > MAX_STRETCHES_PER_ANCHOR).alias("hot"),
    )
    shared_anchors = stage_to_storage(anchor_stats.filter("shared").drop("shared"))
    return stage_to_storage(
        _collect_per_document(
            spread_join(segments, shared_anchors, "anchor"), "stretches"
        )
    )


def _collect_per_document(df: DataFrame, name: str) -> DataFrame:
    """Collect one list per document. Its rows are spread over all tasks, so map-side aggregation would not help."""
    entry = F.struct(*df.drop("doc_id").columns)
    return (
        df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(entry).alias(name))
    )


def _compute_anchors(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches):
        words = split_words(batch["text"])
        anchors, text_indices, starts, counts = find_anchored_segments(
            words.hashes(), words.bounds, window
        )
        columns = [
            anchors,
            batch["doc_id"].take(text_indices),
            starts.astype(np.int32),
            counts.astype(np.int32),
        ]
        yield pa.record_batch(columns, ["anchor", "doc_id", "start", "n"])


def _assign_shuffle_keys(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Attach each segment's words and a shuffle key that co-locates it with its candidate duplicates.

    Identical segments of one document share a row. A segment that also occurs in an earlier document of the batch
    is a known duplicate and is emitted without words under an evenly distributed key. This limits skew: a very
    common passage contributes only one row per batch to its key.
    """
    for batch in limit_batch_bytes(batches):
        words = split_words(batch["text"])
        text_indices, (keys, starts, counts, is_hot) = _flatten_struct_lists(
            batch["stretches"], "anchor", "start", "n", "hot"
        )
        n_splits = np.where(is_hot, counts, 1)
        starts = expand_ranges(starts, n_splits)
        text_indices, keys, counts, is_hot = (
            np.repeat(column, n_splits)
            for column in (text_indices, keys, counts // n_splits, is_hot)
        )
        doc_ids = batch["doc_id"].to_numpy()[text_indices]
        positions = words.bounds[text_indices] + starts
        if is_hot.any():
            keys[is_hot] = RangeHasher(words.hashes())(positions[is_hot], window).view(
                np.int64
            )

        passages = words.joined(positions, counts + window - 1).cast(pa.binary())
        ids = factorize_values(passages)
        is_duplicate = _has_earlier_duplicate(ids, doc_ids)
        keys[is_duplicate] = combine_hashes(
            doc_ids[is_duplicate].view(np.uint64), starts[is_duplicate]
        ).view(np.int64)

        order = np.argsort(text_indices << 32 | ids)
        group_bounds = run_bounds(text_indices[order], ids[order])
        columns = {
            "key": keys,
            "doc_id": doc_ids,
            "n": counts.astype(np.int32),
            "words": pc.if_else(is_duplicate, None, passages),
        }
        grouped_starts = pa.ListArray.from_arrays(
            group_bounds, starts[order].astype(np.int32)
        )
        yield pa.record_batch(columns).take(order[group_bounds[:-1]]).add_column(
            2, "starts", grouped_starts
        )


def _find_repeated_windows(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Find the repeated windows in segments sorted by key and document.

    Only the distinct segments of the last key are carried over from one batch to the next.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in limit_batch_bytes(batches, "words"):
        known_duplicates = batch.filter(batch["words"].is_null())
        yield _to_document_spans(
            known_duplicates,
            np.zeros(len(known_duplicates), np.int32),
            known_duplicates["n"].to_numpy() + window - 1,
        )

        segments = pa.concat_batches([*carryover, batch.drop_null()])
        if not len(segments):
            continue
        words = split_words(segments["words"])
        doc_ids = segments["doc_id"].to_numpy()
        positions, segment_indices = window_starts(words.bounds, window)
        windows = np.lib.stride_tricks.sliding_window_view(words.ids(), window)[
            positions
        ]
        repeated = positions[
            _has_earlier_duplicate(factorize_rows(windows), doc_ids[segment_indices])
        ]
        starts, ends = (
            merge_ranges(repeated, repeated + 1)
            if window > 1
            else (repeated, repeated + 1)
        )
        segment_indices = words.text_of(starts)
        offsets = words.bounds[segment_indices]
        yield _to_document_spans(
            segments.drop_columns("words").take(segment_indices),
            starts - offsets,
            ends - offsets + window - 1,
        )

        last_key_rows = segments.filter(pc.equal(segments["key"], segments["key"][-1]))
        carryover = [
            last_key_rows.take(
                np.unique(factorize_values(last_key_rows["words"]), return_index=True)[
                    1
                ]
            )
        ]


def _has_earlier_duplicate(ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ids, doc_ids)
    return doc_ids > min_doc_ids[ids]


def _to_document_spans(
    segments: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert segment-relative word ranges to document-relative ones, once per occurrence of each segment."""
    row_indices = np.repeat(
        np.arange(len(segments)), segments["starts"].value_lengths()
    )
    segment_starts = segments["starts"].flatten().to_numpy()
    bounds = [
        (segment_starts + offsets[row_indices]).astype(np.int32)
        for offsets in (starts, ends)
    ]
    return pa.record_batch(
        [segments["doc_id"].take(row_indices), *bounds], ["doc_id", "start", "end"]
    )


def _flatten_struct_lists(
    lists: pa.Array, *fields: str
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list-of-structs column into each entry's parent row index and one array per requested field."""
    entries = lists.flatten()
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
    return row_indices, [
        entries.field(name).to_numpy(zero_copy_only=False) for name in fields
    ]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(texts[row_slice], spans[row_slice])
            for row_slice in text_slices(texts)
        ]
    )


def _remove_spans_from_slice(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = split_words(texts)
    row_indices, (starts, ends) = _flatten_struct_lists(spans, "start", "end")
    # Pad each text by one position so that ranges from adjacent texts are not merged.
    text_offsets = words.bounds + np.arange(len(words.bounds))
    starts, ends = merge_ranges(
        text_offsets[row_indices] + starts, text_offsets[row_indices] + ends
    )
    bounds = np.searchsorted(starts, text_offsets)
    row_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    starts = starts - text_offsets[row_indices]
    ends = ends - text_offsets[row_indices]

    contents = texts.cast(pa.large_binary()).to_pylist()
    for row, (first, last) in enumerate(pairwise(bounds.tolist())):
        if first < last:
            content = contents[row]
            byte_offsets = np.append(
                words.offsets[words.bounds[row] : words.bounds[row + 1]], len(content)
            )
            retained_ranges = zip(
                [0, *byte_offsets[ends[first:last]]],
                [*byte_offsets[starts[first:last]], len(content)],
            )
            contents[row] = b"".join(
                content[start:end] for start, end in retained_ranges
            )

    columns = {
        "text": pa.array(contents, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(row_indices, ends - starts, len(texts)).astype(
            np.int64
        ),
        "removed": pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        ),
    }
    return pa.record_batch(columns).to_struct_array()
