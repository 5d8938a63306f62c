"""Deduplicate blocks of lines with content-defined chunking, using only built-in DataFrame functions.

A rolling hash is computed over each document's line hashes, and a chunk ends at each local minimum.
Boundaries therefore depend only on nearby lines: inserting text before a block leaves its interior chunks
unchanged. Minima are never adjacent, so chunks have at least two lines, and three on average.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import (
    WORD,
    nest_passthrough_columns,
    deduplicate_by_id,
    with_shuffle_join_hint,
    stage_to_storage,
)
from shelfrank.operators.skew import spread_join
from shelfrank.sources.scratch import self_cleaning


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, min_lines: int = 2
) -> DataFrame:
    """Remove byte-identical duplicate chunks, keeping the first occurrence by ``doc_id`` and then position.

    The rolling hash covers ``window`` lines. Lines are split on line feeds, and chunks with fewer than
    ``min_lines`` non-blank lines are always kept. Returns the columns of ``docs`` with ``text`` deduplicated,
    plus ``n_lines`` (the input line count) and ``n_removed_lines``, which overwrite columns of the same names.

    Null text stays null and has zero lines. Single-line text of any length is unchanged, and text with all
    lines removed becomes empty. Null and duplicate ids are handled by :func:`deduplicate_by_id`. Empty input
    produces empty output.
    """
    if not 1 <= window <= 64:
        raise ValueError("window must be between 1 and 64")
    unique_docs = nest_passthrough_columns(
        deduplicate_by_id(docs), "text", replaced=("n_lines", "n_removed_lines")
    )
    duplicate_ranges = _find_repeated_chunks(
        unique_docs.select("doc_id", "text"), window, min_lines
    )
    joined = unique_docs.join(
        with_shuffle_join_hint(duplicate_ranges), "doc_id", "left"
    ).withColumn("lines", F.split("text", "\n"))

    retained_starts = F.concat(F.array(F.lit(0)), F.col("repeats.end"))
    retained_ends = F.concat(F.col("repeats.start"), F.array(F.size("lines")))
    retained_lines = F.flatten(
        F.zip_with(
            retained_starts,
            retained_ends,
            lambda start, end: F.slice("lines", start + 1, end - start),
        )
    )
    n_removed = F.aggregate(
        "repeats", F.lit(0), lambda acc, chunk: acc + chunk["end"] - chunk["start"]
    )
    return joined.select(
        "carried",
        F.coalesce(F.array_join(retained_lines, "\n"), "text").alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(n_removed, F.lit(0)).cast("long").alias("n_removed_lines"),
    ).select("carried.*", "text", "n_lines", "n_removed_lines")


def split_line_chunks(texts: DataFrame, window: int = 2) -> DataFrame:
    """Return each chunk's ``doc_id``, line range ``[start, end)``, ``content`` and non-blank line count ``n_filled``."""
    lines = texts.select(
        "doc_id", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines")
    )
    with_line_hashes = lines.withColumn(
        "hashes", F.transform("lines", lambda line: F.xxhash64(line))
    )
    with_rolling_hashes = with_line_hashes.withColumn(
        "rolling", _rolling_hashes(F.col("hashes"), window)
    )
    with_boundaries = with_rolling_hashes.withColumn(
        "ends", _chunk_ends(F.col("rolling"))
    )

    def build_chunk(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get("ends", index - 1), F.lit(0))
        chunk_lines = F.slice("lines", start + 1, end - start)
        n_non_blank = F.size(F.filter(chunk_lines, lambda line: line.rlike(WORD)))
        content = F.array_join(chunk_lines, "\n")
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            content.alias("content"),
            n_non_blank.alias("n_filled"),
        )

    # With plain inline, Spark would add a non-empty filter that recomputes the arrays for every element.
    return with_boundaries.select(
        "doc_id", F.inline_outer(F.transform("ends", build_chunk))
    )


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash (Buzhash) over each line hash and the preceding ``window - 1`` hashes."""

    def hash_window(acc: Column, index: Column) -> Column:
        for lag in range(1, window):
            lagged_hash = F.coalesce(F.get(hashes, index - lag), F.lit(0))
            acc = acc.bitwiseXOR(
                F.shiftleft(lagged_hash, lag).bitwiseOR(
                    F.shiftrightunsigned(lagged_hash, 64 - lag)
                )
            )
        return acc

    return F.transform(hashes, hash_window)


def _chunk_ends(rolling_hashes: Column) -> Column:
    """Return each chunk's exclusive end line index. No boundary isolates the first or last line."""
    n_lines = F.size(rolling_hashes)

    def is_chunk_end(end: Column) -> Column:
        prev_hash, current_hash, next_hash = (
            F.get(rolling_hashes, end + offset) for offset in (-2, -1, 0)
        )
        return (end == n_lines) | (
            end.between(2, n_lines - 2)
            & (current_hash < prev_hash)
            & (current_hash <= next_hash)
        )

    return F.filter(F.sequence(F.lit(1), n_lines), is_chunk_end)


def _fingerprint(content: str) -> Column:
    return F.xxhash64(content)


@self_cleaning
def _find_repeated_chunks(texts: DataFrame, window: int, min_lines: int) -> DataFrame:
    """Return the sorted line ranges to remove from each document that has duplicate chunks."""
    chunks = split_line_chunks(texts, window).filter(F.col("n_filled") >= min_lines)
    chunks = chunks.select(
        "doc_id", "start", "end", "content", _fingerprint("content").alias("hash")
    )
    hashes = stage_to_storage(chunks.select("hash"))
    duplicate_hashes = stage_to_storage(
        hashes.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = stage_to_storage(
        spread_join(
            chunks,
            with_shuffle_join_hint(duplicate_hashes),
            "hash",
            "left_semi",
            skew_of=hashes,
        )
    )

    # Include the content in the grouping and join keys so that hash collisions cannot remove distinct chunks.
    position = F.struct("doc_id", "start")
    first_occurrences = stage_to_storage(
        candidates.groupBy("hash", "content").agg(F.min(position).alias("original"))
    )
    duplicates = spread_join(candidates, first_occurrences, ["hash", "content"]).filter(
        position != F.col("original")
    )
    ranges = F.sort_array(F.collect_list(F.struct("start", "end")))
    return stage_to_storage(duplicates.groupBy("doc_id").agg(ranges.alias("repeats")))
