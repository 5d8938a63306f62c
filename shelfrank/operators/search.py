"""Batch title search for many keywords, implemented as an equi-join on substrings.

The catalog is numbered in result order, and a narrow inverted index maps each queried substring to the
numbers of the titles containing it. Each distinct keyword gets one *anchor*: its substring that occurs in the
fewest titles. The keyword is tested against those titles in order, in growing ranges, until its page is full.
A common keyword therefore costs about a page of comparisons regardless of catalog size. Book details are joined last.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import patterns
from shelfrank.functions.ids import is_blank, nulls_last
from shelfrank.operators.catalog import BOOK_SUMMARY_COLUMNS
from shelfrank.operators.ranking import (
    PAGE_SIZE,
    number_rows,
    rank_descending,
    top_k_per_key,
)
from shelfrank.operators.skew import coalesce_if_small, spread_join, choose_task_count
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import materialize, measured

# A keyword's anchor uses the largest of these lengths that fits in its longest literal segment.
ANCHOR_LENGTHS = (1, 2, 4, 8)
# The initial search range in pages of titles, and the factor by which it grows on each iteration.
FIRST_PAGES = 8
RANGE_GROWTH = 32


def search_titles(
    requests: DataFrame, books: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Run the visitor search, returning book summaries for each trimmed keyword. Empty keywords match every title."""
    valid_requests = requests.filter(F.col("keyword").isNotNull())
    trimmed = valid_requests.withColumn(
        "keyword", patterns.trim_unicode(F.col("keyword"))
    )
    return answer_searches(
        trimmed, books.select("book_id", *BOOK_SUMMARY_COLUMNS), limit
    )


def search_catalog(
    requests: DataFrame, books: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Run the admin search, returning full rows for each untrimmed keyword. Empty keywords match nothing."""
    return answer_searches(requests.filter(~is_blank("keyword")), books, limit)


def answer_searches(
    requests: DataFrame, books: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the first ``limit`` rows of ``books`` whose title contains each request's keyword, ignoring case.

    Rows are ordered by all columns of ``books``, nulls last, and numbered in ``position``.
    """
    queries = requests.select("request_id", F.lower("keyword").alias("keyword"))
    max_segment_length = F.array_max(
        F.transform(patterns.literal_segments(F.col("keyword")), lambda s: F.length(s))
    )
    valid_widths = F.filter(
        F.lit(list(ANCHOR_LENGTHS)), lambda width: width <= max_segment_length
    )
    distinct_keywords = (
        queries.select("keyword")
        .distinct()
        .withColumn("width", F.coalesce(F.array_max(valid_widths), F.lit(0)))
    )
    (keywords, (widths,)), numbered_books = run_concurrently(
        books.sparkSession,
        lambda: measured(distinct_keywords, F.collect_set("width")),
        lambda: number_rows(
            books.filter(F.col("title").isNotNull()),
            nulls_last(*books.columns),
            "number",
        ),
    )

    titles = numbered_books.select("number", F.lower("title").alias("text"))
    anchor_widths = sorted(set(widths) - {0}) or [1]
    searches = [
        lambda: _match_by_anchor(
            keywords.filter("width > 0"), titles, anchor_widths, limit
        )
    ]
    if 0 in widths:
        searches.append(
            lambda: materialize(
                _match_by_length(keywords.filter("width = 0"), titles, limit)
            )
        )
    matches = reduce(DataFrame.union, run_concurrently(books.sparkSession, *searches))

    pages = top_k_per_key(
        coalesce_if_small(matches), ["keyword"], ["number"], limit, "position"
    )
    results = materialize(spread_join(pages, numbered_books, "number", skew_of=matches))
    return spread_join(queries, results, "keyword").select(
        "request_id", "position", *books.columns
    )


def _explode_substrings(df: DataFrame, text: str) -> DataFrame:
    """Explode ``text`` to one row per ``anchor`` substring of ``width`` characters, with its ``start`` position."""
    n_starts = F.length(text) - F.col("width") + 1
    exploded = df.withColumn(
        "start", F.explode(F.when(n_starts > 0, F.sequence(F.lit(1), n_starts)))
    )
    return exploded.withColumn(
        "anchor", F.substring(text, F.col("start"), F.col("width"))
    )


def _match_by_anchor(
    keywords: DataFrame, titles: DataFrame, widths: Sequence[int], limit: int
) -> DataFrame:
    """Return ``keyword`` and ``number`` for matching titles, including at least each keyword's first ``limit``."""
    segments = keywords.withColumn(
        "run", F.explode(patterns.literal_segments(F.col("keyword")))
    )
    keyword_ngrams = materialize(
        _explode_substrings(segments, "run").select("keyword", "anchor")
    )
    titles_by_width = titles.repartition(choose_task_count(titles)).withColumn(
        "width", F.explode(F.lit(list(widths)))
    )
    title_ngrams = _explode_substrings(titles_by_width, "text").select(
        "anchor", "number"
    )
    index = materialize(
        spread_join(
            title_ngrams,
            keyword_ngrams.select("anchor").distinct(),
            "anchor",
            "left_semi",
        ).distinct()
    )

    ngram_counts = spread_join(
        keyword_ngrams, index.groupBy("anchor").count(), "anchor", "left"
    ).fillna(0, ["count"])
    anchors = ngram_counts.groupBy("keyword").agg(
        F.min(F.struct("count", "anchor")).alias("rarest")
    )
    anchors = anchors.select(
        "keyword", "rarest.*", patterns.wildcard_regex(F.col("keyword")).alias("regex")
    )

    match_batches, max_rank = [], FIRST_PAGES * limit
    first_postings = top_k_per_key(index, ["anchor"], ["number"], max_rank)
    pending, postings = run_concurrently(
        titles.sparkSession,
        lambda: materialize(anchors),
        lambda: materialize(first_postings),
    )
    while True:
        is_match = patterns.contains_keyword(
            F.col("text"), F.col("keyword"), F.col("regex")
        )
        match_batches.append(
            materialize(
                _candidates(postings, pending, titles, limit)
                .filter(is_match)
                .select("keyword", "number")
            )
        )
        matches = reduce(DataFrame.union, match_batches)
        completed = (
            coalesce_if_small(matches)
            .groupBy("keyword")
            .count()
            .filter(F.col("count") >= limit)
        )
        remaining = pending.filter(F.col("count") > max_rank).join(
            completed, "keyword", "left_anti"
        )
        pending, (n_pending,) = measured(remaining, F.count("*"))
        if not n_pending:
            return matches
        pending_index = spread_join(
            index, pending.select("anchor").distinct(), "anchor", "left_semi"
        )
        ranked = rank_descending(
            pending_index.withColumn("earliness", -F.col("number")),
            "anchor",
            "earliness",
        )
        postings = ranked.filter(
            F.col("rank").between(max_rank + 1, max_rank * RANGE_GROWTH)
        )
        max_rank = max_rank * RANGE_GROWTH


def _candidates(
    holders: DataFrame, searching: DataFrame, titles: DataFrame, limit: int
) -> DataFrame:
    """Return the keyword-title pairs to test. A keyword equal to its anchor needs only one page of candidates."""
    pairs = spread_join(holders, searching, "anchor", right_repeats=True)
    return spread_join(
        pairs.filter((F.col("keyword") != F.col("anchor")) | (F.col("rank") <= limit)),
        titles,
        "number",
    )


def _match_by_length(keywords: DataFrame, titles: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` matches for wildcard-only keywords, which only require a minimum title length."""
    keyword_lengths = keywords.select(
        "keyword", patterns.fixed_length(F.col("keyword")).alias("length")
    )
    min_lengths = keyword_lengths.agg(F.collect_set("length")).scalar()
    matched_lengths = F.filter("lengths", lambda length: length <= F.col("length"))
    per_length = top_k_per_key(
        titles.select("number", F.length("text").alias("length")),
        ["length"],
        ["number"],
        limit,
    )
    matches = per_length.withColumn("lengths", min_lengths).select(
        "number", F.explode(matched_lengths).alias("length")
    )
    top_matches = top_k_per_key(matches, ["length"], ["number"], limit)
    return spread_join(keyword_lengths, top_matches, "length").select(
        "keyword", "number"
    )
