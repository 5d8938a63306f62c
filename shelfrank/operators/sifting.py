"""Bloom filter pruning to avoid shuffling most of a large table when only a small fraction of its keys is needed.

A key set too large to broadcast still fits in a Bloom filter of bounded size. The filter has no false negatives
and about 1% false positives, which the subsequent join removes.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.skew import is_broadcastable

# Building the filter costs about as much as shuffling the keys, so it only pays off on a table this many times larger.
MIN_ROWS_PER_KEY = 4
KEYS_PER_WORD = 4
BITS_PER_KEY = 3
# 16 MB. Keys beyond this capacity increase the false positive rate.
MAX_WORDS = 1 << 21
WORDS_PER_PAGE = 4096


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup`` and rows whose key definitely is not.

    Rows with the same key go to the same output. Both inputs are read repeatedly, so they should be cheap to compute.
    """
    lookup = lookup.select(*keys)
    unfiltered = (df, df.filter(F.lit(False)))
    # Equal keys of different types would have different hashes.
    if (
        is_broadcastable(lookup)
        or is_broadcastable(df)
        or lookup.dtypes != df.select(*keys).dtypes
    ):
        return unfiltered
    n_keys = lookup.count()
    if df.count() < MIN_ROWS_PER_KEY * n_keys:
        return unfiltered
    may_match = _build_bloom_filter(lookup, min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS))
    return df.filter(may_match), df.filter(~may_match)


def apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``lookup``, plus any false positives. See :func:`split_by_bloom_filter`."""
    return split_by_bloom_filter(df, lookup, keys)[0]


def _build_bloom_filter(keys: DataFrame, n_words: int) -> Column:
    """Build a blocked Bloom filter and return its membership predicate.

    Each key sets a few bits of one 64-bit word. The low bits of its hash select the bit positions, the rest the word.
    """
    key_hash = F.xxhash64(*keys.columns)
    one = F.lit(1).cast("long")
    word_index = F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(n_words))
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )

    zero_words = keys.sparkSession.range(n_words).select("id", F.lit(0))
    word_masks = keys.select(word_index.alias("word"), mask.alias("bits")).union(
        zero_words
    )
    paged = word_masks.withColumn(
        "page", F.expr(f"word div {WORDS_PER_PAGE}")
    ).repartition("page")
    words = paged.groupBy("page", "word").agg(F.bit_or("bits").alias("bits"))
    pages = words.groupBy("page").agg(_collect_ordered_bits("word").alias("bits"))
    return (
        F.get(
            pages.agg(F.flatten(_collect_ordered_bits("page"))).scalar(),
            word_index.cast("int"),
        ).bitwiseAND(mask)
        == mask
    )


def _collect_ordered_bits(sort_column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(sort_column, "bits")))["bits"]
