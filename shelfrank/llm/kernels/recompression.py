"""Recompression (Jeż, 2016) of a word sequence, with anchor selection for each window.

Each round replaces every run of a symbol with a new symbol, then partitions the alphabet into left and right
symbols and replaces every left-right pair. A new symbol is identified by a hash of its parts, and one bit of
that hash determines its side, so all tasks build the same grammar without sharing a dictionary.

Each symbol tracks its *context*: the range of words it depends on. The same symbol is produced wherever those
words recur, so identical windows have identical interior symbols regardless of the surrounding text.
"""

import math
from typing import NamedTuple

import numpy as np

from shelfrank.llm.kernels.batches import run_bounds
from shelfrank.llm.kernels.words import RangeHasher, combine_hashes, window_starts

# A rank bit-packs the context width, part of the symbol hash and the context's offset in the window.
_FIELD_BITS = 12
_WIDTH_SHIFT = 64 - _FIELD_BITS
MAX_WINDOW = (1 << _FIELD_BITS) - 2


class Symbols(NamedTuple):
    """Symbol ``i`` spans the words ``bounds[i]:bounds[i + 1]`` and has the context ``low[i]:high[i]``."""

    names: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray


def word_symbols(words: np.ndarray) -> Symbols:
    bounds = np.arange(len(words) + 1, dtype=np.int32)
    return Symbols(words, bounds, bounds[:-1], bounds[1:])


def compress_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    """Replace each maximal run of a repeated symbol with a hash of the symbol and the run length."""
    runs = run_bounds(symbols.names)
    hashes = symbols.names[runs[:-1]]
    lengths = np.diff(runs)
    bounds = symbols.bounds[runs]
    repeated = np.flatnonzero(lengths > 1)
    hashes[repeated] = combine_hashes(hashes[repeated], lengths[repeated])

    # One differing word usually distinguishes an adjacent symbol. Otherwise the context must cover that whole symbol.
    first_words = words[bounds[:-1]]
    last_words = words[bounds[1:] - 1]
    low, high = _group_contexts(
        symbols,
        runs,
        last_words == np.roll(last_words, 1),
        first_words == np.roll(first_words, -1),
    )
    return Symbols(
        hashes,
        bounds,
        np.minimum(low, bounds[:-1] - 1),
        np.maximum(high, bounds[1:] + 1),
    )


def compress_pairs(symbols: Symbols, level: int) -> Symbols:
    """Merge each adjacent left-right pair into a single symbol."""
    is_left = symbols.names & np.uint64(1 << level) != 0
    is_boundary = np.ones(len(is_left) + 1, bool)
    is_boundary[1:-1] = ~is_left[:-1] | is_left[1:]
    group_bounds = np.flatnonzero(is_boundary)
    starts = group_bounds[:-1]
    is_unpaired = np.diff(group_bounds) == 1
    hashes = symbols.names[starts]
    paired = np.flatnonzero(~is_unpaired)
    first_is_left = is_left[starts]
    hashes[paired] = combine_hashes(hashes[paired], symbols.names[starts[paired] + 1])
    return Symbols(
        hashes,
        symbols.bounds[group_bounds],
        *_group_contexts(
            symbols,
            group_bounds,
            is_unpaired & ~first_is_left,
            is_unpaired & first_is_left,
        )
    )


def _group_contexts(
    symbols: Symbols,
    group_bounds: np.ndarray,
    depends_on_prev: np.ndarray,
    depends_on_next: np.ndarray,
):
    """Return each group's context bounds, covering adjacent symbols it depends on. Both bounds are non-decreasing."""
    low = np.insert(symbols.low, 0, -1)
    high = np.append(symbols.high, symbols.bounds[-1] + 1)
    return (
        low[group_bounds[:-1] + ~depends_on_prev],
        high[group_bounds[1:] - ~depends_on_next],
    )


def find_anchored_segments(words: np.ndarray, bounds: np.ndarray, window: int):
    """Assign each window a content-defined anchor and group consecutive windows that share one into segments.

    The anchor is a compound symbol whose context lies within the window. Contexts under 40% of the window
    are excluded because they recur by chance. Of the rest, the narrowest is chosen because it fits in the most
    windows. A window with no eligible symbol, for example inside a long run, is its own anchor.

    Returns the anchor, text index, first window offset and window count of each segment.
    """
    min_width = max(1, round(0.4 * window))
    ranks = _min_symbol_ranks(words, min_width, window)
    n_starts = max(len(words) - window + 1, 0)
    fallback_rank = ((window + 1) << _WIDTH_SHIFT) - (1 << _FIELD_BITS)
    best_ranks = np.full(n_starts, fallback_rank, np.uint64)
    for offset in range(window - min_width + 1):
        rank = ranks[offset : offset + n_starts]
        exceeds_window = rank >= np.uint64((window - offset + 1) << _WIDTH_SHIFT)
        np.minimum(
            best_ranks,
            rank | np.uint64(offset) | -exceeds_window.astype(np.uint64),
            out=best_ranks,
        )

    starts, text_ids = window_starts(bounds, window)
    symbol_keys = best_ranks[starts] >> _FIELD_BITS
    context_starts = starts + (
        best_ranks[starts] & np.uint64((1 << _FIELD_BITS) - 1)
    ).astype(np.int64)
    segment_bounds = run_bounds(context_starts, symbol_keys)
    first_windows = segment_bounds[:-1]
    widths = (symbol_keys[first_windows] >> (_WIDTH_SHIFT - _FIELD_BITS)).astype(
        np.int64
    )
    anchors = combine_hashes(
        symbol_keys[first_windows],
        RangeHasher(words)(context_starts[first_windows], widths),
    )
    return (
        anchors.view(np.int64),
        text_ids[first_windows],
        starts[first_windows] - bounds[text_ids[first_windows]],
        np.diff(segment_bounds),
    )


def _min_symbol_ranks(words: np.ndarray, min_width: int, max_width: int) -> np.ndarray:
    """Return the minimum rank, across all levels, of the compound symbols whose context starts at each word."""
    ranks = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    symbols = word_symbols(words)
    # A round lengthens symbols by a third on average, and a context is about twice as wide as its symbol.
    for level in range(max(2, math.ceil(math.log(min_width / 2, 4 / 3)))):
        symbols = compress_pairs(compress_runs(symbols, words), level)
        widths = symbols.high - symbols.low
        is_eligible = (
            (np.diff(symbols.bounds) > 1)
            & (widths >= min_width)
            & (widths <= max_width)
            & (symbols.low >= 0)
        )
        indices = np.flatnonzero(is_eligible)
        hash_bits = symbols.names[indices] >> (2 * _FIELD_BITS) << _FIELD_BITS
        np.minimum.at(
            ranks,
            symbols.low[indices],
            widths[indices].astype(np.uint64) << _WIDTH_SHIFT | hash_bits,
        )
    return ranks
