"""Tokenize batches of texts into flat arrays, and hash or factorize token sequences."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.kernels.batches import lengths_to_bounds, expand_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_ODD_BASE = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class TokenizedTexts(NamedTuple):
    """Text ``t`` consists of ``tokens[bounds[t]:bounds[t + 1]]``; ``offsets`` are byte positions within it."""

    tokens: pa.Array
    bounds: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def ids(self) -> np.ndarray:
        """Return collision-free token ids, valid only within this batch."""
        return factorize_values(self.tokens)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, stable across tasks."""
        encoded = self.tokens.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the tokens in each range with single spaces."""
        token_lists = pa.LargeListArray.from_arrays(
            lengths_to_bounds(lengths), self.tokens.take(expand_ranges(starts, lengths))
        )
        return pc.binary_join(token_lists, pa.scalar(b" ", pa.large_binary()))


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(
    texts: pa.Array, is_delimiter: Callable[[np.ndarray], np.ndarray] = is_white_space
) -> TokenizedTexts:
    """Split texts on bytes matching ``is_delimiter``, which must match the space. Null texts yield no tokens."""
    data, text_starts = space_padded_bytes(texts)
    delimiter_mask = is_delimiter(data)
    transitions = np.flatnonzero(delimiter_mask[1:] != delimiter_mask[:-1]) + 1
    buffers = [
        None,
        pa.py_buffer(np.append(transitions, len(data))),
        pa.py_buffer(data),
    ]
    tokens_and_delimiters = pa.Array.from_buffers(
        pa.large_binary(), len(transitions), buffers
    )
    bounds = np.searchsorted(transitions[::2], text_starts)
    offsets = transitions[::2] - np.repeat(text_starts[:-1] + 1, np.diff(bounds))
    return TokenizedTexts(
        tokens_and_delimiters.take(np.arange(0, len(transitions), 2)), bounds, offsets
    )


def space_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated bytes and each padded text's bounds."""
    space = pa.scalar(b" ", pa.large_binary())
    empty = pa.scalar(b"", pa.large_binary())
    padded = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    bounds = lengths_to_bounds(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2] or b"", np.uint8, bounds[-1]), bounds


def factorize_values(values: pa.Array) -> np.ndarray:
    """Encode values as zero-based integer ids in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy()


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Apply :func:`factorize_values` to a matrix, treating each row as one value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return factorize_values(
        pa.Array.from_buffers(
            row_type, len(matrix), [None, pa.py_buffer(np.ascontiguousarray(matrix))]
        )
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    return pd.util.hash_array(
        values.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return an order-sensitive hash of each pair."""
    return mix64(
        first * np.uint64(_ODD_BASE) + np.asarray(second).astype(np.uint64, copy=False)
    )


class RangeHasher:
    """Hash any range of a hash sequence in constant time. Equal ranges hash equally regardless of position."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), _ODD_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(_ODD_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of every ``width``-token window that fits within one text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return expand_ranges(bounds[:-1], counts), np.repeat(np.arange(len(counts)), counts)
