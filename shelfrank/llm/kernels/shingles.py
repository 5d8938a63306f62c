"""Word shingle sets and exact Jaccard similarity matching for a batch of texts."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.kernels.batches import lengths_to_bounds, expand_ranges, run_bounds
from shelfrank.llm.kernels.hyperminhash import (
    may_reach_threshold,
    estimate_jaccard,
    build_sketches,
)
from shelfrank.llm.kernels.words import RangeHasher, factorize_rows, split_words

# Sentinel that represents all of the pivot's shingles in a list of prefix filter hashes.
PIVOT_SHINGLES = 0


class ShingleSets:
    """Distinct ``width``-word shingles of each ASCII-lowercased text. A shorter text is a single shingle."""

    def __init__(self, texts: pa.Array, width: int):
        self.words = words = split_words(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = expand_ranges(words.bounds[:-1], counts)
        text_ids = np.repeat(np.arange(len(texts)), counts)
        lengths = np.minimum(words.counts, width)[text_ids]

        shingles = np.lib.stride_tricks.sliding_window_view(
            np.pad(words.ids(), (0, width)), width
        )[starts]
        short_rows = np.flatnonzero(lengths < width)
        shingles[short_rows] = np.where(
            np.arange(width) < lengths[short_rows, None], shingles[short_rows], -1
        )
        shingle_ids = factorize_rows(shingles)
        hashes = RangeHasher(words.hashes())(starts, lengths)

        entries = np.sort(text_ids << 32 | shingle_ids)
        entries = entries[run_bounds(entries)[:-1]]
        self.sizes = np.bincount(entries >> 32, minlength=len(texts))
        self.registers = build_sketches(hashes, text_ids, len(texts))
        self._members, self._bounds = entries & 0xFFFFFFFF, lengths_to_bounds(
            self.sizes
        )
        self._hashes = np.empty(len(shingle_ids), np.int64)
        self._marked = np.zeros(len(shingle_ids), bool)
        self._hashes[shingle_ids] = hashes.view(np.int64)

    def components(
        self, text_ids: np.ndarray, threshold: Fraction, miss_rate: float
    ) -> np.ndarray:
        """Label non-empty texts with a representative text ID from their connected component in the similarity graph.

        Only pairs still in different components are compared: first by sketch, then by exact Jaccard similarity.
        """
        labels = text_ids.copy()
        for index, text_id in enumerate(text_ids[:-1]):
            candidates = index + np.flatnonzero(labels[index:] != labels[index])
            if not len(candidates):
                break
            size = self.sizes[text_id]
            other_ids = text_ids[candidates]
            estimates = estimate_jaccard(
                self.registers[text_id],
                self.registers[other_ids],
                size,
                self.sizes[other_ids],
            )
            candidates = candidates[
                may_reach_threshold(*estimates, float(threshold), miss_rate)
            ]
            if len(candidates):
                sizes = self.sizes[text_ids[candidates]]
                overlap = np.add.reduceat(
                    self._held_by(text_id, text_ids[candidates]),
                    lengths_to_bounds(sizes)[:-1],
                    dtype=np.int64,
                )
                matches = candidates[
                    overlap * threshold.denominator
                    >= (size + sizes - overlap) * threshold.numerator
                ]
                labels[np.isin(labels, labels[matches])] = labels[index]
        return labels

    def telltales(self, text_id: int, pivot_id: int, threshold: Fraction) -> np.ndarray:
        """Return a text's prefix filter hashes. Given the same pivot, any two matching texts share at least one.

        In any fixed shingle order, matching sets share one of their first ``size - ceil(threshold * size) + 1``
        shingles. The pivot's shingles are ordered last because they are common across its group.
        """
        size = int(self.sizes[text_id])
        prefix_length = size - math.ceil(threshold * size) + 1
        non_pivot_hashes = np.sort(
            self._hashes[
                self._set(text_id)[~self._held_by(pivot_id, np.array([text_id]))]
            ]
        )
        return np.append(non_pivot_hashes, PIVOT_SHINGLES)[:prefix_length]

    def _set(self, text_id: int) -> np.ndarray:
        return self._members[self._bounds[text_id] : self._bounds[text_id + 1]]

    def _held_by(self, text_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Flag which of the concatenated shingles of ``other_ids`` also occur in text ``text_id``."""
        self._marked[self._set(text_id)] = True
        is_shared = self._marked[
            self._members[expand_ranges(self._bounds[other_ids], self.sizes[other_ids])]
        ]
        self._marked[self._set(text_id)] = False
        return is_shared
