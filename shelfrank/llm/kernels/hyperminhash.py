"""HyperMinHash (Yu and Weber, 2017): MinHash with minima stored in a floating-point encoding.

A set's hashes are partitioned into 256 buckets. Each 16-bit register stores the position of the leading 1 bit
of its bucket's minimum and the next ten bits. A register value of 0 marks an empty bucket.
"""

import math
from typing import NamedTuple

import numpy as np

from shelfrank.llm.kernels.words import combine_hashes

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_REGISTERS = 1 << BUCKET_BITS
_VALUE_BITS = 52
# From the paper: the probability that independent minima of two equal-sized sets have the same leading-zero count.
_EXPONENT_COLLISION_FACTOR = 0.169919487159739


def build_sketches(hashes: np.ndarray, set_ids: np.ndarray, n_sets: int) -> np.ndarray:
    """Build one row of registers per set from element hashes and their set IDs."""
    empty_sentinel = 1 << _VALUE_BITS
    minima = np.full(n_sets * N_REGISTERS, empty_sentinel, np.uint64)
    buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    np.minimum.at(
        minima,
        set_ids * N_REGISTERS + buckets,
        hashes & np.uint64(empty_sentinel - 1) | np.uint64(1),
    )
    fractions, bit_lengths = np.frexp(minima)
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    exponents = (_VALUE_BITS + 1 - bit_lengths).astype(np.uint16)
    return (exponents << MANTISSA_BITS | mantissas).reshape(n_sets, N_REGISTERS)


def estimate_jaccard(
    sketch: np.ndarray, other_sketches: np.ndarray, size: int, other_sizes: np.ndarray
):
    """Return Jaccard estimates for one non-empty set against several others, and the bucket count for each.

    Short registers can collide by chance, so the expected number of collisions is subtracted from the matches.
    """
    occupied = sketch != 0
    others_occupied = other_sketches != 0
    matches = np.count_nonzero((other_sketches == sketch) & occupied, axis=1)
    n_intersection = np.count_nonzero(others_occupied & occupied, axis=1)
    n_union = np.count_nonzero(others_occupied | occupied, axis=1)
    collision_prob = (
        _EXPONENT_COLLISION_FACTOR
        / (1 << MANTISSA_BITS)
        * 4
        * size
        * other_sizes
        / (size + other_sizes) ** 2
    )
    return (
        np.clip(
            (matches - collision_prob * n_intersection)
            / ((1 - collision_prob) * n_union),
            0,
            1,
        ),
        n_union,
    )


def may_reach_threshold(
    estimates: np.ndarray, n_buckets: np.ndarray, threshold: float, miss_rate: float
) -> np.ndarray:
    """Flag pairs whose true similarity may reach ``threshold``.

    Returns False where the Chernoff bound on a pair at the threshold scoring this low is below ``miss_rate``.
    """
    target = min(threshold, 1 - 1e-9)
    observed = np.clip(estimates, 1e-9, target)
    divergence = observed * np.log(observed / target) + (1 - observed) * np.log(
        (1 - observed) / (1 - target)
    )
    return n_buckets * divergence <= -math.log(miss_rate)


class Banding(NamedTuple):
    """LSH banding: sets that match on all ``width`` registers of any of ``n_bands`` bands become candidates."""

    n_bands: int
    width: int

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one row of band keys per sketch. Sketches must represent non-empty sets."""
        bands = _densify(registers)[:, : self.n_bands * self.width].reshape(
            -1, self.n_bands, self.width
        )
        keys = np.arange(1, self.n_bands + 1, dtype=np.uint64)
        for row in range(self.width):
            keys = combine_hashes(keys, bands[:, :, row])
        return keys.view(np.int64)


def choose_banding(threshold: float, miss_rate: float) -> Banding:
    """Choose the widest bands that fit the registers with a false negative rate within ``miss_rate`` at the threshold."""
    for width in range(N_REGISTERS, 0, -1):
        for n_bands in range(1, N_REGISTERS // width + 1):
            if (1 - threshold**width) ** n_bands <= miss_rate:
                return Banding(n_bands, width)
    raise ValueError(
        f"{N_REGISTERS} registers cannot find pairs of similarity {threshold} that reliably"
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own fixed pseudorandom probe order.

    Otherwise all short texts would collide on their empty buckets.
    """
    buckets = np.arange(N_REGISTERS, dtype=np.uint64)
    filled = registers.copy()
    rows, columns = np.nonzero(registers == 0)
    for source_buckets in np.argsort(
        combine_hashes(buckets[:, None] + 1, buckets), axis=1
    ).T:
        if not len(rows):
            break
        filled[rows, columns] = fill_values = registers[rows, source_buckets[columns]]
        rows = rows[fill_values == 0]
        columns = columns[fill_values == 0]
    return filled
