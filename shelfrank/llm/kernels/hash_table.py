"""Open-addressing hash table for exact text deduplication."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_EMPTY_SLOT = -1


def find_first_occurrences(texts: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Return the index of the first byte-identical row for each text.

    All rows use linear probing in lockstep on a table that is at most half full, so duplicates reach an
    empty slot together and the first one is inserted. Other rows match a slot only if both the hash and
    the bytes are equal.
    """
    n_slots = 2 << len(texts).bit_length()
    table = np.full(n_slots, _EMPTY_SLOT)
    first_occurrences = np.empty(len(texts), np.int64)
    rows = np.arange(len(texts))
    slots = hashes % n_slots
    while len(rows):
        is_empty = table[slots] == _EMPTY_SLOT
        insert_slots, first_indices = np.unique(slots[is_empty], return_index=True)
        table[insert_slots] = rows[is_empty][first_indices]

        stored_rows = table[slots]
        is_resolved = stored_rows == rows
        hash_matches = np.flatnonzero(
            ~is_resolved & (hashes[stored_rows] == hashes[rows])
        )
        is_resolved[hash_matches] = pc.equal(
            texts.take(rows[hash_matches]), texts.take(stored_rows[hash_matches])
        ).to_numpy(zero_copy_only=False)
        first_occurrences[rows[is_resolved]] = stored_rows[is_resolved]
        rows = rows[~is_resolved]
        slots = (slots[~is_resolved] + 1) % n_slots
    return first_occurrences
