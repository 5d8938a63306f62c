"""Per-block kernels for one half-step of alternating least squares (ALS).

A block holds the ratings for a subset of the ids on the side being fitted. Each entry aggregates the ``n_rows``
ratings of one pair, which sum to ``total``. It stores the pair's ``own`` and ``other`` ids, and the ``next_block``,
which holds the same entry in the next half-step and therefore needs the updated factor vector.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel block id for messages that hold each solved vector once, before fan-out to the destination blocks.
RESULT_BLOCK = -1
ENTRIES_PER_CHUNK = 32_768

_ENTRY_FIELDS = ("own", "other", "n_rows", "total", "next_block", "split")

# A message holds either solved ``factors``, or a partial ``system`` and the destination blocks for one split id.
# For each destination block in a result's ``awaited_by``, ``places`` holds the indices of the vectors it needs.
MESSAGE = pa.schema(
    {
        "block": pa.int32(),
        "ids": pa.list_(pa.int32()),
        "factors": pa.binary(),
        "system": pa.binary(),
        "awaited_by": pa.list_(pa.int32()),
        "places": pa.list_(pa.binary()),
    }
)


def fit_block(
    ratings: pa.Table, messages: pa.Table | None, rank: int, reg: float, seed: int
) -> pa.Table:
    """Solve for a block's factor vectors with the other side fixed, and return them as messages.

    Split ids produce partial systems instead. If ``messages`` is None, the other side is randomly initialized.
    """
    own_ids, other_ids, n_rows, totals, next_blocks, split_mask = _sorted_entries(
        ratings
    )
    if messages is None:
        fixed_ids = np.unique(other_ids)
        vectors = _random_vectors(fixed_ids, rank, seed)
    else:
        fixed_ids = pc.list_flatten(messages["ids"]).to_numpy()
        vectors = _assemble_factor_matrix(messages["factors"], len(fixed_ids), rank)

    is_first = np.diff(own_ids, prepend=-1) != 0
    ids = own_ids[is_first]
    starts = np.flatnonzero(is_first)
    owners = np.cumsum(is_first, dtype=np.int32) - 1
    vector_indices = pd.Index(fixed_ids).get_indexer(other_ids)
    fitted = np.empty((len(ids), rank), np.float32)
    partials = []
    for rows, entries, is_valid in _padded_chunks(starts, len(own_ids), rank):
        # The normal equations are additive, so ids with more entries than fit in a chunk are accumulated per chunk.
        boundaries = range(ENTRIES_PER_CHUNK, entries.shape[1], ENTRIES_PER_CHUNK)
        terms = (
            (
                vectors[vector_indices[indices]].astype(float),
                n_rows[indices] * mask,
                totals[indices] * mask,
            )
            for indices, mask in zip(
                np.hsplit(entries, boundaries), np.hsplit(is_valid, boundaries)
            )
        )
        is_split = split_mask[starts[rows]]
        if entries.shape[1] < rank and not is_split.any():
            fitted[rows] = _solve_dual(*next(terms), reg)
            continue
        systems = sum(_normal_equations(*chunk, reg) for chunk in terms)
        fitted[rows] = _solve(systems)
        for row, system in zip(rows[is_split], systems[is_split]):
            partials.append(
                {
                    "ids": [ids[row]],
                    "system": system.tobytes(),
                    "awaited_by": np.unique(next_blocks[owners == row]),
                }
            )

    del vectors, vector_indices, own_ids, other_ids, n_rows, totals
    is_unsplit = ~split_mask[starts]
    result_indices = (np.cumsum(is_unsplit) - 1)[owners[~split_mask]]
    routes = np.sort(
        pd.unique(next_blocks[~split_mask].astype(np.int64) << 32 | result_indices)
    )
    return pa.Table.from_pylist(
        [_build_result_message(ids[is_unsplit], fitted[is_unsplit], routes), *partials],
        MESSAGE,
    )


def solve_partial_systems(partials: pa.Table, rank: int) -> pa.Table:
    """Sum one id's partial systems, solve once, and route the vector to all of its destination blocks."""
    system = (
        np.frombuffer(b"".join(sorted(partials["system"].to_pylist())))
        .reshape(-1, rank, rank + 1)
        .sum(axis=0)
    )
    routes = (
        np.unique(pc.list_flatten(partials["awaited_by"]).to_numpy()).astype(np.int64)
        << 32
    )
    return pa.Table.from_pylist(
        [
            _build_result_message(
                partials["ids"][0].as_py(), _solve(system).astype(np.float32), routes
            )
        ],
        MESSAGE,
    )


def deliver(
    batches: Iterator[pa.RecordBatch], rank: int, wave: range | None = None
) -> Iterator[pa.RecordBatch]:
    """Fan out each result into one message per destination block, containing only the vectors that block needs.

    If ``wave`` is given, only emit messages for blocks in that range.
    """
    for batch in batches:
        for ids, values, blocks, buffers in zip(
            batch["ids"], batch["factors"], batch["awaited_by"], batch["places"]
        ):
            ids = ids.values.to_numpy()
            vectors = _as_vectors(values, rank)
            for block, index_buffer in zip(blocks.as_py(), buffers.as_py()):
                if wave is not None and block not in wave:
                    continue
                rows = np.frombuffer(index_buffer, np.int32)
                message = {
                    "block": block,
                    "ids": ids[rows],
                    "factors": vectors[rows].tobytes(),
                }
                yield pa.RecordBatch.from_pylist([message], MESSAGE)


def unpack_vectors(
    batches: Iterator[pa.RecordBatch], rank: int
) -> Iterator[pa.RecordBatch]:
    """Unpack messages into one row of ``idx`` and ``factors`` per vector."""
    for batch in batches:
        for ids, values in zip(batch["ids"], batch["factors"]):
            vectors = _as_vectors(values, rank)
            for start in range(0, len(vectors), ENTRIES_PER_CHUNK):
                chunk = vectors[start : start + ENTRIES_PER_CHUNK]
                factors = pa.ListArray.from_arrays(
                    np.arange(len(chunk) + 1) * rank, chunk.ravel()
                )
                yield pa.record_batch(
                    {"idx": ids.values.slice(start, len(chunk)), "factors": factors}
                )


def _sorted_entries(ratings: pa.Table) -> list[np.ndarray]:
    columns = [pc.list_flatten(ratings[name]).to_numpy() for name in _ENTRY_FIELDS]
    order = np.argsort(columns[0].astype(np.int64) << 32 | columns[1])
    return [column[order] for column in columns]


def _build_result_message(
    ids: Sequence[int], vectors: np.ndarray, routes: np.ndarray
) -> dict:
    """Build a message of solved vectors. ``routes`` holds sorted ``block << 32 | vector_index`` values."""
    block_starts = np.flatnonzero(np.diff(routes >> 32, prepend=-1))
    return {
        "block": RESULT_BLOCK,
        "ids": ids,
        "factors": vectors.tobytes(),
        "awaited_by": routes[block_starts] >> 32,
        "places": [
            indices.tobytes()
            for indices in np.split(routes.astype(np.int32), block_starts)[1:]
        ],
    }


def _as_vectors(values: pa.BinaryScalar, rank: int) -> np.ndarray:
    return np.frombuffer(values.as_buffer(), np.float32).reshape(-1, rank)


def _assemble_factor_matrix(
    payloads: pa.ChunkedArray, n_vectors: int, rank: int
) -> np.ndarray:
    """Concatenate factor payloads into one matrix. Reading a payload copies it, so they are read one at a time."""
    vectors = np.empty((n_vectors, rank), np.float32)
    start = 0
    for values in payloads:
        chunk = _as_vectors(values, rank)
        vectors[start : start + len(chunk)] = chunk
        start += len(chunk)
    return vectors


def _random_vectors(ids: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Generate pseudorandom unit vectors from the id and seed alone, so they are consistent across blocks."""
    salts = np.random.default_rng(seed % 2**63).integers(2**62, size=rank)
    vectors = np.empty((len(ids), rank), np.float32)
    for start in range(0, len(ids), ENTRIES_PER_CHUNK):
        chunk = slice(start, start + ENTRIES_PER_CHUNK)
        values = pd.util.hash_array(
            (ids[chunk, None] + salts).ravel(), categorize=False
        )
        values = values.view(np.int64).reshape(-1, rank).astype(float)
        vectors[chunk] = values / np.linalg.norm(values, axis=1, keepdims=True)
    return vectors


def _padded_chunks(
    starts: np.ndarray, n_entries: int, rank: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of id indices, with a padded row of entry indices per id and a mask that excludes the padding.

    Ids with similar entry counts are padded to the same width, so their sums take one batched matrix multiplication.
    """
    counts = np.diff(starts, append=n_entries)
    widths = 1 << np.ceil(np.log2(counts)).astype(int)
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        step = max(1, ENTRIES_PER_CHUNK // max(width, rank))
        for rows in np.split(bucket, range(step, len(bucket), step)):
            is_valid = np.arange(width) < counts[rows, None]
            yield rows, starts[rows, None] + np.arange(width) * is_valid, is_valid


def _normal_equations(
    factors: np.ndarray, weights: np.ndarray, totals: np.ndarray, reg: float
) -> np.ndarray:
    """Build each id's regularised normal equations as an augmented matrix, with the right-hand side last."""
    return _add_regularisation(
        factors.transpose(0, 2, 1) @ np.dstack([factors * weights[:, :, None], totals]),
        weights,
        reg,
    )


def _solve_dual(
    factors: np.ndarray, weights: np.ndarray, totals: np.ndarray, reg: float
) -> np.ndarray:
    """Solve each id's normal equations in dual form, as a linear combination of the other side's ``factors``.

    The dual has one unknown per entry instead of one per factor, and most ids have only a few entries.
    """
    systems = np.dstack(
        [factors @ factors.transpose(0, 2, 1) * weights[:, :, None], totals]
    )
    return np.einsum(
        "ie,ief->if", _solve(_add_regularisation(systems, weights, reg)), factors
    )


def _add_regularisation(
    systems: np.ndarray, weights: np.ndarray, reg: float
) -> np.ndarray:
    diagonal = range(systems.shape[1])
    systems[:, diagonal, diagonal] += reg * weights.sum(axis=1, keepdims=True)
    return systems


def _solve(systems: np.ndarray) -> np.ndarray:
    return np.linalg.solve(systems[..., :-1], systems[..., -1:])[..., 0]
