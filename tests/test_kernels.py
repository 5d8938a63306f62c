"""Test the compute kernels against reference implementations, without Spark."""

import tracemalloc
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.kernels import factors, lists
from tests.brute_force import rank_top_k

INPUT_SCHEMA = pa.schema(
    {
        "owner": pa.string(),
        "slice": pa.int64(),
        "size": pa.int32(),
        "weight": pa.int64(),
        "veto": pa.bool_(),
        "items": pa.list_(pa.string()),
        "values": pa.list_(pa.int64()),
    }
)

entries = st.dictionaries(
    st.sampled_from(["", "a", "B", "é", "～", "📚", *"123"]),
    st.integers(-2, 3),
    min_size=1,
)
vetoes = st.sampled_from([False] * 4 + [True])
input_rows = st.lists(
    st.tuples(st.sampled_from("pqr"), st.integers(1, 3), vetoes, entries)
)


def as_batches(rows, batch_size):
    records = [
        (owner, 0, len(items), weight, exclude, list(items), list(items.values()))
        for owner, weight, exclude, items in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(INPUT_SCHEMA.names, record)) for record in records], INPUT_SCHEMA
    )
    return iter(table.sort_by("owner").to_batches(batch_size))


@settings(deadline=None, database=None)
@given(
    input_rows,
    st.integers(1, 4),
    st.sampled_from([None, 1, 3]),
    st.sampled_from([3, 1000]),
)
def test_weighted_sums_ignore_batch_and_block_boundaries(
    rows, batch_size, k, block_entries
):
    excluded = {
        (owner, item) for owner, _, exclude, items in rows if exclude for item in items
    }
    totals = defaultdict(Counter)
    for owner, weight, _, items in rows:
        for item in (item for item in items if (owner, item) not in excluded):
            totals[owner][item] += weight * items[item]

    actual = defaultdict(list)
    with mock.patch.object(lists, "BLOCK_ENTRIES", block_entries):
        for batch in lists.weighted_sums(
            as_batches(rows, batch_size), k, max_size=4, scale=1e9
        ):
            for row in batch.to_pylist():
                assert row["size"] == len(row["items"]) <= 4
                actual[row["owner"]] += zip(row["items"], row["values"])
    if k is None:
        expected = {owner: sorted(items.items()) for owner, items in totals.items()}
        assert {owner: sorted(items) for owner, items in actual.items()} == expected
    else:
        assert actual == {
            owner: [entry[1:] for entry in rank_top_k(items, k)]
            for owner, items in totals.items()
        }


def test_weighted_sums_raise_on_int64_overflow():
    with pytest.raises(OverflowError):
        list(
            lists.weighted_sums(
                as_batches([("p", 2**32, False, {"a": 2**32})], 1), 1, 4, 1e9
            )
        )


@pytest.mark.parametrize("rank", [1, 5, 16])
def test_fit_block_solves_normal_equations_for_varying_rating_counts(rank):
    rng, reg = np.random.default_rng(rank), 0.05
    fixed_factors = rng.normal(size=(50, rank)).astype(np.float32)
    own_ids = np.repeat(np.arange(40), np.arange(1, 41))
    other_ids = np.concatenate(
        [rng.choice(50, size, replace=False) for size in range(1, 41)]
    )
    n_rows = rng.integers(1, 4, len(own_ids))
    totals = rng.normal(5, 3, len(own_ids))
    columns = {
        "own": own_ids,
        "other": other_ids,
        "n_rows": n_rows,
        "total": totals,
        "next_block": other_ids % 3,
        "split": own_ids < 0,
    }
    incoming = pa.Table.from_pylist(
        [{"ids": list(range(50)), "factors": fixed_factors.tobytes()}], factors.MESSAGE
    )

    outgoing = factors.fit_block(
        pa.table({name: [values] for name, values in columns.items()}),
        incoming,
        rank,
        reg,
        0,
    )
    (result,) = (
        message
        for message in outgoing.to_pylist()
        if message["block"] == factors.RESULT_BLOCK
    )
    assert result["ids"] == list(range(40))
    for idx, vector in enumerate(
        np.frombuffer(result["factors"], np.float32).reshape(-1, rank)
    ):
        mask = own_ids == idx
        rated_factors = fixed_factors[other_ids[mask]].astype(float)
        weights = n_rows[mask]
        normal_matrix = (
            rated_factors.T * weights @ rated_factors
            + reg * weights.sum() * np.eye(rank)
        )
        np.testing.assert_allclose(
            vector,
            np.linalg.solve(normal_matrix, rated_factors.T @ totals[mask]),
            rtol=1e-5,
            atol=1e-7,
        )


def test_block_initialization_peak_memory_stays_near_factor_matrix_size():
    rank = 16
    other_ids = np.arange(400_000, dtype=np.int32)
    columns = {
        "own": other_ids // 8,
        "other": other_ids,
        "n_rows": other_ids % 2 + 1,
        "total": other_ids % 9 + 0.5,
    }
    block = pa.table(
        {
            name: [values]
            for name, values in dict(
                columns, next_block=other_ids % 5, split=other_ids < 0
            ).items()
        }
    )
    tracemalloc.start()
    try:
        outgoing = factors.fit_block(block, None, rank, 0.1, 0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * other_ids.nbytes * rank

    batches = list(factors.unpack_vectors(iter(outgoing.to_batches()), rank))
    assert max(map(len, batches)) <= factors.ENTRIES_PER_CHUNK
    assert pa.Table.from_batches(batches)["idx"].to_pylist() == list(range(50_000))
