"""Tests that fitting a block does not retain redundant copies of incoming factor vectors."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.kernels import factors


def test_decoded_messages_are_released_incrementally(monkeypatch):
    entries = {
        "own": [0] * 8,
        "other": [*range(8)],
        "n_rows": [1] * 8,
        "total": [2.0 * n for n in range(8)],
    }
    block = pa.Table.from_pylist(
        [entries | {"next_block": [0] * 8, "split": [False] * 8}]
    )
    messages = [
        {"ids": [n], "factors": np.float32(n).tobytes()} for n in reversed(range(8))
    ]
    vector_refs = []
    live_counts = []
    as_vectors = factors._as_vectors

    def as_vectors_spy(values, rank):
        vectors = as_vectors(values, rank)
        vector_refs.append(weakref.ref(vectors))
        live_counts.append(sum(ref() is not None for ref in vector_refs))
        return vectors

    monkeypatch.setattr(factors, "_as_vectors", as_vectors_spy)
    result = factors.fit_block(
        block, pa.Table.from_pylist(messages, factors.MESSAGE), rank=1, reg=0.5, seed=0
    )
    assert as_vectors(result["factors"][0], 1).item() == pytest.approx(280 / 144)
    assert max(live_counts) <= 2


def test_id_with_many_entries_is_aggregated_in_chunks(monkeypatch):
    n = 20_000
    entries = {
        "own": [0] * n,
        "other": [*range(n)],
        "n_rows": [1] * n,
        "total": [float(m % 11) for m in range(n)],
    }
    block = pa.Table.from_pylist(
        [entries | {"next_block": [0] * n, "split": [False] * n}]
    )

    def fit_and_measure_peak_memory():
        tracemalloc.start()
        try:
            result = factors.fit_block(block, None, rank=16, reg=0.1, seed=0)
            return (
                factors._as_vectors(result["factors"][0], 16),
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    baseline_vector, _ = fit_and_measure_peak_memory()
    monkeypatch.setattr(factors, "ENTRIES_PER_CHUNK", 512)
    chunked_vector, peak_bytes = fit_and_measure_peak_memory()
    assert chunked_vector == pytest.approx(baseline_vector, abs=1e-6)
    assert peak_bytes < 250 * n
