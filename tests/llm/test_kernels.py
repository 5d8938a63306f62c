"""Test the kernels against naive reference implementations."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.kernels import crf, hyperminhash
from shelfrank.llm.kernels.batches import merge_ranges, rebatch_by_key
from shelfrank.llm.kernels.boosting import fit_trees, predict_log_odds
from shelfrank.llm.kernels.edit_distance import best_match
from shelfrank.llm.kernels.hash_table import find_first_occurrences
from shelfrank.llm.kernels.recompression import find_anchored_segments
from shelfrank.llm.kernels.words import mix64, split_words
from tests.llm.support import edit_distances, words

no_deadline = settings(deadline=None)


def hash_numbers(numbers) -> np.ndarray:
    return mix64(np.array(numbers, np.uint64) + np.uint64(1))


@no_deadline
@given(st.lists(st.none() | st.text("ab é \x00\x1c\t\n\x0b\x0c\r📚"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    tokenized = split_words(pa.array(["padding", *texts])[1:])
    joined = tokenized.joined(tokenized.bounds[:-1], tokenized.counts).to_pylist()
    assert joined == [" ".join(words(text)).encode() for text in texts]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
def test_merged_ranges_cover_the_same_points(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    points = [
        point
        for span in zip(*merge_ranges(starts, starts + lengths))
        for point in range(*span)
    ]
    assert points == sorted(
        {point for start, length in spans for point in range(start, start + length)}
    )


@no_deadline
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatching_keeps_each_key_in_one_batch(keys, size):
    batches = [
        pa.record_batch({"key": sorted(keys)[start : start + size]})
        for start in range(0, len(keys), size)
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == sorted(keys)
    assert all(
        batch[-1] != next_batch[0]
        for batch, next_batch in itertools.pairwise(rebatched)
    )


@pytest.mark.parametrize(
    "window, alphabet",
    [(1, 3), (5, 2), (13, 1), (13, 2), (13, 3), (13, 500), (50, 2), (50, 500)],
)
def test_identical_windows_share_an_anchor_regardless_of_context(window, alphabet):
    rng = np.random.default_rng(window)
    source = np.repeat(
        rng.integers(alphabet, size=300), rng.choice([1, 1, 1, 1, 2, 9], 300)
    )
    slices = [
        source[start : start + 2 * window]
        for start in rng.integers(len(source), size=300)
    ]
    texts = [np.concatenate(slices[offset : offset + 3]) for offset in range(0, 300, 3)]
    bounds = np.cumsum([0, *map(len, texts)])

    anchors, n_windows = {}, 0
    for anchor, text_index, offset, count in zip(
        *find_anchored_segments(hash_numbers(np.concatenate(texts)), bounds, window)
    ):
        n_windows += count
        for start in range(offset, offset + count):
            assert (
                anchors.setdefault(
                    tuple(texts[text_index][start : start + window]), anchor
                )
                == anchor
            )
    assert n_windows == sum(max(len(text) - window + 1, 0) for text in texts)


def test_anchors_are_sparse_and_unique_for_distinct_tokens():
    anchors, *_ = find_anchored_segments(
        hash_numbers(range(20_000)), np.array([0, 20_000]), 13
    )
    assert len(set(anchors)) == len(anchors) < 5000


@no_deadline
@given(st.lists(st.text("ab", max_size=3), min_size=1), st.integers(1, 3))
def test_hash_table_resolves_collisions(texts, n_hashes):
    hashes = np.array([len(text) % n_hashes - 1 for text in texts])
    assert find_first_occurrences(pa.array(texts), hashes).tolist() == [
        texts.index(text) for text in texts
    ]


@no_deadline
@given(
    st.text("abc", min_size=1, max_size=80), st.text("abc", min_size=1, max_size=120)
)
def test_bit_parallel_search_matches_levenshtein_matrix(pattern, text):
    min_distance = min(edit_distances(pattern, text, anywhere=True))
    assert best_match(pattern, text, min_distance - 1) is None
    distance, start, end = best_match(pattern, text, min_distance)
    assert (
        distance
        == min_distance
        == edit_distances(pattern, text[start:end], anywhere=False)[-1]
    )


@pytest.mark.parametrize("size", [20, 400, 50_000])
@pytest.mark.parametrize("overlap", [0, 0.5, 0.95, 1])
def test_sketches_estimate_jaccard_similarity(size, overlap):
    shift = round(size * (1 - overlap))
    hashes = hash_numbers([*range(size), *range(shift, shift + size)])
    sketch_a, sketch_b = hyperminhash.build_sketches(hashes, np.repeat([0, 1], size), 2)
    estimate, n_buckets = hyperminhash.estimate_jaccard(
        sketch_a, sketch_b[None], size, np.array([size])
    )
    assert sketch_a.dtype == np.uint16
    assert estimate[0] == pytest.approx((size - shift) / (size + shift), abs=0.09)
    assert hyperminhash.may_reach_threshold(estimate, n_buckets, 0.85, 1e-6)[0] == (
        overlap > 0.9
    )


def test_jaccard_estimate_corrects_for_register_collisions():
    sketch_a = np.arange(1, hyperminhash.N_REGISTERS + 1, dtype=np.uint16)
    sketch_b = np.where(sketch_a % 2, sketch_a, sketch_a + 1000)
    assert (
        0.499
        < hyperminhash.estimate_jaccard(
            sketch_a, sketch_b[None], 10**6, np.array([10**6])
        )[0][0]
        < 0.5
    )


@pytest.mark.parametrize("size", [20, 1000])
def test_lsh_bands_match_pairs_at_threshold_but_not_disjoint_sets(size):
    full_sets = hash_numbers(range(300 * size)).reshape(300, size)
    subsets = full_sets[:, : size * 85 // 100]
    full_keys, subset_keys = (
        hyperminhash.choose_banding(0.85, 1e-6).keys(
            hyperminhash.build_sketches(
                sets.ravel(), np.repeat(np.arange(300), sets.shape[1]), 300
            )
        )
        for sets in (full_sets, subsets)
    )
    assert (full_keys == subset_keys).any(axis=1).all()
    assert len(np.unique(full_keys)) == full_keys.size


@pytest.mark.parametrize("lane_words", [1, 3, 128])
def test_forward_backward_matches_brute_force_marginals(monkeypatch, lane_words):
    monkeypatch.setattr(crf, "LANE_WORDS", lane_words)
    rng = np.random.default_rng(0)
    potentials = rng.random((3, 12))
    transitions = rng.random((3, 3)) + 9 * np.eye(3)
    bounds = np.array([0, 7, 7, 8, 12])
    expected = np.zeros_like(potentials)
    for start, end in itertools.pairwise(np.unique(bounds)):
        positions = np.arange(start, end)
        for labels in map(np.array, itertools.product(range(3), repeat=end - start)):
            expected[labels, positions] += (
                potentials[labels, positions].prod()
                * transitions[labels[:-1], labels[1:]].prod()
            )
    assert crf.forward_backward(potentials, bounds, transitions)[0] == pytest.approx(
        expected / expected.sum(axis=0)
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(8, size=(6, 6000)).astype(np.float32)
    labels = (features[0] > 2) ^ (features[3] > 4)
    trees = fit_trees(features[:, :5000], labels[:5000], n_trees=40, depth=3)
    assert ((predict_log_odds(trees, features[:, 5000:]) > 0) == labels[5000:]).all()
