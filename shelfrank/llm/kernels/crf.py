"""Linear-chain conditional random field (CRF) for word-level language identification.

Score matrices have one row per language and one column per word.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.kernels.batches import lengths_to_bounds
from shelfrank.llm.kernels.words import space_padded_bytes, split_words, hash_strings

FEATURE_BITS = 17
LONGEST_GRAM = 4
# Minimum occurrences of a word in a language for inclusion in that language's lexicon.
MIN_LEXICON_COUNT = 3
LANE_WORDS = 128


class Chains(NamedTuple):
    """Texts encoded as sequences of vocabulary IDs, with features for each vocabulary entry."""

    words: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    word_hashes: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray


def build_chains(texts: pa.Array) -> Chains:
    """Tokenize and encode texts, normalizing each word to its lowercase letters.

    Words without letters are dropped, but still count towards the word positions in ``places``.
    """
    words = split_words(texts)
    encoded_tokens = words.tokens.dictionary_encode()
    lowercased = pc.utf8_lower(encoded_tokens.dictionary.view(pa.large_string()))
    normalized = pc.replace_substring_regex(
        lowercased, r"^\PL+|[^\pL\pM]+", ""
    ).dictionary_encode()
    word_ids = normalized.indices.to_numpy()[encoded_tokens.indices.to_numpy()]
    valid_indices = np.flatnonzero(
        pc.binary_length(normalized.dictionary).to_numpy()[word_ids]
    )
    bounds = np.searchsorted(valid_indices, words.bounds)
    positions = valid_indices - np.repeat(words.bounds[:-1], np.diff(bounds))
    return Chains(
        word_ids[valid_indices],
        bounds,
        positions,
        hash_strings(normalized.dictionary),
        *_hash_ngrams(normalized.dictionary)
    )


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte n-grams starting at each vocabulary byte, using 0 where an n-gram overruns the word.

    Words are padded with a space on each side, so n-grams containing a space encode prefixes and suffixes.
    """
    data, bounds = space_padded_bytes(vocabulary)
    remaining_bytes = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    ngram = np.zeros(len(data), np.uint32)
    features = np.empty((LONGEST_GRAM, len(data)), np.intp)
    for offset in range(LONGEST_GRAM):
        ngram = ngram << 8 | np.roll(data, -offset)
        features[offset] = (
            (ngram * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS)) + 1
        ) * (remaining_bytes > offset)
    return features, bounds


class CRFModel(NamedTuple):
    """A trained CRF. ``membership`` flags the lexicons containing each word; its last row is for unknown words."""

    lexicon: pd.Index
    membership: np.ndarray
    gram_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def lexicon_features(self, chains: Chains) -> np.ndarray:
        return self.membership[self.lexicon.get_indexer(chains.word_hashes)]

    def potentials(self, chains: Chains) -> np.ndarray:
        """Return the unary potential of each language for each word, scaled to a maximum of 1."""
        byte_scores = sum(
            self.gram_weights.take(features, axis=0) for features in chains.grams
        )
        scores = np.add.reduceat(byte_scores, chains.gram_bounds[:-1])
        scores += self.lexicon_features(chains) @ self.lexicon_weights
        scores = np.ascontiguousarray(scores.T, np.float64)
        return np.exp(scores - scores.max(axis=0)).take(chains.words, axis=1)

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability of each language for each word, conditioned on the full text."""
        return forward_backward(
            self.potentials(chains), chains.bounds, np.exp(self.transitions)
        )[0]


def forward_backward(
    potentials: np.ndarray, bounds: np.ndarray, transition_matrix: np.ndarray
):
    """Return the marginals, incoming forward messages and incoming backward messages for each word."""
    is_boundary = np.zeros(potentials.shape[1] + 1, bool)
    is_boundary[bounds] = True
    forward = _pass_messages(potentials, is_boundary[:-1], transition_matrix.T)
    backward = _pass_messages(
        potentials[:, ::-1], is_boundary[:0:-1], transition_matrix
    )[:, ::-1]
    beliefs = forward * potentials * backward
    return beliefs / beliefs.sum(axis=0), forward, backward


def _pass_messages(
    potentials: np.ndarray, is_start: np.ndarray, transition_matrix: np.ndarray
) -> np.ndarray:
    """Run message passing over chains of any length in a few hundred vectorized steps.

    Words are split into fixed-size lanes that are processed in parallel. Each iteration initializes a lane
    with the preceding lane's final message from the previous iteration. At convergence, the result matches
    a sequential pass. The influence of earlier words decays quickly, so two iterations are usually enough.
    """
    n_labels, n_words = potentials.shape
    padding = LANE_WORDS - n_words % LANE_WORDS
    lanes = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, -1, LANE_WORDS
    )
    lanes = np.ascontiguousarray(lanes.transpose(2, 0, 1))
    reset_lanes = [
        np.flatnonzero(step)
        for step in np.pad(is_start, (0, padding), constant_values=True)
        .reshape(-1, LANE_WORDS)
        .T
    ]
    messages = np.ones((LANE_WORDS + 1, *lanes.shape[1:]))
    while True:
        for step in range(LANE_WORDS):
            messages[step][:, reset_lanes[step]] = 1
            beliefs = messages[step] * lanes[step]
            np.divide(
                transition_matrix @ beliefs, beliefs.sum(axis=0), out=messages[step + 1]
            )
        incoming = np.roll(messages[-1], 1, axis=1)
        incoming[:, reset_lanes[0]] = 1
        if np.allclose(incoming, messages[0], rtol=1e-9, atol=0):
            return messages[:-1].transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
        messages[0] = incoming


def fit_crf(
    chains: Chains,
    labels: np.ndarray,
    n_labels: int,
    epochs: int,
    l2_penalty: float = 1.0,
) -> CRFModel:
    """Fit a CRF by maximizing the L2-regularized conditional likelihood of the word labels with AdaGrad."""
    targets = np.eye(n_labels)[:, labels]
    vocab_size = len(chains.word_hashes)
    transition_ends = np.setdiff1d(np.arange(len(labels)), chains.bounds)

    def sum_by_word(values: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(chains.words, row, vocab_size) for row in values], axis=1
        )

    is_frequent = sum_by_word(targets) >= MIN_LEXICON_COUNT
    in_lexicon = is_frequent.any(axis=1)
    model = CRFModel(
        lexicon=pd.Index(chains.word_hashes[in_lexicon]),
        membership=np.vstack([is_frequent[in_lexicon], np.zeros(n_labels)]).astype(
            np.float32
        ),
        gram_weights=np.zeros(((1 << FEATURE_BITS) + 1, n_labels), np.float32),
        lexicon_weights=np.zeros((n_labels, n_labels), np.float32),
        transitions=np.zeros((n_labels, n_labels)),
    )
    observed_transitions = (
        targets[:, transition_ends - 1] @ targets[:, transition_ends].T
    )
    # Learning rates differ because a word has about 30 n-grams but only one transition.
    parameters = (model.gram_weights, model.lexicon_weights, model.transitions)
    learning_rates = (0.05, 0.1, 0.6)
    squared_grad_sums = [np.full(parameter.shape, 1e-6) for parameter in parameters]

    for _ in range(epochs):
        potentials = model.potentials(chains)
        transition_matrix = np.exp(model.transitions)
        marginals, forward, backward = forward_backward(
            potentials, chains.bounds, transition_matrix
        )
        left = (forward * potentials)[:, transition_ends - 1]
        right = (backward * potentials)[:, transition_ends]
        expected_transitions = transition_matrix * (
            left / (left * (transition_matrix @ right)).sum(axis=0) @ right.T
        )

        residuals = sum_by_word(targets - marginals)
        gradients = (
            _sum_by_ngram(chains, residuals),
            model.lexicon_features(chains).T @ residuals,
            observed_transitions - expected_transitions,
        )
        for parameter, gradient, squared_grad_sum, learning_rate in zip(
            parameters, gradients, squared_grad_sums, learning_rates
        ):
            gradient = gradient - l2_penalty * parameter
            squared_grad_sum += gradient**2
            parameter += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return model


def _sum_by_ngram(chains: Chains, word_values: np.ndarray) -> np.ndarray:
    """Sum ``word_values``, which has one row per vocabulary word, by n-gram feature."""
    totals = np.zeros((word_values.shape[1], (1 << FEATURE_BITS) + 1))
    for total, byte_values in zip(
        totals, np.repeat(word_values.T, np.diff(chains.gram_bounds), axis=1)
    ):
        total[1:] = sum(
            np.bincount(features, byte_values, len(total)) for features in chains.grams
        )[1:]
    return totals.T


def concat_chains(chains: Chains, texts_per_chain: int) -> Chains:
    """Concatenate each group of ``texts_per_chain`` consecutive texts into one chain."""
    sizes = np.diff(chains.bounds)
    return chains._replace(
        bounds=lengths_to_bounds(
            np.add.reduceat(sizes, np.arange(0, len(sizes), texts_per_chain))
        )
    )
