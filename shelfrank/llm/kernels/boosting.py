"""Gradient-boosted decision trees for binary classification.

The trees are oblivious: all nodes at a level share the same feature and threshold. Prediction therefore needs only
a few vectorised comparisons per tree. Feature matrices have shape ``(n_features, n_samples)``.
"""

from typing import NamedTuple

import numpy as np

N_BINS = 16
LEAF_L2_PENALTY = 2.0
# Approximate number of examples and fraction of features sampled to choose each tree's splits.
SPLIT_SAMPLE_SIZE = 2000
SPLIT_FEATURE_FRACTION = 0.5


class Tree(NamedTuple):
    features: list[int]
    thresholds: list[float]
    leaves: np.ndarray

    def leaf_of(self, feature_matrix: np.ndarray) -> np.ndarray:
        leaf_ids = np.zeros(feature_matrix.shape[1], np.uint16)
        for feature, threshold in zip(self.features, self.thresholds):
            leaf_ids += leaf_ids + (feature_matrix[feature] > threshold)
        return leaf_ids


def predict_log_odds(trees: list[Tree], feature_matrix: np.ndarray) -> np.ndarray:
    return sum(
        (tree.leaves.take(tree.leaf_of(feature_matrix)) for tree in trees),
        np.zeros(feature_matrix.shape[1]),
    )


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Minimise logistic loss by Newton boosting, using gradient-based sampling and histogram-based splits."""
    rng = np.random.default_rng(0)
    edges = np.stack([_bin_edges(values) for values in feature_matrix])
    bins = np.stack(
        [
            np.searchsorted(bounds, values)
            for bounds, values in zip(edges, feature_matrix)
        ]
    ).astype(np.uint8)
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = np.exp(-np.logaddexp(0, -log_odds))
        residuals, hessians = labels - probs, probs * (1 - probs)

        sample_probs = np.minimum(
            1,
            SPLIT_SAMPLE_SIZE
            / 2
            * (abs(residuals) / (abs(residuals).sum() + 1e-12) + 1 / len(labels)),
        )
        sample = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_subset = rng.permutation(len(feature_matrix))[
            : max(1, round(SPLIT_FEATURE_FRACTION * len(feature_matrix)))
        ]
        splits = _find_best_splits(
            bins[np.ix_(feature_subset, sample)],
            (residuals / sample_probs)[sample],
            (hessians / sample_probs)[sample],
            depth,
        )

        features = [int(feature_subset[feature]) for feature, _ in splits]
        tree = Tree(
            features,
            [edges[feature, bin_id] for feature, (_, bin_id) in zip(features, splits)],
            np.zeros(1 << depth),
        )
        leaf_ids = tree.leaf_of(feature_matrix)
        residual_sum, hessian_sum = (
            np.bincount(leaf_ids, values, 1 << depth)
            for values in (residuals, hessians)
        )
        tree.leaves[:] = learning_rate * residual_sum / (hessian_sum + LEAF_L2_PENALTY)
        log_odds += tree.leaves[leaf_ids]
        trees.append(tree)
    return trees


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the inclusive upper edge of each bin."""
    return np.quantile(np.unique(values), np.linspace(0, 1, N_BINS), method="lower")


def _find_best_splits(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """Return, for each level, the (feature, bin) split with the largest total loss reduction across its nodes."""
    n_features = len(bins)
    leaf_ids = np.zeros(bins.shape[1], np.int64)
    splits = []
    bin_offsets = bins + np.arange(n_features)[:, None] * N_BINS
    weights = np.tile(residuals, n_features), np.tile(hessians, n_features)
    for level in range(depth):
        shape = (1 << level, n_features, N_BINS)
        hist_indices = (bin_offsets + leaf_ids * n_features * N_BINS).ravel()
        residual_sum, hessian_sum = (
            np.bincount(hist_indices, w, np.prod(shape)).reshape(shape).cumsum(2)
            for w in weights
        )
        left_gain = residual_sum**2 / (hessian_sum + LEAF_L2_PENALTY)
        right_gain = (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + LEAF_L2_PENALTY
        )
        feature, bin_id = divmod(
            int((left_gain + right_gain).sum(axis=0).argmax()), N_BINS
        )
        leaf_ids = 2 * leaf_ids + (bins[feature] > bin_id)
        splits.append((feature, bin_id))
    return splits
