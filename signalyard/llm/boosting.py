"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete, with its nodes in breadth-first order: the children of node ``n`` are
``2n + 1`` and ``2n + 2``. Traversal is therefore vectorised over all rows and trees, one level per
step. A node with no useful split has an infinite threshold and routes every row left.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size, learning rate and regularisation."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    leaf_penalty: float = 1.0
    feature_share: float = 0.5
    seed: int = 42


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble with one array row per tree. Values above a split's threshold go right."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(matrix))[:, None]
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(matrix), len(trees)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            go_right = (
                matrix[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges that divide the distinct values evenly, cutting at midpoints."""
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    if len(midpoints) >= num_bins:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, num_bins - 1).astype(int)
        ]
    return np.pad(midpoints, (0, num_bins - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    histogram_indices: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    num_nodes: int,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin of the highest-gain split for each node in a level."""

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, num_nodes * settings.bins)
            for indices in histogram_indices
        ]
        return np.reshape(
            histograms, (len(histogram_indices), num_nodes, settings.bins)
        ).cumsum(axis=2)

    def leaf_gain(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + settings.leaf_penalty)

    left_resid = cumulative_histograms(residuals)
    left_hess = cumulative_histograms(hessians)
    total_resid = left_resid[..., -1:]
    total_hess = left_hess[..., -1:]
    child_gain = leaf_gain(left_resid, left_hess) + leaf_gain(
        total_resid - left_resid, total_hess - left_hess
    )
    gains = (
        (child_gain - leaf_gain(total_resid, total_hess))
        .transpose(1, 0, 2)
        .reshape(num_nodes, -1)
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, settings.bins - 1)


def fit_boosted_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit 0/1 labels by Newton boosting on the logistic loss. With no rows, the model predicts 0.5."""
    bin_edges = np.array(
        [_compute_bin_edges(column, settings.bins) for column in matrix.T]
    )
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, matrix.T)], np.int32
    )
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    margins = np.full(len(labels), bias)
    rows = np.arange(len(labels))
    rng = np.random.default_rng(settings.seed)
    features_per_tree = max(round(settings.feature_share * len(bin_edges)), 1)
    features, thresholds, leaves = [], [], []
    for _ in range(settings.trees):
        probabilities = _sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(len(bin_edges))[:features_per_tree]
        nodes = np.zeros(len(labels), np.intp)
        for level in range(settings.depth):
            histogram_indices = binned[sampled_features] + nodes * settings.bins
            best_features, split_bins = _find_best_splits(
                histogram_indices, residuals, hessians, 2**level, settings
            )
            features.extend(sampled_features[best_features])
            thresholds.extend(bin_edges[sampled_features[best_features], split_bins])
            nodes = 2 * nodes + (
                binned[sampled_features[best_features][nodes], rows] > split_bins[nodes]
            )
        leaf_resid, leaf_hess = (
            np.bincount(nodes, weights, 2**settings.depth)
            for weights in (residuals, hessians)
        )
        leaves.append(
            settings.learning_rate * leaf_resid / (leaf_hess + settings.leaf_penalty)
        )
        margins += leaves[-1][nodes]
    tree_arrays = (
        np.reshape(values, (settings.trees, -1))
        for values in (features, thresholds, leaves)
    )
    return BoostedTrees(bias, *tree_arrays)
