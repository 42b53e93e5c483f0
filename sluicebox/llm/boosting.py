"""Histogram-based gradient-boosted trees for binary (0/1) labels, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

BINS = 64
# L2 penalty on leaf values, and the minimum loss reduction required to split a node.
RIDGE = 1.0
MIN_GAIN = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row. Node i has children 2i + 1 and 2i + 2.

    A node without a split has an infinite threshold, which routes all rows to its left child.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, traversing all trees for all rows level by level."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(rows), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return sigmoid(
            self.bias + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, placed midway between adjacent distinct values."""
    sorted_values = np.sort(values)
    edges = np.full(BINS, np.inf)
    quantiles = np.unique(sorted_values[np.arange(1, BINS) * len(values) // BINS])
    quantiles = quantiles[quantiles < sorted_values[-1]]
    edges[: len(quantiles)] = (
        quantiles + sorted_values[np.searchsorted(sorted_values, quantiles, "right")]
    ) / 2
    return edges


def _best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = node * BINS + bins

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, num_nodes * BINS).reshape(num_nodes, -1)
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    g = build_cumulative_histograms(gradients)
    h = build_cumulative_histograms(hessians)
    total_g, total_h = g[..., -1:], h[..., -1:]
    gain = (
        g**2 / (h + RIDGE)
        + (total_g - g) ** 2 / (total_h - h + RIDGE)
        - total_g**2 / (total_h + RIDGE)
    )
    gain = gain.reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), BINS)
    return feature, np.where(gain.max(axis=1) >= MIN_GAIN, split_bin, BINS - 1)


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float, seed: int
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss, sampling half of the features per tree.

    With no training rows, the model always predicts 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((trees, 2**depth - 1), np.int64)
    forest = Forest(
        bias, features, np.full(features.shape, np.inf), np.zeros((trees, 2**depth))
    )
    if not len(labels):
        return forest
    edges = np.stack([_bin_edges(column) for column in rows.T])
    bins = np.stack([np.searchsorted(*pair) for pair in zip(edges, rows.T)]).astype(
        np.uint8
    )
    logits = np.full(len(labels), bias)
    row_indices = np.arange(len(labels))
    rng = np.random.default_rng(seed)
    for tree in range(trees):
        probabilities = sigmoid(logits)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(len(bins))[: (len(bins) + 1) // 2]
        node = np.zeros(len(labels), np.int64)
        for num_nodes in (2**level for level in range(depth)):
            best_index, split_bin = _best_splits(
                bins[sampled_features], node, num_nodes, gradients, hessians
            )
            feature, level = sampled_features[best_index], slice(
                num_nodes - 1, 2 * num_nodes - 1
            )
            forest.features[tree, level] = feature
            forest.thresholds[tree, level] = edges[feature, split_bin]
            node = 2 * node + (bins[feature[node], row_indices] > split_bin[node])
        g, h = (
            np.bincount(node, weights, 2**depth) for weights in (gradients, hessians)
        )
        forest.leaves[tree] = -rate * g / (h + RIDGE)
        logits += forest.leaves[tree, node]
    return forest
