"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0


class Forest(NamedTuple):
    """Complete binary trees, one per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature exceeds the threshold. An infinite threshold means no split.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[tree, node], axis=1
            )
            node = 2 * node + 1 + (feature_values > self.thresholds[tree, node])
        return _sigmoid(
            self.bias + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    min_leaf_rows: int = 3,
) -> Forest:
    """Fit a forest by minimising logistic loss with Newton steps. With no samples, it predicts 0.5."""
    edges = _bin_edges(samples)
    bins = np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, samples.T)
        ]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = num_trees, 2**depth - 1
    forest = Forest(
        np.zeros(shape, np.intp), np.zeros(shape), np.zeros((num_trees, 2**depth)), bias
    )
    margins = np.full(len(labels), bias)
    rows = np.arange(len(labels))
    for tree in range(num_trees):
        predicted = _sigmoid(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        node = np.zeros(len(labels), np.intp)
        for level in range(depth):
            num_nodes = 2**level
            feature, split_bin = _find_best_splits(
                bins, node, num_nodes, gradients, hessians, min_leaf_rows
            )
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (bins[feature[node], rows] > split_bin[node])
        gradient_sum, hessian_sum = (
            np.bincount(node, weights, 2**depth) for weights in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -learning_rate * gradient_sum / (hessian_sum + _L2_PENALTY)
        )
        margins += forest.leaves[tree, node]
    return forest


def _bin_edges(samples: np.ndarray) -> np.ndarray:
    """Return each feature's upper bin edges, midway between a quantile and the next larger value."""
    edges = np.full((samples.shape[1], _BINS), np.inf)
    for feature_edges, column in zip(edges, np.sort(samples.T) if len(samples) else ()):
        lower = np.unique(column[np.arange(_BINS - 1) * len(column) // (_BINS - 1)])
        upper = np.append(column, np.inf)[np.searchsorted(column, lower, "right")]
        feature_edges[: len(lower)] = (lower + upper) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node in a level: the feature and the last bin that goes left."""
    histogram_indices = bins + node * _BINS
    histograms = [
        [
            np.bincount(indices, weights, num_nodes * _BINS)
            for indices in histogram_indices
        ]
        for weights in (gradients, hessians, None)
    ]
    left = (
        np.reshape(histograms, (3, len(bins), num_nodes, _BINS))
        .swapaxes(1, 2)
        .cumsum(axis=-1)
    )
    parent = left[..., -1:]
    right = parent - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _L2_PENALTY)

    is_valid = np.minimum(left[2], right[2]) >= min_leaf_rows
    gains = np.where(is_valid, score(left) + score(right) - score(parent), 0).reshape(
        num_nodes, -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
    return feature, np.where(gains.max(axis=1) > 1e-12, split_bin, _BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
