"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays.

The trees are fitted on a bounded sample. Inference runs either as a vectorised traversal of the
arrays or as a SQL expression.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from firmbook.frames import register_module_by_value

register_module_by_value(__name__)

NUM_BINS = 64
L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class Forest(NamedTuple):
    """Complete binary trees, one per row of each array. Node `i` has children `2i+1` and `2i+2`.

    A sample goes to the right child if its feature value exceeds the node's threshold. Nodes that
    do not split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1, traversing all trees for all samples level by level."""
        num_trees, num_internal = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.bias + self.leaves[trees, nodes - num_internal].sum(axis=1)

    def margin_sql(self, feature_exprs: Sequence[str]) -> str:
        """Build the SQL equivalent of `margins` over the given feature expressions."""
        num_internal = self.features.shape[1]

        def subtree_sql(tree: int, node: int) -> str:
            if node >= num_internal:
                return f"{float(self.leaves[tree, node - num_internal])!r}D"
            threshold = float(self.thresholds[tree, node])
            left = subtree_sql(tree, 2 * node + 1)
            if np.isinf(threshold):
                return left
            feature = feature_exprs[self.features[tree, node]]
            return f"if({feature} > {threshold!r}D, {subtree_sql(tree, 2 * node + 2)}, {left})"

        return " + ".join(
            [f"{self.bias!r}D", *(subtree_sql(t, 0) for t in range(len(self.leaves)))]
        )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return `NUM_BINS - 1` ascending edges midway between observed values, padded with infinity.

    Half are based on quantiles. The rest are evenly spaced, so that wide gaps also get an edge.
    """
    distinct = np.unique(values)
    edges = np.full(NUM_BINS - 1, np.inf)
    if len(distinct) > 1:
        quantiles = np.quantile(values, np.arange(NUM_BINS // 2) / (NUM_BINS // 2))
        uniform = np.linspace(
            distinct[0], distinct[-1], NUM_BINS // 2 - 1, endpoint=False
        )
        upper_idx = np.unique(
            np.searchsorted(distinct, np.concatenate([quantiles, uniform]), "right")
        )
        upper_idx = upper_idx[upper_idx < len(distinct)]
        edges[: len(upper_idx)] = (distinct[upper_idx - 1] + distinct[upper_idx]) / 2
    return edges


def _find_best_splits(binned, nodes, num_nodes, gradients, hessians):
    """For each node of a level, return the best feature, last left bin and whether to split."""

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(nodes * NUM_BINS + bins, weights, num_nodes * NUM_BINS)
            for bins in binned
        ]
        return (
            np.reshape(sums, (len(binned), num_nodes, NUM_BINS))
            .cumsum(axis=2)
            .swapaxes(0, 1)
        )

    def leaf_score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + L2_PENALTY)

    g = cumulative_histogram(gradients)
    h = cumulative_histogram(hessians)
    total_g, total_h = g[..., -1:], h[..., -1:]
    gains = (
        leaf_score(g, h)
        + leaf_score(total_g - g, total_h - h)
        - leaf_score(total_g, total_h)
    )[..., :-1]
    gains = gains.reshape(num_nodes, -1)
    return *np.divmod(gains.argmax(axis=1), NUM_BINS - 1), gains.max(axis=1) > 1e-6


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float = 0.3,
    feature_share: float = 1.0,
) -> Forest:
    """Fit boosted trees on the logistic loss, choosing splits from gradient and Hessian histograms.

    Each tree uses a random `feature_share` of the features, so that with few labels the model does
    not rely on the first feature that happens to fit. With no samples, it predicts probability 0.5.
    """
    edges = np.array([_bin_edges(column) for column in samples.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    forest = Forest(
        bias=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        features=np.zeros((trees, 2**depth - 1), np.int64),
        thresholds=np.full((trees, 2**depth - 1), np.inf),
        leaves=np.zeros((trees, 2**depth)),
    )
    margins = np.full(len(samples), forest.bias)
    sample_idx = np.arange(len(samples))
    rng = np.random.default_rng(0)
    for tree in range(trees):
        feature_subset = np.sort(
            rng.permutation(len(edges))[: math.ceil(feature_share * len(edges))]
        )
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.int64)
        for num_nodes in (2**level for level in range(depth)):
            best_idx, split_bin, has_split = _find_best_splits(
                binned[feature_subset], nodes, num_nodes, gradients, hessians
            )
            feature, level = feature_subset[best_idx], slice(
                num_nodes - 1, 2 * num_nodes - 1
            )
            forest.features[tree, level] = feature
            forest.thresholds[tree, level] = np.where(
                has_split, edges[feature, split_bin], np.inf
            )
            goes_right = has_split[nodes] & (
                binned[feature[nodes], sample_idx] > split_bin[nodes]
            )
            nodes = 2 * nodes + goes_right
        gradient_sums, hessian_sums = (
            np.bincount(nodes, w, 2**depth) for w in (gradients, hessians)
        )
        forest.leaves[tree] = -rate * gradient_sums / (hessian_sums + L2_PENALTY)
        margins += forest.leaves[tree, nodes]
    return forest
