"""Histogram-based gradient-boosted trees for binary classification.

Every tree is complete and stored in level order, so the children of node ``i`` are ``2i + 1`` and ``2i + 2``.
A forest is three arrays, evaluated either in NumPy, vectorized over rows and trees, or as one Spark expression.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_BINS = 64
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble with one array row per tree. Values above a node's threshold go right; infinity means no split."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of feature values."""
        tree_count, internal_node_count = self.features.shape
        tree_ids = np.arange(tree_count)
        nodes = np.zeros((len(samples), tree_count), np.int64)
        for _ in range(internal_node_count.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, nodes - internal_node_count].sum(axis=1)
        )

    def probability_column(self, columns: Sequence[str]) -> Column:
        """Build a Spark expression for the positive-class probability from the named feature columns."""
        tree_count, internal_node_count = self.features.shape

        def build_sql(tree: int, node: int) -> str:
            if node >= internal_node_count:
                return f"{self.leaves[tree, node - internal_node_count]:.17e}"
            threshold = self.thresholds[tree, node]
            left = build_sql(tree, 2 * node + 1)
            if np.isinf(threshold):
                return left
            return f"if({columns[self.features[tree, node]]} > {threshold:.17e}, {build_sql(tree, 2 * node + 2)}, {left})"

        tree_scores = F.array(
            *(F.expr(build_sql(tree, 0)) for tree in range(tree_count))
        )
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    tree_scores, F.lit(self.bias), lambda acc, score: acc + score
                )
            )
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    feature_share: float = 1,
) -> Forest:
    """Minimize logistic loss with one Newton step per tree. With no training samples, every probability is 0.5.

    Args:
        feature_share: the fraction of features randomly sampled for each tree. When several features separate
            the classes, this keeps the ensemble from relying only on the one that best fits the training data.
    """
    internal_node_count = 2**depth - 1
    forest = Forest(
        features=np.zeros((trees, internal_node_count), np.int64),
        thresholds=np.full((trees, internal_node_count), np.inf),
        leaves=np.zeros((trees, internal_node_count + 1)),
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(samples):
        return forest

    bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], axis=1
    )
    margins = np.full(len(samples), forest.bias)
    rng = np.random.default_rng(0)
    feature_count = samples.shape[1]
    for tree in range(trees):
        sampled_features = np.sort(
            rng.permutation(feature_count)[: math.ceil(feature_share * feature_count)]
        )
        predictions = _sigmoid(margins)
        gradients, hessians = predictions - labels, predictions * (1 - predictions)
        nodes = np.zeros(len(samples), np.int64)
        for level_width in 2 ** np.arange(depth):
            best_indices, split_bins = _find_best_splits(
                bins[:, sampled_features], nodes, level_width, gradients, hessians
            )
            features = sampled_features[best_indices]
            forest.features[tree, level_width - 1 : 2 * level_width - 1] = features
            forest.thresholds[tree, level_width - 1 : 2 * level_width - 1] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[np.arange(len(samples)), features[nodes]] > split_bins[nodes]
            )
        gradient_sum, hessian_sum = (
            np.bincount(nodes, values, internal_node_count + 1)
            for values in (gradients, hessians)
        )
        forest.leaves[tree] = -rate * gradient_sum / (hessian_sum + L2_REGULARIZATION)
        margins += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute the upper edges of quantile bins as midpoints between adjacent values. The last edge is infinite."""
    distinct = np.unique(column)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    if len(distinct) <= NUM_BINS:
        return np.pad(midpoints, (0, NUM_BINS - len(midpoints)), constant_values=np.inf)
    return midpoints[
        np.searchsorted(
            distinct,
            np.quantile(column, np.arange(1, NUM_BINS + 1) / NUM_BINS, method="lower"),
        )
    ]


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    level_width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    feature_count = bins.shape[1]
    histogram_indices = (
        (nodes[:, None] * feature_count + np.arange(feature_count)) * NUM_BINS + bins
    ).ravel()

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            histogram_indices,
            np.repeat(values, feature_count),
            level_width * feature_count * NUM_BINS,
        )
        return sums.reshape(level_width, feature_count, NUM_BINS).cumsum(axis=2)

    def score_node(gradient_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return gradient_sum**2 / (hessian_sum + L2_REGULARIZATION)

    left_sums = np.stack(
        [cumulative_histogram(gradients), cumulative_histogram(hessians)]
    )
    totals = left_sums[..., -1:]
    gains = (
        score_node(*left_sums) + score_node(*(totals - left_sums)) - score_node(*totals)
    ).reshape(level_width, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), NUM_BINS)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, NUM_BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
