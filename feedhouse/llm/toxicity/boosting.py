"""Gradient-boosted trees and isotonic regression, fitted to the features of a bounded sample."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_LEARNING_RATE = 0.15
_L2_REGULARIZATION = 1.0
_MIN_LEAF_ROWS = 3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored as one tree per array row.

    Node n has children 2n and 2n + 1. Values above the node's threshold go to 2n + 1.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, values: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
    ) -> "BoostedTrees":
        """Minimize log loss with Newton boosting, choosing splits from quantile histograms."""
        bin_edges = np.array([_compute_bin_thresholds(column) for column in values.T])
        bins = np.column_stack(
            [edges.searchsorted(column) for edges, column in zip(bin_edges, values.T)]
        )
        prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        shape = (n_trees, 2**depth)
        rows = np.arange(len(labels))
        model = cls(prior, np.zeros(shape, int), np.zeros(shape), np.zeros(shape))
        margins = np.full(len(labels), prior)
        for tree in range(n_trees):
            probs = sigmoid(margins)
            gradients, hessians, nodes = (
                labels - probs,
                probs * (1 - probs),
                np.zeros(len(labels), int),
            )
            for width in 2 ** np.arange(depth):
                feature, split_bin = _find_best_splits(
                    bins, nodes, width, gradients, hessians
                )
                model.features[tree, width : 2 * width] = feature
                model.thresholds[tree, width : 2 * width] = bin_edges[
                    feature, split_bin
                ]
                nodes = 2 * nodes + (bins[rows, feature[nodes]] > split_bin[nodes])
            sums = [
                np.bincount(nodes, weights, 2**depth)
                for weights in (gradients, hessians)
            ]
            model.leaves[tree] = (
                _LEARNING_RATE * sums[0] / (sums[1] + _L2_REGULARIZATION)
            )
            margins += model.leaves[tree, nodes]
        return model

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each feature row."""
        rows = np.arange(len(values))
        margins = np.full(len(values), self.prior)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(values), int)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (values[rows, features[nodes]] > thresholds[nodes])
            margins += leaves[nodes - len(leaves)]
        return margins


@dataclass(frozen=True)
class IsotonicCurve:
    """A non-decreasing, piecewise linear mapping from margins to the fraction of positive labels."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "IsotonicCurve":
        """Fit with the pool adjacent violators algorithm (PAVA). Tied margins start in the same pool."""
        unique_margins, inverse = np.unique(margins, return_inverse=True)
        pools: list[tuple[float, float, float, int]] = []
        for upper, positives, count in zip(
            unique_margins, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            lower = upper
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                lower, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((lower, upper, positives, count))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return `_NUM_BINS` thresholds between a feature's distinct values. The last is infinity, meaning no split."""
    unique_values = np.unique(column)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = np.quantile(
            midpoints, np.linspace(0, 1, _NUM_BINS - 1), method="nearest"
        )
    return np.append(midpoints, np.full(_NUM_BINS - len(midpoints), np.inf))


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest split gain for each of the `width` nodes in a level."""
    n_features = bins.shape[1]
    flat_indices = (
        (nodes[:, None] * n_features + np.arange(n_features)) * _NUM_BINS + bins
    ).ravel()

    def sum_by_child(weights: np.ndarray | None) -> np.ndarray:
        repeated = None if weights is None else np.repeat(weights, n_features)
        left = (
            np.bincount(flat_indices, repeated, width * n_features * _NUM_BINS)
            .reshape(width, n_features, _NUM_BINS)
            .cumsum(axis=2)
        )
        return np.stack([left, left[:, :, -1:] - left])

    split_scores = (
        sum_by_child(gradients) ** 2 / (sum_by_child(hessians) + _L2_REGULARIZATION)
    ).sum(axis=0)
    is_valid = sum_by_child(None).min(axis=0) >= _MIN_LEAF_ROWS
    is_valid[:, :, -1] = True
    return np.divmod(
        np.where(is_valid, split_scores, -1).reshape(width, -1).argmax(axis=1),
        _NUM_BINS,
    )
