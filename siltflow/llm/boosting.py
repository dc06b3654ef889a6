"""Gradient-boosted trees with isotonic calibration, trained on a sample of dense features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NUM_BINS = 48
_L2_REGULARIZATION = 1.0


class Forest(NamedTuple):
    """An ensemble of complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample."""
        tree_indices = np.arange(len(self.leaves))
        nodes = np.zeros((len(samples), len(tree_indices)), np.int64)
        for _ in range(self.leaves.shape[1].bit_length() - 1):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return self.prior + self.leaves[
            tree_indices, nodes - self.features.shape[1]
        ].sum(axis=1)


class Classifier(NamedTuple):
    """One forest per fold, with an isotonic calibration curve from mean log-odds to probability."""

    forests: list[Forest]
    knots: np.ndarray
    levels: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. A small uncalibrated term breaks ties on flat segments."""
        margins = np.mean([forest.margins(samples) for forest in self.forests], axis=0)
        return 0.999 * np.interp(margins, self.knots, self.levels) + 0.001 * _sigmoid(
            margins
        )


def fit_classifier(
    samples: np.ndarray, labels: np.ndarray, folds: np.ndarray, n_folds: int
) -> Classifier:
    """Fit one forest per held-out fold and calibrate on the out-of-fold predictions."""
    forests, margins = [], np.zeros(len(labels))
    for fold in range(n_folds):
        forests.append(fit_forest(samples[folds != fold], labels[folds != fold]))
        margins[folds == fold] = forests[-1].margins(samples[folds == fold])
    return Classifier(forests, *fit_isotonic(margins, labels))


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.25,
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss, with histogram-based split finding."""
    n_features = samples.shape[1]
    n_splits = 2**depth - 1
    edges = np.array([_bin_edges(column, labels) for column in samples.T])
    bins = np.column_stack(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, samples.T, strict=True)
        ]
    )
    feature_bins = bins + np.arange(n_features) * _NUM_BINS
    prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    forest = Forest(
        prior,
        np.zeros((n_trees, n_splits), int),
        np.zeros((n_trees, n_splits)),
        np.zeros((n_trees, n_splits + 1)),
    )

    margins = np.full(len(labels), prior)
    for tree in range(n_trees):
        probabilities = _sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            histogram_indices = (
                feature_bins + (nodes * n_features * _NUM_BINS)[:, None]
            ).ravel()
            residual_sum, hessian_sum = (
                np.bincount(
                    histogram_indices,
                    np.repeat(values, n_features),
                    n_nodes * n_features * _NUM_BINS,
                )
                .reshape(n_nodes, n_features, _NUM_BINS)
                .cumsum(axis=2)
                for values in (residuals, hessians)
            )
            gains = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
            gains += (residual_sum[..., -1:] - residual_sum) ** 2 / (
                hessian_sum[..., -1:] - hessian_sum + _L2_REGULARIZATION
            )
            feature, split_bin = np.divmod(
                gains.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS
            )
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (
                bins[np.arange(len(nodes)), feature[nodes]] > split_bin[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, values, n_splits + 1) for values in (residuals, hessians)
        )
        forest.leaves[tree] = (
            learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators; return the knots and fitted values."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, count in zip(
        unique_scores, np.bincount(inverse, labels), counts, strict=True
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((low, high, positives, count))
    segments = np.array(pools or [(0, 0, 0, 1)], float)
    return segments[:, :2].ravel(), np.repeat(segments[:, 2] / segments[:, 3], 2)


def _bin_edges(column: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return bin edges midway between per-class quantiles, so that a rare class gets enough bins."""
    quantile_levels = np.linspace(0, 1, _NUM_BINS // 2)
    class_values = [column[labels == label] for label in np.unique(labels)]
    quantiles = np.unique(
        [
            np.quantile(values, quantile_levels, method="nearest")
            for values in class_values
        ]
    )
    midpoints = (quantiles[1:] + quantiles[:-1]) / 2
    return np.r_[midpoints, np.full(_NUM_BINS - len(midpoints), np.inf)]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
