"""Gradient-boosted binary classifier (Friedman, 2001) with calibrated probabilities."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Features are small counts and flags; larger values are clipped to the last bin.
_NUM_BINS = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row, with nodes in 1-based heap order."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit the ensemble by Newton boosting on the logistic loss, growing trees level-wise."""
        samples = np.clip(samples, 0, _NUM_BINS - 1)
        num_leaves = 1 << depth
        features, thresholds = np.zeros((2, trees, num_leaves), np.int64)
        leaves = np.zeros((trees, num_leaves))
        margins = np.zeros(len(samples))
        for tree in range(trees):
            probs = _sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.ones(len(samples), np.int64)
            for level_start in 1 << np.arange(depth):
                level = slice(level_start, 2 * level_start)
                splits = _find_best_splits(
                    samples, nodes - level_start, level_start, residuals, hessians
                )
                features[tree, level], thresholds[tree, level] = splits
                nodes = _route_to_children(
                    samples, nodes, features[tree], thresholds[tree]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes - num_leaves, x, num_leaves)
                for x in (residuals, hessians)
            )
            leaves[tree] = (
                learning_rate * residual_sums / (hessian_sums + _L2_REGULARIZATION)
            )
            margins += leaves[tree, nodes - num_leaves]
        return cls(features, thresholds, leaves)

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated on held-out samples with Platt scaling (Platt, 1999)."""
        num_positive = labels.sum()
        num_negative = len(labels) - labels.sum()
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        inputs = np.column_stack([self._margins(samples), np.ones(len(samples))])
        coefs = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(inputs @ coefs)
            hessian = inputs.T @ (
                inputs * (probs * (1 - probs))[:, None]
            ) + 1e-6 * np.eye(2)
            coefs += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return replace(self, slope=coefs[0], intercept=coefs[1])

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._margins(samples) + self.intercept)

    def _margins(self, samples: np.ndarray) -> np.ndarray:
        samples, margins = np.clip(samples, 0, _NUM_BINS - 1), np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.limits, self.leaves
        ):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = _route_to_children(samples, nodes, features, thresholds)
            margins += leaves[nodes - len(leaves)]
        return margins


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _route_to_children(
    samples: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (
        samples[np.arange(len(samples)), features[nodes]] > thresholds[nodes]
    )


def _find_best_splits(
    samples: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest split gain for each node."""
    num_features = samples.shape[1]
    bins = (
        (nodes[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + samples
    ).ravel()

    def sum_left_right(weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            bins, np.repeat(weights, num_features), num_nodes * num_features * _NUM_BINS
        )
        left = histogram.reshape(num_nodes, num_features, _NUM_BINS).cumsum(axis=2)
        return np.stack([left, left[:, :, -1:] - left])

    gains = (
        sum_left_right(residuals) ** 2 / (sum_left_right(hessians) + _L2_REGULARIZATION)
    ).sum(axis=0)
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
