"""Gradient-boosted trees for binary classification over small integer features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Features are clipped to this many bins so that splits can be found from a single histogram.
NUM_BINS = 32
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        samples, row_idx = np.clip(samples, 0, NUM_BINS - 1), np.arange(len(samples))
        num_leaves = self.leaves.shape[1]
        log_odds = np.zeros(len(samples))
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.ones(len(samples), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + (samples[row_idx, features[node]] > thresholds[node])
            log_odds += leaves[node - num_leaves]
        return log_odds


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees level by level, minimizing the logistic loss with Newton steps."""
    # Many examples are identical, so deduplicate them and use their counts as weights.
    examples = np.column_stack([np.clip(samples, 0, NUM_BINS - 1), labels])
    examples, weights = np.unique(examples, axis=0, return_counts=True)
    samples = examples[:, :-1]
    labels = examples[:, -1]
    row_idx = np.arange(len(examples))
    num_leaves = 1 << depth
    features, thresholds = np.zeros((2, trees, num_leaves), np.int64)
    leaves = np.zeros((trees, num_leaves))
    margins = np.zeros(len(samples))
    for tree in range(trees):
        probs = sigmoid(margins)
        grad, hess = weights * (probs - labels), weights * probs * (1 - probs)
        node = np.ones(len(samples), np.int64)
        for level in range(depth):
            level_start = 1 << level
            splits = _find_best_splits(
                samples, node - level_start, level_start, grad, hess
            )
            (
                features[tree, level_start : 2 * level_start],
                thresholds[tree, level_start : 2 * level_start],
            ) = splits
            node = 2 * node + (
                samples[row_idx, features[tree, node]] > thresholds[tree, node]
            )
        grad_sums, hess_sums = (
            np.bincount(node - num_leaves, x, num_leaves) for x in (grad, hess)
        )
        leaves[tree] = -learning_rate * grad_sums / (hess_sums + _L2_REGULARIZATION)
        margins += leaves[tree, node - num_leaves]
    return BoostedTrees(features, thresholds, leaves)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) on held-out margins and return the slope and intercept."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design_matrix @ coefs)
        hess = (design_matrix.T * probs * (1 - probs)) @ design_matrix + 1e-6 * np.eye(
            2
        )
        coefs -= np.linalg.solve(hess, design_matrix.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def _find_best_splits(
    samples: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a level."""
    num_features = samples.shape[1]
    bin_idx = (
        (node[:, None] * num_features + np.arange(num_features)) * NUM_BINS + samples
    ).ravel()

    def split_sums(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            bin_idx,
            np.repeat(values, num_features),
            num_nodes * num_features * NUM_BINS,
        )
        left = histogram.reshape(num_nodes, num_features, NUM_BINS).cumsum(axis=2)
        return np.stack([left, left[..., -1:] - left])

    gains = (split_sums(grad) ** 2 / (split_sums(hess) + _L2_REGULARIZATION)).sum(
        axis=0
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), NUM_BINS)
