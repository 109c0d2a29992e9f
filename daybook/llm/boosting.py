"""Gradient-boosted decision trees for binary classification.

The trees are oblivious: all nodes at a level share the same split. A row's split outcomes form the
bits of its leaf index, so a batch can be scored with a few vectorised operations.
"""

from typing import NamedTuple

import numpy as np

_THRESHOLDS_PER_FEATURE = 12
_LEAF_RIDGE = 1.0


class Forest(NamedTuple):
    """Split features and thresholds indexed by (tree, level), and log-odds by (tree, leaf)."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's predicted log-odds, summed over all trees."""
        total = np.zeros(len(samples))
        bit_weights = 1 << np.arange(self.features.shape[1])
        for features, thresholds, leaf_values in zip(*self):
            total += leaf_values[(samples[:, features] > thresholds) @ bit_weights]
        return total


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.4,
) -> Forest:
    """Fit trees sequentially, each to the Newton step of the current ensemble's logistic loss."""
    splits = [
        (f, t)
        for f in range(samples.shape[1])
        for t in _split_thresholds(samples[:, f])
    ]
    features, thresholds = (np.array(part) for part in zip(*splits))
    split_masks = (samples[:, features] > thresholds).astype(np.float64)

    log_odds = np.zeros(len(samples))
    best_splits = []
    leaf_values = []
    for _ in range(num_trees):
        probabilities = 1 / (1 + np.exp(-log_odds))
        derivatives = np.stack(
            [labels - probabilities, probabilities * (1 - probabilities)]
        )
        leaf_ids = np.zeros(len(samples), np.int64)
        for level in range(depth):
            best_splits.append(_find_best_split(split_masks, derivatives, leaf_ids))
            leaf_ids += split_masks[:, best_splits[-1]].astype(np.int64) << level
        gradient, hessian = (
            np.bincount(leaf_ids, part, 1 << depth) for part in derivatives
        )
        leaf_values.append(learning_rate * gradient / (hessian + _LEAF_RIDGE))
        log_odds += leaf_values[-1][leaf_ids]
    best_splits = np.reshape(best_splits, (num_trees, depth))
    return Forest(features[best_splits], thresholds[best_splits], np.array(leaf_values))


def _split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return evenly subsampled midpoints between a feature's distinct values."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2 if len(distinct) > 1 else np.zeros(1)
    return midpoints[:: len(midpoints) // _THRESHOLDS_PER_FEATURE + 1]


def _find_best_split(
    split_masks: np.ndarray, derivatives: np.ndarray, leaf_ids: np.ndarray
) -> int:
    """Return the index of the split with the highest total gain across all current leaves."""
    leaf_derivatives = derivatives[:, None, :] * (
        leaf_ids == np.unique(leaf_ids)[:, None]
    )
    right = np.tensordot(leaf_derivatives, split_masks, axes=1)
    left = leaf_derivatives.sum(axis=2, keepdims=True) - right
    gains = sum(
        gradient**2 / (hessian + _LEAF_RIDGE) for gradient, hessian in (right, left)
    )
    return int(gains.sum(axis=0).round(9).argmax())
