"""Gradient-boosted trees small enough to serialize with a task and score inline during a text scan.

The trees are oblivious: all nodes at a level share one split, so a row's leaf index has one bit per comparison.
"""

from typing import NamedTuple

import numpy as np

_BINS = 32
_L2 = 1.0


class BoostedTrees(NamedTuple):
    """Oblivious tree ensemble. Tree ``t`` tests whether feature ``features[t, level]`` exceeds ``cuts[t, level]``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each sample."""
        bit_weights = 1 << np.arange(self.features.shape[1])[::-1]
        leaf_idx = (samples[:, self.features] > self.cuts) @ bit_weights
        return self.leaves[np.arange(len(self.leaves)), leaf_idx].sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit boosted trees on the logistic loss with Newton steps, choosing splits from histograms of quantile bins."""
    bin_edges = np.quantile(samples, np.linspace(0, 1, _BINS), axis=0, method="lower").T
    binned = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ]
    )
    unique_rows, weights = np.unique(
        np.column_stack([binned, labels]), axis=0, return_counts=True
    )
    binned = unique_rows[:, :-1]
    labels = unique_rows[:, -1]
    margins = np.zeros(len(unique_rows))
    model = BoostedTrees(
        np.zeros((n_trees, depth), int),
        np.zeros((n_trees, depth)),
        np.zeros((n_trees, 2**depth)),
    )
    for tree in range(n_trees):
        probs = sigmoid(margins)
        leaf_idx = np.zeros(len(binned), int)
        gradient = weights * (labels - probs)
        hessian = weights * probs * (1 - probs)
        for level in range(depth):
            feature, split_bin = _find_best_split(binned, leaf_idx, gradient, hessian)
            model.features[tree, level], model.cuts[tree, level] = (
                feature,
                bin_edges[feature, split_bin],
            )
            leaf_idx = 2 * leaf_idx + (binned[:, feature] > split_bin)
        model.leaves[tree] = (
            learning_rate
            * np.bincount(leaf_idx, gradient, 2**depth)
            / (np.bincount(leaf_idx, hessian, 2**depth) + _L2)
        )
        margins += model.leaves[tree, leaf_idx]
    return model


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map held-out margins to calibrated log odds (Platt scaling)."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design @ coefficients)
        hessian = (design.T * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _find_best_split(
    binned: np.ndarray, leaf_idx: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> tuple[int, int]:
    n_features = binned.shape[1]
    shape = (leaf_idx.max() + 1, n_features, _BINS)
    histogram_idx = (
        (leaf_idx[:, None] * n_features + np.arange(n_features)) * _BINS + binned
    ).ravel()
    cum_grad, cum_hess = (
        np.bincount(histogram_idx, np.repeat(values, n_features), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradient, hessian)
    )
    gain = cum_grad**2 / (cum_hess + _L2) + (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _L2
    )
    return divmod(int(gain.sum(axis=0).argmax()), _BINS)
