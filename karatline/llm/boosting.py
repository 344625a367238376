"""Gradient-boosted trees for binary classification, small enough to serialize with a task and score whole batches."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node n (1-based) branches to 2n if feature <= threshold, else to 2n + 1."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 50,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> Self:
        """Fit by Newton boosting on the logistic loss, with histogram-based splits (Chen and Guestrin, 2016)."""
        num_samples, num_features = samples.shape
        bin_edges = np.stack([_cuts(column) for column in samples.T])
        bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        features, thresholds, leaves = np.zeros(
            (num_trees, 1 << depth), np.intp
        ), *np.zeros((2, num_trees, 1 << depth))
        margins = np.zeros(num_samples)
        for tree in range(num_trees):
            probs, nodes = sigmoid(margins), np.zeros(num_samples, np.intp)
            residuals, hessians = labels - probs, probs * (1 - probs)
            for num_nodes in 1 << np.arange(depth):
                hist_indices = bins + nodes * _NUM_BINS
                histograms = [
                    [
                        np.bincount(indices, values, num_nodes * _NUM_BINS)
                        for indices in hist_indices
                    ]
                    for values in (residuals, hessians)
                ]
                left_sums = np.reshape(
                    histograms, (2, num_features, num_nodes, _NUM_BINS)
                ).cumsum(axis=3)
                gains = sum(
                    side[0] ** 2 / (side[1] + _L2_PENALTY)
                    for side in (left_sums, left_sums[..., -1:] - left_sums)
                )
                feature, split_bin = np.divmod(
                    gains.swapaxes(0, 1).reshape(num_nodes, -1).argmax(axis=1),
                    _NUM_BINS,
                )
                (
                    features[tree, num_nodes : 2 * num_nodes],
                    thresholds[tree, num_nodes : 2 * num_nodes],
                ) = (feature, bin_edges[feature, split_bin])
                nodes = 2 * nodes + (
                    bins[feature[nodes], np.arange(num_samples)] > split_bin[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, values, 1 << depth)
                for values in (residuals, hessians)
            )
            leaves[tree] = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
            margins += leaves[tree, nodes]
        return cls(features, thresholds, leaves)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each sample."""
        tree_ids = np.arange(len(self.leaves))
        num_leaves = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(tree_ids)), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + (values > self.limits[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - num_leaves].sum(axis=1)


def _cuts(column: np.ndarray) -> np.ndarray:
    return np.append(
        np.quantile(
            np.unique(column), np.linspace(0, 1, _NUM_BINS - 1), method="nearest"
        ),
        np.inf,
    )


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return coefficients
