"""Gradient-boosted trees small enough to ride along with a task and score candidates where they are found."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Log odds as probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array, whose leaves add up to log odds."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        rate: float = 0.3,
    ) -> Self:
        """Newton boosting of the logistic loss, splitting level by level on histograms of quantile bins."""
        edges = np.quantile(
            rows, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower"
        ).T
        bins = np.stack(
            [np.searchsorted(bounds, column) for bounds, column in zip(edges, rows.T)]
        )
        margins = np.zeros(len(rows))
        everyone = np.arange(len(rows))
        trees = []
        for _ in range(n_trees):
            chances = sigmoid(margins)
            slopes = labels - chances, chances * (1 - chances)
            nodes, features, thresholds = np.zeros(len(rows), np.int64), [], []
            for level in range(depth):
                feature, cut = _find_best_splits(bins, nodes, 1 << level, slopes)
                nodes = 2 * nodes + (bins[feature[nodes], everyone] > cut[nodes])
                features += feature.tolist()
                thresholds += edges[feature, cut].tolist()
            pull, weight = (np.bincount(nodes, slope, 1 << depth) for slope in slopes)
            trees.append((features, thresholds, rate * pull / (weight + _L2_PENALTY)))
            margins += trees[-1][2][nodes]
        return cls(*map(np.array, zip(*trees)))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Each row's log odds."""
        trees = np.arange(len(self.leaves))
        n_splits = self.features.shape[1]
        nodes = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - n_splits].sum(axis=1)

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> Self:
        """The same trees, rescaled by Platt's method so that their probabilities hold on these unseen rows."""
        targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
        )
        design = np.stack([self.margins(rows), np.ones(len(rows))], axis=1)
        line = np.zeros(2)
        for _ in range(30):
            chances = sigmoid(design @ line)
            curvature = design.T @ (
                design * (chances * (1 - chances))[:, None]
            ) + 1e-6 * np.eye(2)
            line += np.linalg.solve(curvature, design.T @ (targets - chances))
        return type(self)(
            self.features,
            self.thresholds,
            self.leaves * line[0] + line[1] / len(self.leaves),
        )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    slopes: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the feature and the last bin of its left child that lower the loss most."""
    cells = bins + nodes * _NUM_BINS
    pull, weight = (
        np.stack(
            [
                np.bincount(cell, slope, n_nodes * _NUM_BINS).reshape(
                    n_nodes, _NUM_BINS
                )
                for cell in cells
            ],
            1,
        ).cumsum(2)
        for slope in slopes
    )
    gains = pull**2 / (weight + _L2_PENALTY) + (pull[..., -1:] - pull) ** 2 / (
        weight[..., -1:] - weight + _L2_PENALTY
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS)
