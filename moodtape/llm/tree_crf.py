"""A tree-structured conditional random field, with exact marginals computed by sum-product message passing.

Node potentials come from each node's features, and edge potentials from a parent-child transition matrix.
Messages are passed one level of the forest at a time, so deep trees need no recursion.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from moodtape.llm.texts import run_starts, to_offsets


@dataclass(frozen=True)
class Forest:
    """Trees stored as arrays of each node's parent index (arbitrary for a root), depth and feature indices."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @classmethod
    def join(cls, trees: Sequence[Self]) -> Self:
        offsets = to_offsets([len(tree.parents) for tree in trees])
        return cls(
            np.concatenate(
                [tree.parents + offset for tree, offset in zip(trees, offsets)]
            ),
            np.concatenate([tree.depths for tree in trees]),
            np.concatenate([tree.features for tree in trees]),
        )

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """The indices of the non-root nodes, grouped by increasing depth."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, run_starts(self.depths[order]))[2:]


@dataclass(frozen=True)
class TreeCrf:
    """A tree CRF with log potentials ``weights[feature, state]`` and ``transitions[parent_state, child_state]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state probabilities and the expected edge count for each pair of states."""
        inside = sum(self.weights[feature_ids] for feature_ids in forest.features.T)
        edge_potentials = np.exp(self.transitions)
        for nodes in reversed(forest.levels):
            np.add.at(
                inside,
                forest.parents[nodes],
                np.log(_softmax(inside[nodes]) @ edge_potentials.T),
            )
        beliefs = _softmax(inside)
        edge_counts = np.zeros_like(edge_potentials)
        for nodes in forest.levels:
            # The downward message is the parent's belief with this child's upward message divided out.
            outside = beliefs[forest.parents[nodes]] / (
                beliefs[nodes] @ edge_potentials.T
            )
            edge_counts += edge_potentials * (outside.T @ beliefs[nodes])
            beliefs[nodes] *= outside @ edge_potentials
        return beliefs, edge_counts

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Forest, np.ndarray]],
        n_features: int,
        n_states: int,
        epochs: int = 12,
        learning_rate: float = 0.8,
        l2_penalty: float = 0.02,
    ) -> Self:
        """Maximise the likelihood of the labelled states with AdaGrad, taking one step per forest per epoch.

        Parameters are averaged over the last epoch, so the result is not biased towards the final batch.
        """
        model = cls(np.zeros((n_features, n_states)), np.zeros((n_states, n_states)))
        accumulators = np.ones_like(model.weights), np.ones_like(model.transitions)
        snapshots = deque(maxlen=len(batches))
        for forest, states in list(batches) * epochs:
            beliefs, edge_counts = model.marginals(forest)
            one_hot = np.eye(n_states)[states]
            has_parent = forest.depths > 0
            residuals = np.repeat(one_hot - beliefs, forest.features.shape[1], axis=0)
            gradients = (
                np.stack(
                    [
                        np.bincount(forest.features.ravel(), column, n_features)
                        for column in residuals.T
                    ],
                    axis=1,
                ),
                one_hot[forest.parents[has_parent]].T @ one_hot[has_parent]
                - edge_counts,
            )
            for params, gradient, accumulator in zip(
                (model.weights, model.transitions), gradients, accumulators
            ):
                gradient -= l2_penalty * params
                accumulator += gradient**2
                params += learning_rate * gradient / np.sqrt(accumulator)
            snapshots.append((model.weights.copy(), model.transitions.copy()))
        return cls(*(np.mean(params, axis=0) for params in zip(*snapshots)))


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
