"""A tree-structured conditional random field with binary node labels and exact sum-product inference.

Trees are batched into one forest and processed level by level, so each pass takes a few array operations per depth.
"""

from typing import NamedTuple

import numpy as np

from weirhouse.llm.optimiser import minimise
from weirhouse.llm.weak_labels import sigmoid


class Forest:
    """Trees represented by the parent and depth of each node. A root has depth 0 and is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for level in self.levels:
            sums[level] += sums[self.parents[level]]
        return sums


class TreeModel(NamedTuple):
    """CRF log-potentials: ``features @ weights`` for a positive node and ``pairs[kind, parent, child]`` for an edge."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray, kinds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's probability of being positive, both marginal and conditional on each parent label."""
        logits = features @ self.weights
        pairs = self.pairs[kinds]
        for level in reversed(forest.levels):
            messages = np.logaddexp(
                pairs[level, :, 0], pairs[level, :, 1] + logits[level, None]
            )
            np.add.at(logits, forest.parents[level], messages[:, 1] - messages[:, 0])

        probs = sigmoid(logits)
        conditional_probs = sigmoid(pairs[:, :, 1] - pairs[:, :, 0] + logits[:, None])
        for level in forest.levels:
            parent_probs = probs[forest.parents[level]]
            probs[level] = (1 - parent_probs) * conditional_probs[
                level, 0
            ] + parent_probs * conditional_probs[level, 1]
        return probs, conditional_probs

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        kinds: np.ndarray,
        labels: np.ndarray,
        n_kinds: int,
        steps: int,
    ) -> "TreeModel":
        """Maximise the log-likelihood of ``labels``; its gradient is observed minus expected sufficient statistics."""
        model = cls(
            np.zeros(features.shape[1], features.dtype), np.zeros((n_kinds, 2, 2))
        )
        edges_by_kind = np.eye(n_kinds)[:, kinds]
        edges_by_kind[:, forest.roots] = 0

        def compute_statistics(
            probs: np.ndarray, conditional_probs: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            parent_probs = np.stack(
                [1 - probs[forest.parents], probs[forest.parents]], axis=1
            )
            positive_counts = edges_by_kind @ (parent_probs * conditional_probs)
            return probs.astype(features.dtype) @ features, np.stack(
                [edges_by_kind @ parent_probs - positive_counts, positive_counts],
                axis=2,
            )

        observed_stats = compute_statistics(labels.astype(float), labels[:, None])

        def compute_gradients() -> list[np.ndarray]:
            expected_stats = compute_statistics(
                *model.marginals(forest, features, kinds)
            )
            return [
                expected - observed + 0.1 * weight
                for expected, observed, weight in zip(
                    expected_stats, observed_stats, model
                )
            ]

        minimise(model, compute_gradients, steps, rate=0.3)
        return model
