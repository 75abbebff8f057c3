"""A small classification tree that a task can apply to the blocks of a page on the spot."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A leaf with its ``label``, or a test whether ``feature`` exceeds ``threshold`` with a tree for each outcome."""

    label: bool
    feature: int | None = None
    threshold: float = 0.0
    branches: tuple["DecisionTree", ...] = ()

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        max_depth: int,
        min_leaf: int,
        first: Sequence[int] = (),
    ) -> "DecisionTree":
        """Grow a tree by the splits that most reduce Gini impurity.

        The features in ``first`` are tested in turn before any other. Greedy growth would otherwise bury a
        flag that is decisive wherever it is set, under tests that merely happen to go with it.
        """
        leaf = cls(bool(2 * labels.sum() > len(labels)))
        if max_depth == 0 or labels.all() or not labels.any():
            return leaf
        splits = [
            (*_find_best_split(values, labels, min_leaf), feature)
            for feature, values in enumerate(features.T)
        ]
        possible = [split for split in splits if split[0] < np.inf]
        if not possible:
            return leaf
        _, threshold, feature = next(
            (splits[flag] for flag in first if splits[flag] in possible), min(possible)
        )
        above = features[:, feature] > threshold
        branches = [
            cls.fit(features[side], labels[side], max_depth - 1, min_leaf, first)
            for side in (~above, above)
        ]
        return (
            branches[0]
            if branches[0] == branches[1]
            else cls(leaf.label, feature, threshold, tuple(branches))
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The label of each row."""
        labels = np.full(len(features), self.label)
        if self.branches:
            above = features[:, self.feature] > self.threshold
            for side, branch in zip((~above, above), self.branches, strict=True):
                labels[side] = branch.predict(features[side])
        return labels


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """The least impurity that a threshold on one feature leaves, and that threshold."""
    order = np.argsort(values)
    values, below = values[order], np.arange(1, len(values))
    positive_below = np.cumsum(labels[order])[:-1]
    above = len(values) - below
    positive_above = labels.sum() - positive_below
    impurity = positive_below * (1 - positive_below / below) + positive_above * (
        1 - positive_above / above
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(below, above) < min_leaf)] = (
        np.inf
    )
    best = impurity.argmin()
    return impurity[best], float(values[best] + values[best + 1]) / 2
