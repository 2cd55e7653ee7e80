"""Regression trees as plain values, and what they predict for a batch of rows within a task."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np

# For an input's place and a threshold: which rows of a batch lie above it.
SplitPredicate = Callable[[int, float], np.ndarray]


class Split(NamedTuple):
    """Moves the rows of a leaf whose input at ``place`` exceeds the threshold to a new leaf."""

    leaf: int
    place: int
    threshold: float
    gain: float


class Tree(NamedTuple):
    """All rows start in leaf 0, and the n-th split opens leaf n. Each leaf has a value."""

    splits: Sequence[Split]
    values: Sequence[float]

    def leaves(self, exceeds: SplitPredicate) -> np.ndarray:
        """Each row's leaf; a single number if there is no split."""
        number = np.min_scalar_type(len(self.splits)).type
        leaves = number(0)
        for opened, (leaf, place, threshold, _) in enumerate(self.splits, start=1):
            moved = exceeds(place, threshold)
            if opened > 1:
                moved = moved & (leaves == leaf)
            leaves = leaves + moved.view(np.uint8) * number(opened - leaf)
        return leaves

    def predict(self, exceeds: SplitPredicate) -> np.ndarray:
        return np.take(self.values, self.leaves(exceeds), mode="clip")


def predict_ensemble(
    trees: Iterable[Tree], exceeds: SplitPredicate, rows: int
) -> np.ndarray:
    """What the trees predict together."""
    total = np.zeros(rows)
    for tree in trees:
        total += tree.predict(exceeds)
    return total


def make_split_predicate(inputs: Sequence[np.ndarray]) -> SplitPredicate:
    """The test for rows that are given as one array for each input."""
    return lambda place, threshold: inputs[place] > threshold


def to_column_major(lists, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as one array for each place."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(lists), width).T)
