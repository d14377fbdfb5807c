"""A small binary decision tree that is grown once and then applied inside tasks, next to the rows it judges."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A leaf with its ``verdict``, or a test whose rows go ``below`` if their ``feature`` is at most ``threshold``."""

    verdict: bool
    feature: int = 0
    threshold: float = 0.0
    below: "Tree | None" = None
    above: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The verdict for each row of a matrix."""
        verdicts = np.full(len(features), self.verdict)
        if self.below and len(features):
            is_below = features[:, self.feature] <= self.threshold
            verdicts[is_below] = self.below.predict(features[is_below])
            verdicts[~is_below] = self.above.predict(features[~is_below])
        return verdicts


def fit_tree(features: np.ndarray, labels: np.ndarray, max_depth: int) -> Tree:
    """Split greedily by Gini impurity. Of equally good tests the first feature's wins, and a tied leaf says yes."""
    verdict = bool(2 * labels.sum() >= len(labels))
    if not max_depth or labels.all() or not labels.any():
        return Tree(verdict)
    splits = [
        (*split, feature)
        for feature, values in enumerate(features.T)
        if (split := _find_best_split(values, labels))
    ]
    if not splits:
        return Tree(verdict)
    _, threshold, feature = min(splits, key=lambda split: split[0])
    is_below = features[:, feature] <= threshold
    below, above = (
        fit_tree(features[side], labels[side], max_depth - 1)
        for side in (is_below, ~is_below)
    )
    return Tree(verdict, feature, threshold, below, above)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray
) -> tuple[float, float] | None:
    """The least impurity that a threshold on ``values`` leaves, and that threshold."""
    distinct, places = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return None
    rows = np.cumsum(np.bincount(places))[:-1]
    positives = np.cumsum(np.bincount(places, labels))[:-1]
    sides = (rows, positives), (len(labels) - rows, labels.sum() - positives)
    impurities = sum(yes * (size - yes) / size for size, yes in sides)
    best = impurities.argmin()
    return float(impurities[best]), float(distinct[best : best + 2].mean())
