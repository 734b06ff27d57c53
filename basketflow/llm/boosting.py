"""Gradient-boosted decision trees for a few thousand labelled rows, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees fitted one after another to the gradient of the logistic loss."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3, smallest_leaf: int = 5):
        self.rounds, self.depth, self.rate, self.smallest_leaf = rounds, depth, rate, smallest_leaf
        self.base, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)))[:-1] for column in x.T]
        total = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            tree = self._grow(x, y - p, p * (1 - p), cuts, self.depth)
            self.trees.append(tree)
            total += _values(tree, x)
        return self

    def _grow(self, x, slope, weight, cuts, depth):
        leaf = self.rate * slope.sum() / (weight.sum() + 1)
        best = (1e-6, None, None)
        if depth and len(x) >= 2 * self.smallest_leaf:
            whole = slope.sum() ** 2 / (weight.sum() + 1)
            for feature, values in enumerate(cuts):
                for cut in values:
                    left = x[:, feature] <= cut
                    if self.smallest_leaf <= left.sum() <= len(x) - self.smallest_leaf:
                        a, b = slope[left].sum(), weight[left].sum()
                        gain = a**2 / (b + 1) + (slope.sum() - a) ** 2 / (weight.sum() - b + 1) - whole
                        best = max(best, (gain, feature, cut), key=lambda g: g[0])
        _, feature, cut = best
        if feature is None:
            return leaf
        left = x[:, feature] <= cut
        return feature, cut, *(self._grow(x[m], slope[m], weight[m], cuts, depth - 1) for m in (left, ~left))

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for tree in self.trees:
            total += _values(tree, x)
        return 1 / (1 + np.exp(-total))


def _values(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, cut, low, high = tree
    out, left = np.empty(len(x)), x[:, feature] <= cut
    out[left], out[~left] = _values(low, x[left]), _values(high, x[~left])
    return out
