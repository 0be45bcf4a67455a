"""Gradient-boosted trees for small tables of features.

The classifiers of this package learn from bounded samples of labelled rows,
so one machine fits the trees; Spark tasks then score every row with them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Binary classifier with logistic loss.  Trees are complete and split on ``feature <= cut``."""

    rounds: int = 40
    depth: int = 3
    rate: float = 0.3
    l2: float = 1.0
    start: float = 0.0
    trees: list = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        """Learn from rows ``x`` with labels ``y`` (0 or 1); without rows every score is one half."""
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        if not len(y):
            return self
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
        score = np.full(len(y), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            tree, leaf = self.grow(bins, cuts, y - p, p * (1 - p))
            score += tree[2][leaf]
            self.trees.append(tree)
        return self

    def grow(self, bins: np.ndarray, cuts: list, gradient: np.ndarray, weight: np.ndarray):
        """One tree, as (features, cuts, leaf values), and the leaf of each row."""
        features, limits = np.zeros(2 ** self.depth - 1, int), np.full(2 ** self.depth - 1, np.inf)
        node = np.zeros(bins.shape[1], int)
        for level in range(self.depth):
            count, first = 2 ** level, 2 ** level - 1
            best = np.zeros(count)
            chosen = np.full(count, -1)
            at = np.zeros(count, int)
            for f, column in enumerate(bins):
                if not len(cuts[f]):
                    continue
                key = node * BINS + column
                g, h = (np.bincount(key, v, count * BINS).reshape(count, BINS).cumsum(axis=1) for v in (gradient, weight))
                gain = (g ** 2 / (h + self.l2) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.l2)
                        - g[:, -1:] ** 2 / (h[:, -1:] + self.l2))[:, :len(cuts[f])]
                top = gain.argmax(axis=1)
                better = gain[np.arange(count), top] > best + 1e-9
                best[better], chosen[better], at[better] = gain[np.arange(count), top][better], f, top[better]
            for n in np.flatnonzero(chosen >= 0):
                features[first + n], limits[first + n] = chosen[n], cuts[chosen[n]][at[n]]
            right = (chosen[node] >= 0) & (bins[chosen[node], np.arange(len(node))] > at[node])
            node = node * 2 + right
        g, h = (np.bincount(node, v, 2 ** self.depth) for v in (gradient, weight))
        return (features, limits, self.rate * g / (h + self.l2)), node

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        score = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for features, limits, values in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = node * 2 + 1 + (x[rows, features[node]] > limits[node])
            score += values[node - len(features)]
        return 1 / (1 + np.exp(-score))
