"""Gradient-boosted trees for two classes, small enough to travel with a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Forest:
    """Complete trees of one depth: feature and threshold per split, value per leaf."""

    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for each row."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (rows[every, features[at]] > thresholds[at])
            total += leaves[at - len(features)]
        return total


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3,
        smooth: float = 1.0) -> Forest:
    """Boost log loss with second-order leaf values and binned splits."""
    splits = 2 ** depth - 1
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(rows), base)
    features = np.zeros((trees, splits), np.int64)
    thresholds = np.full((trees, splits), np.inf)
    leaves = np.zeros((trees, splits + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        at = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            for f, cut in enumerate(cuts):
                cell = (at - first) * BINS + binned[:, f]
                g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(cell, curve, width * BINS).reshape(width, BINS).cumsum(axis=1)
                gain = g ** 2 / (h + smooth) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smooth) \
                    - g[:, -1:] ** 2 / (h[:, -1:] + smooth)
                gain = gain[:, :len(cut)]
                if gain.shape[1]:
                    where = gain.argmax(axis=1)
                    top = gain[np.arange(width), where]
                    for k in np.flatnonzero(top > best):
                        best[k], features[t, first + k] = top[k], f
                        thresholds[t, first + k] = cut[where[k]]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), features[t, at]] > thresholds[t, at])
        leaf = at - splits
        g, h = np.bincount(leaf, slope, splits + 1), np.bincount(leaf, curve, splits + 1)
        leaves[t] = rate * g / (h + smooth)
        total += leaves[t, leaf]
    return Forest(depth, features, thresholds, leaves, base)
