"""Histogram gradient-boosted trees for binary labels, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete trees of one depth, flattened: node i's children are 2i + 1 and 2i + 2."""

    depth: int
    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(threshold)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64, ridge: float = 5.0) -> Trees:
    """Fit to rows ``x`` and labels ``y``; without both labels, the score is the share of ones, smoothed."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    inner = (1 << depth) - 1
    if len(np.unique(y)) < 2:
        return Trees(depth, base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)])
    total = np.full(len(y), base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            best = np.zeros(nodes)
            for f, b in enumerate(binned):
                place = (node - first) * bins + b
                g = np.bincount(place, slope, nodes * bins).reshape(nodes, bins).cumsum(1)
                h = np.bincount(place, bend, nodes * bins).reshape(nodes, bins).cumsum(1)
                left, right = g**2 / (h + ridge), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge)
                gain = (left + right - g[:, -1:] ** 2 / (h[:, -1:] + ridge))[:, : len(cuts[f])]
                if gain.shape[1]:
                    at = gain.argmax(1)
                    better = np.flatnonzero(gain[np.arange(nodes), at] > best + 1e-9)
                    best[better] = gain[better, at[better]]
                    feature[first + better], threshold[first + better] = f, cuts[f][at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        node -= inner
        leaf = rate * np.bincount(node, slope, inner + 1) / (np.bincount(node, bend, inner + 1) + ridge)
        total += leaf[node]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Trees(depth, base, np.stack(features), np.stack(thresholds), np.stack(leaves))
