"""Gradient-boosted trees on feature histograms, kept as flat arrays.

A model is fitted on the driver from a bounded sample and sent to the tasks, which walk all trees
for a whole batch of rows with numpy. Trees are complete: node ``i`` has the children ``2i + 1``
and ``2i + 2``, and a split that gains nothing sends every row to the left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold``: trees x inner nodes; ``value``: trees x leaves; ``base``: log-odds before any tree."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(rows)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
              bins: int = 64, smoothing: float = 5.0, least_gain: float = 1e-3) -> Trees:
    """Fit 0/1 labels with the logistic loss.

    Every feature is cut at up to ``bins`` quantiles. Each level of a tree sums gradients per node,
    feature and bin, and takes the best split of every node. Without rows, or with one class only,
    the trees are constant.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if len(labels) == 0 or labels.min() == labels.max():
        return Trees(feature, threshold, value, base)
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower")
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges.T, rows.T, strict=True)], 1)
    n_features, every = rows.shape[1], np.arange(len(rows))
    cells = binned + np.arange(n_features) * bins
    score = np.full(len(rows), base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            start, width = 2 ** level - 1, 2 ** level
            at = ((node - start)[:, None] * (n_features * bins) + cells).ravel()
            shape = (width, n_features, bins)
            g, h = (np.bincount(at, np.repeat(x, n_features), width * n_features * bins).reshape(shape).cumsum(2) for x in (slope, curve))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = (g ** 2 / (h + smoothing) + (all_g - g) ** 2 / (all_h - h + smoothing) - all_g ** 2 / (all_h + smoothing))[:, :, :-1]
            best = gain.reshape(width, -1).argmax(1)
            for k, (f, b) in enumerate(zip(*np.divmod(best, bins - 1), strict=True)):
                if gain[k, f, b] > least_gain:
                    feature[tree, start + k], threshold[tree, start + k] = f, edges[b, f]
            node = 2 * node + 1 + (rows[every, feature[tree, node]] > threshold[tree, node])
        leaf = node - inner
        value[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smoothing / 5)
        score += value[tree][leaf]
    return Trees(feature, threshold, value, base)
