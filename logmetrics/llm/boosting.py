"""Gradient-boosted decision trees for small labelled samples held in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth as arrays: per tree, features and cuts of its inner
    nodes in level order, and values of its leaves."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    bias: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """P(label 1) for each row of ``x``."""
        score = np.full(len(x), self.bias)
        rows = np.arange(len(x))
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), dtype=np.int64)
            while True:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
                if len(node) == 0 or node[0] >= len(feature):
                    break
            score += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-score))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3,
                      rate: float = 0.3, smoothing: float = 1.0) -> BoostedTrees:
    """Fit logistic loss by second-order boosting, one level of a tree at a time."""
    inner, cuts_of = 2 ** depth - 1, [np.unique(x[:, j])[:-1] for j in range(x.shape[1])]
    tests = [(j, c) for j, cuts in enumerate(cuts_of) for c in (
        cuts if len(cuts) <= 24 else np.quantile(cuts, np.linspace(0, 1, 24)))]
    above = np.stack([x[:, j] > c for j, c in tests], axis=1).astype(np.float64)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(np.zeros((trees, inner), int), np.zeros((trees, inner)),
                         np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    score = np.full(len(y), model.bias)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for parent in range(inner):
            here = node == parent
            g, h, side = slope[here], curve[here], above[here]
            right_g, right_h = g @ side, h @ side
            gain = right_g ** 2 / (right_h + smoothing) + (g.sum() - right_g) ** 2 / (h.sum() - right_h + smoothing)
            best = int(gain.argmax())
            model.features[t, parent], model.cuts[t, parent] = tests[best]
            node[here] = 2 * parent + 1 + side[:, best].astype(np.int64)
        leaf = node - inner
        model.leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (
            np.bincount(leaf, curve, inner + 1) + smoothing)
        score += model.leaves[t][leaf]
    return model
