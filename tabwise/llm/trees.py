"""Gradient-boosted trees for two classes, small enough to send with a task."""

from __future__ import annotations

import numpy as np

BINS, RIDGE = 32, 1.0


class BoostedTrees:
    """Trees of equal depth; each is an array of tests and one of leaves."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, step: float = 0.25):
        self.depth = depth
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        edges = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS, method="lower")) for c in features.T]
        binned = [np.searchsorted(e, c, "left") for e, c in zip(edges, features.T)]
        total = np.zeros(len(labels))
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            tests, cuts, leaves = self._grow(binned, edges, labels - p, p * (1 - p))
            self.trees.append((tests, cuts, step * leaves))
            total += self._add(features, *self.trees[-1])

    def _grow(self, binned, edges, g, h):
        inner = 2 ** self.depth - 1
        tests, cuts, leaves = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(inner + 1)
        at = np.zeros(len(g), int)
        for node in range(2 * inner + 1):
            rows = np.flatnonzero(at == node)
            if node >= inner:
                leaves[node - inner] = g[rows].sum() / (h[rows].sum() + RIDGE)
                continue
            best = g[rows].sum() ** 2 / (h[rows].sum() + RIDGE) + 1e-6
            for i, edge in enumerate(edges):
                if not len(rows) or not len(edge):
                    continue
                left_g = np.bincount(binned[i][rows], g[rows], len(edge) + 1).cumsum()[:-1]
                left_h = np.bincount(binned[i][rows], h[rows], len(edge) + 1).cumsum()[:-1]
                gains = left_g ** 2 / (left_h + RIDGE) + (g[rows].sum() - left_g) ** 2 / (h[rows].sum() - left_h + RIDGE)
                if gains.max() > best:
                    best, tests[node], cuts[node] = gains.max(), i, edge[gains.argmax()]
            right = binned[tests[node]][rows] > np.searchsorted(edges[tests[node]], cuts[node], "left")
            at[rows] = 2 * node + 1 + right
        return tests, cuts, leaves

    def _add(self, features, tests, cuts, leaves):
        at, rows = np.zeros(len(features), int), np.arange(len(features))
        for _ in range(self.depth):
            at = 2 * at + 1 + (features[rows, tests[at]] > cuts[at])
        return leaves[at - len(tests)]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """How much likelier label 1 is than label 0, as a logarithm."""
        return sum((self._add(features, *tree) for tree in self.trees), np.zeros(len(features)))
