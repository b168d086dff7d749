"""A generalised additive model with pair terms, kept as lookup tables.

Features are binned. Boosting goes round the features again and again, and each
time adds a shallow tree over one feature's bins, fitted to what all terms
together still get wrong; pairs of features follow in the same way. A tree over
bins is a value per bin, so each term ends as one table, and a score is the
sum of one entry per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

#: Bins of a feature on its own and in a pair.
BINS, PAIR_BINS = 32, 8

#: Rounds over all features and over all pairs, number of pairs, step size, and
#: weight that pulls a leaf towards 0.
ROUNDS, PAIR_ROUNDS, PAIRS, STEP, RIDGE = 120, 40, 8, 0.15, 2.0


def _leaf(g: np.ndarray, h: np.ndarray) -> tuple[float, float]:
    """Value and gain of a leaf with these gradients and weights."""
    return g.sum() / (h.sum() + RIDGE), g.sum() ** 2 / (h.sum() + RIDGE)


def _split(g: np.ndarray, h: np.ndarray) -> tuple[int, float]:
    """The best first bin of a right side, and what both sides gain; 0 if no split helps."""
    if len(g) < 2:
        return 0, _leaf(g, h)[1]
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = left_g ** 2 / (left_h + RIDGE) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + RIDGE)
    at = int(gains.argmax())
    whole = _leaf(g, h)[1]
    return (at + 1, float(gains[at])) if gains[at] > whole + 1e-9 else (0, whole)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A value per bin, from a tree that splits the bins ``depth`` times at most."""
    at = _split(g, h)[0] if depth else 0
    if not at:
        return np.full(len(g), _leaf(g, h)[0])
    return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """A value per cell: one feature is split once, then the other on either side; and the gain."""
    best = None
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        for at in range(1, len(a)):
            sides = [(a[:at].sum(0), b[:at].sum(0), at), (a[at:].sum(0), b[at:].sum(0), len(a) - at)]
            gain = sum(_split(x, y)[1] for x, y, _ in sides)
            if best is None or gain > best[0]:
                best = gain, turned, sides
    gain, turned, sides = best
    cells = np.concatenate([np.tile(_tree(x, y, 1), (n, 1)) for x, y, n in sides])
    return (cells.T if turned else cells), gain


@dataclass
class AdditiveModel:
    """Bin edges, tables and intercept; small enough to send with a task."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``features``."""
        total = np.full(len(features), self.intercept)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, i], "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[i], features[:, i], "right"),
                           np.searchsorted(self.pair_edges[j], features[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins, method="higher"))


def fitted(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """The model for these rows. Without rows it gives 0.5, with one label about that label."""
    n = len(labels)
    share = (labels.sum() + 0.5) / (n + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if n == 0 or labels.min() == labels.max():
        return model
    columns = features.T
    model.edges = [_edges(c, BINS) for c in columns]
    model.pair_edges = [_edges(c, PAIR_BINS) for c in columns]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    at = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, columns)]
    coarse = [np.searchsorted(e, c, "right") for e, c in zip(model.pair_edges, columns)]
    total = np.full(n, model.intercept)

    def sums(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(where, labels - p, size), np.bincount(where, p * (1 - p), size)

    for _ in range(ROUNDS):
        for table, where in zip(model.tables, at):
            change = STEP * _tree(*sums(where, len(table)))
            table += change
            total += change[where]
    shapes = {(i, j): (len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1) for i, j in combinations(range(len(columns)), 2)}
    cells = {(i, j): coarse[i] * shapes[i, j][1] + coarse[j] for i, j in shapes}

    def grown(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        g, h = sums(cells[pair], int(np.prod(shapes[pair])))
        return _pair_tree(g.reshape(shapes[pair]), h.reshape(shapes[pair]))

    usable = [pair for pair, shape in shapes.items() if min(shape) > 1]
    chosen = sorted(usable, key=lambda pair: -grown(pair)[1])[:PAIRS]
    model.pairs = {pair: np.zeros(shapes[pair]) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            change = STEP * grown(pair)[0]
            table += change
            total += change.ravel()[cells[pair]]
    return model
