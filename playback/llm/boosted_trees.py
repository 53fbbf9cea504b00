"""Gradient-boosted trees with monotonic constraints, as flat numpy arrays.

Trees are learned from histograms of a bounded sample and scored for many rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Trees:
    """All trees' nodes in one set of arrays; a leaf is its own child, so every row takes ``depth`` steps."""

    depth: int
    bias: float = 0.0
    roots: list[int] = field(default_factory=list)
    feature: list[int] = field(default_factory=list)
    limit: list[float] = field(default_factory=list)
    low: list[int] = field(default_factory=list)
    high: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def add(self, value: float) -> int:
        node = len(self.value)
        for column, entry in zip((self.feature, self.limit, self.low, self.high, self.value), (0, np.inf, node, node, value), strict=True):
            column.append(entry)
        return node

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Sum over all trees for each row of ``x``."""
        feature, limit, low, high, value = map(np.array, (self.feature, self.limit, self.low, self.high, self.value))
        total, rows = np.full(len(x), self.bias), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, feature[node]] <= limit[node], low[node], high[node])
            total += value[node]
        return total


def fit(x: np.ndarray, y: np.ndarray, signs: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 64, smooth: float = 5.0) -> Trees:
    """Learn the log odds of ``y`` (0 or 1).

    Where ``signs`` is 1 or -1, the result never falls or never rises with that feature: such splits are only
    taken in that order, and the values below them stay on their side of the middle.
    """
    model = Trees(depth, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    if not 0 < y.sum() < len(y):
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1)
    odds = np.full(len(y), model.bias)

    def grow(rows: np.ndarray, level: int, floor: float, ceiling: float) -> int:
        g, h = gradient[rows], weight[rows]
        node = model.add(rate * float(np.clip(g.sum() / (h.sum() + smooth), floor, ceiling)))
        best = (1e-6, -1, 0, 0.0, 0.0)
        for f in range(x.shape[1]) if level < depth else ():
            gs, hs = (np.bincount(binned[rows, f], weights=v, minlength=len(cuts[f]) + 1).cumsum() for v in (g, h))
            left, right = gs[:-1] / (hs[:-1] + smooth), (gs[-1] - gs[:-1]) / (hs[-1] - hs[:-1] + smooth)
            left, right = np.clip(left, floor, ceiling), np.clip(right, floor, ceiling)
            gain = left * gs[:-1] + right * (gs[-1] - gs[:-1]) - gs[-1] ** 2 / (hs[-1] + smooth)
            gain[(right - left) * signs[f] < 0] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (float(gain[k]), f, k, float(left[k]), float(right[k]))
        _, f, k, left, right = best
        if f >= 0:
            middle = (left + right) / 2
            bounds = {0: (floor, ceiling, floor, ceiling), 1: (floor, middle, middle, ceiling), -1: (middle, ceiling, floor, middle)}[int(signs[f])]
            below = binned[rows, f] <= k
            model.feature[node], model.limit[node] = f, float(cuts[f][k])
            model.low[node] = grow(rows[below], level + 1, *bounds[:2])
            model.high[node] = grow(rows[~below], level + 1, *bounds[2:])
        return node

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        gradient, weight = y - chance, chance * (1 - chance)
        start = len(model.value)
        model.roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
        one = Trees(depth, 0.0, [start], model.feature, model.limit, model.low, model.high, model.value)
        odds = odds + one.log_odds(x)
    return model
