"""Gradient-boosted trees for small tables of features that fit in memory."""

from __future__ import annotations

import numpy as np


def _grow(x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int) -> tuple | float:
    """A tree as (feature, threshold, left, right), leaves as numbers."""
    value = float(gradient.sum() / (hessian.sum() + 1.0))
    best = (1e-6, None, None)
    whole = gradient.sum() ** 2 / (hessian.sum() + 1.0)
    for f in range(x.shape[1]) if depth and len(x) >= 20 else ():
        for cut in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17)[1:-1], method="lower")):
            left = x[:, f] <= cut
            g, h = gradient[left].sum(), hessian[left].sum()
            gain = g**2 / (h + 1.0) + (gradient.sum() - g) ** 2 / (hessian.sum() - h + 1.0) - whole
            if gain > best[0] and 5 <= left.sum() <= len(x) - 5:
                best = (gain, f, float(cut))
    _, f, cut = best
    if f is None:
        return value
    left = x[:, f] <= cut
    return (f, cut, _grow(x[left], gradient[left], hessian[left], depth - 1),
            _grow(x[~left], gradient[~left], hessian[~left], depth - 1))


def _value(tree: tuple | float, row) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


class BoostedTrees:
    """Binary classifier: each tree corrects the log-odds of those before it."""

    def __init__(self, trees: int = 30, depth: int = 3, rate: float = 0.3):
        self._n, self._depth, self._rate = trees, depth, rate
        self._trees: list = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        odds = np.zeros(len(y))
        for _ in range(self._n):
            p = 1 / (1 + np.exp(-odds))
            tree = _grow(x, y - p, p * (1 - p), self._depth)
            self._trees.append(tree)
            odds += self._rate * np.array([_value(tree, row) for row in x])
        return self

    def probability(self, row) -> float:
        return float(1 / (1 + np.exp(-self._rate * sum(_value(t, row) for t in self._trees))))
