"""Gradient-boosted trees for a yes/no label, with monotonic constraints.

The trees are complete and of one depth, so a model is three numpy arrays:
the tested feature and its threshold for every inner node, and a value for
every leaf.  A whole batch of rows walks down all trees with array indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` are (trees, 2^depth - 1), ``leaf`` is (trees, 2^depth)."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        score = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            score += leaf[node - inner]
        return 1 / (1 + np.exp(-score))


def fit(rows: np.ndarray, label: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 3,
        rate: float = 0.2, bins: int = 64, ridge: float = 5.0) -> Trees:
    """Fit trees to ``label`` (0 or 1) by Newton steps on the logistic loss.

    ``direction`` holds +1 where the probability may only rise with a feature,
    -1 where it may only fall, and 0 elsewhere.  With no rows, or one class,
    the model is a constant.
    """
    share = (label.sum() + 1) / (len(label) + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if len(label) == 0 or label.min() == label.max():
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    score = np.full(len(label), base)
    made = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        tree = _grow(binned, cuts, label - chance, chance * (1 - chance), direction, depth, bins, ridge)
        made.append((tree[0], tree[1], rate * tree[2]))
        score += rate * tree[2][tree[3]]
    return Trees(base, *(np.stack(part) for part in zip(*made, strict=True)))


def _grow(binned, cuts, slope, curve, direction, depth, bins, ridge):
    """One tree: features, thresholds, leaf values, and the leaf of each row."""
    inner = 2**depth - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
    node = np.zeros(len(binned), np.int64)
    for k in range(inner):
        here = np.flatnonzero(node == k)
        best = _split(binned[here], slope[here], curve[here], direction, cuts, bins, ridge, low[k], high[k])
        right = np.zeros(len(here), bool)
        low[2 * k + 1:2 * k + 3], high[2 * k + 1:2 * k + 3] = low[k], high[k]
        if best is not None:
            f, cut, middle = best
            feature[k], threshold[k] = f, cuts[f][cut]
            right = binned[here, f] > cut
            if direction[f]:
                upper = 2 * k + 1 + (direction[f] > 0)
                low[upper], high[4 * k + 3 - upper] = middle, middle
        node[here] = 2 * k + 1 + right
    leaf = node - inner
    value = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
    return feature, threshold, np.clip(value, low[inner:], high[inner:]), leaf


def _split(binned, slope, curve, direction, cuts, bins, ridge, low, high):
    """The split with the largest gain that keeps to the constraints: feature, bin, middle of both values."""
    best, gain = None, 1e-6
    whole_slope, whole_curve = slope.sum(), curve.sum()
    for f, cut in enumerate(cuts):
        if not len(cut) or not len(binned):
            continue
        left_slope = np.cumsum(np.bincount(binned[:, f], slope, bins + 1))[:len(cut)]
        left_curve = np.cumsum(np.bincount(binned[:, f], curve, bins + 1))[:len(cut)]
        right_slope, right_curve = whole_slope - left_slope, whole_curve - left_curve
        left = np.clip(left_slope / (left_curve + ridge), low, high)
        right = np.clip(right_slope / (right_curve + ridge), low, high)
        won = (left_slope * left - (left_curve + ridge) * left**2 / 2 + right_slope * right
               - (right_curve + ridge) * right**2 / 2 - whole_slope**2 / (whole_curve + ridge) / 2)
        won[(right - left) * direction[f] < 0] = -np.inf
        k = int(np.argmax(won))
        if won[k] > gain:
            best, gain = (f, k, (left[k] + right[k]) / 2), won[k]
    return best
