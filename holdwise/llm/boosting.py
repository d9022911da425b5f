"""Histogram regression trees for boosting on small samples, and the binning they share."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def quantile_cuts(values: np.ndarray, n_bins: int) -> list[np.ndarray]:
    """Per column, the distinct inner quantiles that part its values into at most ``n_bins`` bins."""
    steps = np.linspace(0, 1, n_bins + 1)[1:-1]
    return [np.unique(np.quantile(column, steps, method="lower")) for column in values.T]


def binned(values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, values.T, strict=True)], axis=1)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def log_odds(labels: np.ndarray, counts: np.ndarray | float = 1.0) -> float:
    """Of the share of ones among rows that stand for ``counts`` each, drawn a little towards one half; 0 without rows."""
    return float(np.log(((labels * counts).sum() + 0.5) / (((1 - labels) * counts).sum() + 0.5)))


@dataclass
class Tree:
    """A leaf holds ``value``; an inner node sends rows with ``bin <= cut`` of ``feature`` to ``low``."""

    value: float = 0.0
    gain: float = 0.0
    feature: int = -1
    cut: int = 0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, bins: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(bins), self.value)
        return np.where(bins[:, self.feature] <= self.cut, self.low.predict(bins), self.high.predict(bins))

    def total_gain(self) -> float:
        return self.gain + sum(x.total_gain() for x in (self.low, self.high) if x)


def fit_tree(
    bins: np.ndarray, gradient: np.ndarray, weight: np.ndarray, features: list[int], depth: int, ridge: float = 1.0, least_weight: float = 1.0
) -> Tree:
    """A tree on the named columns of ``bins`` for one Newton step of the logistic loss."""
    g, w = gradient.sum(), weight.sum()
    node, best = Tree(value=float(g / (w + ridge))), 1e-6
    if depth == 0 or w < 2 * least_weight:
        return node
    for f in features:
        left_g = np.cumsum(np.bincount(bins[:, f], gradient))[:-1]
        left_w = np.cumsum(np.bincount(bins[:, f], weight))[:-1]
        gains = left_g**2 / (left_w + ridge) + (g - left_g) ** 2 / (w - left_w + ridge) - g**2 / (w + ridge)
        gains[(left_w < least_weight) | (w - left_w < least_weight)] = 0
        if len(gains) and gains.max() > best:
            best = node.gain = float(gains.max())
            node.feature, node.cut = f, int(gains.argmax())
    if node.feature >= 0:
        low = bins[:, node.feature] <= node.cut
        node.low, node.high = (
            fit_tree(bins[rows], gradient[rows], weight[rows], features, depth - 1, ridge, least_weight) for rows in (low, ~low)
        )
    return node
