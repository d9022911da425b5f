"""A generalised additive model with pairwise interactions, boosted in cycles.

Each round gives every feature in turn one shallow tree on the current residuals.
As each tree sees one feature, its steps add up to a lookup table by bin. When the
single features are learned, the pairs that explain most of what is left get
two-way tables by the same means. A score is a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from holdwise.llm.boosting import binned, fit_tree, log_odds, quantile_cuts, sigmoid


@dataclass
class AdditiveModel:
    cuts: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins = binned(values, self.cuts)
        margin = np.full(len(values), self.intercept)
        for f, table in enumerate(self.tables):
            margin += table[bins[:, f]]
        for (a, b), table in self.pairs.items():
            margin += table[bins[:, a], bins[:, b]]
        return sigmoid(margin)


def fit_additive(
    values: np.ndarray, labels: np.ndarray, n_bins: int = 32, rounds: int = 120, n_pairs: int = 4, rate: float = 0.15
) -> AdditiveModel:
    """Fit on a sample; without rows of both labels the model is a constant."""
    n_features = values.shape[1]
    if len(np.unique(labels)) < 2:
        flat = [np.zeros(1) for _ in range(n_features)]
        return AdditiveModel([np.zeros(0)] * n_features, log_odds(labels), flat, {})
    cuts = quantile_cuts(values, n_bins)
    bins, sizes = binned(values, cuts), [len(c) + 1 for c in cuts]
    intercept = log_odds(labels)
    margin = np.full(len(labels), intercept)
    tables = [np.zeros(s) for s in sizes]

    def tree_on(features: list[int], depth: int):
        p = sigmoid(margin)
        return fit_tree(bins, labels - p, p * (1 - p), features, depth)

    for _ in range(rounds):
        for f in range(n_features):
            grid = np.zeros((sizes[f], n_features), int)
            grid[:, f] = np.arange(sizes[f])
            step = rate * tree_on([f], depth=2).predict(grid)
            tables[f] += step
            margin += step[bins[:, f]]

    ranked = sorted(combinations(range(n_features), 2), key=lambda ab: -tree_on([*ab], depth=2).total_gain())
    pairs = {ab: np.zeros((sizes[ab[0]], sizes[ab[1]])) for ab in ranked[:n_pairs]}
    for _ in range(rounds // 2):
        for (a, b), table in pairs.items():
            grid = np.zeros((table.size, n_features), int)
            grid[:, a], grid[:, b] = (x.ravel() for x in np.indices(table.shape))
            step = rate * tree_on([a, b], depth=2).predict(grid).reshape(table.shape)
            table += step
            margin += step[bins[:, a], bins[:, b]]
    return AdditiveModel(cuts, intercept, tables, pairs)
