"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke, Hooker, 2013).

The log odds are a sum of table lookups: one table per binned feature, and one per selected feature
pair. Cyclic gradient boosting adds one shallow tree to each table per round, with a single split
per feature. The tables can be inspected directly to interpret the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

# Added to each leaf's Hessian to shrink updates for leaves with few rows.
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges for each feature, and per-bin log odds for each feature or feature pair."""

    cuts: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        max_bins: int = 64,
        pairs: int = 8,
        num_rounds: int = 100,
        learning_rate: float = 0.15,
    ) -> AdditiveModel:
        """Fit the main effects, then the `pairs` interactions with the highest gain on the residuals.

        `labels` must be 0 or 1. With no training rows, the model always predicts 0.5.
        """
        bin_edges = [_compute_bin_edges(values, max_bins) for values in features.T]
        model = cls(
            bin_edges, float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), {}
        )
        booster = _Booster(model, features, labels)
        booster.run(
            [(feature,) for feature in range(len(bin_edges))], num_rounds, learning_rate
        )
        booster.run(
            booster.strongest(list(combinations(range(len(bin_edges)), 2)), pairs),
            num_rounds,
            learning_rate,
        )
        return model

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        return np.array([np.searchsorted(*pair) for pair in zip(self.cuts, features.T)])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        bin_indices = self.bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bin_indices[list(term)])]
        return _sigmoid(logits)


class _Booster:
    """Adds trees to a model's tables and updates the training rows' log odds to match."""

    def __init__(self, model: AdditiveModel, features: np.ndarray, labels: np.ndarray):
        self._model = model
        self._labels = labels
        self._bins = model.bins(features)
        self._odds = np.full(len(labels), model.intercept)

    def run(self, terms: Sequence[Term], num_rounds: int, learning_rate: float) -> None:
        cell_indices = {term: self._cells(term) for term in terms}
        for term in [*terms] * num_rounds:
            update = learning_rate * self._tree(term, cell_indices[term])[0]
            self._model.tables[term] = self._model.tables.get(term, 0) + update
            self._odds += update.ravel()[cell_indices[term]]

    def strongest(self, terms: Sequence[Term], count: int) -> list[Term]:
        return sorted(terms, key=lambda term: -self._tree(term, self._cells(term))[1])[
            :count
        ]

    def _shape(self, term: Term) -> list[int]:
        return [len(self._model.cuts[feature]) + 1 for feature in term]

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(self._bins[list(term)], self._shape(term))

    def _tree(self, term: Term, cell_indices: np.ndarray) -> tuple[np.ndarray, float]:
        """Score all splits at once; return the best tree, as a table of Newton steps, and its gain."""
        shape = self._shape(term)
        probabilities = _sigmoid(self._odds)
        derivatives = self._labels - probabilities, probabilities * (1 - probabilities)
        leaves = [
            np.array(
                [
                    np.bincount(cell_indices, d, np.prod(shape)).reshape(shape)
                    for d in derivatives
                ]
            )
        ]
        for axis in range(1, len(term) + 1):
            left_sums = [leaf.cumsum(axis) for leaf in leaves]
            leaves = [
                child
                for left in left_sums
                for child in (left, left.take([-1], axis) - left)
            ]
        gain = sum(
            gradient**2 / (hessian + _L2_PENALTY) for gradient, hessian in leaves
        )
        best_split = np.unravel_index(gain.argmax(), shape)
        leaf_values = np.array(
            [
                gradient[best_split] / (hessian[best_split] + _L2_PENALTY)
                for gradient, hessian in leaves
            ]
        )
        leaf_indices = np.ix_(
            *(
                (np.arange(size) > split).astype(int)
                for size, split in zip(shape, best_split)
            )
        )
        return leaf_values.reshape([2] * len(term))[leaf_indices], float(
            gain[best_split]
        )


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute bin edges midway between distinct values: most at quantiles, some in the widest gaps."""
    distinct = np.unique(values)
    if len(distinct) > max_bins:
        quantiles = np.quantile(
            values, np.linspace(0, 1, max_bins - max_bins // 8)[1:-1], method="lower"
        )
        quantile_indices = np.searchsorted(distinct[:-2], quantiles)
        edge_indices = np.union1d(
            quantile_indices, np.argsort(-np.diff(distinct))[: max_bins // 8]
        )
        return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2
    return (distinct[:-1] + distinct[1:]) / 2


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
