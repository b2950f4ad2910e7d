"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log odds are an intercept plus one table lookup per feature and per selected feature pair. Tables are learned by
cyclic gradient boosting: each step fits a shallow tree to one term and adds it, with shrinkage, to that term's table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

Term = tuple[int, ...]

_BINS = 64
_LEARNING_RATE = 0.1
# L2 regularisation added to a leaf's Hessian sum, which shrinks leaves with few rows towards 0.
_RIDGE = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. `cuts[f]` holds the bin edges of feature `f`, and `tables` each term's log odds per bin."""

    intercept: float
    cuts: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of `features`."""
        bins = _bin_features(features, self.cuts)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, n_rounds: int = 30, n_pairs: int = 8
) -> AdditiveModel:
    """Fit the main effects, then the `n_pairs` pairwise interactions that best explain the residuals.

    Each term is boosted for `n_rounds` rounds. A model fitted on empty input always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    cuts = [_bin_edges(column) for column in features.T]
    bins = _bin_features(features, cuts)
    log_odds = np.full(len(labels), intercept)

    def boost(
        terms: Sequence[Term], fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros((_BINS,) * len(term)) for term in terms}
        for _ in range(n_rounds):
            for term, table in tables.items():
                step = _LEARNING_RATE * fit_tree(
                    _histogram(bins, term, _loss_derivatives(log_odds, labels))
                )
                table += step
                log_odds[:] += step[tuple(bins[list(term)])]
        return tables

    main_effects = boost(
        [(feature,) for feature in range(len(cuts))], _fit_three_leaf_tree
    )
    derivatives = _loss_derivatives(log_odds, labels)
    gains = {
        pair: _quadrant_gains(_histogram(bins, pair, derivatives)).max()
        for pair in combinations(range(len(cuts)), 2)
    }
    interactions = boost(
        sorted(gains, key=gains.get, reverse=True)[:n_pairs], _fit_quadrant_tree
    )
    return AdditiveModel(intercept, cuts, main_effects | interactions)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges midway between adjacent values: most at quantiles, some in the widest gaps between clusters."""
    distinct, counts = np.unique(values, return_counts=True)
    if len(distinct) < 2:
        return np.empty(0)
    n_gaps = _BINS // 8
    quantile_indices = counts.cumsum().searchsorted(
        np.linspace(0, len(values), _BINS - n_gaps, endpoint=False)[1:]
    )
    lower_indices = np.union1d(
        np.minimum(quantile_indices, len(distinct) - 2),
        np.argsort(np.diff(distinct))[-n_gaps:],
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bin_features(features: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            edges.searchsorted(column)
            for edges, column in zip(cuts, features.T, strict=True)
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _loss_derivatives(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's residual (negative gradient) and Hessian under the logistic loss."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _histogram(
    bins: np.ndarray, term: Term, derivatives: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Sum the residuals (index 0) and Hessians (index 1) in each bin of `term`."""
    flat_bins = (
        bins[term[0]] if len(term) == 1 else bins[term[0]] * _BINS + bins[term[1]]
    )
    sums = [
        np.bincount(flat_bins, weights, _BINS ** len(term)) for weights in derivatives
    ]
    return np.reshape(sums, (2, *[_BINS] * len(term)))


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _RIDGE)


def _leaf_value(histogram: np.ndarray) -> float:
    return histogram[0].sum() / (histogram[1].sum() + _RIDGE)


def _fit_three_leaf_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with at most two splits and return its prediction for each bin."""
    prefix_sums = np.pad(histogram.cumsum(axis=1), ((0, 0), (1, 0)))
    first, second = np.triu_indices(_BINS + 1)
    leaf_sums = (
        prefix_sums[:, first],
        prefix_sums[:, second] - prefix_sums[:, first],
        prefix_sums[:, -1:] - prefix_sums[:, second],
    )
    best = sum(map(_gain, leaf_sums)).argmax()
    edges = 0, first[best], second[best], _BINS
    return np.repeat(
        [_leaf_value(histogram[:, start:stop]) for start, stop in pairwise(edges)],
        np.diff(edges),
    )


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain from splitting both features after each pair of bins."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _fit_quadrant_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits each of two features once and return its prediction for each pair of bins."""
    row_split, column_split = np.add(
        divmod(_quadrant_gains(histogram).argmax(), _BINS), 1
    )
    values = np.zeros((_BINS, _BINS))
    for rows in slice(row_split), slice(row_split, None):
        for columns in slice(column_split), slice(column_split, None):
            values[rows, columns] = _leaf_value(histogram[:, rows, columns])
    return values
