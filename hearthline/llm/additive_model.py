"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds of label 1 are a sum of lookup table entries: one table per feature, indexed by the feature's bin, and one
per selected feature pair. The tables are learned by cyclic boosting. Each step fits a shallow tree to one table's
features and adds it to that table with a small learning rate, so effects are spread across correlated features and
each table can be interpreted independently.
"""

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

# L2 regularisation added to a leaf's Hessian. Prevents large updates in leaves with few or already well-fitted rows.
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for binning and boosting."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 120
    pair_cycles: int = 40
    learning_rate: float = 0.05


@dataclass
class Term:
    """A lookup table over the bins of one or two features."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.table = np.zeros([len(edges) + 1 for edges in self.edges])

    def cells(self, features: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, features[:, i])
            for i, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def totals(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum `values` by cell."""
        return np.bincount(cells, values, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of terms."""

    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> "AdditiveModel":
        """Fit to 0/1 labels. If a class is absent, the model predicts the smoothed base rate (0.5 for empty input)."""
        positives = labels.sum()
        intercept = float(np.log((positives + 0.5) / (len(labels) - positives + 0.5)))
        if positives in (0, len(labels)):
            return cls(intercept, [])
        log_odds = np.full(len(labels), intercept)
        main_effects = [
            Term((i,), [_bin_edges(column, config.bins)])
            for i, column in enumerate(features.T)
        ]
        _boost(
            main_effects,
            features,
            labels,
            log_odds,
            config.cycles,
            config.learning_rate,
        )
        interactions = _select_top_interactions(features, labels, log_odds, config)
        _boost(
            interactions,
            features,
            labels,
            log_odds,
            config.pair_cycles,
            config.learning_rate,
        )
        return cls(intercept, main_effects + interactions)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        log_odds = np.full(len(features), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(features)]
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values: half quantile-based, half uniform to cover sparse tails."""
    distinct = np.unique(values)
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    candidates = np.concatenate(
        [np.quantile(values, fractions), distinct[0] + fractions * np.ptp(distinct)]
    )
    upper_indices = np.unique(np.searchsorted(distinct, candidates, side="right"))
    upper_indices = upper_indices[upper_indices < len(distinct)]
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _gradient_and_hessian(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probability = sigmoid(log_odds)
    return labels - probability, probability * (1 - probability)


def _boost(
    terms: list[Term],
    features: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    learning_rate: float,
) -> None:
    cells_by_term = [term.cells(features) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term, strict=True):
            gradient, hessian = (
                term.totals(cells, values)
                for values in _gradient_and_hessian(labels, log_odds)
            )
            tree = (
                _fit_interval_tree(gradient, hessian)
                if gradient.ndim == 1
                else _fit_quadrant_tree(gradient, hessian)
            )
            term.table += learning_rate * tree
            log_odds += learning_rate * tree.ravel()[cells]


def _gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + LEAF_PENALTY)


def _leaf_values(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return np.full(gradient.shape, gradient.sum() / (hessian.sum() + LEAF_PENALTY))


def _fit_interval_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step for each bin."""
    if depth == 0 or len(gradient) < 2:
        return _leaf_values(gradient, hessian)
    left = gradient.cumsum()[:-1], hessian.cumsum()[:-1]
    split = 1 + np.argmax(
        _gain(*left) + _gain(gradient.sum() - left[0], hessian.sum() - left[1])
    )
    children = slice(split), slice(split, None)
    return np.concatenate(
        [
            _fit_interval_tree(gradient[child], hessian[child], depth - 1)
            for child in children
        ]
    )


def _fit_quadrant_tree(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return the Newton step for each cell."""

    def sum_quadrants(totals: np.ndarray) -> np.ndarray:
        top_left = totals.cumsum(0).cumsum(1)
        top, left = top_left[:, -1:], top_left[-1:]
        return np.stack(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    gains = _gain(sum_quadrants(gradient), sum_quadrants(hessian)).sum(axis=0)
    row_split, column_split = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
    steps = np.empty(gradient.shape)
    for rows in (slice(row_split), slice(row_split, None)):
        for columns in (slice(column_split), slice(column_split, None)):
            steps[rows, columns] = _leaf_values(
                gradient[rows, columns], hessian[rows, columns]
            )
    return steps


def _select_top_interactions(
    features: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> list[Term]:
    """Select the feature pairs whose first tree best explains the residuals of the main effects."""
    edges = [_bin_edges(column, config.pair_bins) for column in features.T]
    derivatives = _gradient_and_hessian(labels, log_odds)

    def score_interaction(term: Term) -> float:
        cells = term.cells(features)
        gradient, hessian = (term.totals(cells, values) for values in derivatives)
        return float((gradient * _fit_quadrant_tree(gradient, hessian)).sum())

    candidates = (
        Term(pair, [edges[i] for i in pair])
        for pair in combinations(range(len(edges)), 2)
    )
    return sorted(candidates, key=score_interaction, reverse=True)[: config.pairs]
