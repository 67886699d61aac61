"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one feature or a feature pair. Cyclic boosting
updates each table in turn with a shallow tree and a low learning rate, so that correlated features share the effect.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from metrotrek.llm.kernels.arrays import logistic

_SINGLE_BINS, _PAIR_BINS = 128, 16
_TREE_DEPTH, _LEARNING_RATE, _RIDGE = 2, 0.1, 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis for each of its ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose ``intercept`` and ``terms`` sum to the log-odds of label 1."""

    intercept: float
    terms: tuple[Term, ...]

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return logistic(log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, *, cycles: int, pairs: int
) -> AdditiveModel:
    """Fit a main effect per feature, then interactions for the ``pairs`` of features that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    main_effects = _init_terms(values, 1, _SINGLE_BINS)
    _boost(main_effects, values, labels, log_odds, cycles)
    interactions = _init_terms(values, 2, _PAIR_BINS)
    interactions.sort(
        key=lambda term: -_quadrant_gains(
            _histogram(term, term.cells(values), labels, log_odds)
        ).max()
    )
    _boost(interactions[:pairs], values, labels, log_odds, cycles)
    return AdditiveModel(intercept, (*main_effects, *interactions[:pairs]))


def _init_terms(values: np.ndarray, order: int, num_bins: int) -> list[Term]:
    """Create a zero-initialised term for every combination of ``order`` features.

    Half of the bin edges are quantiles. The rest are evenly spaced, so that some fall in the gaps between clusters.
    """
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    edges = [
        np.union1d(
            np.quantile(column, fractions), column.min() + fractions * np.ptp(column)
        )
        for column in values.T
    ]
    return [
        Term(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )
        for features in combinations(range(len(edges)), order)
    ]


def _boost(
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    term_cells = [(term, term.cells(values)) for term in terms]
    for term, cells in term_cells * cycles:
        histogram = _histogram(term, cells, labels, log_odds)
        step = _LEARNING_RATE * (
            _fit_tree(histogram, _TREE_DEPTH)
            if len(term.features) == 1
            else _fit_interaction_tree(histogram)
        )
        term.table[...] += step
        log_odds += step.take(cells)


def _histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return the per-cell sums of the residuals and of the log-loss Hessians."""
    probs = logistic(log_odds)
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _RIDGE)


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree of at most ``depth`` levels on one feature and return the Newton step of each bin's leaf."""
    left_sums = histogram.cumsum(axis=1)
    total = left_sums[:, -1:]
    gains = _gain(left_sums) + _gain(total - left_sums)
    if depth == 0 or gains.max() <= gains[-1]:
        return np.repeat(total[0] / (total[1] + _RIDGE), len(gains))
    # Splits tie across empty bins; pick the middle one for the widest margin.
    tied = np.flatnonzero(gains == gains.max())
    return np.concatenate(
        [
            _fit_tree(child, depth - 1)
            for child in np.split(histogram, [tied[len(tied) // 2] + 1], axis=1)
        ]
    )


def _fit_interaction_tree(histogram: np.ndarray) -> np.ndarray:
    """Return the Newton steps of a tree that splits on the first feature, then on the second in each child.

    A pure interaction gains nothing from the first split alone, so that split is chosen by its four-quadrant gain.
    """
    split_idx = _quadrant_gains(histogram)[:-1].max(axis=1).argmax() + 1
    children = np.split(histogram, [split_idx], axis=1)
    return np.concatenate(
        [
            np.tile(_fit_tree(child.sum(axis=1), 1), (child.shape[1], 1))
            for child in children
        ]
    )


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain from splitting a feature pair's histogram into four quadrants after each cell."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _gain,
            [top_left, top - top_left, left - top_left, total - top - left + top_left],
        )
    )
