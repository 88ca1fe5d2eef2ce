"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

Based on Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013). The log-odds are a sum of lookup
table entries: one table per feature, and one per selected feature pair. The tables are learned by cyclic gradient
boosting of shallow trees, each fitted to a single feature or pair, so every table can be plotted and interpreted alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 64
# Interaction tables merge this many adjacent bins of each feature.
_PAIR_BIN_STRIDE = 4
_L2_PENALTY = 5.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: each feature's bin ``edges``, and the lookup ``tables`` keyed by feature indices."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of ``features``."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.ravel()[_cell_indices(bins, term)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges, half at quantiles and half evenly spaced, so that sparse ranges can also be split."""
    quantiles = np.quantile(
        values, np.linspace(0.002, 0.998, BINS // 2), method="lower"
    )
    return np.unique(
        np.concatenate([quantiles, np.linspace(quantiles[0], quantiles[-1], BINS // 2)])
    )


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T)
    ]


def _term_shape(term: Term) -> tuple[int, ...]:
    return (BINS,) if len(term) == 1 else (BINS // _PAIR_BIN_STRIDE,) * 2


def _cell_indices(bins: list[np.ndarray], term: Term) -> np.ndarray:
    if len(term) == 1:
        return bins[term[0]]
    return (
        bins[term[0]] // _PAIR_BIN_STRIDE * (BINS // _PAIR_BIN_STRIDE)
        + bins[term[1]] // _PAIR_BIN_STRIDE
    )


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return the loss reduction for a leaf with the given gradient and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _leaf_values(sums: np.ndarray) -> np.ndarray:
    return np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + _L2_PENALTY))


def _fit_feature_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Greedily fit a tree of the given ``depth`` to one feature's histogram, and return its value for each bin."""
    if depth == 0 or sums.shape[1] == 1:
        return _leaf_values(sums)
    left = sums.cumsum(axis=1)
    split = 1 + np.argmax((_leaf_gain(left) + _leaf_gain(left[:, -1:] - left))[:-1])
    return np.concatenate(
        [
            _fit_feature_tree(sums[:, :split], depth - 1),
            _fit_feature_tree(sums[:, split:], depth - 1),
        ]
    )


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Return the gain from splitting a pair's 2D histogram into four quadrants after each cell."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:]
    total = top_left[:, -1:, -1:]
    return (
        _leaf_gain(top_left)
        + _leaf_gain(top - top_left)
        + _leaf_gain(left - top_left)
        + _leaf_gain(total - top - left + top_left)
    )


def _fit_pair_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each feature of a pair, and return its value for each cell."""
    gains = _quadrant_gains(sums)
    row, column = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
    return np.block(
        [
            [_leaf_values(quadrant) for quadrant in np.split(half, [column], 2)]
            for half in np.split(sums, [row], 1)
        ]
    )


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    cycles: int = 30,
    learning_rate: float = 0.1,
    pairs: int = 8,
) -> AdditiveModel:
    """Boost each main effect for ``cycles`` rounds, then the top ``pairs`` interactions ranked by gain on the residuals.

    With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel([], intercept, {})
    edges = [_compute_bin_edges(values) for values in features.T]
    bins = _bin_features(features, edges)
    log_odds = np.full(len(labels), intercept)
    tables: dict[Term, np.ndarray] = {}

    def build_histogram(term: Term, cells: np.ndarray) -> np.ndarray:
        probs = _sigmoid(log_odds)
        shape = _term_shape(term)
        weights = (labels - probs, probs * (1 - probs))
        return np.stack(
            [
                np.bincount(cells, weight, np.prod(shape)).reshape(shape)
                for weight in weights
            ]
        )

    def boost(terms: list[Term]) -> None:
        cells = {term: _cell_indices(bins, term) for term in terms}
        for term in terms * cycles:
            step = learning_rate * (
                _fit_feature_tree if len(term) == 1 else _fit_pair_tree
            )(build_histogram(term, cells[term]))
            tables[term] = tables.get(term, 0) + step
            log_odds[:] += step.ravel()[cells[term]]

    def score_interaction(pair: Term) -> float:
        return _quadrant_gains(build_histogram(pair, _cell_indices(bins, pair))).max()

    boost([(feature,) for feature in range(len(edges))])
    boost(
        sorted(combinations(range(len(edges)), 2), key=score_interaction, reverse=True)[
            :pairs
        ]
    )
    return AdditiveModel(edges, intercept, tables)
