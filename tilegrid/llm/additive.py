"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup table entries: one table per feature, indexed by the feature's bin,
and one per selected feature pair. The tables are fitted by cyclic boosting of shallow trees, and
can be inspected or plotted directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tilegrid.llm.arrays import sigmoid

N_BINS = 64
TREE_DEPTH = 2
LEARNING_RATE = 0.05
LEAF_RIDGE = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier that sums lookup table entries to compute log-odds.

    Attributes:
        edges: Ascending bin edges for each feature. Each edge is the inclusive start of a bin.
        tables: Per-bin log-odds for each term, keyed by the term's one or two feature indices.
    """

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        pairs = zip(self.edges, features.T, strict=True)
        return np.array(
            [np.searchsorted(edges, values, "right") for edges, values in pairs]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        contributions = (
            table[tuple(bins[list(term)])] for term, table in self.tables.items()
        )
        return sigmoid(self.intercept + sum(contributions))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    n_cycles: int,
    n_pairs: int,
) -> AdditiveModel:
    """Boost the main effects cyclically, then the feature pairs that best explain the residuals."""
    prior = (weights @ labels + 0.5) / (weights.sum() + 1)
    model = AdditiveModel(
        list(map(_compute_bin_edges, features.T)), np.log(prior / (1 - prior)), {}
    )
    bins = model.bins(features)
    logits = np.full(len(labels), model.intercept)

    def build_histograms(term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's table cell and the per-cell negative gradient and Hessian sums."""
        shape = [len(model.edges[feature]) + 1 for feature in term]
        cells = np.ravel_multi_index(bins[list(term)], shape)
        predicted = sigmoid(logits)
        derivatives = [
            weights * (labels - predicted),
            weights * predicted * (1 - predicted),
        ]
        histograms = [
            np.bincount(cells, derivative, np.prod(shape)) for derivative in derivatives
        ]
        return cells, np.array(histograms, float).reshape(2, *shape)

    def boost(terms: list[tuple[int, ...]]) -> None:
        for term in terms * n_cycles:
            cells, histograms = build_histograms(term)
            tree = LEARNING_RATE * _fit_tree(histograms, TREE_DEPTH)
            model.tables[term] = model.tables.get(term, 0) + tree
            logits[:] += tree.ravel()[cells]

    boost([(feature,) for feature in range(len(bins))])
    pairs = combinations(range(len(bins)), 2)
    boost(
        sorted(
            pairs, key=lambda pair: -_quadrant_gains(build_histograms(pair)[1]).max()
        )[:n_pairs]
    )
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, each shifted halfway to the next smaller distinct value."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile = (np.cumsum(counts) - counts) * N_BINS // max(len(values), 1)
    return ((distinct[1:] + distinct[:-1]) / 2)[np.diff(quantile) > 0]


def _fit_tree(histograms: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree of the given depth and return the Newton step for each table cell."""
    splits = list(_find_best_splits(histograms, depth)) if depth else []
    if not splits:
        return np.full(
            histograms.shape[1:],
            histograms[0].sum() / (histograms[1].sum() + LEAF_RIDGE),
        )
    _, axis, split_index = max(splits)
    children = np.split(histograms, [split_index], axis + 1)
    return np.concatenate([_fit_tree(child, depth - 1) for child in children], axis)


def _find_best_splits(
    histograms: np.ndarray, depth: int
) -> Iterator[tuple[float, int, int]]:
    """Yield the best ``(gain, axis, split_index)`` for each axis with more than one bin.

    No single split reveals a pure interaction, so a pair's first split is scored jointly with a
    second split.
    """
    for axis in range(histograms.ndim - 1):
        grid = np.moveaxis(histograms, axis + 1, 1).reshape(
            2, histograms.shape[axis + 1], -1
        )
        grid = grid if depth > 1 else grid.sum(axis=2, keepdims=True)
        gains = _quadrant_gains(grid)[:-1].max(axis=1)
        if len(gains):
            yield gains.max(), axis, int(gains.argmax()) + 1


def _quadrant_gains(histograms: np.ndarray) -> np.ndarray:
    """Compute the loss reduction from splitting a 2D table after each row and column."""
    prefix_sums = histograms.cumsum(axis=1).cumsum(axis=2)
    rows = prefix_sums[:, :, -1:]
    columns = prefix_sums[:, -1:]
    total = prefix_sums[:, -1:, -1:]
    quadrants = [
        prefix_sums,
        rows - prefix_sums,
        columns - prefix_sums,
        total - rows - columns + prefix_sums,
    ]
    return sum(gradient**2 / (hessian + LEAF_RIDGE) for gradient, hessian in quadrants)
