"""Symmetric (oblivious) trees: each level has one split, so a leaf is a bitmask of outcomes."""

import math
from typing import NamedTuple

import numpy as np

# One (feature index, threshold bin) pair per level. Bins at or below the threshold go left.
Splits = tuple[tuple[int, int], ...]


class Tree(NamedTuple):
    """A symmetric tree. Bit `n` of a leaf index is set if its rows go right at level `n`.

    Per leaf, `values` is the log-odds contribution and `cover` the training rows' Hessian sum.
    """

    splits: Splits
    values: np.ndarray
    cover: np.ndarray

    def values_at(self, leaves: np.ndarray) -> np.ndarray:
        """Return the leaf values at the given leaf indices."""
        # Indices are always valid; "wrap" just skips the bounds check, which dominates the cost.
        return self.values.take(leaves, mode="wrap")

    def effects(self) -> tuple[float, np.ndarray]:
        """Return the tree's cover-weighted mean and each split's contribution to each leaf.

        For every leaf, the mean plus the contributions equals the leaf value.
        """
        # The epsilon keeps the mean defined for branches with no training rows.
        cover, means = self.cover + 1e-12, []
        for depth in range(len(self.splits) + 1):
            values = self.values.reshape(-1, 2**depth)
            weights = cover.reshape(-1, 2**depth)
            means.append(
                np.tile(np.average(values, axis=0, weights=weights), len(values))
            )
        return float(means[0][0]), np.diff(means, axis=0)


def compute_leaf_indices(splits: Splits, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf index. `bins` has shape (n_features, n_rows)."""
    return compute_compact_leaf_indices(splits, bins).astype(np.intp)


def compute_compact_leaf_indices(splits: Splits, bins: np.ndarray) -> np.ndarray:
    """Like `compute_leaf_indices`, but in the smallest dtype that fits (slower for indexing)."""
    leaves = np.zeros(bins.shape[1], np.min_scalar_type(2 ** len(splits) - 1))
    for feature, threshold in reversed(splits):
        leaves += leaves
        leaves += (bins[feature] > threshold).view(np.uint8)
    return leaves


def compute_bin_edges(sample: np.ndarray, n_bins: int) -> list[float]:
    """Return bin edges between a feature's distinct values, or at quantiles if it has too many."""
    distinct = np.unique(sample)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > n_bins:
        quantiles = np.quantile(sample, np.arange(1, n_bins) / n_bins, method="lower")
        lower_idx = np.unique(np.searchsorted(distinct[:-2], quantiles))
    return (distinct[lower_idx] / 2 + distinct[lower_idx + 1] / 2).tolist()


def bin_features(features: np.ndarray, borders: list[list[float]]) -> np.ndarray:
    """Return each value's bin index (the number of edges below it), shaped (n_features, n_rows)."""
    bins = np.empty((len(borders), len(features)), np.uint8)
    for feature_bins, edges, values in zip(
        bins, borders, map(np.ascontiguousarray, features.T)
    ):
        # Comparing against every edge is faster than a search. Decrementing puts NaN last.
        feature_bins[:] = len(edges)
        for edge in edges:
            feature_bins -= (
                1 if math.isnan(edge) else (values <= np.float64(edge)).view(np.uint8)
            )
    return bins
