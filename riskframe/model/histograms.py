"""Build gradient histograms by feature, leaf and bin for many growing trees at once.

A row scan costs about the same for 2 leaves as for 256, so shallow trees share one scan: it
aggregates over the union of their splits, and each tree then sums out the splits it does not use.
On large inputs, features are bundled in the same way and aggregated by their joint bin index.
"""

import math
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

from riskframe.model.trees import (
    Splits,
    compute_leaf_indices,
    compute_compact_leaf_indices,
)

# With more splits, a single feature's histogram no longer fits in the fast CPU caches.
_MAX_SHARED_SPLITS = 8

# Below this row count, marginalizing a bundle's histogram costs about as much as bundling saves.
_MIN_BUNDLED_ROWS = 150_000
_MAX_COMBINATIONS = 1024

# A scan's splits divide the feature space into grid cells, a few of which hold most rows. Bundles
# allocate histograms only for those dense cells, plus one overflow histogram for the rest, so that
# indices fit in two bytes and an extra split is cheap.
_MAX_DENSE_CELLS = 63
_MIN_DENSE_CELL_ROWS = 500
_MAX_GRID_CELLS = 640

# Sized so that a chunk's histogram indices stay in the CPU cache.
_CHUNK_ROWS = 16_000


class _FeatureBundle(NamedTuple):
    """A group of features with their bin counts and each row's joint bin index."""

    features: list[int]
    sizes: list[int]
    combinations: np.ndarray


def build_histograms(
    bins: np.ndarray,
    gradients: np.ndarray,
    trees: Mapping[int, Splits],
    n_bins: int,
    scan_slice: slice = slice(None),
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's key and its histogram by feature, leaf and bin. No tree may repeat a split.

    Tasks with the same rows can divide the scans using `scan_slice`, with bit-identical results.
    """
    bundles = _bundle_features(bins) if len(gradients) >= _MIN_BUNDLED_ROWS else []
    if 0 < len(bundles) < len(bins):
        for all_splits, keys in _plan_scans_by_cells(trees)[scan_slice]:
            shared_hist, lower_bounds = _scan_bundles(
                bins, bundles, gradients, all_splits, n_bins
            )
            for key in keys:
                yield key, _merge_grid_cells(shared_hist, lower_bounds, trees[key])
    else:
        for all_splits, keys in _plan_scans_by_splits(trees, _MAX_SHARED_SPLITS)[
            scan_slice
        ]:
            leaves = compute_compact_leaf_indices(all_splits, bins)
            shared_hist = _scan(bins, gradients, leaves, 2 ** len(all_splits), n_bins)
            for key in keys:
                yield key, _merge_leaves(shared_hist, all_splits, trees[key])


def _plan_scans_by_splits(
    trees: Mapping[int, Splits], max_splits: int
) -> list[tuple[Splits, list[int]]]:
    """Pack trees into scans first-fit, deepest first. Return each scan's splits and tree keys."""
    scans: list[tuple[set, list[int]]] = []
    for key in sorted(trees, key=lambda key: -len(trees[key])):
        for splits, keys in scans:
            if len(splits.union(trees[key])) <= max_splits:
                splits.update(trees[key])
                keys.append(key)
                break
        else:
            scans.append((set(trees[key]), [key]))
    return [(tuple(sorted(splits)), keys) for splits, keys in scans]


def _plan_scans_by_cells(trees: Mapping[int, Splits]) -> list[tuple[Splits, list[int]]]:
    """Like `_plan_scans_by_splits`, but pick the scan whose grid grows by the smallest factor."""
    scans: list[tuple[set, list[int]]] = []
    for key in sorted(trees, key=lambda key: -_count_grid_cells(trees[key])):
        growth = {
            scan_idx: n_cells / _count_grid_cells(splits)
            for scan_idx, (splits, _) in enumerate(scans)
            if (n_cells := _count_grid_cells(splits.union(trees[key])))
            <= _MAX_GRID_CELLS
        }
        if not growth:
            scans.append((set(), []))
        splits, keys = scans[min(growth, key=growth.get, default=-1)]
        splits.update(trees[key])
        keys.append(key)
    return [(tuple(sorted(splits)), keys) for splits, keys in scans]


def _count_grid_cells(splits: Collection[tuple[int, int]]) -> int:
    return math.prod(n + 1 for n in Counter(feature for feature, _ in splits).values())


def _assign_grid_cells(
    splits: Splits, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given sorted splits, return each row's grid cell and each cell's lowest bin per feature."""
    n_cells = stride = _count_grid_cells(splits)
    cell_ids = np.zeros(bins.shape[1], np.uint8)
    lower_bounds = np.zeros((len(bins), n_cells), int)
    for feature, feature_splits in groupby(splits, lambda split: split[0]):
        cuts = [cut for _, cut in feature_splits]
        stride //= len(cuts) + 1
        lower_bounds[feature] = (
            np.r_[-1, cuts][np.arange(n_cells) // stride % (len(cuts) + 1)] + 1
        )
        cell_ids = np.multiply(
            cell_ids, len(cuts) + 1, dtype=np.min_scalar_type(n_cells // stride)
        )
        for cut in cuts:
            cell_ids += (bins[feature] > cut).view(np.uint8)
    return cell_ids, lower_bounds


def _scan(
    bins: np.ndarray,
    gradients: np.ndarray,
    group_ids: np.ndarray,
    n_groups: int,
    n_bins: int,
) -> np.ndarray:
    """Sum the gradients by feature, group and bin."""
    n_entries = n_groups * n_bins
    row_offsets = group_ids.astype(np.min_scalar_type(n_entries)) * n_bins
    histogram = np.zeros((len(bins), n_entries), gradients.dtype)
    for sums, feature_bins in zip(histogram, bins):
        np.add.at(sums, row_offsets + feature_bins, gradients)
    return histogram.reshape(len(bins), -1, n_bins)


def _bundle_features(bins: np.ndarray) -> list[_FeatureBundle]:
    """Pack features into bundles first-fit, in descending order of bin count."""
    bin_counts = bins.max(axis=1).astype(int) + 1
    groups = []
    for feature in np.argsort(-bin_counts, kind="stable").tolist():
        for features in groups:
            if bin_counts[[*features, feature]].prod() <= _MAX_COMBINATIONS:
                features.append(feature)
                break
        else:
            groups.append([feature])
    bundles = []
    for features in groups:
        sizes = bin_counts[features].tolist()
        joint_bins = np.zeros(bins.shape[1], np.uint16)
        for feature, size in zip(features, sizes):
            joint_bins = joint_bins * size + bins[feature]
        bundles.append(_FeatureBundle(features, sizes, joint_bins))
    return bundles


def _scan_bundles(
    bins: np.ndarray,
    bundles: list[_FeatureBundle],
    gradients: np.ndarray,
    splits: Splits,
    n_bins: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the histogram by non-empty grid cell, feature and bin, and those cells' lower bounds.

    Only rows outside the densest cells fall back to `_scan`.
    """
    cell_ids, lower_bounds = _assign_grid_cells(splits, bins)
    chunks = [
        slice(start, start + _CHUNK_ROWS)
        for start in range(0, len(cell_ids), _CHUNK_ROWS)
    ]
    counts = sum(
        np.bincount(cell_ids[chunk], minlength=lower_bounds.shape[1])
        for chunk in chunks
    )
    order = np.argsort(-counts, kind="stable")
    non_empty = order[: np.count_nonzero(counts)]
    ranks = order.argsort()
    n_dense = min(
        int(np.count_nonzero(counts >= _MIN_DENSE_CELL_ROWS)), _MAX_DENSE_CELLS
    )
    overflow_offset = n_dense * _MAX_COMBINATIONS
    offsets = np.minimum(ranks * _MAX_COMBINATIONS, overflow_offset).astype(np.uint16)
    row_offsets = np.concatenate(
        [offsets.take(cell_ids[chunk], mode="wrap") for chunk in chunks]
    )
    sparse_idx = np.flatnonzero(row_offsets == overflow_offset)
    sparse_args = (
        bins.take(sparse_idx, axis=1, mode="wrap"),
        gradients[sparse_idx],
        ranks[cell_ids[sparse_idx]],
    )
    histogram = _scan(*sparse_args, len(non_empty), n_bins).transpose(1, 0, 2).copy()
    for features, sizes, joint_bins in bundles:
        sums = np.zeros(overflow_offset + _MAX_COMBINATIONS, gradients.dtype)
        for chunk in chunks:
            indices = (row_offsets[chunk] + joint_bins[chunk]).astype(np.intp)
            np.add.at(sums, indices, gradients[chunk])
        joint_hist = sums.reshape(-1, _MAX_COMBINATIONS)[:n_dense, : math.prod(sizes)]
        for feature, size in zip(features, sizes):
            joint_hist = joint_hist.reshape(n_dense, size, joint_hist.shape[1] // size)
            histogram[:n_dense, feature, :size] = np.einsum("lbc->lb", joint_hist)
            joint_hist = joint_hist.sum(axis=1)
    return histogram, lower_bounds[:, non_empty]


def _merge_grid_cells(
    shared_hist: np.ndarray, lower_bounds: np.ndarray, splits: Splits
) -> np.ndarray:
    """Build a tree's histogram by summing grid cells into leaves, based on their `lower_bounds`."""
    merged = np.zeros((2 ** len(splits), *shared_hist.shape[1:]), shared_hist.dtype)
    leaf_hists = list(merged)
    for leaf, sums in zip(
        compute_leaf_indices(splits, lower_bounds).tolist(), shared_hist
    ):
        leaf_hists[leaf] += sums
    return merged.transpose(1, 0, 2)


def _merge_leaves(
    shared_hist: np.ndarray, all_splits: Splits, splits: Splits
) -> np.ndarray:
    """Marginalize the shared histogram for a tree that uses a subset of `all_splits`."""
    n_features, _, n_bins = shared_hist.shape
    by_branch = shared_hist.reshape(n_features, *[2] * len(all_splits), n_bins)
    # The first split is the lowest bit of the leaf index, so it maps to the last split axis.
    split_axes = [
        len(all_splits) - all_splits.index(split) for split in reversed(splits)
    ]
    merged = np.einsum(
        by_branch, range(by_branch.ndim), [0, *split_axes, by_branch.ndim - 1]
    )
    return merged.reshape(n_features, -1, n_bins)
