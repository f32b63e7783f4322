from types import SimpleNamespace

import numpy as np
import pytest

from riskframe.model.histograms import build_histograms

N_ROWS = 160_001


def make_binned_rows(sizes):
    rng = np.random.default_rng(0)
    bins = np.array([rng.integers(0, size, N_ROWS) for size in sizes], np.uint8)
    return bins, (rng.integers(-9, 9, N_ROWS) + 1j).astype(np.complex64)


@pytest.mark.parametrize(
    "sizes", [[32, 32, 31, 5, 1, 7, 13], [256] * 3, [256, 32, 32, 4, 1, 1]]
)
def test_shared_scan_builds_per_feature_histograms(sizes):
    (bins, gradients), n_bins = make_binned_rows(sizes), max(sizes)
    trees = {
        d: tuple((n % 3, (7 * n + d) % 30) for n in range(d))
        for d in (0, 1, 4, 8, 9, 11)
    }
    actual = dict(build_histograms(bins, gradients, trees, n_bins))
    for key, splits in trees.items():
        leaves = sum(
            (bins[f] > threshold) * 2**level
            for level, (f, threshold) in enumerate(splits)
        )
        expected = np.zeros((len(sizes), 2 ** len(splits), n_bins), np.complex64)
        for sums, feature_bins in zip(expected, bins):
            np.add.at(sums, (leaves, feature_bins), gradients)
        assert np.array_equal(actual[key], expected)


def test_large_input_is_scanned_once_per_feature_pair(monkeypatch):
    bins, gradients = make_binned_rows([32] * 6)
    scan_sizes, add_at = [], np.add.at

    def add_at_spy(sums, indices, values):
        scan_sizes.append(len(indices))
        add_at(sums, indices, values)

    with monkeypatch.context() as patch:
        patch.setattr(np, "add", SimpleNamespace(at=add_at_spy))
        list(build_histograms(bins, gradients, {0: ((0, 9), (3, 20))}, 32))
    assert sum(scan_sizes) == 3 * N_ROWS


def test_trees_splitting_same_features_at_different_thresholds_share_one_scan(
    monkeypatch,
):
    bins, gradients = make_binned_rows([32] * 4)
    trees = {n: ((0, 2 * n + 1), (1, 29 - 2 * n), (0, 29 - 2 * n)) for n in range(7)}
    scan_sizes, add_at = [], np.add.at

    def add_at_spy(sums, indices, values):
        scan_sizes.append(len(indices))
        add_at(sums, indices, values)

    with monkeypatch.context() as patch:
        patch.setattr(np, "add", SimpleNamespace(at=add_at_spy))
        actual = dict(build_histograms(bins, gradients, trees, 32))
    # A scan reads every row once per feature pair, plus rows in sparse regions once per feature.
    all_splits = {split for splits in trees.values() for split in splits}
    region_ids = sum(
        (bins[f] > threshold) * 2**n for n, (f, threshold) in enumerate(all_splits)
    )
    n_sparse = np.sort(np.unique(region_ids, return_counts=True)[1])[:-63].sum()
    assert sum(scan_sizes) == 2 * N_ROWS + 4 * n_sparse
    for key, splits in trees.items():
        leaves = sum(
            (bins[f] > threshold) * 2**level
            for level, (f, threshold) in enumerate(splits)
        )
        expected = np.zeros((4, 8, 32), np.complex64)
        for sums, feature_bins in zip(expected, bins):
            np.add.at(sums, (leaves, feature_bins), gradients)
        assert np.array_equal(actual[key], expected)


@pytest.mark.parametrize("depth", [8, 11])
def test_builds_histograms_for_balanced_leaves(depth):
    bins, gradients = make_binned_rows([32] * 11)
    ((_, actual),) = build_histograms(
        bins, gradients, {0: tuple((f, 15) for f in range(depth))}, 32
    )
    leaves = sum((bins[f] > 15) * 2**f for f in range(depth))
    expected = np.zeros((11, 2**depth, 32), np.complex64)
    for sums, feature_bins in zip(expected, bins):
        np.add.at(sums, (leaves, feature_bins), gradients)
    assert np.array_equal(actual, expected)
