import numpy as np
import pytest

from riskframe.model import blocks, fixed_point, sums
from riskframe.model.settings import DEFAULT_SETTINGS
from riskframe.model.trees import Tree

N_ROWS = 100_001
FIXED_POINT_UNIT = 2.0**-30


@pytest.fixture(scope="module")
def shard():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 32, (2, N_ROWS), np.uint8)
    labels = rng.integers(0, 2, N_ROWS)
    return blocks.Block(
        bins, labels, rng.uniform(1, 5, N_ROWS), rng.normal(size=N_ROWS)
    )


def make_stumps(step):
    values = np.array([step, -step / 2])
    return [Tree(((0, n // 2),), values * (-1) ** n, np.ones(2)) for n in range(21)]


def compute_pass_sums(shard, trees):
    gradient_pass = sums._GradientPass(
        [], trees, [()], DEFAULT_SETTINGS, 1, FIXED_POINT_UNIT, FIXED_POINT_UNIT
    )
    packed_sums = [
        row["sums"][0].as_py()
        for row in gradient_pass.sum_shards([blocks._serialize_block(shard, 0, 0)])
    ]
    return [
        fixed_point.dequantize(fixed_point.unpack(packed), FIXED_POINT_UNIT)
        for packed in packed_sums
    ]


def sum_gradients_by_group(groups, shard, margin):
    prob = np.exp(-np.logaddexp(0, -margin))
    gradients = shard.weight * (shard.label - prob + 1j * prob * (1 - prob))
    return [gradients[groups == group].sum() for group in np.unique(groups)]


@pytest.mark.parametrize("step", [0.02, 30.0, 5000.0])
def test_residuals_reflect_all_previous_trees_at_any_step_size(shard, step):
    *leaf_sums, histogram = compute_pass_sums(shard, make_stumps(step))
    margin = shard.margin
    for tree, actual in zip(make_stumps(step), leaf_sums, strict=True):
        leaves = (shard.bins[0] > tree.splits[0][1]).astype(int)
        assert actual.tolist() == pytest.approx(
            sum_gradients_by_group(leaves, shard, margin), rel=1e-11
        )
        margin = margin + tree.values[leaves]
    assert histogram[32:].tolist() == pytest.approx(
        sum_gradients_by_group(shard.bins[1], shard, margin), rel=1e-4
    )


def test_gradient_pass_computes_exp_once_per_row_across_all_trees(shard, monkeypatch):
    sizes, exp = [], np.exp
    monkeypatch.setattr(
        np, "exp", lambda values: sizes.append(values.size) or exp(values)
    )
    compute_pass_sums(shard, make_stumps(0.02))
    assert N_ROWS <= sum(sizes) < 1.01 * N_ROWS
