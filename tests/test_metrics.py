import numpy as np
import pytest

from riskframe.operators import metrics
from riskframe.operators.frames import create_small_df
from riskframe.plans.evaluation import approx_pooled_auc
from tests.helpers import assert_same_rows, pairwise_auc, run_sql


def make_predictions_df(spark, groups):
    rows = [
        (name, int(y), float(p)) for name, pair in groups.items() for y, p in zip(*pair)
    ]
    return create_small_df(
        spark, rows, "model string, label int, prob double"
    ).repartition(3)


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(4)
    risk = rng.random(3000)
    labels = rng.random(3000) < risk**3
    return {
        "spread": (labels, risk),
        "tied": (labels, risk.round(1)),
        "crowded": (labels, 0.3 + risk * 1e-12),
        "constant": (labels, np.full(3000, 0.2)),
        "one class": ([0, 0], [0.1, 0.9]),
        None: ([0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9]),
    }


def test_auc_matches_pairwise_reference(spark, groups):
    actual = metrics.evaluate(make_predictions_df(spark, groups), ["model"]).select(
        "model", "auc"
    )
    assert_same_rows(
        actual, [(name, pairwise_auc(*pair)) for name, pair in groups.items()]
    )
    assert pairwise_auc(*groups[None]) == 0.875


def test_auc_treats_signed_zeros_as_tied(spark):
    assert (
        metrics.evaluate(make_predictions_df(spark, {"a": ([0, 1], [-0.0, 0.0])}))
        .first()
        .auc
        == 0.5
    )


def assert_auc_within_bounds(row, auc):
    if auc is None:
        assert (row.auc_low, row.auc, row.auc_high) == (None, None, None)
    else:
        assert row.auc_low - 1e-12 <= auc <= row.auc_high + 1e-12
        assert row.auc_low <= row.auc <= row.auc_high <= row.auc_low + 0.002


def test_auc_bounds_stay_tight_for_tied_or_clustered_probabilities(spark, groups):
    rows = metrics.bounded_auc(make_predictions_df(spark, groups), ["model"]).collect()
    assert len(rows) == len(groups)
    for row in rows:
        assert_auc_within_bounds(row, pairwise_auc(*groups[row.model]))


def test_approx_auc_bounds_contain_exact_auc_per_scorecard(spark, odd_tables):
    estimates = {
        row.scorecard: row for row in approx_pooled_auc(spark, odd_tables).collect()
    }
    for exact in run_sql("pooled_auc", odd_tables).to_pylist():
        row = estimates.pop(exact["scorecard"])
        assert (
            row.n_defaults
            == exact["n_defaults"]
            == row.n_rows - exact["n_non_defaults"]
        )
        assert_auc_within_bounds(row, exact["auc"])
    assert not estimates


def test_fold_summary_skips_null_auc(spark):
    folds = create_small_df(
        spark, [(0.7, 1.0), (0.9, 1.0), (None, 1.0)], "auc double, accuracy double"
    )
    assert_same_rows(metrics.summarize_folds(folds), [(3, 2, 0.8, 0.1, 1.0, 0.0)])


def test_never_predicted_class_scores_zero(spark):
    confusion_matrix = metrics.compute_confusion_matrix(
        make_predictions_df(spark, {"a": ([0, 0, 0, 1], [0.1, 0.2, 0.5, 0.5])})
    )
    assert_same_rows(
        metrics.build_classification_report(confusion_matrix),
        [
            ("No Default", 3 / 4, 1.0, 6 / 7, 3),
            ("Default", 0.0, 0.0, 0.0, 1),
            ("accuracy", None, None, 3 / 4, 4),
            ("macro avg", 3 / 8, 1 / 2, 3 / 7, 4),
            ("weighted avg", 9 / 16, 3 / 4, 9 / 14, 4),
        ],
    )


def test_sweep_counts_probability_equal_to_threshold_as_positive(spark):
    df = make_predictions_df(
        spark, {"a": ([1] * 101, [percent / 100 for percent in range(101)])}
    )
    actual = metrics.sweep_thresholds(df).select("threshold_pct", "tp", "is_best")
    assert_same_rows(
        actual, [(percent, 101 - percent, percent == 1) for percent in range(1, 100)]
    )
