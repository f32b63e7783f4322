import numpy as np
import pytest

from riskframe.operators.calibration import calibrate, fit_isotonic
from riskframe.operators.frames import create_small_df
from riskframe.plans.evaluation import calibrate_probabilities
from riskframe.sources.tables import HOLDOUT_SCORES, read_table
from tests.helpers import assert_same_rows


def brute_force_isotonic_regression(row_counts, default_counts):
    """Fit each point using the max-min formula over the means of the intervals containing it."""
    cum_rows = np.r_[0, np.cumsum(row_counts)]
    cum_defaults = np.r_[0, np.cumsum(default_counts)]
    return [
        (
            (cum_defaults[n:] - cum_defaults[:n, None])
            / (cum_rows[n:] - cum_rows[:n, None])
        )
        .min(axis=1)
        .max()
        for n in range(1, len(cum_rows))
    ]


def test_new_scores_are_interpolated_and_clipped_to_fitted_range(spark):
    train_rows = [
        ("a", 0, 0.1, 0.0),
        ("a", 1, 0.2, 0.5),
        ("a", 0, 0.3, 0.5),
        ("a", 1, 0.4, 1.0),
    ]
    new_rows = [
        ("a", None, 0.0, 0.0),
        ("a", 7, 0.15, 0.25),
        ("a", 7, 0.25, 0.5),
        ("a", None, 1.0, 1.0),
    ]
    other_model_rows = [
        ("unfitted", None, 0.5, None),
        (None, 1, 1.0, 0.5),
        (None, 0, 1.0, 0.5),
    ]
    expected = train_rows + new_rows + other_model_rows
    scores_df = create_small_df(
        spark, [row[:3] for row in expected], "model string, y int, prob double"
    )
    assert_same_rows(
        calibrate(scores_df, fit_isotonic(scores_df, "y", ["model"]), ["model"]),
        expected,
    )


def test_holdout_calibration_matches_brute_force_isotonic_regression(
    spark, small_tables
):
    calibrated_df = calibrate_probabilities(spark, small_tables)
    holdout_df = read_table(spark, small_tables, HOLDOUT_SCORES).where(
        "prob BETWEEN 0 AND 1"
    )
    assert_same_rows(
        calibrated_df.drop("calibrated_prob"),
        holdout_df.select(calibrated_df.columns[:-1]),
    )
    for _, group in calibrated_df.toPandas().groupby("scorecard"):
        score_counts = (
            group[group.outcome.isin([0, 1])]
            .groupby("prob")
            .outcome.agg(["size", "sum"])
        )
        fitted_values = brute_force_isotonic_regression(
            score_counts["size"], score_counts["sum"]
        )
        expected = np.interp(group.prob, score_counts.index, fitted_values)
        assert group.calibrated_prob.tolist() == pytest.approx(expected)
