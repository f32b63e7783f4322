import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from riskframe.operators import cleaning
from riskframe.operators.correlation import compute_correlations, compute_pairwise_sums
from riskframe.operators.frames import create_small_df
from riskframe.operators.preprocessing import Preprocessor, preprocess
from riskframe.operators.selection import Selection
from riskframe.plans.features import preprocess_with_saved_state
from riskframe.plans.selection import prune_weak_features
from riskframe.schema import KEY, LABEL, NUMERIC_FEATURES, SCORE, TRAIN
from riskframe.sources.tables import read_model_inputs
from tests.helpers import assert_same_rows, physical_plan, run_sql

INF, NAN = math.inf, math.nan


def make_double_df(spark, **columns):
    rows = zip(
        *[[v if v is None else float(v) for v in values] for values in columns.values()]
    )
    return create_small_df(spark, rows, ", ".join(f"{name} double" for name in columns))


def select(df, label=None):
    cleaner = cleaning.Cleaner(
        [name for name in df.columns if name != label], {}, {}, label
    )
    return Selection.fit(df, cleaner)


def test_cleaner_clips_outliers_then_imputes_nulls(spark):
    df = make_double_df(
        spark,
        wild=[1, 2, 3, 4, 100, None],
        calm=[1, 2, 3, 100, None, None],
        rare=[0, 0, 0, 0, 7, None],
        empty=[None] * 6,
        num_delinquencies_2yrs=[2, 2, 2, 2, 2, None],
    )
    cleaner = cleaning.Cleaner.fit(df, df.columns)
    assert cleaner.transform(df).toArrow().to_pydict() == {
        "wild": [1, 2, 3, 4, 10, 3],
        "calm": [1, 2, 3, 100, 2.5, 2.5],
        "rare": [0] * 6,
        "empty": [None] * 6,
        "num_delinquencies_2yrs": [2, 2, 2, 2, 2, 0],
    }
    assert_same_rows(cleaner.clip(cleaner.clip(df)), cleaner.clip(df))
    assert "rare" not in cleaning.Cleaner.fit(df, ["rare"], skip_zero_iqr=True).fences


@pytest.mark.parametrize(
    ("known", "filled"), [([0, 1], 0), ([0, 1, 1], 1), ([0] * 9 + [1], 0)]
)
def test_unknown_labels_are_imputed_with_floored_median_without_clipping(
    spark, known, filled
):
    df = create_small_df(spark, [(label,) for label in [*known, None, 7]], "y int")
    cleaned = cleaning.Cleaner.fit(df, [], "y").transform(df)
    assert [row.y for row in cleaned.collect()] == [*known, filled, filled]


def test_non_finite_values_are_imputed_with_finite_median(spark):
    df = make_double_df(
        spark, x=[1, 3, INF, -INF, NAN], hopeless=[INF, NAN, None, INF, INF]
    )
    imputed = cleaning.impute_non_finite(
        df, cleaning.compute_finite_medians(df, df.columns)
    )
    assert imputed.toArrow().to_pydict() == {
        "x": [1, 3, 2, 2, 2],
        "hopeless": [None] * 5,
    }


def test_correlations_match_pandas_with_missing_values_and_large_offsets(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=400)
    pdf = pd.DataFrame(
        {"a": base, "b": rng.normal(size=400) - base, "c": rng.random(400)}
    )
    pdf = pdf.round(2).mask(rng.random(pdf.shape) < 0.2) * 100
    pdf["constant"] = 0.1
    pdf["constant_beside_a"] = np.where(pdf.a.isna(), rng.random(400), 0.3)
    pdf.loc[3, "c"] = INF
    expected = pdf.corr().abs()

    shifted = pdf.assign(b=pdf.b + 1e12)
    df = make_double_df(spark, **shifted.to_dict("list")).repartition(3)
    pairs = compute_correlations(compute_pairwise_sums(df, df.columns)).collect()
    assert len(pairs) == 10
    for a, b, n_rows, abs_corr in pairs:
        finite_pdf = pdf[[a, b]][np.isfinite(pdf[[a, b]]).all(axis=1)]
        assert n_rows == len(finite_pdf)
        assert abs_corr == (
            None if finite_pdf.nunique().min() < 2 else pytest.approx(expected[a][b])
        )


def test_selection_drops_later_duplicate_column_with_label_and_earlier_without(spark):
    df = make_double_df(
        spark, a=[1, 2, 3, 5], b=[1, 2, 3, 5], flat=[4, 4, 4, 4], y=[0, 0, 1, 1]
    )
    assert select(df, "y").drop_collinear(df).columns == ["a", "flat", "y"]
    assert select(df.drop("y")).fates() == {
        "a": "collinear",
        "b": "kept",
        "flat": "kept",
    }


def test_column_collinear_with_dropped_column_is_also_dropped(spark):
    rng = np.random.default_rng(3)
    signal, noise, unrelated = rng.normal(size=(3, 4000))
    correlated = {
        name: signal + scale * noise
        for name, scale in [("a", 0), ("b", 0.35), ("c", 0.8)]
    }
    selection = select(
        make_double_df(spark, **correlated, d=unrelated, y=signal > 0), "y"
    )
    assert [pair[:2] for pair in selection.collinear_pairs()] == [
        ("a", "b"),
        ("b", "c"),
    ]
    assert selection.fates() == {
        "a": "kept",
        "b": "collinear",
        "c": "collinear",
        "d": "weak",
    }


def test_column_without_finite_quartiles_is_imputed_instead_of_clipped(spark):
    scores = [1, 3, INF, INF, INF, None]
    df = make_double_df(
        spark, customer_id=range(6), credit_score=scores, defaulted=[0, 1] * 3
    )
    _, preprocessed = preprocess(df)
    assert [row.credit_score for row in preprocessed.sort("customer_id").collect()] == [
        1,
        3,
        2,
        2,
        2,
        2,
    ]


def test_weak_features_are_pruned(spark, small_tables):
    correlations = run_sql("target_correlation", small_tables).to_pylist()
    weak = {row["column_name"] for row in correlations if row["is_weak"]}
    pruned = prune_weak_features(spark, small_tables)
    assert pruned.columns == [
        KEY,
        *[name for name in NUMERIC_FEATURES if name not in weak],
        LABEL,
    ]
    columns = [KEY, "credit_score", LABEL]
    expected = run_sql("preprocess_training_set", small_tables).select(columns)
    assert_same_rows(pruned.select(columns), expected)


@pytest.fixture(scope="module")
def trained(spark, small_tables):
    return preprocess(read_model_inputs(spark, small_tables, TRAIN))[0]


def test_preprocessor_save_load_round_trip(spark, trained, tmp_path):
    trained.save(spark, str(tmp_path))
    loaded = Preprocessor.load(spark, str(tmp_path))
    assert loaded == trained and loaded.features == trained.features


def test_single_row_with_missing_columns_is_transformed_without_shuffle(spark, trained):
    df = create_small_df(
        spark, [(1, 9999.0, "x")], f"{KEY} bigint, credit_score double, extra string"
    )
    preprocessed = trained.transform(df)
    assert preprocessed.columns == [KEY, *trained.features]
    assert (
        preprocessed.first().credit_score == trained.cleaner.fences["credit_score"][1]
    )
    assert "Exchange" not in physical_plan(preprocessed)


def test_align_zero_fills_missing_columns_drops_extras_and_restores_order(
    spark, trained
):
    preprocessed = make_double_df(spark, extra=[5], credit_score=[700]).withColumn(
        KEY, lit(1)
    )
    aligned = trained.align(preprocessed)
    assert aligned.columns == [KEY, *trained.features]
    assert aligned.select("credit_score", "credit_utilization").first() == (700.0, 0.0)


def test_saved_state_applies_training_statistics_to_new_batch(spark, odd_tables):
    def read_numeric_features(bundle):
        wide = read_model_inputs(spark, odd_tables, bundle).select(*NUMERIC_FEATURES)
        return wide.toPandas().astype(float)

    training = read_numeric_features(TRAIN)
    batch = read_numeric_features(SCORE)
    q1 = training.quantile(0.25)
    q3 = training.quantile(0.75)
    fill_values = training.median().to_dict() | {"num_delinquencies_2yrs": 0}

    def clean(pdf):
        pdf = pdf.clip(q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1), axis=1).fillna(
            fill_values
        )
        efficiency = pdf.credit_score / (pdf.credit_utilization + 0.01)
        return pdf.assign(credit_efficiency=efficiency.where(np.isfinite(efficiency)))

    expected = clean(batch).fillna(clean(training).median())
    report = run_sql("feature_selection_report", odd_tables).to_pandas()
    expected[
        expected.columns.intersection(report.column_name[report.fate != "kept"])
    ] = NAN
    actual = preprocess_with_saved_state(spark, odd_tables).select(*expected.columns)
    assert_same_rows(
        actual.toPandas().astype(float).values.tolist(), expected.values.tolist()
    )
