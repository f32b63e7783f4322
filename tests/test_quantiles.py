import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, randn, when

from riskframe.operators import quantiles, ranges
from riskframe.operators.frames import unpivot_numeric, create_small_df
from riskframe.plans.cleaning import approx_clip_and_fill
from riskframe.plans.profiles import approx_fences_and_medians
from riskframe.schema import NUMERIC_COLUMNS, TRAIN
from riskframe.sources.tables import read_table, read_wide
from tests.helpers import assert_same_rows, physical_plan

INF, NAN = math.inf, math.nan


def compute_grouped_quartiles(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_small_df(spark, rows, "name string, x double").repartition(5)
    return quantiles.exact_quantiles(df, ["x"], quantiles.QUARTILES, ["name"])


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.lognormal(0, 4, 5001),
        "crowded": 0.5 + rng.random(3000) * 1e-12,
        "mostly tied": np.r_[np.zeros(4000), rng.normal(size=3002)],
        "one": [3.0],
        None: [1.0, 2.0, 3.0, 100.0],
    }
    expected = [
        (name, "x", len(values), *np.quantile(values, [0.25, 0.5, 0.75]))
        for name, values in groups.items()
    ]
    assert_same_rows(compute_grouped_quartiles(spark, groups), expected)


def test_quantiles_skip_missing_values_and_rank_infinities_as_extremes(spark):
    groups = {
        "some": [-INF, 1.0, 2.0, 3.0, INF, NAN, None],
        "many": [1.0, 2.0, INF, INF],
        "both": [-INF, INF],
        "none": [NAN, None],
    }
    assert_same_rows(
        quantiles.with_fences(compute_grouped_quartiles(spark, groups)).drop(
            "column_name"
        ),
        [
            ("some", 5, 1.0, 2.0, 3.0, -5.0, 9.0),
            ("many", 4, None, INF, None, None, None),
            ("both", 2, None, None, None, None, None),
        ],
    )


def test_range_sizes_stay_small_for_columns_of_different_scales(spark):
    columns = {f"x{n}": exp(randn(n)) * 3.0**n - n for n in range(36)}
    df = spark.range(60_000).withColumns(columns)
    bounds = ranges.compute_range_bounds_by_column(df, list(columns))
    bucketed = ranges.with_range_id_by_column(unpivot_numeric(df, columns), bounds)
    assert (
        bucketed.groupBy("column_name", ranges.RANGE_ID)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 650
    )
    pdf = bucketed.where("column_name = 'x35'").toPandas()
    assert (
        pdf[ranges.RANGE_ID] == np.searchsorted(bounds["x35"], pdf.value, "right")
    ).all()


def test_multi_column_quantiles_are_computed_without_unpivoting(spark):
    columns = {f"x{n}": F.round(randn(10 * n) * n, n % 3) for n in range(36)}
    df = spark.range(5000).withColumns(columns).drop("id")
    actual = quantiles.exact_quantiles(df, list(columns), quantiles.QUARTILES)
    assert "Expand" not in physical_plan(actual)
    quartiles = df.toPandas().quantile([0.25, 0.5, 0.75])
    assert_same_rows(actual, [(name, 5000, *quartiles[name]) for name in columns])


def test_partial_counts_read_all_columns_from_one_array(spark):
    df = spark.range(9).selectExpr("nullif(id % 2, 0) g", "id x", "nullif(-id, -8) y")
    bounds = {"x": [2.0, 4.0, 5.0, 7.0], "y": [-3.0]}
    counts = quantiles._compute_partial_counts(df.coalesce(1), ["g"], bounds)
    assert (
        re.search(r"MapInArrow .*?\((.*?)\)", physical_plan(counts))[1].count("#") == 2
    )
    expected_x = [(None, n, 1, "x") for n in range(5)] + [
        (1, n, 1, "x") for n in (0, 1, 3, 4)
    ]
    assert_same_rows(
        counts, expected_x + [(g, n, 2, "y") for g in (None, 1) for n in (0, 1)]
    )


def test_empty_input_returns_no_quantiles(spark):
    empty_df = create_small_df(spark, [], "x int")
    assert quantiles.exact_quantiles(empty_df, ["x"], quantiles.MEDIAN).isEmpty()


def test_ranges_stay_balanced_for_clustered_values(spark):
    clustered = when(col("id") % 3 == 0, 0.5 + col("id") * 1e-15).otherwise(col("id"))
    df = spark.range(60_000).withColumn("x", clustered)
    sizes = (
        ranges.with_range_id(df, "x", ranges.compute_range_bounds(df, "x"))
        .groupBy(ranges.RANGE_ID)
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < 2 * 60_000 / ranges.MIN_RANGES


def test_running_totals_match_python_reference(spark):
    rows, expected = [], []
    for group, size in [("a", 700), (None, 300), ("b", 1)]:
        counts = [position % 5 for position in range(size)]
        for position, count in enumerate(counts):
            rows.append((group, position - 200, count))
            expected.append((*rows[-1], sum(counts[:position]), sum(counts)))
    df = create_small_df(spark, rows, "g string, at int, n bigint").repartition(4)
    totals = ranges.with_running_totals(df, ["g"], col("at"), ["n"])
    assert_same_rows(totals.select("g", "at", "n", "n_before", "n_total"), expected)


def get_quantile_bounds(values, probability):
    """Return the lower and upper bounds allowed for an approximate quantile of `values`."""
    rank_error = 0.001 + 2 / len(values)
    return np.quantile(
        values, np.clip([probability - rank_error, probability + rank_error], 0, 1)
    )


def test_approx_quartiles_are_within_rank_error(spark, odd_tables):
    wide = read_wide(spark, odd_tables, NUMERIC_COLUMNS, TRAIN).toPandas()
    estimates = approx_fences_and_medians(spark, odd_tables).collect()
    assert sorted(row.column_name for row in estimates) == sorted(NUMERIC_COLUMNS)
    for row in estimates:
        values = wide[row.column_name].astype(float)
        values = values[np.isfinite(values)]
        assert row.n_values == len(values)
        if values.empty:
            assert row[2:] == (None,) * 5
            continue
        for name, probability in quantiles.QUARTILES.items():
            low, high = get_quantile_bounds(values, probability)
            assert low <= row[name] <= high
        assert row.lower_fence == pytest.approx(row.q1 - 3 * (row.q3 - row.q1))
        assert row.upper_fence == pytest.approx(row.q3 + 3 * (row.q3 - row.q1))


def test_approx_clip_and_fill_stays_within_error_bounds(spark, medium_tables):
    cleaned = approx_clip_and_fill(spark, medium_tables).toPandas()
    assert (
        len(cleaned)
        == 11 * read_table(spark, medium_tables, "financial_ratios").count()
    )
    for _, group in cleaned.groupby(["bundle", "column_name"]):
        non_null, missing = (
            group.dropna(subset="raw_value"),
            group[group.raw_value.isna()],
        )
        values = non_null.raw_value[np.isfinite(non_null.raw_value)]
        q1, median, q3 = (
            get_quantile_bounds(values, probability)
            for probability in (0.25, 0.5, 0.75)
        )
        lower, upper = 4 * q1 - 3 * q3[::-1], 4 * q3 - 3 * q1[::-1]
        min_allowed, max_allowed = (
            non_null.raw_value.clip(lower[i], upper[i]) for i in (0, 1)
        )
        assert non_null.cleaned.between(min_allowed - 1e-6, max_allowed + 1e-6).all()
        assert missing.cleaned.nunique() == 1 and missing.cleaned.between(*median).all()
