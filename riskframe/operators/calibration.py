"""Isotonic calibration: a non-decreasing mapping from scores to observed default rates.

Uses the pool adjacent violators algorithm (PAVA), whose result is independent of merge order.
Tasks therefore pool within score ranges first, and only each group's few remaining pools are
merged in a single task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lead,
    least,
    lit,
    row_number,
    sequence,
    stack,
    when,
)

from riskframe.operators.lookups import join_null_safe, prepare_lookup_table
from riskframe.operators.ranges import RANGE_ID, compute_range_bounds, with_range_id
from riskframe.storage import materialize

# Equal-width buckets for the range join: a prediction is only compared to segments in its bucket.
_N_PROB_BUCKETS = 1024


def fit_isotonic(scores: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Fit isotonic regression per group, returning `low` to `high` pools with `calibrated_prob`.

    Only rows whose `label` is 0 or 1 are used. The result is the non-decreasing mapping of `prob`
    that minimizes their squared error.
    """
    points = materialize(
        scores.filter(col(label).isin(0, 1))
        .groupBy(*by, col("prob").alias("low"))
        .agg(count("*").alias("n_rows"), F.sum(label).alias("n_defaults"))
        .withColumn("high", col("low"))
    )
    bucketed = with_range_id(points, "low", compute_range_bounds(points, "low"))
    partial_pools = bucketed.groupBy(*by, RANGE_ID).applyInArrow(
        _pool_adjacent_violators, bucketed.schema
    )
    pools = (
        partial_pools.groupBy(*by)
        .applyInArrow(_pool_adjacent_violators, bucketed.schema)
        .drop(RANGE_ID)
    )
    return pools.withColumn("calibrated_prob", col("n_defaults") / col("n_rows"))


def calibrate(
    predictions: DataFrame, mapping: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add `calibrated_prob` to rows with `prob` in [0, 1]; null for groups without a mapping.

    Values are linearly interpolated between pools and clamped beyond the first and last pool.
    """
    segments = _build_linear_segments(mapping, by)
    buckets = explode(
        sequence(_prob_bucket(col("_from")), _prob_bucket(least("_until", lit(1.0))))
    )
    prob = col("prob")
    start = col("_from")
    end = col("_until")
    joined = join_null_safe(
        predictions.withColumn("_cell", _prob_bucket(prob)),
        prepare_lookup_table(segments.withColumn("_cell", buckets)),
        [*by, "_cell"],
        "left",
        (start <= prob) & (prob < end),
    )
    interpolated = col("_value") + col("_rise") * ((prob - start) / (end - start))
    return joined.select(*predictions.columns, interpolated.alias("calibrated_prob"))


def _prob_bucket(prob: Column) -> Column:
    return floor(prob * _N_PROB_BUCKETS)


def _build_linear_segments(mapping: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert the mapping to segments covering [0, 1]: flat within pools, linear between them."""
    window = Window.partitionBy(*by).orderBy("low")
    value = col("calibrated_prob")
    pools = mapping.select(
        *by,
        when(row_number().over(window) > 1, col("low")).otherwise(0.0).alias("low"),
        "high",
        lead("low", default=2.0).over(window).alias("next_low"),
        value.alias("_value"),
        coalesce(lead(value).over(window) - value, lit(0.0)).alias("step"),
    )
    segment_pair = stack(lit(2), "low", "high", lit(0.0), "high", "next_low", "step")
    segments = pools.select(
        *by, "_value", segment_pair.alias("_from", "_until", "_rise")
    )
    return segments.filter("_from < _until")


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    pools, merged = pools.sort_by("low"), []
    counts = zip(pools["n_rows"].to_pylist(), pools["n_defaults"].to_pylist())
    for start, (n_rows, n_defaults) in enumerate(counts):
        while merged and merged[-1][2] * n_rows >= n_defaults * merged[-1][1]:
            start, prev_rows, prev_defaults = merged.pop()
            n_rows = n_rows + prev_rows
            n_defaults = n_defaults + prev_defaults
        merged.append((start, n_rows, n_defaults))
    starts, n_rows, n_defaults = np.array(merged).T.copy()
    upper_bounds = pools["high"].take(np.r_[starts[1:], len(pools)] - 1)
    columns = dict(zip(pools.column_names, pools.take(starts).columns))
    return pa.table(
        columns | {"high": upper_bounds, "n_rows": n_rows, "n_defaults": n_defaults}
    )
