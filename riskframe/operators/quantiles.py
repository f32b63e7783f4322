"""Exact and approximate quantiles for multiple columns."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    expr,
    greatest,
    percentile_approx,
    when,
)

from riskframe.functions.numbers import finite, nan_to_null
from riskframe.operators.frames import (
    to_numeric_array,
    to_numeric_matrix,
    unpivot_numeric,
)
from riskframe.operators.lookups import join_null_safe, prepare_lookup_table
from riskframe.operators.ranges import (
    RANGE_ID,
    compute_range_bounds_by_column,
    sum_preceding,
    with_range_id_by_column,
)
from riskframe.storage import materialize

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Outlier fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3.0


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `column_name`, `n_values` and the named quantiles per group and non-empty column.

    Quantiles are linearly interpolated. Null and NaN are skipped; infinities sort at the ends.

    Spark's `percentile` collects a column's values in one task. This instead buckets each column
    into ranges and counts their values, then shuffles and sorts only the ranges that contain a
    quantile. It scans `df` four times, so materialize it first if it is expensive to compute.
    """
    bounds = compute_range_bounds_by_column(df, columns)
    group_keys = [*by, "column_name"]

    group_window = Window.partitionBy(*group_keys)
    total_count = F.sum("count").alias("count")
    range_counts = (
        _compute_partial_counts(df, by, bounds)
        .groupBy(*group_keys, RANGE_ID)
        .agg(total_count)
    )
    range_counts = range_counts.withColumns(
        {
            "rank": sum_preceding("count", group_window.orderBy(RANGE_ID)),
            "n_values": F.sum("count").over(group_window),
        }
    )
    contains_quantile = greatest(
        *[
            has_rank
            for p in quantiles.values()
            for has_rank in _contains_neighbour_ranks(p)
        ]
    )
    target_ranges = range_counts.filter(contains_quantile).drop("count")
    # Without groups, there are at most two ranges per column and quantile, so broadcasting is safe.
    target_ranges = (
        prepare_lookup_table(target_ranges)
        if by
        else broadcast(materialize(target_ranges))
    )
    ranges_by_column = (
        target_ranges.groupBy("column_name").agg(collect_set(RANGE_ID)).collect()
    )
    value_counts = with_range_id_by_column(
        _compute_partial_counts(df, by, bounds, dict(ranges_by_column)), bounds
    )

    range_window = Window.partitionBy(*group_keys, RANGE_ID).orderBy("value")
    return (
        join_null_safe(value_counts, target_ranges, [*group_keys, RANGE_ID], "inner")
        .groupBy(*group_keys, RANGE_ID, "n_values", "rank", "value")
        .agg(total_count)
        .withColumn("rank", col("rank") + sum_preceding("count", range_window))
        .groupBy(*group_keys, "n_values")
        .agg(*[_interpolate(p).alias(name) for name, p in quantiles.items()])
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate `exact_quantiles` in one pass, within `rank_error`, using finite values only.

    A column without finite values keeps its row, with null quantiles.
    """
    value = finite(col("value"))
    estimates = percentile_approx(
        value, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        unpivot_numeric(df, columns, by)
        .groupBy(*by, "column_name")
        .agg(
            count(value).alias("n_values"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def with_fences(
    quartiles: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add `lower_fence` and `upper_fence`. If `q1` or `q3` is not finite, set all four to null."""
    q1, q3 = col("q1"), col("q3")
    both_finite = finite(q1).isNotNull() & finite(q3).isNotNull()
    margin = iqr_multiplier * (q3 - q1)
    columns = {
        "q1": q1,
        "q3": q3,
        "lower_fence": q1 - margin,
        "upper_fence": q3 + margin,
    }
    return quartiles.withColumns(
        {name: when(both_finite, value) for name, value in columns.items()}
    )


def _compute_partial_counts(
    df: DataFrame,
    by: Sequence[str],
    cuts: Mapping[str, Sequence[float]],
    within: Mapping[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Compute partial counts per group and column, by range or by value in the `within` ranges.

    The search is vectorized over Arrow batches; unpivoting to one row per value is much slower.
    """
    key_expr = f"0L AS {RANGE_ID}" if within is None else "0D AS value"
    schema = (
        df.select(*by)
        .selectExpr("*", key_expr, "0L AS count", "'' AS column_name")
        .schema
    )
    count_fn = partial(_compute_batch_counts, by=list(by), cuts=cuts, within=within)
    return df.select(*by, to_numeric_array(list(cuts)).alias("_values")).mapInArrow(
        count_fn, schema
    )


def _compute_batch_counts(
    batches: Iterator[pa.RecordBatch],
    by: list[str],
    cuts: Mapping[str, Sequence[float]],
    within: Mapping[str, Sequence[int]] | None,
) -> Iterator[pa.RecordBatch]:
    output_columns = [
        *by,
        RANGE_ID if within is None else "value",
        "count",
        "column_name",
    ]
    for batch in batches:
        group_ids = _first_row_index_by_group(batch, by)
        partial_counts = []
        for name, values in zip(cuts, to_numeric_matrix(batch["_values"]).T.copy()):
            if within is None:
                row_indices = np.flatnonzero(~np.isnan(values))
                uniques = np.arange(len(cuts[name]) + 1)
                codes = _find_range_indices(values[row_indices], cuts[name])
            else:
                row_indices = np.flatnonzero(
                    _is_in_ranges(values, cuts[name], within.get(name, []))
                )
                encoded = pa.array(values[row_indices]).dictionary_encode()
                uniques = encoded.dictionary.to_numpy()
                codes = encoded.indices.to_numpy()
            composite_keys, counts = np.unique(
                group_ids[row_indices] * len(uniques) + codes, return_counts=True
            )
            first_row_indices, codes = np.divmod(composite_keys, len(uniques))
            partial_counts.append(
                (
                    first_row_indices,
                    uniques[codes],
                    counts,
                    np.full(len(composite_keys), name, object),
                )
            )
        first_row_indices, *output_arrays = map(np.concatenate, zip(*partial_counts))
        if len(first_row_indices):
            yield pa.record_batch(
                [*(batch[key].take(first_row_indices) for key in by), *output_arrays],
                output_columns,
            )


def _first_row_index_by_group(batch: pa.RecordBatch, by: list[str]) -> np.ndarray:
    """Map each row to the index of the first row in its group."""
    first_row_indices = np.zeros(len(batch), np.int64)
    if by:
        indexed = pa.table(batch.select(by)).append_column(
            "_row", [np.arange(len(batch))]
        )
        grouped = indexed.group_by(by, use_threads=False)
        groups = grouped.aggregate(
            [("_row", "list"), ("_row", "min"), ("_row", "count")]
        )
        row_indices = groups["_row_list"].combine_chunks().flatten().to_numpy()
        first_row_indices[row_indices] = (
            groups["_row_min"].to_numpy().repeat(groups["_row_count"].to_numpy())
        )
    return first_row_indices


def _find_range_indices(values: np.ndarray, cuts: Sequence[float]) -> np.ndarray:
    """Return each value's range index, which is the number of bounds at or below it.

    Each binary search step is vectorized over all values, which is faster than `np.searchsorted`.
    """
    n_steps = len(cuts).bit_length()
    range_ids = np.zeros(len(values), np.intp)
    padded_bounds = np.r_[cuts, np.full(2**n_steps - len(cuts), np.nan)]
    for step in (2**n for n in reversed(range(n_steps))):
        in_upper_half = (
            padded_bounds[step - 1 :: 2 * step].take(range_ids, mode="wrap") <= values
        )
        range_ids += range_ids
        range_ids += in_upper_half
    return range_ids


def _is_in_ranges(
    values: np.ndarray, cuts: Sequence[float], range_ids: Sequence[int]
) -> np.ndarray:
    # `value >= NaN` is always false in NumPy, so the last range includes infinity.
    bounds = [-np.inf, *cuts, np.nan]
    mask = np.zeros(len(values), bool)
    for range_id in range_ids:
        mask |= (values >= bounds[range_id]) & ~(values >= bounds[range_id + 1])
    return mask


def _contains_neighbour_ranks(probability: float) -> tuple[Column, Column]:
    """Check whether the quantile's floor and ceiling ranks each fall in `[rank, rank + count)`."""
    position = f"double({probability}) * (n_values - 1)"
    between_clause = "BETWEEN rank AND rank + count - 1"
    return expr(f"floor({position}) {between_clause}"), expr(
        f"ceil({position}) {between_clause}"
    )


def _interpolate(probability: float) -> Column:
    lower, upper = (
        F.max(when(has_rank, col("value")))
        for has_rank in _contains_neighbour_ranks(probability)
    )
    weight = probability * (col("n_values") - 1) % 1
    interpolated = nan_to_null((1 - weight) * lower + weight * upper)
    return when(lower == upper, lower).otherwise(interpolated)
