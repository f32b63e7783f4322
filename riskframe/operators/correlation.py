"""Pairwise Pearson correlation of columns, over the rows where both values are finite.

MLlib's correlation matrix cannot skip missing values, and one SQL aggregate per pair is too wide to
compile. Instead, matrix products reduce each Arrow batch to partial sums, which Spark aggregates.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sqrt, transform, try_divide, when

from riskframe.functions.numbers import finite
from riskframe.operators.frames import to_numeric_array, to_numeric_matrix

_SUM_COLUMNS = ("n", "a", "b", "aa", "bb", "ab")

# Squared deviations below this share of the sum of squares are rounding error in a constant column.
_ROUNDING_ERROR = 1e-11


def compute_pairwise_sums(
    df: DataFrame,
    columns: Sequence[str],
    centres: Mapping[str, float] | None = None,
    part: Column | None = None,
) -> DataFrame:
    """Compute partial sums for `compute_correlations` per `part`, `col_a` and subsequent `col_b`.

    `centres` holds a typical value per column, which is subtracted for numerical stability; it
    defaults to approximate medians, computed up front. `part` is a low-cardinality integer column
    that lets callers compute the correlations of several subsets in one pass.
    """
    if centres is None:
        medians = df.approxQuantile(list(columns), [0.5], 0.05)
        centres = {name: median[0] for name, median in zip(columns, medians) if median}
    finite_centres = {
        name: centre for name, centre in centres.items() if math.isfinite(centre)
    }
    shift = np.array([finite_centres.get(name, 0.0) for name in columns])

    part = lit(0) if part is None else part
    sum_fields = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    # The lambda excludes this projection from whole-stage codegen, where many cleaned columns
    # would generate a single method too large for the JVM to compile.
    codegen_barrier = transform(to_numeric_array([]), lambda value: value)
    values = concat(to_numeric_array(columns), codegen_barrier)
    return df.select(part.alias("part"), values.alias("values")).mapInArrow(
        partial(_compute_batch_sums, names=np.array(columns, str), shift=shift),
        f"part int, col_a string, col_b string, {sum_fields}",
    )


def compute_correlations(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `n_rows` and `abs_corr` (null if either column is constant) per group and pair."""
    totals = sums.groupBy(*by, "col_a", "col_b").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )
    n, a, b, aa, bb, ab = map(col, _SUM_COLUMNS)
    abs_corr = finite(
        F.abs(ab - try_divide(a * b, n))
        / _root_sum_squared_deviations(a, aa, n)
        / _root_sum_squared_deviations(b, bb, n)
    )
    return totals.select(
        *by,
        "col_a",
        "col_b",
        n.cast("bigint").alias("n_rows"),
        when(abs_corr > 1, 1.0).otherwise(abs_corr).alias("abs_corr"),
    )


def _compute_batch_sums(
    batches: Iterator[pa.RecordBatch], names: np.ndarray, shift: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each column pair's sums per batch and `part`, over rows where both are finite."""
    a, b = np.triu_indices(len(shift), k=1)
    for batch in batches:
        part_ids = batch["part"].to_numpy(zero_copy_only=False)
        centred = to_numeric_matrix(batch["values"]) - shift
        for part in np.unique(part_ids):
            subset = centred[part_ids == part]
            finite_mask = np.isfinite(subset).astype(float)
            values = np.where(finite_mask, subset, 0.0)
            sums = values.T @ finite_mask
            sums_of_squares = (values**2).T @ finite_mask
            yield pa.record_batch(
                {
                    "part": np.full(len(a), part, dtype=np.int32),
                    "col_a": names[a],
                    "col_b": names[b],
                    "n": (finite_mask.T @ finite_mask)[a, b],
                    "a": sums[a, b],
                    "b": sums[b, a],
                    "aa": sums_of_squares[a, b],
                    "bb": sums_of_squares[b, a],
                    "ab": (values.T @ values)[a, b],
                }
            )


def _root_sum_squared_deviations(
    total: Column, sum_of_squares: Column, n: Column
) -> Column:
    squared_deviations = sum_of_squares - try_divide(total * total, n)
    return when(
        squared_deviations > _ROUNDING_ERROR * sum_of_squares, sqrt(squared_deviations)
    )
