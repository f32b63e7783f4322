"""Range partitioning for ordered computations over large groups.

A window sorts each group in one task. Here the sort column is first split into ranges of similar
size, each range is sorted separately, and per-range totals provide the offsets between them. Range
bounds are approximate, but they only affect load balancing: results are always exact.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, first, get, lit

from riskframe.operators.frames import create_small_df, union_all
from riskframe.storage import materialize

RANGE_ID = "_range"

MIN_RANGES = 160

_SAMPLED_VALUES_PER_RANGE = 64
_MAX_SAMPLED_VALUES = 8_000_000
_MAX_SAMPLE_FRACTION = 0.2


def choose_range_count(df: DataFrame) -> int:
    """Return a range count that keeps ranges no larger than a typical shuffle partition."""
    return max(
        MIN_RANGES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def compute_range_bounds(df: DataFrame, column: str) -> list[float]:
    """Return ascending bounds that split a numeric column into ranges of similar size.

    Like Spark's range partitioner, this uses a sample of bounded size. A value frequent enough to
    fill several ranges becomes one of the bounds.
    """
    return compute_range_bounds_by_column(df, [column])[column]


def compute_range_bounds_by_column(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[float]]:
    """Compute the range bounds of each column from a single sample."""
    n_ranges = choose_range_count(df)
    sample_size = min(
        n_ranges * _SAMPLED_VALUES_PER_RANGE, _MAX_SAMPLED_VALUES // len(columns)
    )
    fraction = min(_MAX_SAMPLE_FRACTION, sample_size / max(1, df.count()))
    sample = df.select(*columns).sample(fraction=fraction, seed=0).toArrow()
    bounds = {}
    for name, column in zip(columns, sample.columns):
        values = column.to_numpy().astype(float)
        values = np.sort(values[np.isfinite(values)])
        bounds[name] = np.unique(values[:: len(values) // n_ranges + 1]).tolist() or [
            0.0
        ]
    return bounds


def with_range_id(df: DataFrame, column: str, cuts: Sequence[float]) -> DataFrame:
    """Add `RANGE_ID`, the number of bounds in `cuts` at or below the column's value."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *cuts, math.inf],
        inputCol=column,
        outputCol=RANGE_ID,
        handleInvalid="keep",
    )
    return bucketizer.transform(df).withColumn(RANGE_ID, col(RANGE_ID).cast("int"))


def with_range_id_by_column(
    df: DataFrame, cuts: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add `RANGE_ID` to unpivoted (`column_name`, `value`) rows, using each column's own bounds.

    The bounds are flattened into one array and padded with NaN, which Spark orders above every
    number. Each binary search step is a projection, so the whole search runs as generated code.
    """
    n_steps = max(map(len, cuts.values())).bit_length()
    padded_bounds = [
        bound
        for bounds in cuts.values()
        for bound in [*bounds, *[math.nan] * (2**n_steps - len(bounds))]
    ]
    # Unlike a literal, a scalar subquery keeps the array out of the plan, which is printed often.
    bounds_array = create_small_df(
        df.sparkSession, [[padded_bounds]], "cuts array<double>"
    ).scalar()
    offset = (
        array_position(lit(list(cuts)), col("column_name")).cast("int") - 1
    ) * 2**n_steps
    df = df.withColumn(RANGE_ID, offset)
    index = col(RANGE_ID)
    for step in (2**n for n in reversed(range(n_steps))):
        in_upper_half = get(bounds_array, index + step - 1) <= col("value")
        df = df.withColumn(RANGE_ID, index + in_upper_half.cast("int") * step)
    return df.withColumn(RANGE_ID, index % 2**n_steps)


def sum_preceding(column: str, window: WindowSpec) -> Column:
    """Sum `column` over the preceding rows of an ordered window, returning 0 for the first row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Column, counts: Sequence[str]
) -> DataFrame:
    """Add `<count>_before` (sum of preceding rows) and `<count>_total` (group sum) for each count.

    `order` must be numeric and unique within each group, so aggregate ties beforehand.
    """
    materialized_df = materialize(df.withColumn("_order", order))
    bucketed_df = with_range_id(
        materialized_df, "_order", compute_range_bounds(materialized_df, "_order")
    )
    return with_partitioned_running_totals(
        bucketed_df, by, [RANGE_ID], "_order", counts
    ).drop("_order", RANGE_ID)


def with_partitioned_running_totals(
    df: DataFrame,
    by: Sequence[str],
    partition_keys: Sequence[str],
    order: str,
    counts: Sequence[str],
) -> DataFrame:
    """Add running totals to pre-partitioned groups, ordered by `partition_keys`, then `order`."""
    group_window = Window.partitionBy(*by)
    partition_sums = df.groupBy(*by, *partition_keys).agg(
        *[F.sum(name).alias(name) for name in counts]
    )
    # Prepend an offset row to each partition, holding the sums of all preceding partitions.
    offsets_df = partition_sums.select(
        *by,
        *partition_keys,
        *[
            sum_preceding(name, group_window.orderBy(*partition_keys)).alias(name)
            for name in counts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in counts],
        lit(True).alias("_opens"),
    )
    partition_window = Window.partitionBy(*by, *partition_keys).orderBy(
        col("_opens").asc_nulls_last(), order
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_sums = {
        f"{name}_before": sum_preceding(name, partition_window) for name in counts
    }
    totals = {
        f"{name}_total": first(f"{name}_total").over(running_window) for name in counts
    }
    totals_df = union_all([df, offsets_df]).withColumns(preceding_sums | totals)
    return totals_df.filter(col("_opens").isNull()).drop("_opens")
