"""Data quality reports. All of them aggregate before they shuffle."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskframe.functions.numbers import finite, binary_label_or_null, parse_money
from riskframe.operators.encoding import unpivot_categories
from riskframe.operators.frames import (
    to_numeric_array,
    to_numeric_matrix,
    create_small_df,
)
from riskframe.operators.joins import count_rows_per_key
from riskframe.operators.metrics import CLASS_NAMES
from riskframe.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    exact_quantiles,
    with_fences,
)
from riskframe.storage import materialize

UNKNOWN_CLASS = "Unknown"

# Values this close to a fence are not outliers, which allows for rounding error in the fence.
_FENCE_TOLERANCE = 1e-9

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def audit_keys(df: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    """Report rows, null, distinct and duplicate keys, duplicate rows and the top key per group."""
    key_counts_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*by, key)
        .agg(F.sum("_copies").alias("rows"), F.count("*").alias("distinct_rows"))
    )
    has_key = col(key).isNotNull()
    count = col("rows")
    top_key, top_count = _mode_and_count(col(key), count)
    return key_counts_df.groupBy(*by).agg(
        F.sum(count).alias("n_rows"),
        _sum_if(~has_key, count).alias("n_null_keys"),
        F.count(key).alias("n_customers"),
        count_if(has_key & (count > 1)).alias("n_repeated_customers"),
        F.sum(count - col("distinct_rows")).alias("n_extra_copies"),
        top_key.alias("top_customer_id"),
        top_count.alias("top_rows"),
    )


def compute_key_coverage(
    sources: Sequence[DataFrame], key: str, by: Sequence[str]
) -> DataFrame:
    """Count keys and their join fan-out per `pattern`, a bitmask of the sources containing a key."""
    key_counts_df = count_rows_per_key(sources, [*by, key]).filter(col(key).isNotNull())
    pattern = array_join(
        transform("counts", lambda n: when(n > 0, "1").otherwise("0")), ""
    )
    return key_counts_df.groupBy(*by, pattern.alias("pattern")).agg(
        F.count("*").alias("n_customers"),
        F.sum("fan_out").alias("n_wide_rows"),
        F.max("fan_out").alias("max_fanout"),
    )


def compute_class_balance(
    sources: Sequence[DataFrame], label: str, key: str
) -> DataFrame:
    """Report each class's row count, percentage and distinct keys in the joined sources.

    Unknown labels form their own class. The join is never executed: a key's row count is the
    product of its per-source counts. Exactly one source must contain the label.
    """
    key_counts_df = _count_joined_rows_per_class(sources, label, key)
    report_rows = []
    for value, name in (*CLASS_NAMES.items(), (None, UNKNOWN_CLASS)):
        in_class = col("class").eqNullSafe(value)
        n_rows = _sum_if(in_class, col("count"))
        report_rows.append(
            struct(
                lit(name).alias("class_name"),
                n_rows.alias("n_rows"),
                try_divide(100 * n_rows, F.sum("count")).alias("pct"),
                count_if(in_class & col(key).isNotNull()).alias("n_customers"),
            )
        )
    return key_counts_df.agg(array(*report_rows).alias("lines")).select(inline("lines"))


def profile_missing_values(
    df: DataFrame,
    columns: Sequence[str],
    numeric_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Report `n_rows`, `n_missing` and, for numeric columns, `median` per group and column.

    `df` should already be materialized.
    """
    null_count_exprs = [count_if(isnull(name)).alias(name) for name in columns]
    null_counts_df = (
        df.groupBy(*by)
        .agg(F.count("*").alias("n_rows"), *null_count_exprs)
        .unpivot([*by, "n_rows"], list(columns), "column_name", "n_missing")
    )
    medians_df = exact_quantiles(df, numeric_cols, MEDIAN, by)
    profile_df = null_counts_df.join(medians_df, [*by, "column_name"], "left")
    return profile_df.select(*by, "column_name", "n_rows", "n_missing", "median")


def profile_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report quartiles, fences and outlier counts per column of a materialized DataFrame."""
    bound_cols = ["q1", "q3", "lower_fence", "upper_fence"]
    count_cols = ["n_values", "n_below", "n_above"]
    quartiles_df = with_fences(exact_quantiles(df, columns, QUARTILES))
    quartiles_df = quartiles_df.select("column_name", *bound_cols)
    quartile_rows = quartiles_df.collect()
    fences = {
        row.column_name: (row.lower_fence, row.upper_fence) for row in quartile_rows
    }
    lower, upper = np.array(
        [fences.get(name, (None, None)) for name in columns], float
    ).T
    batch_counts_df = df.select(to_numeric_array(columns).alias("values")).mapInArrow(
        partial(_count_outliers, columns=list(columns), lower=lower, upper=upper),
        "column_name string, n_values bigint, n_below bigint, n_above bigint",
    )
    bounds_df = create_small_df(
        df.sparkSession, quartile_rows, quartiles_df.schema.toDDL()
    )
    return (
        batch_counts_df.groupBy("column_name")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .join(broadcast(bounds_df), "column_name", "left")
        .select("column_name", "n_values", *bound_cols, "n_below", "n_above")
    )


def audit_money(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, finite, infinite and unparsable values per column, with the top parse failure."""
    text = col("text")
    amount = col("amount")
    count = col("count")
    outcome = (
        when(text.isNull(), "n_null")
        .when(amount.isNull(), "n_failed")
        .when(finite(amount).isNull(), "n_infinite")
        .otherwise("n_finite")
    )
    counts_df = (
        df.unpivot([], list(columns), "column_name", "text")
        .withColumn("amount", parse_money(text))
        .withColumns({"outcome": outcome, "bad": when(amount.isNull(), text)})
        .groupBy("column_name", "outcome", "bad")
        .count()
    )
    outcomes = ("n_null", "n_finite", "n_infinite", "n_failed")
    top_failure, top_count = _mode_and_count(col("bad"), count)
    return counts_df.groupBy("column_name").agg(
        *[_sum_if(col("outcome") == name, count).alias(name) for name in outcomes],
        top_failure.alias("top_failure"),
        top_count.alias("top_failure_rows"),
    )


def compare_categories(
    df: DataFrame, columns: Sequence[str], is_train: Column, is_score: Column
) -> DataFrame:
    """Compare each feature's category counts and shares between the training and scoring data."""
    flagged_df = df.withColumns({"_train": is_train, "_score": is_score}).filter(
        is_train | is_score
    )
    counts_df = materialize(
        unpivot_categories(flagged_df, columns, ["_train", "_score"])
        .groupBy("feature", "category")
        .agg(count_if("_train").alias("n_train"), count_if("_score").alias("n_score"))
    )
    feature_totals_df = counts_df.groupBy("feature").agg(
        F.sum("n_train").alias("all_train"), F.sum("n_score").alias("all_score")
    )
    return counts_df.join(broadcast(feature_totals_df), "feature").select(
        *counts_df.columns,
        try_divide("n_train", "all_train").alias("train_share"),
        try_divide("n_score", "all_score").alias("score_share"),
        (col("n_train") == 0).alias("is_unseen"),
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report exact `n_values` and a HyperLogLog estimate of `n_categories` per string column."""
    text = col("text")
    # Hash the values first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(when(text.isNotNull(), xxhash64(text)), _SKETCH_BITS)
    return (
        df.unpivot([], list(columns), "column_name", "text")
        .groupBy("column_name")
        .agg(
            F.count(text).alias("n_values"),
            hll_sketch_estimate(sketch).alias("n_categories"),
        )
    )


def _count_outliers(
    batches: Iterator[pa.RecordBatch],
    columns: list[str],
    lower: np.ndarray,
    upper: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Count non-null values and outliers per batch and column.

    A missing fence is passed as NaN. As in Spark, a NaN value is greater than any other value.
    """
    for batch in batches:
        values = to_numeric_matrix(batch["values"])
        is_not_null = np.asarray(batch["values"].flatten().is_valid()).reshape(
            values.shape
        )
        is_above = (
            is_not_null & ~(values <= upper + _FENCE_TOLERANCE) & ~np.isnan(upper)
        )
        yield pa.record_batch(
            {
                "column_name": columns,
                "n_values": is_not_null.sum(axis=0),
                "n_below": (values < lower - _FENCE_TOLERANCE).sum(axis=0),
                "n_above": is_above.sum(axis=0),
            }
        )


def _sum_if(condition: Column, count: Column) -> Column:
    return coalesce(F.sum(when(condition, count)), lit(0))


def _mode_and_count(value: Column, count: Column) -> tuple[Column, Column]:
    """Build aggregates for the non-null mode and its count, breaking ties by the smallest value."""
    top = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value.alias("value")))
    )
    return top["value"], coalesce(-top["rank"], lit(0))


def _count_joined_rows_per_class(
    sources: Sequence[DataFrame], label: str, key: str
) -> DataFrame:
    (labeled_df,) = (source for source in sources if label in source.columns)
    classes = (*CLASS_NAMES, None)
    class_dfs = [
        labeled_df.filter(binary_label_or_null(col(label)).eqNullSafe(value))
        for value in classes
    ]
    unlabeled_dfs = [source for source in sources if source is not labeled_df]
    key_counts_df = count_rows_per_key(
        [df.select(key) for df in (*class_dfs, *unlabeled_dfs)], [key]
    )
    counts = [
        col("counts")[index] for index in range(len(classes) + len(unlabeled_dfs))
    ]
    class_counts = counts[: len(classes)]
    unlabeled_counts = counts[len(classes) :]
    # Null keys never match, and keys missing from the labeled source count as the unknown class.
    is_null_key, one = isnull(key), lit(1)
    fan_out = when(is_null_key, one).otherwise(
        math.prod(greatest(n, one) for n in unlabeled_counts)
    )
    class_counts[-1] += when(is_null_key, sum(unlabeled_counts)).otherwise(
        (sum(class_counts) == 0).cast("int")
    )
    class_rows = [
        struct(lit(value).cast("int"), n * fan_out)
        for value, n in zip(classes, class_counts)
    ]
    return key_counts_df.select(
        key, inline(array(*class_rows)).alias("class", "count")
    ).filter("count > 0")
