"""Parse, clip, fill and normalize columns. Every step keeps all rows and skips missing columns."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, when
from pyspark.sql.types import DoubleType, StringType

from riskframe.functions.numbers import (
    clip,
    finite,
    binary_label_or_null,
    nan_to_null,
    parse_money,
)
from riskframe.functions.text import NORMALIZERS
from riskframe.operators.frames import (
    columns_of_type,
    unpivot_numeric,
    existing_columns,
)
from riskframe.operators.lookups import join_null_safe, prepare_lookup_table
from riskframe.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    approx_quantiles,
    exact_quantiles,
    with_fences,
)
from riskframe.schema import MONEY_COLUMNS

# Columns where null has a known meaning: a missing delinquency count means zero delinquencies.
CONSTANT_FILLS = {"num_delinquencies_2yrs": 0.0}


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = columns_of_type(df, DoubleType)
    return df.withColumns({name: nan_to_null(col(name)) for name in double_cols})


def parse_numbers(
    df: DataFrame, money_columns: Sequence[str] = MONEY_COLUMNS
) -> DataFrame:
    """Parse currency strings into amounts and replace NaN with null. This is idempotent."""
    unparsed = [
        name for name in columns_of_type(df, StringType) if name in money_columns
    ]
    if not unparsed:
        return replace_nan_with_null(df)
    # Parse all amounts in one loop: per-column parsers generate too much code to compile well.
    parsed = replace_nan_with_null(df).withColumn(
        "_amounts", F.transform(array(*unparsed), parse_money)
    )
    amounts = {name: get("_amounts", idx) for idx, name in enumerate(unparsed)}
    return parsed.withColumns(amounts).drop("_amounts")


def normalize_categories(df: DataFrame) -> DataFrame:
    """Standardize the spellings of loan type, employment type, education and marital status."""
    columns = existing_columns(df, NORMALIZERS)
    return df.withColumns({name: NORMALIZERS[name](col(name)) for name in columns})


def replace_non_finite_with_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns(
        {name: finite(col(name)) for name in existing_columns(df, columns)}
    )


def fill_constants(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls with a fixed value per column. Unlike `fillna`, this never rounds the value."""
    columns = existing_columns(df, fill_values)
    return df.withColumns(
        {name: coalesce(name, lit(fill_values[name])) for name in columns}
    )


def fill_group_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Replace nulls with the column's exact median in the row's group; columns become doubles."""
    median_cols = {name: f"_median_{name}" for name in columns}
    pivot_exprs = [
        F.max(when(col("column_name") == name, col("median"))).alias(alias)
        for name, alias in median_cols.items()
    ]
    medians = exact_quantiles(df, columns, MEDIAN, by).groupBy(*by).agg(*pivot_exprs)
    return (
        join_null_safe(df, prepare_lookup_table(medians), by, "left")
        .withColumns(
            {name: coalesce(name, alias) for name, alias in median_cols.items()}
        )
        .select(df.columns)
    )


def clip_and_fill_approx(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Clip and impute using each group's approximate IQR fences and medians, computed in one pass.

    Returns long format: the passthrough columns, `column_name`, `raw_value` and `cleaned`.
    """
    estimates = prepare_lookup_table(
        with_fences(approx_quantiles(df, columns, QUARTILES, by))
    )
    passthrough_cols = df.drop(*columns).columns
    value, median = col("value"), col("median")
    cleaned = coalesce(clip(value, col("lower_fence"), col("upper_fence")), median)
    long_df = unpivot_numeric(df, columns, passthrough_cols)
    return join_null_safe(long_df, estimates, [*by, "column_name"], "left").select(
        *passthrough_cols,
        "column_name",
        value.alias("raw_value"),
        when(median.isNotNull(), cleaned).alias("cleaned"),
    )


@dataclass(frozen=True)
class Cleaner:
    """Outlier fences and fill values, fitted on one table and applicable to any batch or stream."""

    columns: list[str]
    fences: dict[str, list[float]]
    fills: dict[str, float]
    label: str | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label: str | None = None,
        skip_zero_iqr: bool = False,
    ) -> "Cleaner":
        """Compute the exact IQR fences and medians of parsed numeric columns.

        A column with zero IQR is clipped to a constant, unless `skip_zero_iqr` is set. The `label`
        is never clipped; unknown labels are imputed with the median of known labels, rounded down.
        """
        quantile_cols = list(columns)
        if label:
            df = df.withColumn(label, binary_label_or_null(col(label)))
            quantile_cols.append(label)
        fences, fill_values = {}, {}
        # Clipping does not affect the median, so one quantile computation provides it as well.
        for stats in with_fences(
            exact_quantiles(df, quantile_cols, QUARTILES)
        ).collect():
            name = stats.column_name
            if stats.median is not None:
                fill_values[name] = (
                    math.floor(stats.median) if name == label else stats.median
                )
            skip_clipping = name == label or (skip_zero_iqr and stats.q1 == stats.q3)
            if stats.q1 is not None and not skip_clipping:
                fences[name] = [stats.lower_fence, stats.upper_fence]
        fill_values |= {
            name: value for name, value in CONSTANT_FILLS.items() if name in columns
        }
        return cls(list(columns), fences, fill_values, label)

    def clip(self, df: DataFrame) -> DataFrame:
        """Cast the columns to double and clip them to their fences, preserving nulls."""
        exprs = {
            name: col(name).cast("double")
            for name in existing_columns(df, self.columns)
        }
        for name in existing_columns(df, self.fences):
            exprs[name] = clip(exprs[name], *self.fences[name])
        return df.withColumns(exprs)

    def transform(self, df: DataFrame) -> DataFrame:
        """Clip outliers, then impute missing values and unknown labels."""
        if self.label in df.columns:
            df = df.withColumn(self.label, binary_label_or_null(col(self.label)))
        return fill_constants(self.clip(df), self.fills)


def compute_finite_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the exact median of each column's finite values, or None if it has none."""
    if not columns:
        return {}
    median_rows = exact_quantiles(
        replace_non_finite_with_null(df, columns), columns, MEDIAN
    ).collect()
    return dict.fromkeys(columns) | {row.column_name: row.median for row in median_rows}


def impute_non_finite(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Replace null, NaN and infinite values with the medians from `compute_finite_medians`."""
    return fill_constants(replace_non_finite_with_null(df, list(medians)), medians)
