"""Profiling reports on the sources and the joined data, for review before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit

from riskframe.functions.features import DERIVED_FEATURES, build_derived_features
from riskframe.functions.numbers import finite, binary_label_or_null
from riskframe.operators import profiling
from riskframe.operators.cleaning import Cleaner, normalize_categories
from riskframe.operators.frames import (
    add_missing_report_rows,
    existing_columns,
    union_all,
)
from riskframe.operators.quantiles import (
    QUARTILES,
    approx_quantiles,
    exact_quantiles,
    with_fences,
)
from riskframe.schema import (
    BUNDLE,
    DATA_COLUMNS,
    KEY,
    LABEL,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    SCORE,
    SOURCES,
    TEXT_COLUMNS,
    TEXT_FEATURES,
    TRAIN,
)
from riskframe.sources.tables import read_sources, read_wide
from riskframe.storage import materialize


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, duplicate keys and rows, and the most frequent key per source and bundle."""
    audit_dfs = [
        profiling.audit_keys(df, KEY, [BUNDLE]) for df in read_sources(spark, data_dir)
    ]
    return union_all(
        audit_df.select(lit(source.name).alias("source_name"), "*")
        for source, audit_df in zip(SOURCES, audit_dfs)
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer coverage by source combination, and join fan-out from duplicate keys."""
    return profiling.compute_key_coverage(read_sources(spark, data_dir), KEY, [BUNDLE])


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defaults, non-defaults and unlabeled rows in the joined training data."""
    return profiling.compute_class_balance(
        read_sources(spark, data_dir, TRAIN), LABEL, KEY
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and the imputation median per bundle and column of the joined data."""
    wide_df = materialize(read_wide(spark, data_dir, DATA_COLUMNS))
    return profiling.profile_missing_values(
        wide_df, DATA_COLUMNS, NUMERIC_COLUMNS, [BUNDLE]
    )


def currency_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silent parse failures and the most frequent invalid string per money column."""
    audit_df = union_all(
        profiling.audit_money(source_df, columns)
        for source_df in read_sources(spark, data_dir)
        if (columns := existing_columns(source_df, MONEY_COLUMNS))
    )
    return add_missing_report_rows(audit_df, MONEY_COLUMNS)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact quartiles, IQR fences and outliers for the joined training data."""
    wide_df = materialize(read_wide(spark, data_dir, NUMERIC_COLUMNS, TRAIN))
    return add_missing_report_rows(
        profiling.profile_outliers(wide_df, NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )


def approx_fences_and_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles, medians and IQR fences of the joined training data in a single pass."""
    wide_df = read_wide(spark, data_dir, NUMERIC_COLUMNS, TRAIN)
    estimates_df = with_fences(approx_quantiles(wide_df, NUMERIC_COLUMNS, QUARTILES))
    return add_missing_report_rows(estimates_df, NUMERIC_COLUMNS)


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and scoring category frequencies, flagging categories unseen in training."""
    wide_df = normalize_categories(read_wide(spark, data_dir, TEXT_FEATURES))
    bundle = col(BUNDLE)
    return profiling.compare_categories(
        wide_df, TEXT_FEATURES, bundle == TRAIN, bundle == SCORE
    )


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each stored text column, to size the encodings."""
    estimates_df = union_all(
        profiling.estimate_cardinality(source_df, columns)
        for source_df in read_sources(spark, data_dir)
        if (columns := existing_columns(source_df, TEXT_COLUMNS))
    )
    return add_missing_report_rows(estimates_df, TEXT_COLUMNS)


def risk_by_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rate and median debt burden per loan type in the cleaned training data."""
    input_cols = DERIVED_FEATURES["debt_burden"].inputs
    wide_df = materialize(
        read_wide(spark, data_dir, [*input_cols, "loan_type", LABEL], TRAIN)
    )
    cleaned_df = normalize_categories(
        Cleaner.fit(wide_df, input_cols).transform(wide_df)
    )
    loans_df = cleaned_df.withColumn(
        "debt_burden", finite(build_derived_features(input_cols)["debt_burden"])
    )

    label = binary_label_or_null(col(LABEL))
    rates_df = loans_df.groupBy("loan_type").agg(
        count("*").alias("n_rows"),
        count(label).alias("n_labeled"),
        count_if(label == 1).alias("n_defaults"),
        avg(label).alias("default_rate"),
    )
    medians_df = exact_quantiles(
        loans_df, ["debt_burden"], {"median_debt_burden": 0.5}, ["loan_type"]
    )
    return rates_df.join(
        medians_df.select("loan_type", "median_debt_burden"), "loan_type", "left"
    )
