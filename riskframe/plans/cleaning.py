"""Jobs that each apply one cleaning step without dropping rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.operators import cleaning
from riskframe.schema import (
    BUNDLE,
    CREDIT_HISTORY,
    DEMOGRAPHICS,
    FINANCIAL_RATIOS,
    KEY,
    LABEL,
    LOAN_DETAILS,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    TRAIN,
    Source,
)
from riskframe.sources.tables import read_source, read_wide
from riskframe.storage import materialize


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the financial records' currency columns as numbers; invalid amounts become null."""
    currency_columns = [
        name for name in FINANCIAL_RATIOS.columns if name in MONEY_COLUMNS
    ]
    return _read_parsed_source(spark, data_dir, FINANCIAL_RATIOS).select(
        BUNDLE, KEY, *currency_columns
    )


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the joined training data to three interquartile ranges beyond the quartiles."""
    wide_df = materialize(read_wide(spark, data_dir, [*NUMERIC_COLUMNS, LABEL], TRAIN))
    return cleaning.Cleaner.fit(wide_df, NUMERIC_COLUMNS).clip(wide_df)


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing credit history values: 0 for delinquencies, the bundle median otherwise."""
    parsed_df = _read_parsed_source(spark, data_dir, CREDIT_HISTORY)
    filled_df = cleaning.fill_constants(parsed_df, cleaning.CONSTANT_FILLS)
    median_columns = [
        name for name in CREDIT_HISTORY.columns if name not in cleaning.CONSTANT_FILLS
    ]
    return cleaning.fill_group_medians(filled_df, median_columns, [BUNDLE])


def repair_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing and infinite financial values with the bundle's median of finite values."""
    columns = list(FINANCIAL_RATIOS.columns)
    df = materialize(
        cleaning.replace_non_finite_with_null(
            _read_parsed_source(spark, data_dir, FINANCIAL_RATIOS), columns
        )
    )
    return cleaning.fill_group_medians(df, columns, [BUNDLE])


def approx_clip_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and cleaned financial values, using approximate per-bundle fences and medians."""
    df = _read_parsed_source(spark, data_dir, FINANCIAL_RATIOS)
    return cleaning.clip_and_fill_approx(df, list(FINANCIAL_RATIOS.columns), [BUNDLE])


def normalize_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized type of each loan."""
    loans = read_source(spark, data_dir, LOAN_DETAILS)
    raw_loan_type = col("loan_type").alias("raw_loan_type")
    return cleaning.normalize_categories(
        loans.select(BUNDLE, KEY, raw_loan_type, "loan_type")
    )


def normalize_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each applicant's employment type, education and marital status."""
    applicants = cleaning.normalize_categories(
        read_source(spark, data_dir, DEMOGRAPHICS)
    )
    return applicants.select(
        BUNDLE, KEY, "employment_type", "education", "marital_status"
    )


def _read_parsed_source(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    df = read_source(spark, data_dir, source).select(BUNDLE, KEY, *source.columns)
    return cleaning.parse_numbers(df)
