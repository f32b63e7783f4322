"""Readers for the input tables, each stored in one directory as a `<name>.parquet` file or folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.operators.cleaning import parse_numbers
from riskframe.operators.frames import existing_columns
from riskframe.operators.joins import outer_join
from riskframe.schema import BUNDLE, EXTRACTED_AT, FEATURES, KEY, LABEL, SOURCES, Source

DELIVERED_FILES = "delivered_files"
HOLDOUT_SCORES = "holdout_scores"

# Approximate input size per micro-batch, which limits the work lost if a stream is interrupted.
STREAM_BATCH_BYTES = 64 * 1024**3

TABLE_SCHEMAS = {
    **{
        source.name: f"{source.stored_schema}, {BUNDLE} string, {EXTRACTED_AT} timestamp_ntz"
        for source in SOURCES
    },
    DELIVERED_FILES: (
        "file_id bigint, delivery_id bigint, branch_id bigint, bundle string, file_name string, "
        "landed_at timestamp_ntz, file_bytes binary"
    ),
    HOLDOUT_SCORES: (
        "customer_id bigint, scorecard string, fold int, outcome int, prob double, "
        "scored_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving Parquet files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The braces make the path a glob pattern, so the stream also accepts a single file.
    path = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES).parquet(path)


def read_source(
    spark: SparkSession, data_dir: str, source: Source, bundle: str | None = None
) -> DataFrame:
    """Read a source with its key renamed to `customer_id`, optionally filtered to one bundle."""
    df = read_table(spark, data_dir, source.name).withColumnRenamed(source.key, KEY)
    return df if bundle is None else df.filter(col(BUNDLE) == bundle)


def read_sources(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> list[DataFrame]:
    """Read all six sources with `read_source`, in join order."""
    return [read_source(spark, data_dir, source, bundle) for source in SOURCES]


def read_wide(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    bundle: str | None = None,
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """Join the sources into a wide table with parsed numbers, reading and shuffling only `columns`.

    If `bundle` is None, the bundle column is added to the join key and included in the output.
    """
    extra_keys = [BUNDLE] if bundle is None else []
    source_dfs = [read_source(spark, data_dir, source, bundle) for source in sources]
    parsed_dfs = [
        parse_numbers(df.select(*extra_keys, KEY, *existing_columns(df, columns)))
        for df in source_dfs
    ]
    return outer_join(parsed_dfs, KEY, extra_keys)


def read_model_inputs(spark: SparkSession, data_dir: str, bundle: str) -> DataFrame:
    """Read the label and candidate feature columns with `read_wide`."""
    return read_wide(spark, data_dir, [*FEATURES, LABEL], bundle)
