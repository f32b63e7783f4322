"""Streaming jobs over the source tables."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, greatest, least, struct, when

from riskframe.functions.features import build_derived_features
from riskframe.operators.cleaning import (
    Cleaner,
    compute_finite_medians,
    parse_numbers,
    impute_non_finite,
)
from riskframe.operators.frames import union_all
from riskframe.schema import (
    BUNDLE,
    CUSTOMER_KEYS,
    EXTRACTED_AT,
    FINANCIAL_RATIOS,
    KEY,
    SCORE,
    SOURCES,
    TRAIN,
    Source,
)
from riskframe.sources.tables import read_source, stream_table
from riskframe.storage import (
    VersionedFolder,
    materialize,
    new_shared_path,
    read_json,
    write_json,
)
from riskframe.streaming.runner import run_available_now, upsert_streaming_aggregate

FINANCIAL_COLUMNS = list(FINANCIAL_RATIOS.columns)


def stream_upsert_financials(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest parsed financial record; late older rows never overwrite it."""
    parsed_df = parse_numbers(
        _stream_source(spark, data_dir, FINANCIAL_RATIOS).dropna(subset=KEY)
    )
    latest_df = parsed_df.groupBy(CUSTOMER_KEYS).agg(
        F.max(struct(EXTRACTED_AT, *FINANCIAL_COLUMNS)).alias("latest"),
        count("*").alias("n_rows"),
    )
    fields = [f"latest.{name}" for name in (*FINANCIAL_COLUMNS, EXTRACTED_AT)]
    flattened_df = latest_df.select(*CUSTOMER_KEYS, *fields, "n_rows")
    return upsert_streaming_aggregate(
        flattened_df, CUSTOMER_KEYS, work_dir or new_shared_path(spark, "financials")
    )


def stream_assemble_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each customer's missing sources and when the customer was first present in all six."""
    events_df = union_all(
        _stream_source(spark, data_dir, source).select(
            *CUSTOMER_KEYS, col(EXTRACTED_AT).alias(source.name)
        )
        for source in SOURCES
    )
    first_seen = {source.name: F.min(source.name) for source in SOURCES}
    n_sources = sum(
        timestamp.isNotNull().cast("int") for timestamp in first_seen.values()
    )
    missing_sources = [
        when(timestamp.isNull(), name) for name, timestamp in first_seen.items()
    ]
    status_df = (
        events_df.dropna(subset=KEY)
        .groupBy(CUSTOMER_KEYS)
        .agg(
            n_sources.alias("n_sources"),
            concat_ws(",", *missing_sources).alias("missing_sources"),
            least(*first_seen.values()).alias("first_at"),
            when(n_sources == len(SOURCES), greatest(*first_seen.values())).alias(
                "complete_at"
            ),
        )
    )
    return upsert_streaming_aggregate(
        status_df, CUSTOMER_KEYS, work_dir or new_shared_path(spark, "customers")
    )


def stream_clean_financials(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean the scoring bundle's financial records as they arrive, and add derived features.

    Statistics are fitted on the training records in the first run and reused in later runs.
    """
    folder = work_dir or new_shared_path(spark, "clean-financials")
    stats_versions = VersionedFolder(spark, f"{folder}/statistics")
    if not stats_versions.complete():
        with stats_versions.writing() as path:
            write_json(
                spark, f"{path}/statistics.json", _fit_statistics(spark, data_dir)
            )
    stats = read_json(spark, f"{stats_versions.latest()}/statistics.json")

    stream_df = _stream_source(spark, data_dir, FINANCIAL_RATIOS).filter(
        col(BUNDLE) == SCORE
    )
    parsed_df = parse_numbers(stream_df.select(KEY, *FINANCIAL_COLUMNS))
    cleaned_df = Cleaner(**stats["cleaner"]).transform(parsed_df)
    features_df = impute_non_finite(
        cleaned_df.withColumns(build_derived_features(FINANCIAL_COLUMNS)),
        stats["repairs"],
    )
    run_available_now(
        features_df.writeStream.format("parquet").option("path", f"{folder}/table"),
        folder,
    )
    return spark.read.schema(features_df.schema).parquet(f"{folder}/table")


def _fit_statistics(spark: SparkSession, data_dir: str) -> dict:
    train_df = read_source(spark, data_dir, FINANCIAL_RATIOS, TRAIN).select(
        FINANCIAL_COLUMNS
    )
    train_df = materialize(parse_numbers(train_df))
    cleaner = Cleaner.fit(train_df, FINANCIAL_COLUMNS)
    features = build_derived_features(FINANCIAL_COLUMNS)
    medians = compute_finite_medians(
        cleaner.transform(train_df).withColumns(features), list(features)
    )
    return {"cleaner": asdict(cleaner), "repairs": medians}


def _stream_source(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    return stream_table(spark, data_dir, source.name).withColumnRenamed(source.key, KEY)
