"""Jobs that ingest the raw files delivered by branches.

Malformed input does not fail a job: rejected lines and unreadable files are recorded, with their
`file_id` and a reason, in the latest version of `quarantine_dir`.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from riskframe import schema
from riskframe.schema import BUNDLE, SOURCES, Source
from riskframe.session import run_concurrently
from riskframe.sources.files import (
    decode_records,
    summarize_files,
    join_records,
    select_quarantined_records,
    read_records,
    select_source_records,
    repartition_for_decoding,
    store_records,
)
from riskframe.sources.inference import describe_fields, typed_rows
from riskframe.sources.tables import DELIVERED_FILES, read_table
from riskframe.storage import VersionedFolder, materialize, new_shared_path


def scan_jsonl(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Read the financial JSON Lines files, parsing currency values as numbers."""
    return scan_source(spark, data_dir, schema.FINANCIAL_RATIOS, quarantine_dir)


def scan_xml(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Read the regional XML files, whose fields may be elements or attributes."""
    return scan_source(spark, data_dir, schema.GEOGRAPHIC_DATA, quarantine_dir)


def scan_parquet(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Read the credit history Parquet files, aligning their differing columns to one schema."""
    return scan_source(spark, data_dir, schema.CREDIT_HISTORY, quarantine_dir)


def scan_csv_demographics(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Read the demographics CSV files, using each file's own header."""
    return scan_source(spark, data_dir, schema.DEMOGRAPHICS, quarantine_dir)


def scan_csv_applications(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Read the application CSV files; the label is null for files without one."""
    return scan_source(spark, data_dir, schema.APPLICATION_METADATA, quarantine_dir)


def scan_xlsx(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of each loan workbook."""
    return scan_source(spark, data_dir, schema.LOAN_DETAILS, quarantine_dir)


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines and unreadable files that scans quarantine, with branch IDs."""
    files = read_table(spark, data_dir, DELIVERED_FILES)
    metadata_columns = ["file_id", "delivery_id", "branch_id", "file_name"]
    quarantined_df = select_quarantined_records(
        read_records(files.select(*metadata_columns, "file_bytes"))
    )
    return quarantined_df.select(*metadata_columns, "status", "reason", "raw")


def load_and_merge_files(
    spark: SparkSession,
    data_dir: str,
    bundle: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Read all delivered files, or one bundle's, and join their records by bundle and customer."""
    files = read_table(spark, data_dir, DELIVERED_FILES)
    if bundle is not None:
        files = files.filter(col(BUNDLE) == bundle)
    return join_records(store_records(read_records(files), quarantine_dir), [BUNDLE])


def validate_deliveries(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Report file counts, record counts and a validation status per delivery and expected file."""
    files = read_table(spark, data_dir, DELIVERED_FILES)
    keys = ["delivery_id", "file_name"]
    file_names = explode(lit([source.file_name for source in SOURCES]))
    expected_df = (
        files.select("delivery_id").distinct().withColumn("file_name", file_names)
    )
    received_df = (
        summarize_files(store_records(read_records(files), quarantine_dir))
        .groupBy(keys)
        .agg(
            count("*").alias("n_files"),
            count_if(~col("is_readable")).alias("n_unreadable"),
            *[
                F.sum(name).alias(name)
                for name in ("n_records", "n_rejected", "n_null_keys")
            ],
        )
    )
    n_readable = col("n_files") - col("n_unreadable")
    status = (
        when(col("n_files") == 0, "missing")
        .when(n_readable == 0, "unreadable")
        .when(n_readable > 1, "resent")
        .when(col("n_rejected") > 0, "partial")
        .otherwise("ok")
    )
    return (
        expected_df.join(received_df, keys, "left")
        .fillna(0)
        .withColumn("status", status)
    )


def infer_source_schemas(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Return each field's counts and inferred type, per bundle and file name.

    No columns or XML row tag are assumed. All discovered fields are cast to their inferred types
    and written to `<bundle>/<source>` tables in a new version of `tables_dir`.
    """
    files = repartition_for_decoding(read_table(spark, data_dir, DELIVERED_FILES))
    sources = [replace(source, row_tag=None) for source in SOURCES]
    records = store_records(
        decode_records(files, sources, declared=False), quarantine_dir
    )
    field_stats = materialize(describe_fields(records, [BUNDLE, "file_name"]))

    def write_table(bundle_and_source: tuple[str, Source]) -> None:
        bundle, source = bundle_and_source
        source_filter = (col(BUNDLE) == bundle) & (col("file_name") == source.file_name)
        typed_df = typed_rows(
            records.filter(source_filter), field_stats.filter(source_filter), source.key
        )
        if typed_df.columns:
            typed_df.write.parquet(f"{path}/{bundle}/{source.name}")

    with VersionedFolder(
        spark, tables_dir or new_shared_path(spark, "inferred")
    ).writing() as path:
        run_concurrently(
            spark, write_table, product((schema.TRAIN, schema.SCORE), sources)
        )
    return field_stats


def scan_source(
    spark: SparkSession,
    data_dir: str,
    source: Source,
    quarantine_dir: str | None = None,
    origin: Sequence[str] = ("file_id", BUNDLE),
) -> DataFrame:
    """Read a source's files as typed records, with the `origin` file metadata columns first."""
    records = read_records(read_table(spark, data_dir, DELIVERED_FILES), [source])
    return select_source_records(store_records(records, quarantine_dir), source, origin)
