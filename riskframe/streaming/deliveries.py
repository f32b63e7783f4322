"""Streaming jobs that ingest and score delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from riskframe.functions.decisions import DEFAULT_THRESHOLD
from riskframe.model.scorer import Scorer
from riskframe.operators.frames import union_all
from riskframe.operators.lookups import prepare_lookup_table
from riskframe.operators.upserts import VERSION, UpsertTable
from riskframe.plans.prediction import save_final_model
from riskframe.schema import BUNDLE, KEY, SCORE, SOURCES
from riskframe.session import run_concurrently
from riskframe.sources.files import (
    summarize_files,
    join_records,
    select_quarantined_records,
    read_records,
    select_source_records,
)
from riskframe.sources.tables import DELIVERED_FILES, stream_table
from riskframe.storage import VersionedFolder, materialize, new_shared_path
from riskframe.streaming.runner import run_available_now

FILES_TABLE = "files"
QUARANTINE_TABLE = "quarantine"


def stream_ingest_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each file's records to its source table exactly once, and return an ingestion report.

    Each micro-batch commits atomically across the six source tables, file table and quarantine.
    """
    folder = work_dir or new_shared_path(spark, "ingested")
    batches = VersionedFolder(spark, f"{folder}/batches")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batches.has(batch_id):
            with batches.writing(batch_id) as path:
                _write_tables(read_records(batch_df), path)

    stream_df = stream_table(spark, data_dir, DELIVERED_FILES)
    run_available_now(stream_df.writeStream.foreachBatch(append_batch), folder)

    keys_df = union_all(
        read_ingested(spark, folder, s.name).select("file_id", KEY) for s in SOURCES
    )
    counts_df = keys_df.groupBy("file_id").agg(
        count("*").alias("n_rows"), count_distinct(KEY).alias("n_customers")
    )
    report_df = (
        read_ingested(spark, folder, FILES_TABLE)
        .join(counts_df, "file_id", "left")
        .fillna(0)
    )
    return report_df.select(
        "file_id",
        BUNDLE,
        "file_name",
        "is_readable",
        "n_rows",
        "n_customers",
        "n_rejected",
    )


def read_ingested(spark: SparkSession, work_dir: str, table: str) -> DataFrame:
    """Read a source table, `FILES_TABLE` or `QUARANTINE_TABLE` from `stream_ingest_deliveries`."""
    batch_paths = VersionedFolder(spark, f"{work_dir}/batches").complete().values()
    return spark.read.parquet(*[f"{path}/{table}" for path in batch_paths])


def stream_score_deliveries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score each new delivery as its files arrive, and rescore it when a file arrives late.

    Uses the scorer saved in `model_dir`. If none is given, the first run trains and saves one.
    """
    folder = work_dir or new_shared_path(spark, "scored-deliveries")
    if model_dir is None:
        model_dir = f"{folder}/model"
        if not VersionedFolder(spark, model_dir).complete():
            save_final_model(spark, data_dir, model_dir)
    scorer = Scorer.load(spark, model_dir)
    batches = VersionedFolder(spark, f"{folder}/batches")
    delivery_index = UpsertTable(
        spark, f"{folder}/landings", ["delivery_id", "batch_id"]
    )
    predictions = UpsertTable(spark, f"{folder}/predictions", ["delivery_id"])

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batches.has(batch_id):
            with batches.writing(batch_id) as path:
                read_records(batch_df).write.parquet(f"{path}/records")
        if not predictions.versions.has(batch_id):
            deliveries_df = batch_df.select(
                "delivery_id", lit(batch_id).alias("batch_id")
            ).distinct()
            delivery_index.upsert(deliveries_df, batch_id)
            records = _read_affected_delivery_records(
                batches, delivery_index.read(), batch_id
            )
            wide_df = join_records(records, ["delivery_id"])
            scored_df = scorer.score(
                wide_df, ["delivery_id", KEY, "credit_score"], threshold
            )
            predictions.upsert(scored_df, batch_id)

    stream_df = stream_table(spark, data_dir, DELIVERED_FILES).filter(
        col(BUNDLE) == SCORE
    )
    run_available_now(stream_df.writeStream.foreachBatch(score_batch), folder)
    return predictions.read().drop(VERSION)


def _write_tables(records: DataFrame, folder: str) -> None:
    tables = {QUARANTINE_TABLE: select_quarantined_records(records)}
    for source in SOURCES:
        source_df = select_source_records(records, source, ["file_id", BUNDLE])
        tables[source.name] = source_df.withColumnRenamed(source.key, KEY)

    def write_table(name: str) -> None:
        tables[name].write.parquet(f"{folder}/{name}")

    try:
        # The first write decodes the files and populates the cache for the remaining writes.
        summarize_files(records.persist()).write.parquet(f"{folder}/{FILES_TABLE}")
        run_concurrently(records.sparkSession, write_table, tables)
    finally:
        records.unpersist()


def _read_affected_delivery_records(
    batches: VersionedFolder, index_df: DataFrame, batch_id: int
) -> DataFrame:
    """Read all records for a batch's deliveries, scanning only the batches that contain them."""
    affected_df = prepare_lookup_table(
        index_df.filter(col("batch_id") == batch_id).select("delivery_id")
    )
    batch_rows = (
        index_df.join(affected_df, "delivery_id", "semi")
        .select("batch_id")
        .distinct()
        .collect()
    )
    batch_ids = {batch_id, *(row.batch_id for row in batch_rows)}
    records = batches.spark.read.parquet(
        *[f"{batches.folder(n)}/records" for n in batch_ids]
    )
    return materialize(records.join(affected_df, "delivery_id", "semi"))
