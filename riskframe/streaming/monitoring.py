"""Streaming metrics over the prediction log."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from riskframe.functions.decisions import (
    DEFAULT_THRESHOLD,
    default_flag,
    is_probability,
)
from riskframe.operators.metrics import confusion_count_exprs
from riskframe.sources.tables import HOLDOUT_SCORES, stream_table
from riskframe.storage import new_shared_path
from riskframe.streaming.runner import upsert_streaming_aggregate


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute daily flag rate and confusion counts per scorecard on distinct rows, even if late."""
    scores_df = stream_table(spark, data_dir, HOLDOUT_SCORES).filter(
        is_probability(col("prob"))
    )
    group_keys = ["scorecard", "score_date"]
    flag = default_flag(col("prob"), threshold)
    n_scored = count("*")
    n_flagged = count_if(flag == 1)
    metrics_df = (
        _deduplicate_stream(scores_df)
        .withColumn("score_date", col("scored_at").cast("date"))
        .groupBy(group_keys)
        .agg(
            n_scored.alias("n_scored"),
            n_flagged.alias("n_flagged"),
            (100 * n_flagged / n_scored).alias("pct_flagged"),
            *confusion_count_exprs(col("outcome"), flag),
        )
        .select(
            *group_keys, "n_scored", "n_flagged", "pct_flagged", "tp", "fp", "fn", "tn"
        )
    )
    return upsert_streaming_aggregate(
        metrics_df, group_keys, work_dir or new_shared_path(spark, "daily-metrics")
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    In streaming, Spark shuffles all duplicates of a row to one task before dropping any.
    Deduplicating each Arrow batch first limits the skew caused by a burst of retries.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).distinct()
