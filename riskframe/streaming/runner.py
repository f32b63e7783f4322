"""Run a stream over all available input. Rerun the job with the same folder to process new input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskframe.operators.upserts import VERSION, UpsertTable


def run_available_now(writer: DataStreamWriter, folder: str) -> None:
    """Process all input that has arrived since the checkpoint in `folder`, then stop."""
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True
    )
    writer.start().awaitTermination()


def upsert_streaming_aggregate(
    agg_df: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Upsert a streaming aggregate's changed rows into a table in `folder`, and return the table.

    There is no watermark, so late rows are never dropped and Spark retains state for every key.
    """
    table = UpsertTable(agg_df.sparkSession, f"{folder}/table", keys)
    run_available_now(
        agg_df.writeStream.outputMode("update").foreachBatch(table.upsert), folder
    )
    return table.read().drop(VERSION)
