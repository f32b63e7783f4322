"""Read and write predictions as CSV files with the header `customer_id,prob,default`.

Each export creates a new version in the output folder. For readers that are not version-aware,
`CURRENT.json` in that folder points to the latest version's files and includes its summary.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    regexp_replace,
    try_divide,
)

from riskframe.schema import KEY
from riskframe.storage import VersionedFolder, read_json, write_json

CURRENT_POINTER_FILE = "CURRENT.json"

_SCHEMA = f"{KEY} bigint, prob double, default int"
_SUMMARY_FILE = "_summary.json"


def write_predictions(
    predictions: DataFrame,
    folder: str,
    partition_by: str | None = None,
    single_file: bool = False,
) -> str:
    """Write predictions and their summary as a new version in `folder`, and return its path.

    The export supersedes the previous one only once it is complete. `partition_by` names a string
    column to partition the output by. `single_file` writes one file per output folder, sorted by
    customer key with nulls last. Each file is then written by a single task, so use it only for
    small batches.
    """
    spark = predictions.sparkSession
    partition_cols = [partition_by] if partition_by else []
    # Spark treats an empty partition value as null, so prefix _ to '' and values starting with _.
    escaped_cols = [
        regexp_replace(name, r"\A(?=_|\z)", "_").alias(name) for name in partition_cols
    ]
    df = predictions.select(*escaped_cols, KEY, "prob", "default")
    if single_file:
        sort_cols = *partition_cols, asc_nulls_last(KEY), "prob"
        df = df.repartition(*partition_cols or [1]).sortWithinPartitions(*sort_cols)
    with VersionedFolder(spark, folder).writing() as path:
        df.write.partitionBy(*partition_cols).csv(path, header=True)
        summary = _summarize(_read(spark, path, partition_by))
        write_json(spark, f"{path}/{_SUMMARY_FILE}", summary)
    file_glob = "/".join(
        [path.rpartition("/")[2], *[f"{name}=*" for name in partition_cols], "*.csv"]
    )
    write_json(
        spark,
        f"{folder}/{CURRENT_POINTER_FILE}",
        {"files": file_glob, **summary},
        replace=True,
    )
    return path


def read_predictions(
    spark: SparkSession, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Read the latest export in `folder`."""
    return _read(spark, VersionedFolder(spark, folder).latest(), partition_by)


def read_summary(spark: SparkSession, folder: str) -> dict[str, float | None]:
    """Read the latest export's `n_scored`, `n_predicted_defaults` and `pct_predicted_defaults`."""
    return read_json(
        spark, f"{VersionedFolder(spark, folder).latest()}/{_SUMMARY_FILE}"
    )


def _read(spark: SparkSession, path: str, partition_by: str | None) -> DataFrame:
    partition_cols = [partition_by] if partition_by else []
    schema = ", ".join([_SCHEMA, *[f"{name} string" for name in partition_cols]])
    df = spark.read.csv(path, schema, header=True, mode="FAILFAST")
    unescaped_cols = [
        regexp_replace(name, r"\A_", "").alias(name) for name in partition_cols
    ]
    return df.select(*unescaped_cols, KEY, "prob", "default")


def _summarize(predictions: DataFrame) -> dict[str, float | None]:
    n_scored = count("*")
    n_flagged = count_if(col("default") == 1)
    summary = predictions.agg(
        n_scored.alias("n_scored"),
        n_flagged.alias("n_predicted_defaults"),
        try_divide(100 * n_flagged, n_scored).alias("pct_predicted_defaults"),
    )
    return summary.first().asDict()
