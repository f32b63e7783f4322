"""Helpers for simulating executor loss in a local Spark session."""

from pyspark.sql import DataFrame, Row, SparkSession


def simulate_executor_loss(spark: SparkSession) -> None:
    """Invalidate all shuffle output and cached blocks to force recomputation."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def collect_with_executor_loss(df: DataFrame) -> list[Row]:
    """Collect half the partitions of `df`, simulate executor loss, then collect the rest."""
    spark = df.sparkSession
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    try:
        rdd = df.select("*").rdd
    finally:
        spark.conf.set(conf_key, original_value)
    partition_ids = list(range(rdd.getNumPartitions()))
    assert len(partition_ids) > 1
    rows_before_loss = spark.sparkContext.runJob(rdd, list, partition_ids[::2])
    simulate_executor_loss(spark)
    return rows_before_loss + spark.sparkContext.runJob(rdd, list, partition_ids[1::2])
