from pyspark.sql.functions import col, greatest, java_method, lit

from riskframe.operators import joins
from riskframe.operators.sampling import assign_folds
from tests.helpers import assert_same_rows
from tests.lost_executors import collect_with_executor_loss


def test_executor_loss_corrupts_nondeterministic_shuffle(spark):
    random_uuid = java_method(lit("java.util.UUID"), lit("randomUUID"))
    df = spark.range(1000).withColumn("key", random_uuid).repartition("key")
    assert sorted(row.id for row in collect_with_executor_loss(df)) != list(range(1000))


def test_hot_key_join_survives_executor_loss(spark, monkeypatch):
    monkeypatch.setattr(joins, "CELL_ROWS", 16)
    key = greatest("id", lit(40)).alias("key")
    left, right = (spark.range(60).select(key, col("id").alias(name)) for name in "ab")
    joined = collect_with_executor_loss(joins.outer_join([left, right], "key"))
    assert_same_rows(left.join(right, "key", "outer"), joined)


def test_fold_assignment_survives_executor_loss(spark):
    df = spark.range(2000).withColumn("label", (col("id") % 10 == 0).cast("int"))
    folds_df = assign_folds(df, "label", 5, 42)
    assert_same_rows(folds_df, collect_with_executor_loss(folds_df))
