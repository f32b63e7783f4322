import re

import pytest
from pyspark.sql.functions import greatest, lit, udf

from riskframe.operators import joins
from riskframe.operators.frames import create_small_df
from tests.helpers import assert_same_rows, physical_plan


def test_join_within_bundles_sorts_by_join_key_first(spark):
    sources = [
        create_small_df(spark, [("a", 1, 0)], f"bundle string, k int, {v} int")
        for v in "xy"
    ]
    joined = joins.outer_join(sources, "k", ["bundle"])
    assert joined.columns == ["bundle", "k", "x", "y"]
    assert re.findall(r"Sort \[(\w+)", physical_plan(joined)) == ["k"]


def test_hot_key_detection_does_not_evaluate_values_of_other_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "CELL_ROWS", 8)
    calls = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda x: calls.add(1) or x, "bigint")
    df = spark.range(200, numPartitions=1).withColumn("k", greatest("id", lit(19)))
    joined = joins.outer_join([df.select("k", counting_udf("id").alias("x"))], "k")
    assert sorted(row.x for row in joined.collect()) == list(range(200))
    assert calls.value <= 200 + 20


@pytest.mark.parametrize("listed", [2, 3])
def test_hot_key_join_is_complete_regardless_of_listed_group_limit(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(joins, "CELL_ROWS", 8)
    monkeypatch.setattr(joins, "_MAX_LISTED_GROUPS", listed)
    left, right = (
        spark.range(30).selectExpr("id % 3 AS k", f"id AS {name}") for name in "xy"
    )
    assert_same_rows(joins.outer_join([left, right], "k"), left.join(right, "k"))
