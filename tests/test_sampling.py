from collections import Counter

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id
from riskframe.operators import sampling
from riskframe.operators.frames import create_small_df
from tests.helpers import (
    assert_same_rows,
    assert_stratified,
    collect_sorted_rows,
    spark_settings,
)


@pytest.fixture(scope="module")
def labeled(spark):
    rows = [(i, None, int(i % 9 == 0)) for i in range(601)]
    rows += (
        [(None, i, 0) for i in range(40)] + [(5, 5, 0)] * 333 + [(None, None, 1)] * 7
    )
    return create_small_df(spark, rows, "a int, b int, label int")


def test_folds_preserve_all_rows_and_are_stratified(labeled):
    folds_df = sampling.assign_folds(labeled, "label")
    assert_same_rows(folds_df.drop("fold"), labeled)
    assert_stratified(folds_df.toPandas())
    training, validation = sampling.split_fold(folds_df, 2)
    assert_same_rows(training.union(validation), folds_df)
    assert collect_sorted_rows(validation.select("fold").distinct()) == [(2,)]


def test_folds_depend_on_seed_but_not_partitioning(labeled):
    folds = collect_sorted_rows(sampling.assign_folds(labeled.coalesce(1), "label"))
    assert (
        collect_sorted_rows(sampling.assign_folds(labeled.repartition(7), "label"))
        == folds
    )
    assert collect_sorted_rows(sampling.assign_folds(labeled, "label", seed=7)) != folds


def test_fold_assignment_spreads_duplicate_rows_across_partitions(spark):
    df = spark.range(90_000).select(
        least("id", lit(60_000)).alias("a"), lit(0).alias("y")
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = (
            sampling.assign_folds(df, "y")
            .select("fold", spark_partition_id())
            .collect()
        )
    assert set(Counter(fold for fold, _ in rows).values()) == {18_000}
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < 0.25 * 90_000
    )


def test_fold_for_key_uses_non_negative_modulo(spark):
    keys = create_small_df(spark, [(0,), (9,), (-1,), (None,)], "k bigint")
    folds = keys.select(sampling.fold_for_key(col("k")))
    assert [row[0] for row in folds.collect()] == [1, 5, 5, 1]


def test_class_weights_use_sqrt_scaling_and_ignore_unknown_labels(spark):
    df = create_small_df(spark, [(0,)] * 16 + [(1,)] + [(None,), (2,)] * 20, "y int")
    assert_same_rows(
        sampling.with_class_weights(df, "y"), [(0, 16, 1.0)] * 16 + [(1, 1, 4.0)]
    )
