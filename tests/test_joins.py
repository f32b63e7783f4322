import itertools
import random

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from riskframe.operators import joins, lookups
from riskframe.operators.frames import create_small_df
from riskframe.operators.upserts import UpsertTable
from tests.helpers import assert_same_rows, physical_plan, spark_settings


def make_source_dfs(spark, sources):
    return [
        create_small_df(spark, rows, f"k bigint, v{n} int")
        for n, rows in enumerate(sources)
    ]


def brute_force_join(sources):
    joined = []
    for key in {key for rows in sources for key, _ in rows} - {None}:
        values = [
            [value for k, value in rows if k == key] or [None] for rows in sources
        ]
        joined += [(key, *combination) for combination in itertools.product(*values)]
    for index, rows in enumerate(sources):
        for value in [value for key, value in rows if key is None]:
            joined.append(
                (None, *[value if n == index else None for n in range(len(sources))])
            )
    return joined


@pytest.mark.parametrize("cell_rows", [4096, 9, 1])
def test_outer_join_matches_brute_force_at_any_salting_granularity(
    spark, monkeypatch, cell_rows
):
    monkeypatch.setattr(joins, "CELL_ROWS", cell_rows)
    rng = random.Random(cell_rows)
    keys = [None, None, 0, 0, 0, 0, 0, 1, 1, *range(2, 14)]
    sources = [
        [(rng.choice(keys), rng.choice([None, 1, 2, 3])) for _ in range(size)]
        for size in (60, 25, 0, 12)
    ]
    assert_same_rows(
        joins.outer_join(make_source_dfs(spark, sources), "k"),
        brute_force_join(sources),
    )


def test_null_key_matching_is_opt_in(spark):
    sources = make_source_dfs(spark, [[(None, 1)], [(None, 2)]])
    assert_same_rows(joins.outer_join(sources, "k"), [(None, 1, None), (None, None, 2)])
    assert_same_rows(
        joins.outer_join(sources, "k", match_null_keys=True), [(None, 1, 2)]
    )


def test_rows_are_not_joined_across_bundles(spark):
    left = create_small_df(
        spark, [("a", 1, 10), ("b", 1, 11)], "bundle string, k bigint, x int"
    )
    right = create_small_df(spark, [("a", 1, 20)], "bundle string, k bigint, y int")
    joined = joins.outer_join([left, right], "k", ["bundle"])
    assert_same_rows(joined, [("a", 1, 10, 20), ("b", 1, 11, None)])


def test_duplicate_column_names_get_suffixes(spark):
    sources = [create_small_df(spark, [(1, n)], "k bigint, note int") for n in range(4)]
    assert joins.outer_join(sources[:2], "k").first().asDict() == {
        "k": 1,
        "note_x": 0,
        "note_y": 1,
    }
    joined = joins.outer_join(sources, "k")
    assert joined.columns == ["k", "note_x", "note_y", "note_x_x", "note_y_y"]


@pytest.mark.parametrize("hot_key", [-1, None])
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, hot_key):
    duplicates_df = spark.range(100_000).select(
        lit(hot_key).cast("bigint").alias("k"), lit(0)
    )
    unique_df = spark.range(200_000).select(col("id").alias("k"), lit(1).alias("x"))
    right = spark.range(-1, 200_000).select(col("id").alias("k"), lit(2).alias("y"))
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined = joins.outer_join([unique_df.union(duplicates_df), right], "k")
        sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 300_000 + (hot_key is None)
    assert max(sizes) < 0.2 * sum(sizes)


def test_hot_key_partitioning_is_deterministic_on_task_retry(spark, monkeypatch):
    monkeypatch.setattr(joins, "CELL_ROWS", 8)
    rows = [(0, i % 50) for i in range(300)]

    def join_with_partition_ids(rows):
        left, right = make_source_dfs(spark, [rows, [(0, 1)]])
        return joins.outer_join([left.coalesce(1), right], "k").select(
            "*", spark_partition_id()
        )

    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            join_with_partition_ids(rows), join_with_partition_ids(rows[::-1])
        )


def test_many_to_many_join_output_is_spread_across_partitions(spark):
    sources = make_source_dfs(spark, [[(0, i) for i in range(12)]] * 6)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined = joins.outer_join(sources, "k")
        sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 12**6 and max(sizes) < 0.25 * sum(sizes)


def test_six_sources_are_joined_with_one_shuffle(spark):
    joined = joins.outer_join(
        make_source_dfs(spark, [[(1, n), (2, n)] for n in range(6)]), "k"
    )
    assert physical_plan(joined).count("Exchange") == 1


def test_join_plan_has_one_sort_and_no_aggregate(spark):
    joined = joins.outer_join(
        make_source_dfs(spark, [[(1, n), (2, n)] for n in range(6)]), "k"
    )
    plan = physical_plan(joined)
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_only_hot_key_rows_are_sorted(spark):
    df = spark.range(30_000).selectExpr("if(id < 9000, -1, id) AS k", "id AS x")
    joined = joins.outer_join([df, df.filter("k > 0")], "k")
    sorts = []
    stack = [joined._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Sort":
            sorts.append(node.toString())
    assert len(sorts) == 1 and "Join Inner" in sorts[0] and "Anti" not in sorts[0]


def test_latest_per_key_keeps_entire_row_and_breaks_ties_by_greatest_values(spark):
    rows = [(1, 5, None, "new"), (1, 4, 9, "old")]
    rows += [(2, 5, None, "z"), (2, 5, 0, "B"), (2, 5, 0, "a")]
    df = create_small_df(spark, rows, "k bigint, at int, x int, note string")
    expected_latest = [(1, 5, None, "new"), (2, 5, 0, "a")]
    assert_same_rows(joins.get_latest_per_key(df, ["k"], "at"), expected_latest)

    other_df = create_small_df(
        spark, [(2, None, 1), (3, 7, 1)], "k bigint, y int, at int"
    )
    expected_joined = [
        (1, None, "new", None, 1),
        (2, 0, "a", None, 2),
        (3, None, None, 7, 1),
    ]
    assert_same_rows(joins.join_latest([df, other_df], ["k"], "at"), expected_joined)


def test_small_lookup_uses_null_safe_broadcast_join(spark):
    lookup_df = lookups.prepare_lookup_table(
        create_small_df(spark, [("a", 1), (None, 2)], "k string, x int")
    )
    df = create_small_df(spark, [("a",), (None,), ("",)], "k string")
    joined = lookups.join_null_safe(df, lookup_df, ["k"], "left")
    assert_same_rows(joined, [("a", 1), (None, 2), ("", None)])
    assert "BroadcastHashJoin" in physical_plan(joined)


def test_large_lookup_uses_skew_join_instead_of_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 1000)
    df = spark.range(90_000).withColumn("k", expr("if(id % 3 > 0, 0, id)"))
    lookup_df = lookups.prepare_lookup_table(df.groupBy("k").count())
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with spark_settings(spark, small_partition_conf):
        joined = lookups.join_null_safe(df, lookup_df, ["k"], "left")
        assert joined.toArrow().num_rows == 90_000
    assert "SortMergeJoin(skew=true)" in physical_plan(joined)


def test_large_sparse_lookup_matches_left_join(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 1000)
    df = spark.range(4000).selectExpr("nullif(id div 2, 0) AS k", "id")
    lookup_df = df.filter("id % 20 < 2").withColumnRenamed("id", "x")
    joined = lookups.SparseLookup.of(lookup_df, ["k"]).left_join(df)
    assert_same_rows(joined, lookups.join_null_safe(df, lookup_df, ["k"], "left"))


def test_rows_unchanged_by_large_upsert_are_read_without_shuffle(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 1000)
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(5000, numPartitions=1))
    table.upsert(spark.range(4500, 5500))
    assert_same_rows(table.read(), [(key, int(key >= 4500)) for key in range(5500)])
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = table.read().groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) > 0.9 * 4500
