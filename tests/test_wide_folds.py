import pytest
from pyspark.sql.functions import col, least, lit, nullif, when

from riskframe.operators import lookups, sampling
from tests.helpers import assert_same_rows, physical_plan
from tests.lost_executors import collect_with_executor_loss


@pytest.fixture(scope="module")
def wide(spark):
    capped_id = least("id", lit(9000))
    feature_cols = [
        nullif(capped_id % (97 + i), lit(0)).alias(f"x{i}") for i in range(10)
    ]
    label_col = when(col("id") % 101 > 0, (col("id") % 9 == 0).cast("int"))
    return spark.range(0, 12_000, 1, 3).select(*feature_cols, label_col.alias("label"))


def test_assign_folds_does_not_shuffle_wide_rows(wide):
    assert "hashpartitioning" not in physical_plan(sampling.assign_folds(wide, "label"))
    assert sampling.assign_folds(wide.limit(0), "label").isEmpty()


@pytest.mark.parametrize(("n_folds", "broadcast_bytes"), [(5, 2**20), (8, 0)])
def test_lookup_based_folds_match_sort_based_folds(
    wide, monkeypatch, n_folds, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    lookup_result = collect_with_executor_loss(
        sampling.assign_folds(wide, "label", n_folds)
    )
    monkeypatch.setattr(sampling, "_MAX_SORTED_COLUMNS", len(wide.columns))
    assert_same_rows(sampling.assign_folds(wide, "label", n_folds), lookup_result)
