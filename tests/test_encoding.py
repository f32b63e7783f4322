from datetime import datetime

import pandas as pd
import pytest

from riskframe.operators import lookups
from riskframe.operators.encoding import CategoryEncoder, target_encode_by_history
from riskframe.operators.frames import create_small_df
from riskframe.operators.profiling import estimate_cardinality
from riskframe.plans.profiles import approx_category_counts
from riskframe.schema import SOURCES, TEXT_COLUMNS
from tests.helpers import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", 0),
        (None, 0),
        ("", 0),
        ("unlabeled", None),
        ("a", 7),
    ]
    return create_small_df(spark, rows, "kind string, y int")


@pytest.fixture(scope="module")
def batch(spark):
    return create_small_df(
        spark, [("a",), (None,), ("unlabeled",), ("new",)], "kind string"
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_unseen_categories_fall_back_to_prior(
    training, batch, monkeypatch, limit, join
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", limit)
    encoded_df = CategoryEncoder.fit(training, ["kind"], "y").transform(batch)
    assert_same_rows(
        encoded_df, [("a", 10 / 23), (None, 8 / 21), ("unlabeled", 0.4), ("new", 0.4)]
    )
    assert join in physical_plan(encoded_df)


def test_rare_categories_keep_their_encoding_after_reloading(
    spark, training, batch, tmp_path
):
    CategoryEncoder.fit(training, ["kind"], "y").save(str(tmp_path))
    encoded_df = CategoryEncoder.load(spark, str(tmp_path)).transform(batch)
    assert_same_rows(
        encoded_df, [("a", 10 / 23), (None, 8 / 21), ("unlabeled", 0.4), ("new", 0.4)]
    )


def test_training_rows_are_encoded_out_of_fold(spark):
    expected = [
        ("a", 1, 0, 10 / 21),
        ("a", 1, 0, 10 / 21),
        ("a", 0, 1, 12 / 22),
        ("lone", 0, 1, 0.5),
    ]
    df = create_small_df(
        spark, [row[:3] for row in expected], "kind string, y int, part int"
    )
    encoder = CategoryEncoder.fit(df, ["kind"], "y")
    assert_same_rows(encoder.transform_out_of_part(df, "y", df.part), expected)


def test_target_encoding_uses_only_strictly_earlier_rows_per_category(spark):
    noon = datetime(2024, 5, 1, 12)
    just_after = datetime(2024, 5, 1, 12, 0, 0, 1)
    expected = [
        ("a", 1, noon, 0.05),
        ("a", 0, noon, 0.05),
        ("a", 1, just_after, 1.05 / 3),
        (None, 1, noon, 0.05),
        (None, 0, just_after, 1.05 / 2),
    ]
    df = create_small_df(
        spark, [row[:3] for row in expected], "kind string, y int, at timestamp_ntz"
    )
    assert_same_rows(target_encode_by_history(df, ["kind"], "y", "at"), expected)


def test_cardinality_counts_empty_strings_but_not_nulls(spark):
    df = create_small_df(
        spark, [("", None), ("a", None), (None, None)], "some string, none string"
    )
    assert_same_rows(
        estimate_cardinality(df, df.columns), [("some", 2, 2), ("none", 0, 0)]
    )


def test_category_counts_are_within_five_percent(spark, medium_tables):
    tables = [
        pd.read_parquet(f"{medium_tables}/{source.name}.parquet") for source in SOURCES
    ]
    source_columns = {
        name: table[name] for table in tables for name in table if name in TEXT_COLUMNS
    }
    estimates = approx_category_counts(spark, medium_tables).collect()
    assert sorted(row.column_name for row in estimates) == sorted(source_columns)
    for name, n_values, n_categories in estimates:
        assert n_values == source_columns[name].count()
        assert n_categories == pytest.approx(
            source_columns[name].nunique(), rel=0.05, abs=2
        )
