import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from riskframe.operators.frames import create_small_df
from riskframe.operators.upserts import UpsertTable
from riskframe.plans.merging import refresh_wide_table, upsert_delivered_credit_history
from riskframe.sources.predictions import (
    CURRENT_POINTER_FILE,
    read_predictions,
    read_summary,
    write_predictions,
)
from riskframe.sources.tables import TABLE_SCHEMAS
from riskframe.storage import VersionedFolder, get_shared_folder
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.raw_files import build_parquet_bytes


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_interrupted_write_does_not_commit_version(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path / "odd [name]"))
    with pytest.raises(FileNotFoundError):
        versions.latest()
    with versions.writing() as committed_dir:
        Path(committed_dir).mkdir(parents=True)
    with pytest.raises(InterruptedError), versions.writing() as aborted_dir:
        Path(aborted_dir).mkdir()
        raise InterruptedError
    assert versions.latest().endswith(Path(committed_dir).name)
    assert versions.next_number() == 1 and versions.has(0) and not versions.has(1)


def test_upsert_replaces_all_rows_with_matching_keys_across_snapshots(spark, tmp_path):
    table, expected = UpsertTable(spark, str(tmp_path), ["k"], full_copy_every=3), []
    for version, keys in enumerate(
        [[1, 1, 2, None], [1, 3], [], [None, None, 2], [3, 4]]
    ):
        rows = [(key, f"row {index}") for index, key in enumerate(keys)]
        assert (
            table.upsert(create_small_df(spark, rows, "k int, note string")) == version
        )
        expected = [row for row in expected if row[0] not in keys] + [
            (*r, version) for r in rows
        ]
        assert_same_rows(table.read(), expected)


def test_upsert_skips_replayed_batch_and_rejects_version_gap(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["k"])
    table.upsert(create_small_df(spark, [(1,)], "k int"), 0)
    table.upsert(create_small_df(spark, [(2,)], "k int"), 0)
    assert_same_rows(table.read(), [(1, 0)])
    with pytest.raises(ValueError, match="expects version 1"):
        table.upsert(create_small_df(spark, [(3,)], "k int"), 5)


def test_export_replaces_previous_export_and_preserves_precision(spark, tmp_path):
    schema = "scorecard string, customer_id bigint, prob double, default int"
    rows = [
        ("007", 2**62 + 1, 0.1 + 0.2, 0),
        ("007", None, 5e-324, 0),
        ("a/b", 1, 1.0, 1),
    ] * 2
    rows += [
        (name, 2, 0.5, 1) for name in ("", None, "_", "__HIVE_DEFAULT_PARTITION__")
    ]
    write_predictions(
        create_small_df(spark, [("old", 1, 0.5, 1)], schema), str(tmp_path), "scorecard"
    )
    write_predictions(create_small_df(spark, rows, schema), str(tmp_path), "scorecard")
    assert_same_rows(read_predictions(spark, str(tmp_path), "scorecard"), rows)

    write_predictions(create_small_df(spark, [], schema), str(tmp_path), "scorecard")
    assert read_predictions(spark, str(tmp_path), "scorecard").isEmpty()


def test_single_file_export_is_sorted_by_customer_id(spark, tmp_path):
    rows = [(3, 0.5, 1), (None, 0.0, 0), (1, 0.25, 0), (2, 0.0, 0)]
    predictions = create_small_df(
        spark, rows, "customer_id bigint, prob double, default int"
    )
    export_dir = write_predictions(
        predictions.repartition(3), str(tmp_path), single_file=True
    )
    (file,) = Path(export_dir).glob("*.csv")
    assert (
        file.read_text()
        == "customer_id,prob,default\n1,0.25,0\n2,0.0,0\n3,0.5,1\n,0.0,0\n"
    )


def test_pointer_file_contains_current_export_path_and_summary(spark, tmp_path):
    for rows in ([(9, 0.9, 1)], [(1, 0.5, 1), (2, 0.0, 0), (3, 0.0, 0), (4, 0.0, 0)]):
        predictions = create_small_df(
            spark, rows, "customer_id bigint, prob double, default int"
        )
        write_predictions(predictions, str(tmp_path))
    pointer = json.loads((tmp_path / CURRENT_POINTER_FILE).read_text())
    exported = pd.concat(map(pd.read_csv, tmp_path.glob(pointer.pop("files"))))
    assert sorted(exported.customer_id) == [1, 2, 3, 4]
    summary = {"n_scored": 4, "n_predicted_defaults": 1, "pct_predicted_defaults": 25.0}
    assert pointer == read_summary(spark, str(tmp_path)) == summary


def test_refresh_wide_table_is_idempotent(spark, odd_tables, tmp_path):
    refresh_wide_table(spark, odd_tables, table_dir=str(tmp_path))
    rerun_df = refresh_wide_table(spark, odd_tables, table_dir=str(tmp_path))
    assert_matches_sql(rerun_df, "refresh_wide_table", odd_tables)


def test_credit_history_upsert_skips_stale_records(spark, tmp_path):
    early, middle, late = (datetime(2025, 3, day) for day in (1, 2, 3))
    stored = [
        (1, 600.0, early),
        (2, 600.0, middle),
        (3, 600.0, late),
        (4, 600.0, early),
    ]
    extracts = [
        (key, score, *[None] * 8, "train", as_of) for key, score, as_of in stored
    ]
    content = build_parquet_bytes(
        customer_number=[1, 2, 3, 5, 5, None],
        credit_score=[None, 500.0, 700.0, 1.0, 2.0, 3.0],
    )
    files = [(1, 1, 1, "train", "credit_history.parquet", middle, content)]
    for name, rows in {"credit_history": extracts, "delivered_files": files}.items():
        create_small_df(spark, rows, TABLE_SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    def run_upsert():
        merged = upsert_delivered_credit_history(
            spark, str(tmp_path), f"{tmp_path}/current"
        )
        return merged.select("customer_id", "credit_score", "as_of", "action")

    expected = [
        (1, None, middle, "updated"),
        (2, 500.0, middle, "updated"),
        (3, 600.0, late, "kept"),
        (4, 600.0, early, "kept"),
        (5, 2.0, middle, "inserted"),
    ]
    assert_same_rows(run_upsert(), expected)
    assert_same_rows(run_upsert(), [(*row[:3], "kept") for row in expected])
