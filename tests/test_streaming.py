"""Test streaming jobs with rows randomly split into three batches and one lost checkpoint commit."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from riskframe.operators.upserts import UpsertTable
from riskframe.plans.ingestion import quarantined_records, scan_xlsx
from riskframe.schema import SOURCES
from riskframe.sources.files import read_records
from riskframe.sources.tables import read_table
from riskframe.streaming import customers, deliveries, monitoring, runner
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.raw_files import read_deliveries


def run_in_three_batches(run_job, data_dir, tables, base_dir, first_bundle=None):
    """Call `run_job(landing_dir, work_dir)` after each batch lands and return the last result."""
    for batch_id in range(3):
        for name in tables:
            table = pq.read_table(f"{data_dir}/{name}.parquet")
            batch_ids = np.random.default_rng(8).integers(3, size=len(table))
            if first_bundle:
                batch_ids[table["bundle"].to_numpy() == first_bundle] = 0
            landing_dir = Path(base_dir, "landing", f"{name}.parquet")
            landing_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.filter(batch_ids == batch_id), landing_dir / f"{batch_id}.parquet"
            )
        result = run_job(f"{base_dir}/landing", f"{base_dir}/work")
        if batch_id == 1:
            # Simulate a crash between writing output and committing, so Spark replays this batch.
            for commit_file in ("1", ".1.crc"):
                Path(base_dir, "work/checkpoint/commits", commit_file).unlink()
    return result


@pytest.mark.parametrize(
    ("job", "tables", "first_drop"),
    [
        (customers.stream_upsert_financials, ["financial_ratios"], None),
        (
            customers.stream_assemble_customers,
            [source.name for source in SOURCES],
            None,
        ),
        (customers.stream_clean_financials, ["financial_ratios"], "train"),
        (monitoring.stream_daily_metrics, ["holdout_scores"], None),
    ],
)
def test_output_is_invariant_to_row_order_batching_and_restarts(
    spark, odd_tables, tmp_path, job, tables, first_drop
):
    result = run_in_three_batches(
        partial(job, spark), odd_tables, tables, tmp_path, first_drop
    )
    assert_matches_sql(result, job.__name__, odd_tables)


def test_stream_output_is_correct_after_full_snapshot_write(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "UpsertTable", partial(UpsertTable, full_copy_every=2))
    run_job = partial(customers.stream_upsert_financials, spark)
    result = run_in_three_batches(run_job, small_tables, ["financial_ratios"], tmp_path)
    assert_matches_sql(result, "stream_upsert_financials", small_tables)


def test_every_file_is_ingested_exactly_once(spark, medium_tables, tmp_path):
    run_job = partial(deliveries.stream_ingest_deliveries, spark)
    report_df = run_in_three_batches(
        run_job, medium_tables, ["delivered_files"], tmp_path
    )
    expected = []
    for file in read_deliveries(medium_tables):
        keys = [record[0] for record in file["records"]]
        metadata = [
            file[name] for name in ("file_id", "bundle", "file_name", "is_readable")
        ]
        expected.append(
            (*metadata, len(keys), len(set(keys) - {None}), file["n_rejected"])
        )
    assert_same_rows(report_df, expected)

    def read_output(table):
        return deliveries.read_ingested(spark, f"{tmp_path}/work", table)

    quarantined_df = quarantined_records(spark, medium_tables)
    assert_same_rows(read_output("loan_details"), scan_xlsx(spark, medium_tables))
    assert_same_rows(
        read_output(deliveries.QUARANTINE_TABLE).select(quarantined_df.columns),
        quarantined_df,
    )
