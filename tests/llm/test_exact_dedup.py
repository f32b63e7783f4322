import pytest
from pyspark.sql.functions import length

from riskframe.llm import exact_dedup
from riskframe.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.helpers import assert_same_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def length_as_digest(content):
    return length(content).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, length_as_digest])
def test_state_persists_across_runs_and_hash_collisions_do_not_merge_groups(
    spark, tmp_path, digest
):
    source_dir = f"{tmp_path}/in coming"
    work_dir = f"{tmp_path}/work"

    def ingest_batch(*rows):
        create_documents_df(spark, rows).write.parquet(source_dir, mode="append")
        return (
            ExactDeduplicator(spark, source_dir, work_dir, digest).update().decisions()
        )

    first_run_df = ingest_batch((5, "a b"), (3, "a\tb"), (4, "cd"), (9, "xyz"))
    expected = [(5, 3, 2, False), (3, 3, 2, True), (4, 4, 1, True), (9, 9, 1, True)]
    assert_same_rows(first_run_df.select(DEDUP_COLUMNS), expected)
    second_run_df = ingest_batch(
        (7, " a\r\nb\x0b\x0c"), (8, "cd"), (1, "ef"), (2, "a b")
    )
    expected = [(5, 7, 3, False), (3, 7, 3, False), (7, 7, 3, True), (4, 4, 2, True)]
    expected += [(8, 4, 2, False), (9, 9, 1, True), (1, 1, 1, True), (2, 2, 1, True)]
    assert_same_rows(second_run_df.select(DEDUP_COLUMNS), expected)
    assert list(
        tmp_path.glob("work/progress/state/state/**/*.zip")
    ), "no RocksDB snapshot"


def test_run_interrupted_before_verification_resumes_on_next_update(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    create_documents_df(spark, [(1, "a"), (2, "a")]).write.parquet(f"{tmp_path}/source")
    deduplicator = ExactDeduplicator(spark, f"{tmp_path}/source", f"{tmp_path}/work")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ExactDeduplicator, "_fetch", raise_interrupted)
        deduplicator.update()
    assert deduplicator.decisions().count() == 0
    monkeypatch.setattr(exact_dedup, "_MAX_NAMED_FILES", 0)
    decisions_df = deduplicator.update().update().decisions()
    assert_same_rows(
        decisions_df.select(DEDUP_COLUMNS), [(1, 1, 2, True), (2, 1, 2, False)]
    )


def test_dedup_keeps_one_unmodified_row_per_edge_case_group(spark):
    conflicting_columns = ["locator", "kept", "_metadata", "column_0"]
    df = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (0, LONG_TEXT + "x"), (None, LONG_TEXT)],
        *conflicting_columns,
    )
    expected = [EDGE_CASE_ROWS[n] for n in (2, 3, 4, 6, 7, 8)] + [(0, LONG_TEXT + "x")]
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_same_rows(
        deduped_df, create_documents_df(spark, expected, *conflicting_columns)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).count() == 0
