import re

import pytest

import corpus_pipeline
from riskframe.llm.pii import pattern_spans
from riskframe.llm.queries import read_corpus_table
from riskframe.llm.simhash import near_duplicate_groups
from riskframe.operators.frames import union_all
from riskframe.storage import materialize_as_parquet
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df


def test_each_stage_produces_expected_output(spark, medium_tables):
    corpus_df = read_corpus_table(spark, medium_tables)
    stage_dfs = [
        union_all(
            [
                corpus_df,
                create_documents_df(spark, [(-2, LONG_TEXT), (-1, LONG_TEXT + " end")]),
            ]
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_as_parquet(stage(spark, stage_dfs[-1], medium_tables))
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, exact_deduped, near_deduped, redacted, packed = (
        df.toPandas() for df in stage_dfs
    )

    labels = read_corpus_table(spark, medium_tables, "labels").toPandas()
    retention_rates = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert (
        retention_rates[0] > 0.99
        and retention_rates[1] < 0.35
        and len(non_toxic) < len(raw)
    )
    assert (
        len(exact_deduped)
        == len({re.sub(r"[ \t-\r]", "", text) for text in non_toxic.text})
        < len(non_toxic)
    )
    groups = near_duplicate_groups(stage_dfs[2]).toPandas()
    assert sorted(near_deduped.doc_id) == sorted(set(groups.component_id)) and len(
        near_deduped
    ) < len(exact_deduped)
    assert any(map(pattern_spans, near_deduped.text)) and not any(
        map(pattern_spans, redacted.text)
    )
    assert (redacted.n_chars == redacted.text.str.len()).all()
    assert set(packed.doc_id) == set(redacted.doc_id) == set(near_deduped.doc_id)
    sequence_lengths = packed.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.99 * 2048


@pytest.mark.parametrize(
    ("rows", "first_pieces"), [(EDGE_CASE_ROWS, 6), ([], 0)], ids=["odd", "empty"]
)
def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, tmp_path, rows, first_pieces
):
    spark.sql("SELECT 5L AS doc_id, int(NULL) AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    df = create_documents_df(
        spark, rows, "score", "locator", "fingerprint", "spans", "length", "n_chars"
    )
    for _, stage in corpus_pipeline.STAGES:
        df = materialize_as_parquet(stage(spark, df, str(tmp_path)))
    assert df.where("piece = 0").count() == first_pieces
