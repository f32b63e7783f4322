"""Test model training jobs using invariants and holdout accuracy."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from riskframe import cli
from riskframe.operators.sampling import fold_for_key
from riskframe.plans import prediction
from riskframe.plans.ingestion import load_and_merge_files
from riskframe.schema import KEY, LABEL, SCORE, TRAIN
from riskframe.sources.predictions import read_predictions
from riskframe.sources.tables import read_model_inputs
from riskframe.storage import VersionedFolder
from tests.helpers import (
    FAST_BOOSTING_SETTINGS,
    assert_same_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def labeled_keys(medium_tables):
    return run_sql("preprocess_training_set", medium_tables).select([KEY, LABEL])


@pytest.fixture(scope="module")
def kept_features(medium_tables):
    report_pdf = run_sql("feature_selection_report", medium_tables).to_pandas()
    return report_pdf[report_pdf.fate == "kept"].set_index("column_name").kind


def write_source_folders(data_dir, base_dir):
    """Write each delivered file to its own folder, renaming the label column to `default`."""
    for file in pq.read_table(f"{data_dir}/delivered_files.parquet").to_pylist():
        folder = Path(base_dir, file["bundle"], str(file["file_id"]))
        folder.mkdir(parents=True)
        content = file["file_bytes"].replace(b"defaulted", b"default")
        (folder / file["file_name"]).write_bytes(content)


def test_feature_effects_sum_to_log_odds(
    spark, medium_tables, model_dir, kept_features
):
    explanations_df = prediction.explain_predictions(spark, medium_tables, model_dir)
    scored_df = prediction.score_with_saved_model(spark, medium_tables, model_dir)
    assert_same_rows(
        explanations_df.select(KEY, "credit_score", "prob"), scored_df.drop("default")
    )
    pdf = explanations_df.toPandas()
    effects = pdf.filter(like="_effect").rename(
        columns=lambda name: name.removesuffix("_effect")
    )
    assert effects.shape[1] == 32 and set(effects.dropna(axis=1)) == set(
        kept_features.index
    )
    log_odds = np.log(pdf.prob / (1 - pdf.prob))
    assert np.allclose(pdf.base_log_odds + effects.sum(axis=1), log_odds)
    assert pdf.base_log_odds.nunique() == 1 and not effects.num_bankruptcies.any()
    expected_reasons = (
        effects.sort_index(axis=1).idxmax(axis=1).where(effects.max(axis=1) > 0, None)
    )
    assert (
        pdf.main_reason.tolist() == expected_reasons.tolist()
        and pdf.main_reason.nunique() >= 3
    )
    is_low_score = pdf.credit_score < 620
    is_high_score = pdf.credit_score > 780
    assert (
        effects.credit_score[is_low_score].mean()
        > 0
        > effects.credit_score[is_high_score].mean()
    )


def test_saved_model_scores_raw_files_to_single_csv(
    spark, small_tables, model_dir, tmp_path
):
    write_source_folders(small_tables, tmp_path)
    paths = [f"{tmp_path}/score/*", model_dir, f"{tmp_path}/out"]
    cli.main(["score", *paths, "--raw", "--threshold=0.3", "--single-file"])
    (csv_path,) = tmp_path.glob("out/predictions/*/*.csv")

    scored_df = prediction.score_files_with_saved_model(spark, small_tables, model_dir)
    batch_df = load_and_merge_files(spark, small_tables, SCORE)
    assert_same_rows(scored_df.select(KEY), batch_df.select(KEY))
    pdf = scored_df.toPandas()
    pd.testing.assert_frame_equal(
        pdf.iloc[:, :3], pd.read_csv(csv_path), check_dtype=False
    )
    n_flagged = (pdf.prob >= 0.3).sum()
    expected_summary = [len(pdf), n_flagged, 100 * n_flagged / len(pdf)]
    assert n_flagged > 0 and (pdf.iloc[:, 3:] == expected_summary).all(axis=None)


def test_scores_all_rows_using_batch_statistics(spark, medium_tables):
    scored_df = prediction.score_batch(
        spark, medium_tables, FAST_BOOSTING_SETTINGS, threshold=0.3
    )
    batch_df = read_model_inputs(spark, medium_tables, SCORE).select(
        KEY, "credit_score"
    )
    assert_same_rows(scored_df.select(KEY), batch_df.select(KEY))
    pdf = scored_df.join(batch_df.dropna(), KEY).toPandas()
    assert pdf.prob.between(0, 1).all() and (pdf["default"] == (pdf.prob >= 0.3)).all()
    assert (
        pdf.prob[pdf.credit_score < 620].mean()
        > 2 * pdf.prob[pdf.credit_score > 780].mean()
    )


def test_cli_trains_then_scores_with_saved_model(spark, small_tables, tmp_path, capsys):
    cli.main(["train", small_tables, f"{tmp_path}/model", "--rounds=5", "--depth=2"])
    assert "pooled" in capsys.readouterr().out
    for threshold in ("1", "0"):
        paths = [small_tables, f"{tmp_path}/model", f"{tmp_path}/out"]
        cli.main(["score", *paths, "--threshold", threshold])
    all_flagged_df = read_model_inputs(spark, small_tables, SCORE).select(KEY, lit(1))
    assert_same_rows(
        read_predictions(spark, f"{tmp_path}/out").drop("prob"), all_flagged_df
    )


def test_run_on_folders_matches_run_on_delivered_files(spark, small_tables, tmp_path):
    write_source_folders(small_tables, tmp_path)
    options = ["--rounds=25", "--learning-rate=0.04", "--depth=4", "--label=default"]
    cli.main(
        [
            "run",
            f"{tmp_path}/train/*",
            f"{tmp_path}/score/*",
            f"{tmp_path}/out",
            *options,
        ]
    )

    exported_df = read_predictions(spark, f"{tmp_path}/out/predictions")
    expected_df = prediction.train_and_score_from_files(
        spark, small_tables, FAST_BOOSTING_SETTINGS
    )
    batch_df = load_and_merge_files(spark, small_tables, SCORE)
    assert_same_rows(exported_df, expected_df)
    assert_same_rows(exported_df.select(KEY), batch_df.select(KEY))
    report_df = spark.read.csv(
        VersionedFolder(spark, f"{tmp_path}/out/report").latest(), header=True
    )
    assert {"features", "rows", "auc", "importance"} < {
        row.metric for row in report_df.collect()
    }
