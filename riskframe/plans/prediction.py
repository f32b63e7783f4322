"""Jobs that score new applications. CSV export jobs return the data as read back from the export."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from riskframe.functions.decisions import (
    DEFAULT_THRESHOLD,
    default_flag,
    is_probability,
)
from riskframe.functions.features import DERIVED_FEATURES
from riskframe.model.scorer import Scorer
from riskframe.model.settings import DEFAULT_SETTINGS, BoostingSettings
from riskframe.model.training import train
from riskframe.operators.frames import union_all
from riskframe.operators.preprocessing import DEFAULT_RULES, FeatureRules
from riskframe.operators.sampling import N_FOLDS
from riskframe.schema import BUNDLE, FEATURES, KEY, LABEL, SCORE, SOURCES, TRAIN, Source
from riskframe.sources.files import (
    build_missing_file_records,
    join_records,
    read_records,
    store_records,
)
from riskframe.sources.folders import read_folder
from riskframe.sources.predictions import (
    read_predictions,
    read_summary,
    write_predictions,
)
from riskframe.sources.tables import (
    DELIVERED_FILES,
    HOLDOUT_SCORES,
    read_model_inputs,
    read_table,
)
from riskframe.storage import VersionedFolder, materialize, new_shared_path

logger = logging.getLogger(__name__)

# Delivered files are scored with a more conservative threshold than the default.
DELIVERY_THRESHOLD = 0.3


def train_and_score_from_folders(
    spark: SparkSession,
    train_dir: str,
    score_dir: str,
    output_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    *,
    label_field: str = LABEL,
    sources: Sequence[Source] = SOURCES,
    n_folds: int = N_FOLDS,
    rules: FeatureRules = DEFAULT_RULES,
    threshold: float = DEFAULT_THRESHOLD,
    single_file: bool = False,
) -> DataFrame:
    """Run the full pipeline on two folders of raw files: load, evaluate, fit, score and export.

    `label_field` is the name of the label column in the training files. Every column declared in
    `sources` and not excluded by `rules` is a candidate feature. Output is written to `predictions`,
    `report`, `model`, `quarantine/train` and `quarantine/score` under `output_dir`.
    """
    labeled_sources = [source.renamed(LABEL, label_field) for source in sources]
    train_df = _load_folder(
        spark, train_dir, labeled_sources, f"{output_dir}/quarantine/{TRAIN}"
    )
    batch_df = _load_folder(
        spark, score_dir, sources, f"{output_dir}/quarantine/{SCORE}"
    )
    scorer, report_df = train(
        train_df.withColumnRenamed(label_field, LABEL), settings, n_folds, rules
    )
    _save_scorer_and_report(scorer, report_df, output_dir)
    predictions_df = scorer.score_by_own_statistics(batch_df, threshold)
    return _export_predictions(predictions_df, f"{output_dir}/predictions", single_file)


def score_folder(
    spark: SparkSession,
    score_dir: str,
    model_dir: str,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    single_file: bool = True,
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """Score a folder of raw files with the scorer in `model_dir`, without retraining.

    Output is written to `predictions` and `quarantine` under `output_dir`. The export's stored
    summary is added as columns to every returned row.
    """
    batch_df = _load_folder(spark, score_dir, sources, f"{output_dir}/quarantine")
    return _score_and_summarize(batch_df, model_dir, output_dir, threshold, single_file)


def score_files_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    threshold: float = DELIVERY_THRESHOLD,
) -> DataFrame:
    """Score the scoring batch's delivered files and export a single file sorted by customer.

    Works like `score_folder`. If `model_dir` is omitted, a scorer is first trained on the tables
    and saved.
    """
    model_dir = model_dir or _train_and_save_model(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "scoring")
    files_df = read_table(spark, data_dir, DELIVERED_FILES).filter(col(BUNDLE) == SCORE)
    file_counts = files_df.agg(
        *[count_if(col("file_name") == s.file_name) for s in SOURCES]
    ).first()
    missing_df = build_missing_file_records(
        spark, (source for source, n in zip(SOURCES, file_counts) if not n)
    )
    records_df = store_records(
        union_all([read_records(files_df), missing_df]), f"{output_dir}/quarantine"
    )
    batch_df = join_records(records_df)
    return _score_and_summarize(
        batch_df, model_dir, output_dir, threshold, single_file=True
    )


def train_and_score_from_files(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the same pipeline as `train_and_score_from_folders` on both bundles of delivered files."""
    output_dir = output_dir or new_shared_path(spark, "run")
    records_df = read_records(read_table(spark, data_dir, DELIVERED_FILES))
    records_df = store_records(records_df, f"{output_dir}/quarantine")
    train_df, batch_df = (
        join_records(records_df.filter(col(BUNDLE) == b)) for b in (TRAIN, SCORE)
    )
    scorer, report_df = train(train_df, settings)
    _save_scorer_and_report(scorer, report_df, output_dir)
    return _export_predictions(
        scorer.score_by_own_statistics(batch_df), f"{output_dir}/predictions"
    )


def score_batch(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Fit the final model and score the batch, preprocessing it with its own statistics."""
    scorer = Scorer.fit(read_model_inputs(spark, data_dir, TRAIN), settings)
    batch_df = read_model_inputs(spark, data_dir, SCORE)
    return _export_predictions(
        scorer.score_by_own_statistics(batch_df, threshold), output_dir
    )


def save_final_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> None:
    """Fit the preprocessing and the final model, and save both in `model_dir`."""
    Scorer.fit(read_model_inputs(spark, data_dir, TRAIN), settings).save(
        spark, model_dir
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    single_file: bool = False,
) -> DataFrame:
    """Score the batch with the scorer in `model_dir`; the result includes the raw `credit_score`.

    Each customer's score is independent of the rest of the batch. The training data is not read
    unless `model_dir` is omitted, in which case a scorer is first trained and saved.
    """
    scorer = Scorer.load(spark, model_dir or _train_and_save_model(spark, data_dir))
    batch_df = read_model_inputs(spark, data_dir, SCORE)
    scored_df = materialize(scorer.score(batch_df, [KEY, "credit_score"], threshold))
    _export_predictions(scored_df, output_dir, single_file)
    return scored_df


def explain_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return per-feature log-odds contributions for each row of `score_with_saved_model`.

    `main_reason` is the feature that contributes most toward a default prediction. The effect
    column is null for features that the model does not use.
    """
    scorer = Scorer.load(spark, model_dir or _train_and_save_model(spark, data_dir))
    explained_df = scorer.explain(
        read_model_inputs(spark, data_dir, SCORE), [KEY, "credit_score"]
    )
    effect_cols = [f"{name}_effect" for name in (*FEATURES, *DERIVED_FEATURES)]
    null_effects = {
        name: lit(None).cast("double")
        for name in effect_cols
        if name not in explained_df.columns
    }
    return explained_df.withColumns(null_effects).select(
        *explained_df.drop(*effect_cols).columns, *effect_cols
    )


def export_predictions_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    single_file: bool = False,
) -> DataFrame:
    """Apply `threshold` to the logged probabilities and export them, partitioned by scorecard."""
    export_dir = output_dir or new_shared_path(spark, "predictions")
    scores_df = read_table(spark, data_dir, HOLDOUT_SCORES).filter(
        is_probability(col("prob"))
    )
    predictions_df = scores_df.withColumn(
        "default", default_flag(col("prob"), threshold)
    )
    write_predictions(predictions_df, export_dir, "scorecard", single_file)
    return read_predictions(spark, export_dir, "scorecard")


def _train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    model_dir = new_shared_path(spark, "model")
    save_final_model(spark, data_dir, model_dir)
    return model_dir


def _load_folder(
    spark: SparkSession, input_dir: str, sources: Sequence[Source], quarantine_dir: str
) -> DataFrame:
    records_df = store_records(read_folder(spark, input_dir, sources), quarantine_dir)
    return join_records(records_df, sources=sources)


def _save_scorer_and_report(
    scorer: Scorer, report_df: DataFrame, output_dir: str
) -> None:
    spark = report_df.sparkSession
    scorer.save(spark, f"{output_dir}/model")
    with VersionedFolder(spark, f"{output_dir}/report").writing() as path:
        report_df.repartition(1).sortWithinPartitions("metric", "item").write.csv(
            path, header=True
        )
    logger.info("Features, class balance and cross-validation are reported in %s", path)


def _score_and_summarize(
    batch_df: DataFrame,
    model_dir: str,
    output_dir: str,
    threshold: float,
    single_file: bool,
) -> DataFrame:
    spark = batch_df.sparkSession
    export_dir = f"{output_dir}/predictions"
    predictions_df = Scorer.load(spark, model_dir).score(batch_df, threshold=threshold)
    exported_df = _export_predictions(predictions_df, export_dir, single_file)
    summary = read_summary(spark, export_dir)
    dtypes = dict.fromkeys(summary, "bigint") | {"pct_predicted_defaults": "double"}
    return exported_df.withColumns(
        {name: lit(summary[name]).cast(dtypes[name]) for name in dtypes}
    )


def _export_predictions(
    predictions_df: DataFrame, output_dir: str | None, single_file: bool = False
) -> DataFrame:
    spark = predictions_df.sparkSession
    export_dir = output_dir or new_shared_path(spark, "predictions")
    path = write_predictions(predictions_df, export_dir, single_file=single_file)
    logger.info("Exported to %s: %s", path, read_summary(spark, export_dir))
    return read_predictions(spark, export_dir)
