"""Jobs that evaluate scorecards on their logged holdout predictions.

Except in `prediction_summary`, metrics use only rows with a valid outcome and probability.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.functions import text
from riskframe.functions.decisions import DEFAULT_THRESHOLD, is_probability
from riskframe.operators import metrics
from riskframe.operators.calibration import calibrate, fit_isotonic
from riskframe.operators.joins import get_latest_per_key
from riskframe.operators.lookups import prepare_lookup_table
from riskframe.schema import EXTRACTED_AT, KEY, LOAN_DETAILS, TRAIN
from riskframe.sources.tables import HOLDOUT_SCORES, read_source, read_table
from riskframe.storage import VersionedFolder, materialize, new_shared_path

SCORECARD_KEYS = ["scorecard"]


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC and accuracy per scorecard and validation fold."""
    scores = _read_valid_scores(spark, data_dir).dropna(subset="fold")
    return metrics.evaluate(scores, [*SCORECARD_KEYS, "fold"]).drop(
        "precision", "recall"
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the mean and spread of AUC and accuracy across each scorecard's folds."""
    return metrics.summarize_folds(fold_metrics(spark, data_dir), SCORECARD_KEYS)


def pooled_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC over each scorecard's pooled predictions, rather than averaging folds."""
    pooled_metrics = metrics.evaluate(
        _read_valid_scores(spark, data_dir), SCORECARD_KEYS
    )
    n_non_defaults = (col("n_rows") - col("n_defaults")).alias("n_non_defaults")
    return pooled_metrics.select(*SCORECARD_KEYS, "n_defaults", n_non_defaults, "auc")


def approx_pooled_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorecard's AUC with guaranteed bounds, usually in one pass without ranking."""
    return metrics.bounded_auc(_read_valid_scores(spark, data_dir), SCORECARD_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scorecard's true and false positives and negatives."""
    return metrics.compute_confusion_matrix(
        _read_valid_scores(spark, data_dir), SCORECARD_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and averages, by scorecard."""
    return metrics.build_classification_report(
        confusion_matrix(spark, data_dir), SCORECARD_KEYS
    )


def prediction_summary(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count scored rows, scoring failures and predicted defaults per scorecard."""
    scores = read_table(spark, data_dir, HOLDOUT_SCORES)
    return metrics.summarize_predictions(scores, SCORECARD_KEYS, threshold)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each scorecard's exact ROC curve."""
    return metrics.compute_roc_points(
        _read_valid_scores(spark, data_dir), SCORECARD_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 in 1% threshold steps, for threshold tuning."""
    return metrics.sweep_thresholds(_read_valid_scores(spark, data_dir), SCORECARD_KEYS)


def risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and observed default rates and the default capture rate by score decile."""
    return metrics.compute_risk_deciles(
        _read_valid_scores(spark, data_dir), SCORECARD_KEYS
    )


def metrics_by_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's AUC, precision and recall by the customer's latest loan type."""
    loans = read_source(spark, data_dir, LOAN_DETAILS, TRAIN).select(
        KEY, EXTRACTED_AT, "loan_type"
    )
    latest_loans = prepare_lookup_table(
        get_latest_per_key(loans, [KEY], EXTRACTED_AT).drop(EXTRACTED_AT)
    )
    scores = _read_valid_scores(spark, data_dir).join(latest_loans, KEY, "left")
    loan_type = text.loan_type(col("loan_type")).alias("loan_type")
    scores = materialize(scores.select(*SCORECARD_KEYS, loan_type, "label", "prob"))
    return metrics.evaluate(scores, [*SCORECARD_KEYS, "loan_type"]).drop("accuracy")


def calibrate_probabilities(
    spark: SparkSession, data_dir: str, mapping_dir: str | None = None
) -> DataFrame:
    """Fit isotonic calibration per scorecard and return the raw and calibrated probabilities.

    The mapping is non-decreasing. It is saved as the latest version in `mapping_dir`, as a table
    that `operators.calibration.calibrate` applies to new predictions.
    """
    scores = read_table(spark, data_dir, HOLDOUT_SCORES).filter(
        is_probability(col("prob"))
    )
    scores = scores.select(*SCORECARD_KEYS, KEY, "outcome", "prob")
    with VersionedFolder(
        spark, mapping_dir or new_shared_path(spark, "calibration")
    ).writing() as path:
        fit_isotonic(scores, "outcome", SCORECARD_KEYS).write.parquet(path)
    return calibrate(scores, spark.read.parquet(path), SCORECARD_KEYS)


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, HOLDOUT_SCORES).withColumnRenamed(
        "outcome", "label"
    )
    return scores.filter(col("label").isin(0, 1) & is_probability(col("prob")))
