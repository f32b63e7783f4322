"""Unweighted, model-agnostic evaluation metrics for binary classification.

The input has a `label` of 0 or 1 and a `prob` from 0 to 1. Every metric is grouped by the `by`
columns, and no group is ever sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    rint,
    row_number,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from riskframe.functions.decisions import (
    DEFAULT_THRESHOLD,
    default_flag,
    is_probability,
    likelier_class,
)
from riskframe.functions.numbers import safe_divide
from riskframe.operators.lookups import join_null_safe, prepare_lookup_table
from riskframe.operators.ranges import (
    RANGE_ID,
    compute_range_bounds,
    with_running_totals,
    sum_preceding,
    with_range_id,
)
from riskframe.storage import materialize

CLASS_NAMES = {0: "No Default", 1: "Default"}

# The (label, prediction) pair for each cell of the confusion matrix.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_COUNT_COLUMN_BY_LABEL = {0: "others", 1: "defaults"}


def confusion_count_exprs(label: Column, prediction: Column) -> list[Column]:
    """Build aggregates for `tn`, `fp`, `fn` and `tp`, ignoring labels other than 0 and 1."""
    return [
        count_if((label == cell_label) & (prediction == cell_prediction)).alias(cell)
        for cell, (cell_label, cell_prediction) in CONFUSION_CELLS.items()
    ]


def compute_confusion_matrix(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `tn`, `fp`, `fn` and `tp`, using the more probable class as the prediction."""
    return df.groupBy(*by).agg(
        *confusion_count_exprs(col("label"), likelier_class(col("prob")))
    )


def evaluate(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows`, `n_defaults`, exact `auc`, `accuracy`, `precision` and `recall`.

    Default is the positive class. The AUC is the fraction of (default, non-default) pairs in which
    the default has the higher `prob`, with ties counting half; it is null if only one class occurs.
    Pairs are counted within each range of `prob`, then across ranges. Scans `df` three times.
    """
    counts_df = with_range_id(
        _count_labels_by_level(df, by, "prob"), "prob", compute_range_bounds(df, "prob")
    )
    positives = col("defaults")
    negatives = col("others")
    prediction = likelier_class(col("prob"))
    range_window = Window.partitionBy(*by, RANGE_ID).orderBy("prob")
    ranges_df = (
        counts_df.withColumn("lower", sum_preceding("others", range_window))
        .groupBy(*by, RANGE_ID)
        .agg(
            F.sum(positives * (col("lower") + negatives / 2)).alias("wins"),
            F.sum(positives * prediction).alias("tp"),
            F.sum(negatives * prediction).alias("fp"),
            F.sum(positives).alias("defaults"),
            F.sum(negatives).alias("others"),
        )
    )
    n_positives, n_negatives, tp, fp = (
        F.sum(name) for name in ("defaults", "others", "tp", "fp")
    )
    metric_exprs = [
        (n_positives + n_negatives).alias("n_rows"),
        n_positives.alias("n_defaults"),
        ((tp + n_negatives - fp) / (n_positives + n_negatives)).alias("accuracy"),
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, n_positives).alias("recall"),
    ]
    metrics_df = auc_across_ranges(ranges_df, by, *metric_exprs)
    return metrics_df.select(
        *by, "n_rows", "n_defaults", "auc", "accuracy", "precision", "recall"
    )


def auc_across_ranges(
    ranges_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `auc` and `extra_aggs` from each range's `defaults`, `others` and `wins`."""
    # This window processes one row per range, regardless of the number of predictions.
    negatives_below = sum_preceding("others", Window.partitionBy(*by).orderBy(RANGE_ID))
    # Cast to double: pair counts overflow a bigint long before row counts do.
    positives = col("defaults").cast("double")
    concordant_pairs = F.sum(col("wins") + positives * col("lower"))
    auc = try_divide(concordant_pairs, F.sum(positives) * F.sum("others")).alias("auc")
    return (
        ranges_df.withColumn("lower", negatives_below)
        .groupBy(*by)
        .agg(auc, *extra_aggs)
    )


def bounded_auc(
    df: DataFrame, by: Sequence[str], max_gap: float = 0.002, n_bins: int = 2**16
) -> DataFrame:
    """Estimate `auc` with guaranteed bounds at most `max_gap` apart, plus `n_rows` and `n_defaults`.

    One pass counts labels in equal-width bins of `prob`, leaving only pairs within a bin
    unresolved. Groups whose bounds are too far apart fall back to the exact AUC.
    """
    positives = col("defaults").cast("double")
    negatives = col("others")
    is_tie = (F.min("prob") == F.max("prob")).alias("is_tie")
    binned_df = _count_labels_by_level(
        df, by, floor(col("prob") * n_bins).alias("bin"), is_tie
    ).withColumn(
        "lower", sum_preceding("others", Window.partitionBy(*by).orderBy("bin"))
    )

    def estimate_auc(unresolved_weight: float) -> Column:
        negatives_below_in_bin = negatives * when(col("is_tie"), 0.5).otherwise(
            unresolved_weight
        )
        concordant_pairs = F.sum(positives * (col("lower") + negatives_below_in_bin))
        return try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives))

    estimates_df = materialize(
        binned_df.groupBy(*by).agg(
            F.sum(col("defaults") + negatives).alias("n_rows"),
            F.sum("defaults").alias("n_defaults"),
            estimate_auc(0.5).alias("auc"),
            estimate_auc(0.0).alias("auc_low"),
            estimate_auc(1.0).alias("auc_high"),
        )
    )
    exceeds_max_gap = coalesce(col("auc_high") - col("auc_low") > max_gap, lit(False))
    imprecise_groups_df = estimates_df.filter(exceeds_max_gap).select(*by)
    if imprecise_groups_df.isEmpty():
        return estimates_df
    exact_df = evaluate(
        join_null_safe(df, prepare_lookup_table(imprecise_groups_df), by, "semi"), by
    )
    exact_df = exact_df.withColumns({"auc_low": col("auc"), "auc_high": col("auc")})
    return estimates_df.filter(~exceeds_max_gap).unionByName(
        exact_df.select(estimates_df.columns)
    )


def summarize_folds(folds_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean and population stddev of `auc` and `accuracy` across folds."""
    return folds_df.groupBy(*by).agg(
        F.count("*").cast("int").alias("n_folds"),
        F.count("auc").cast("int").alias("n_auc_folds"),
        avg("auc").alias("mean_auc"),
        stddev_pop("auc").alias("std_auc"),
        avg("accuracy").alias("mean_accuracy"),
        stddev_pop("accuracy").alias("std_accuracy"),
    )


def build_classification_report(
    confusion_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build a classification report from the output of `compute_confusion_matrix`.

    Includes per-class precision, recall, F1 and support, accuracy, and macro and weighted averages.
    """
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    n_negatives = tn + fp
    n_positives = fn + tp
    n_rows = tn + fp + fn + tp
    negative_metrics = _class_metric_exprs(tn, fn, fp)
    positive_metrics = _class_metric_exprs(tp, fp, fn)
    macro_avg = {
        name: (negative_metrics[name] + positive_metrics[name]) / 2
        for name in positive_metrics
    }
    weighted_avg = {
        name: safe_divide(
            negative_metrics[name] * n_negatives + positive_metrics[name] * n_positives,
            n_rows,
        )
        for name in positive_metrics
    }
    accuracy = dict.fromkeys(positive_metrics, lit(None).cast("double")) | {
        "f1": safe_divide(tn + tp, n_rows)
    }

    def build_row(
        class_name: str, metrics: dict[str, Column], support: Column
    ) -> Column:
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        return struct(
            lit(class_name).alias("class_name"), *metric_exprs, support.alias("support")
        )

    report_rows = array(
        build_row(CLASS_NAMES[0], negative_metrics, n_negatives),
        build_row(CLASS_NAMES[1], positive_metrics, n_positives),
        build_row("accuracy", accuracy, n_rows),
        build_row("macro avg", macro_avg, n_rows),
        build_row("weighted avg", weighted_avg, n_rows),
    )
    return confusion_df.select(*by, inline(report_rows))


def compute_roc_points(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `tp`, `fp`, `tpr` and `fpr` with each distinct `prob` as an inclusive `threshold`."""
    tp = col("defaults_before") + col("defaults")
    fp = col("others_before") + col("others")
    return _cumulative_counts_by_risk(df, by).select(
        *by,
        col("prob").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "defaults_total").alias("tpr"),
        try_divide(fp, "others_total").alias("fpr"),
    )


def compute_risk_deciles(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute predicted and observed default rates by decile, riskiest first. Ties share a decile."""
    decile_index = expr(
        "10 * (defaults_before + others_before) div (defaults_total + others_total)"
    )
    count = col("defaults") + col("others")
    cumulative_defaults = F.max(col("defaults_before") + col("defaults"))
    return (
        _cumulative_counts_by_risk(df, by)
        .groupBy(*by, (decile_index + 1).cast("int").alias("decile"))
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum("defaults").alias("n_defaults"),
            (F.sum(col("prob") * count) / F.sum(count)).alias("mean_prob"),
            (F.sum("defaults") / F.sum(count)).alias("default_rate"),
            try_divide(cumulative_defaults, F.max("defaults_total")).alias(
                "caught_share"
            ),
        )
    )


def sweep_thresholds(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at thresholds of 1-99%; flag the best F1."""
    prob = col("prob")
    threshold_pct = col("threshold_pct")
    # Flooring `prob * 100` would put values like 0.29 in the wrong bin, so compare to the threshold.
    nearest_pct = rint(prob * 100)
    max_threshold_met = (
        when(prob >= nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .alias("reached")
    )
    prediction = (col("reached") >= threshold_pct).cast("int")
    confusion_exprs = [
        F.sum(
            when(
                prediction == cell_prediction, col(_COUNT_COLUMN_BY_LABEL[cell_label])
            ).otherwise(0)
        ).alias(cell)
        for cell, (cell_label, cell_prediction) in CONFUSION_CELLS.items()
    ]
    rank_window = Window.partitionBy(*by).orderBy(desc("f1"), threshold_pct)
    return (
        _count_labels_by_level(df, by, max_threshold_met)
        .withColumn("threshold_pct", explode(sequence(lit(1), lit(99))))
        .groupBy(*by, threshold_pct)
        .agg(*confusion_exprs)
        .select(*by, threshold_pct, "tp", "fp", "fn", "tn")
        .withColumns(_class_metric_exprs(col("tp"), col("fp"), col("fn")))
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def summarize_predictions(
    df: DataFrame, by: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count scored, failed and flagged rows. Requires no label and tolerates an invalid `prob`."""
    is_scored = is_probability(col("prob"))
    n_scored = count_if(is_scored)
    n_flagged = count_if(is_scored & (default_flag(col("prob"), threshold) == 1))
    return df.groupBy(*by).agg(
        n_scored.alias("n_scored"),
        (F.count("*") - n_scored).alias("n_failed"),
        n_flagged.alias("n_predicted_defaults"),
        try_divide(100 * n_flagged, n_scored).alias("pct_predicted_defaults"),
    )


def _count_labels_by_level(
    df: DataFrame, by: Sequence[str], level: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Count positives (`defaults`) and negatives (`others`) per group and value of `level`."""
    count_exprs = [
        count_if(col("label") == y).alias(name)
        for y, name in _COUNT_COLUMN_BY_LABEL.items()
    ]
    return df.groupBy(*by, level).agg(*count_exprs, *extra_aggs)


def _cumulative_counts_by_risk(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_running_totals(
        _count_labels_by_level(df, by, "prob"), by, -col("prob"), ["defaults", "others"]
    )


def _class_metric_exprs(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
