"""Jobs for correlation analysis and correlation-based selection of numeric features."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod

from riskframe.functions.numbers import binary_label_or_null
from riskframe.operators.cleaning import Cleaner
from riskframe.operators.correlation import compute_correlations, compute_pairwise_sums
from riskframe.operators.frames import create_small_df
from riskframe.operators.selection import Selection, fit_holdout_selections
from riskframe.schema import KEY, LABEL, NUMERIC_COLUMNS, NUMERIC_FEATURES, SCORE, TRAIN
from riskframe.sources.tables import read_wide
from riskframe.storage import materialize


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute pairwise correlations of the uncleaned numeric features and the label."""
    columns = [*NUMERIC_FEATURES, LABEL]
    wide_df = read_wide(spark, data_dir, columns, TRAIN).withColumn(
        LABEL, binary_label_or_null(col(LABEL))
    )
    pairs_df = create_small_df(
        spark, combinations(columns, 2), "col_a string, col_b string"
    )
    correlations_df = compute_correlations(
        compute_pairwise_sums(materialize(wide_df), columns)
    )
    return pairs_df.join(correlations_df, pairs_df.columns, "left").fillna(0, "n_rows")


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cleaned numeric columns, including excluded ones, by absolute label correlation."""
    selection = Selection.fit(
        *_read_and_clean_bundle(spark, data_dir, NUMERIC_COLUMNS, TRAIN)
    )

    def correlation_sort_key(name: str) -> tuple[float, str]:
        abs_corr = selection.label_corr(name)
        return (1.0 if abs_corr is None else -abs_corr, name)

    return create_small_df(
        spark,
        (
            (name, selection.label_corr(name), selection.is_weak(name), rank)
            for rank, name in enumerate(
                sorted(NUMERIC_COLUMNS, key=correlation_sort_key), start=1
            )
        ),
        "column_name string, abs_corr double, is_weak boolean, corr_rank int",
    )


def prune_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """List collinear training feature pairs, marking the one less correlated with the label.

    Use `Selection.drop_collinear` to drop the marked features from a DataFrame.
    """
    selection = Selection.fit(
        *_read_and_clean_bundle(spark, data_dir, NUMERIC_FEATURES, TRAIN)
    )
    return create_small_df(
        spark,
        selection.collinear_pairs(),
        "col_a string, col_b string, abs_corr double, label_corr_a double, label_corr_b double, "
        "dropped string",
    )


def prune_collinear_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """List collinear feature pairs in the unlabeled scoring batch; the earlier column is dropped."""
    selection = Selection.fit(
        *_read_and_clean_bundle(spark, data_dir, NUMERIC_FEATURES, SCORE)
    )
    pairs = [
        (pair.dropped, pair.col_b, pair.abs_corr)
        for pair in selection.collinear_pairs()
    ]
    return create_small_df(
        spark, pairs, "dropped string, partner string, abs_corr double"
    )


def prune_weak_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned numeric training features, dropping those weakly correlated with the label."""
    cleaned_df, cleaner = _read_and_clean_bundle(
        spark, data_dir, NUMERIC_FEATURES, TRAIN
    )
    return Selection.fit(cleaned_df, cleaner).drop_weak(cleaned_df)


def selection_stability(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Report each feature's selection outcome per held-out customer fold, to expose instability."""
    cleaned_df, cleaner = _read_and_clean_bundle(
        spark, data_dir, NUMERIC_FEATURES, TRAIN
    )
    selections = fit_holdout_selections(
        cleaned_df, cleaner, pmod(KEY, n_folds), n_folds
    )
    return create_small_df(
        spark,
        (
            (fold, name, selection.label_corr(name), outcome)
            for fold, selection in enumerate(selections)
            for name, outcome in selection.fates().items()
        ),
        "held_out int, feature string, abs_corr double, fate string",
    )


def _read_and_clean_bundle(
    spark: SparkSession, data_dir: str, columns: Sequence[str], bundle: str
) -> tuple[DataFrame, Cleaner]:
    """Return a bundle's cleaned wide table and fitted cleaner. Only `TRAIN` uses the label."""
    wide_df = materialize(read_wide(spark, data_dir, [*columns, LABEL], bundle))
    cleaner = Cleaner.fit(wide_df, columns, LABEL if bundle == TRAIN else None)
    return cleaner.transform(wide_df), cleaner
