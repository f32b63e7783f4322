"""Select numeric features by their correlations with each other and with the label."""

from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from riskframe.operators.cleaning import Cleaner
from riskframe.operators.correlation import compute_correlations, compute_pairwise_sums

COLLINEARITY_THRESHOLD = 0.90
MIN_TARGET_CORRELATION = 0.05

KEPT = "kept"
COLLINEAR = "collinear"
WEAK = "weak"

# Correlations are compared at this precision, so that floating-point error cannot break a tie.
_ROUNDING_DIGITS = 12


class CollinearPair(NamedTuple):
    """Two highly correlated features and which of them to drop."""

    col_a: str
    col_b: str
    abs_corr: float
    label_corr_a: float | None
    label_corr_b: float | None
    dropped: str


class Selection:
    """Feature selection from a correlation matrix. Undefined correlations never drop a feature."""

    def __init__(
        self,
        correlations: Iterable[Row],
        features: Sequence[str],
        label: str | None,
        collinear_above: float = COLLINEARITY_THRESHOLD,
        weak_below: float = MIN_TARGET_CORRELATION,
    ) -> None:
        self.features = list(features)
        self.label = label
        self.collinear_above = collinear_above
        self.weak_below = weak_below
        self._abs_corr = {
            (pair.col_a, pair.col_b): round(pair.abs_corr, _ROUNDING_DIGITS)
            for pair in correlations
            if pair.abs_corr is not None
        }

    @classmethod
    def fit(
        cls, cleaned_df: DataFrame, cleaner: Cleaner, **thresholds: float
    ) -> "Selection":
        """Fit a selection on the output of `cleaner`, using its columns and its label, if any."""
        correlations = compute_correlations(_sums(cleaned_df, cleaner)).collect()
        return cls(correlations, cleaner.columns, cleaner.label, **thresholds)

    def label_corr(self, feature: str) -> float | None:
        """Return the feature's absolute correlation with the label, or None if undefined."""
        return self._abs_corr.get((feature, self.label))

    def is_weak(self, feature: str) -> bool:
        """Check whether `label_corr` is below the threshold. Constant features are not weak."""
        corr = self.label_corr(feature)
        return corr is not None and corr < self.weak_below

    def collinear_pairs(self) -> list[CollinearPair]:
        """Return all collinear pairs, each evaluated independently.

        The feature less correlated with the label is dropped; ties drop the later one. Without a
        label, the earlier one is dropped.
        """
        pairs = []
        for a, b in combinations(self.features, 2):
            if self._abs_corr.get((a, b), 0.0) > self.collinear_above:
                corr_a = self.label_corr(a)
                corr_b = self.label_corr(b)
                a_is_weaker = (
                    corr_a is not None and corr_b is not None and corr_a < corr_b
                )
                dropped = a if self.label is None or a_is_weaker else b
                pairs.append(
                    CollinearPair(a, b, self._abs_corr[a, b], corr_a, corr_b, dropped)
                )
        return pairs

    def fates(self) -> dict[str, str]:
        """Return each feature's status: `COLLINEAR`, `WEAK` or `KEPT`, in order of precedence."""
        statuses = {
            name: WEAK if self.is_weak(name) else KEPT for name in self.features
        }
        return statuses | {pair.dropped: COLLINEAR for pair in self.collinear_pairs()}

    def drop_collinear(self, df: DataFrame) -> DataFrame:
        """Drop the redundant feature of each collinear pair."""
        return df.drop(*[pair.dropped for pair in self.collinear_pairs()])

    def drop_weak(self, df: DataFrame) -> DataFrame:
        """Drop features that are weakly correlated with the label."""
        return df.drop(*filter(self.is_weak, self.features))


def fit_holdout_selections(
    cleaned_df: DataFrame, cleaner: Cleaner, fold: Column, n_folds: int
) -> list[Selection]:
    """Fit one `Selection` per held-out fold, 0 to `n_folds - 1`, in a single pass.

    Rows whose `fold` is null are never held out.
    """
    sums_df = (
        _sums(cleaned_df, cleaner, coalesce(fold, lit(-1)))
        .withColumn("held_out", explode(sequence(lit(0), lit(n_folds - 1))))
        .filter(col("part") != col("held_out"))
    )
    pairs = compute_correlations(sums_df, ["held_out"]).collect()
    return [
        Selection(
            [p for p in pairs if p.held_out == held_out], cleaner.columns, cleaner.label
        )
        for held_out in range(n_folds)
    ]


def _sums(
    cleaned_df: DataFrame, cleaner: Cleaner, fold: Column | None = None
) -> DataFrame:
    columns = [*cleaner.columns, cleaner.label] if cleaner.label else cleaner.columns
    return compute_pairwise_sums(cleaned_df, columns, centres=cleaner.fills, part=fold)
