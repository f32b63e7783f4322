"""Preprocessing that transforms joined sources into the model's feature table."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from riskframe.functions.features import DERIVED_FEATURES, build_derived_features
from riskframe.operators.cleaning import (
    Cleaner,
    compute_finite_medians,
    normalize_categories,
    parse_numbers,
    impute_non_finite,
)
from riskframe.operators.frames import align, columns_of_type, existing_columns
from riskframe.operators.selection import (
    COLLINEARITY_THRESHOLD,
    KEPT,
    MIN_TARGET_CORRELATION,
    Selection,
)
from riskframe.schema import BUNDLE, EXCLUDED_COLUMNS, KEY, LABEL
from riskframe.storage import read_json, materialize_as_parquet, write_json

SKIPPED = "skipped"

_STATE_FILE = "preprocessing.json"


@dataclass(frozen=True)
class FeatureRules:
    """Feature selection settings: the excluded columns and the `Selection` thresholds."""

    excluded: tuple[str, ...] = EXCLUDED_COLUMNS
    collinear_above: float = COLLINEARITY_THRESHOLD
    weak_below: float = MIN_TARGET_CORRELATION


DEFAULT_RULES = FeatureRules()


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing state fitted on one table and applied consistently to any other.

    The steps are parsing, clipping, imputation, category normalization, feature selection, feature
    derivation and imputation of non-finite values, in that order. The transform needs no shuffle
    and processes each row independently.
    """

    cleaner: Cleaner
    fates: dict[str, str]
    categorical: list[str]
    repairs: dict[str, float | None]
    label_corr: dict[str, float | None]
    rules: FeatureRules

    @classmethod
    def fit(
        cls,
        wide_df: DataFrame,
        labeled: bool = True,
        rules: FeatureRules = DEFAULT_RULES,
    ) -> "Preprocessor":
        """Fit on the numeric and string columns of the joined data, scanning it several times.

        If `labeled` is false, any label is ignored and no feature is dropped for weak correlation.
        """
        wide_df = parse_numbers(wide_df)
        candidates_df = wide_df.drop(KEY, BUNDLE, LABEL, *rules.excluded)
        numeric_cols = columns_of_type(candidates_df, NumericType)
        categorical_cols = columns_of_type(candidates_df, StringType)

        cleaner = Cleaner.fit(wide_df, numeric_cols, LABEL if labeled else None)
        cleaned_df = cleaner.transform(wide_df.drop(*rules.excluded))
        selection = Selection.fit(
            cleaned_df,
            cleaner,
            collinear_above=rules.collinear_above,
            weak_below=rules.weak_below,
        )
        selected_df = selection.drop_weak(selection.drop_collinear(cleaned_df))
        derived_exprs = build_derived_features(selected_df.columns)
        # Infinite values can remain only in derived features and in columns without outlier fences.
        unclipped_cols = [
            name
            for name in existing_columns(selected_df, numeric_cols)
            if name not in cleaner.fences
        ]
        fill_values = compute_finite_medians(
            selected_df.withColumns(derived_exprs), [*unclipped_cols, *derived_exprs]
        )

        statuses = {
            name: KEPT
            for name in candidates_df.columns
            if name in (*numeric_cols, *categorical_cols)
        }
        statuses |= selection.fates()
        statuses |= {
            name: KEPT if name in derived_exprs else SKIPPED
            for name in DERIVED_FEATURES
        }
        label_corr = {name: selection.label_corr(name) for name in numeric_cols}
        return cls(cleaner, statuses, categorical_cols, fill_values, label_corr, rules)

    @property
    def features(self) -> list[str]:
        """The model's feature names: the selected columns in input order, then derived features."""
        return [name for name, status in self.fates.items() if status == KEPT]

    def transform(
        self, wide_df: DataFrame, keep: Sequence[str] = (KEY, LABEL)
    ) -> DataFrame:
        """Return the `keep` columns present in `wide_df`, followed by the preprocessed features.

        A missing feature column is treated as all null.
        """
        base_features = [name for name in self.features if name not in DERIVED_FEATURES]
        df = align(
            parse_numbers(wide_df),
            self._schema(wide_df, keep, base_features),
            filler=None,
        )
        df = normalize_categories(self.cleaner.transform(df))
        return impute_non_finite(
            df.withColumns(build_derived_features(base_features)), self.repairs
        )

    def align(self, features_df: DataFrame) -> DataFrame:
        """Align another `Preprocessor`'s output to these features, filling missing ones with 0."""
        return align(
            features_df, self._schema(features_df, [KEY], self.features), filler=0
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the fitted state to a single JSON file in `directory`."""
        write_json(spark, f"{directory}/{_STATE_FILE}", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Preprocessor":
        """Load a `Preprocessor` from the state written by `save`."""
        state = read_json(spark, f"{directory}/{_STATE_FILE}")
        rules = FeatureRules(
            **state["rules"] | {"excluded": tuple(state["rules"]["excluded"])}
        )
        return cls(**state | {"cleaner": Cleaner(**state["cleaner"]), "rules": rules})

    def _schema(
        self, df: DataFrame, keep: Sequence[str], features: Sequence[str]
    ) -> StructType:
        fields = [df.schema[name] for name in existing_columns(df, keep)]
        for name in features:
            data_type = StringType() if name in self.categorical else DoubleType()
            fields.append(StructField(name, data_type))
        return StructType(fields)


def preprocess(
    wide_df: DataFrame, labeled: bool = True, rules: FeatureRules = DEFAULT_RULES
) -> tuple[Preprocessor, DataFrame]:
    """Fit and apply a `Preprocessor`, materializing the joined data to avoid recomputing it."""
    wide_df = materialize_as_parquet(parse_numbers(wide_df.drop(*rules.excluded)))
    preprocessor = Preprocessor.fit(wide_df, labeled, rules)
    return preprocessor, preprocessor.transform(
        wide_df, [KEY, LABEL] if labeled else [KEY]
    )
