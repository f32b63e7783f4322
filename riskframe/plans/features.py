"""Jobs that build feature tables and feature reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from riskframe import schema
from riskframe.functions.features import DERIVED_FEATURES, build_derived_features
from riskframe.operators.cleaning import (
    replace_non_finite_with_null,
    normalize_categories,
)
from riskframe.operators.encoding import CategoryEncoder, target_encode_by_history
from riskframe.operators.frames import align, existing_columns, create_small_df
from riskframe.operators.joins import outer_join
from riskframe.operators.preprocessing import Preprocessor, preprocess
from riskframe.schema import (
    BUNDLE,
    EXTRACTED_AT,
    FEATURES,
    KEY,
    LABEL,
    SCORE,
    TEXT_FEATURES,
    TRAIN,
)
from riskframe.session import run_concurrently
from riskframe.sources.tables import read_model_inputs, read_source, read_wide
from riskframe.storage import VersionedFolder, materialize, new_shared_path

LOAN_CATEGORIES = ("loan_type", "loan_purpose", "sales_channel")


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five derived features from uncleaned financial, credit and income data."""
    input_columns = sorted(
        {name for feature in DERIVED_FEATURES.values() for name in feature.inputs}
    )
    sources = [schema.FINANCIAL_RATIOS, schema.CREDIT_HISTORY, schema.DEMOGRAPHICS]
    df = replace_non_finite_with_null(
        read_wide(spark, data_dir, input_columns, sources=sources), input_columns
    )
    return df.withColumns(build_derived_features(input_columns)).select(
        BUNDLE, KEY, *DERIVED_FEATURES
    )


def preprocess_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labeled training feature table. Dropped features are all null."""
    _, features_df = preprocess(read_model_inputs(spark, data_dir, TRAIN))
    return _align_to_fixed_schema(features_df)


def preprocess_new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the new batch using its own statistics, then align it with the training features.

    Training features dropped from the batch are zero-filled; features dropped in training are null.
    """
    (train_preprocessor, _), (_, batch_df) = _preprocess_both_bundles(spark, data_dir)
    return _align_to_fixed_schema(train_preprocessor.align(batch_df))


def preprocess_with_saved_state(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Preprocess the new batch using the training statistics saved in `state_dir`.

    If no saved state exists, fit it on the training bundle and save it first.
    """
    state_versions = VersionedFolder(
        spark, state_dir or new_shared_path(spark, "preprocessing")
    )
    if not state_versions.complete():
        preprocessor, _ = preprocess(read_model_inputs(spark, data_dir, TRAIN))
        with state_versions.writing() as path:
            preprocessor.save(spark, path)
    batch_df = read_model_inputs(spark, data_dir, SCORE)
    return _align_to_fixed_schema(
        Preprocessor.load(spark, state_versions.latest()).transform(
            batch_df, keep=[KEY]
        )
    )


def feature_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's selection status and, if kept, its feature index in the model."""
    preprocessor, _ = preprocess(read_model_inputs(spark, data_dir, TRAIN))
    kind_by_dtype = {"string": "categorical", "bigint": "id"}
    column_kinds = {
        name: kind_by_dtype.get(dtype, "numeric")
        for name, dtype in schema.COLUMN_TYPES.items()
    }
    column_kinds |= dict.fromkeys(DERIVED_FEATURES, "derived")
    feature_indices = _places(preprocessor)
    return create_small_df(
        spark,
        (
            (
                name,
                kind,
                preprocessor.fates.get(name, "listed"),
                feature_indices.get(name),
            )
            for name, kind in column_kinds.items()
            if name != LABEL
        ),
        "column_name string, kind string, fate string, feature_index int",
    )


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the features kept, removed or zero-filled to align a separately preprocessed batch."""
    (train_preprocessor, _), (batch_preprocessor, _) = _preprocess_both_bundles(
        spark, data_dir
    )
    actions = dict.fromkeys(batch_preprocessor.features, "removed")
    actions |= {
        name: "kept" if name in actions else "zero_filled"
        for name in train_preprocessor.features
    }
    feature_indices = _places(train_preprocessor)
    return create_small_df(
        spark,
        ((name, action, feature_indices.get(name)) for name, action in actions.items()),
        "feature string, action string, feature_index int",
    )


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every category in both bundles to its smoothed default rate in the training data."""
    wide_df = (
        read_wide(spark, data_dir, [*TEXT_FEATURES, LABEL])
        .filter(col(BUNDLE).isin(TRAIN, SCORE))
        .withColumn(LABEL, when(col(BUNDLE) == TRAIN, col(LABEL)))
    )
    return CategoryEncoder.fit(
        normalize_categories(wide_df), TEXT_FEATURES, LABEL
    ).table


def encode_from_earlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each labeled application's loan categories using only earlier applications."""
    applications = (
        read_source(spark, data_dir, schema.APPLICATION_METADATA, TRAIN)
        .filter(col(LABEL).isin(0, 1))
        .select(KEY, EXTRACTED_AT, col(LABEL).alias("label"))
    )
    loans = read_source(spark, data_dir, schema.LOAN_DETAILS, TRAIN)
    loans = loans.select(KEY, *LOAN_CATEGORIES, lit(True).alias("has_loan"))
    matched_df = outer_join([applications, loans], KEY).dropna(
        subset=["label", "has_loan"]
    )
    normalized_df = materialize(normalize_categories(matched_df))
    encoded_df = target_encode_by_history(
        normalized_df, LOAN_CATEGORIES, "label", EXTRACTED_AT
    )
    return encoded_df.drop(*LOAN_CATEGORIES, "has_loan")


def _preprocess_both_bundles(
    spark: SparkSession, data_dir: str
) -> list[tuple[Preprocessor, DataFrame]]:
    def preprocess_bundle(bundle: str) -> tuple[Preprocessor, DataFrame]:
        return preprocess(
            read_model_inputs(spark, data_dir, bundle), labeled=bundle == TRAIN
        )

    return run_concurrently(spark, preprocess_bundle, [TRAIN, SCORE])


def _places(preprocessor: Preprocessor) -> dict[str, int]:
    return {name: index for index, name in enumerate(preprocessor.features)}


def _align_to_fixed_schema(df: DataFrame) -> DataFrame:
    """Align `df` to a fixed schema of all possible features, filling missing columns with null."""
    dtypes = {KEY: "bigint"}
    dtypes |= {
        name: "string" if name in TEXT_FEATURES else "double" for name in FEATURES
    }
    dtypes |= dict.fromkeys(existing_columns(df, [LABEL]), "int")
    dtypes |= dict.fromkeys(DERIVED_FEATURES, "double")
    target_schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    )
    return align(df, target_schema, filler=None)
