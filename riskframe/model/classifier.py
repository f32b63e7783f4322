"""Default-risk model: category encoding, class weights and boosted trees on a feature table."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from riskframe.functions.decisions import likelier_class
from riskframe.functions.numbers import sigmoid
from riskframe.model.boosting import Booster
from riskframe.model.settings import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    get_common_setting,
)
from riskframe.operators.encoding import CategoryEncoder
from riskframe.operators.frames import create_small_df
from riskframe.operators.sampling import with_class_weights
from riskframe.schema import LABEL
from riskframe.storage import read_json, write_json

TOP_FEATURES = 15

# Number of folds for out-of-fold target encoding: each fold is encoded from the others.
ENCODING_FOLDS = 5

_WEIGHT_COLUMN = "_weight"


@dataclass(frozen=True)
class DefaultModel:
    """A fitted classifier. `importance` maps its features, in order, to percentage importances."""

    importance: dict[str, float]
    settings: BoostingSettings
    encoder: CategoryEncoder
    booster: Booster

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        settings: BoostingSettings = DEFAULT_SETTINGS,
        val_df: DataFrame | None = None,
    ) -> "DefaultModel":
        """Fit on the labeled rows of a feature table, treating string features as categorical.

        `val_df` is used only for early stopping. Without it, all rounds run.
        `train_df` is scanned several times, so materialize it first if it is expensive to compute.
        """
        return cls.fit_each(train_df, features, [settings], val_df)[0]

    @classmethod
    def fit_each(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        variants: Sequence[BoostingSettings],
        val_df: DataFrame | None = None,
    ) -> list["DefaultModel"]:
        """Fit one model per variant, preparing the data once. All must share `seed` and `bins`."""
        seed = get_common_setting(variants, "seed")
        categorical_cols = [
            name
            for name, dtype in train_df.select(*features).dtypes
            if dtype == "string"
        ]
        encoder = CategoryEncoder.fit(train_df, categorical_cols, LABEL)
        weighted_df = with_class_weights(
            train_df.select(*features, LABEL), LABEL, _WEIGHT_COLUMN
        )
        # Encode out of fold to prevent target leakage through the per-category default rates.
        fold = pmod(xxhash64(lit(seed), *features), ENCODING_FOLDS)
        encoded_df = encoder.transform_out_of_part(weighted_df, LABEL, fold)
        input_cols = _assemble_feature_vector(features, encoder).alias("features"), col(
            LABEL
        ).alias("label")
        if val_df is not None:
            val_df = (
                encoder.transform(val_df).select(*input_cols).filter("label IN (0, 1)")
            )
        input_df = encoded_df.select(*input_cols, col(_WEIGHT_COLUMN).alias("weight"))
        boosters = Booster.fit_each(input_df, len(features), variants, val_df)
        models = []
        for settings, booster in zip(variants, boosters):
            if not booster.trees and not train_df.isEmpty():
                raise ValueError(f"No training row has 0 or 1 in {LABEL}")
            gains = booster.gain_by_feature()
            if not gains.any():
                gains = _fallback_gains(encoded_df, _numeric_columns(features, encoder))
            importance = dict(zip(features, (100 * gains / gains.sum()).tolist()))
            models.append(cls(importance, settings, encoder, booster))
        return models

    @property
    def features(self) -> list[str]:
        """The input columns required by `predict`."""
        return list(self.importance)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prob`, the probability of default, and `pred`, the most likely class."""
        prob = self.booster.probability(
            _assemble_feature_vector(self.features, self.encoder)
        )
        scored_df = self.encoder.transform(df).select(
            *df.drop("prob").columns, prob.alias("prob")
        )
        return scored_df.withColumn("pred", likelier_class(col("prob")))

    def explain(self, df: DataFrame) -> DataFrame:
        """Add `base_log_odds`, a `<feature>_effect` per feature, and `prob`, their sum's sigmoid.

        An effect is the change in the row's expected log-odds due to splits on that feature.
        `main_reason` is the feature with the largest positive effect, with ties broken by name,
        or null if no effect is positive.
        """
        effects = self.booster.effects(
            _assemble_feature_vector(self.features, self.encoder)
        )
        effects_df = self.encoder.transform(df).select(
            *df.columns, effects.alias("_effects")
        )
        base, *effect_cols = (col("_effects")[i] for i in range(len(self.features) + 1))
        adverse_effects = [
            when(effect > 0, struct((-effect).alias("rank"), lit(name).alias("name")))
            for name, effect in zip(self.features, effect_cols)
        ]
        return effects_df.withColumns(
            {
                "prob": sigmoid(sum(effect_cols, base)),
                "base_log_odds": base,
                "main_reason": array_min(array(*adverse_effects))["name"],
                **{
                    f"{name}_effect": effect
                    for name, effect in zip(self.features, effect_cols)
                },
            }
        ).drop("_effects")

    def ranked_features(self) -> list[str]:
        """Return the features sorted by descending importance, with ties broken by name."""
        return sorted(self.features, key=lambda name: (-self.importance[name], name))

    def importance_table(
        self, spark: SparkSession, top_n: int = TOP_FEATURES
    ) -> DataFrame:
        """Return one row per feature with its importance and rank, flagging the `top_n`."""
        return create_small_df(
            spark,
            (
                (
                    name,
                    name in self.encoder.columns,
                    self.importance[name],
                    rank,
                    rank <= top_n,
                )
                for rank, name in enumerate(self.ranked_features(), start=1)
            ),
            "feature string, is_categorical boolean, importance double, importance_rank int, "
            "is_top boolean",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.encoder.save(f"{path}/encoder")
        self.booster.save(spark, f"{path}/booster")
        state = {"importance": self.importance, "settings": asdict(self.settings)}
        write_json(spark, f"{path}/model.json", state)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DefaultModel":
        """Load a model written by `save`."""
        state = read_json(spark, f"{path}/model.json")
        return cls(
            state["importance"],
            BoostingSettings(**state["settings"]),
            CategoryEncoder.load(spark, f"{path}/encoder"),
            Booster.load(spark, f"{path}/booster"),
        )


def _numeric_columns(features: Sequence[str], encoder: CategoryEncoder) -> list[str]:
    return [
        f"{name}_encoding" if name in encoder.columns else name for name in features
    ]


def _assemble_feature_vector(
    features: Sequence[str], encoder: CategoryEncoder
) -> Column:
    # After preprocessing, nulls remain only in all-null columns, which no tree splits on.
    return array(
        *[coalesce(name, lit(0.0)) for name in _numeric_columns(features, encoder)]
    )


def _fallback_gains(encoded_df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return gains for a model with no splits: 1 per non-constant feature, or all 1s if none."""
    varies = encoded_df.agg(*[F.min(name) < F.max(name) for name in columns]).first()
    return np.array([bool(flag) or not any(varies) for flag in varies], dtype=float)
