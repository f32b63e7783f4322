"""Gradient-boosted symmetric trees for log loss, with L2 regularization and AUC early stopping.

MLlib's `GBTClassifier` supports neither that penalty nor that stopping rule, and scans the data
once per level of every tree. Here Spark stores the rows in binned blocks and aggregates their
gradients (`blocks`, `sums`), which determine the splits and leaf values (`growth`). The only rows
collected are a bounded sample for the bin edges and a small validation class that is broadcast.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, count, expr, lit, xxhash64

from riskframe.model.blocks import Blocks, to_feature_matrix
from riskframe.model.curves import (
    compute_auc_by_round,
    find_best_round,
    collect_minority_class,
)
from riskframe.model.growth import grow_trees
from riskframe.model.settings import BoostingSettings, get_common_setting
from riskframe.model.trees import (
    Tree,
    compute_bin_edges,
    compute_leaf_indices,
    bin_features,
)
from riskframe.session import run_concurrently
from riskframe.storage import read_json, write_json

# Bin edges are quantiles of about this many distinct rows, or of all rows if there are fewer.
BORDER_SAMPLE_ROWS = 100_000


@dataclass(frozen=True)
class Booster:
    """A fitted ensemble. `curve` holds the validation AUC after each round, if any."""

    base_margin: float
    borders: list[list[float]]
    trees: list[Tree]
    curve: list[float | None]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        n_features: int,
        settings: BoostingSettings,
        val_df: DataFrame | None = None,
    ) -> "Booster":
        """Fit on a DataFrame with `features` (an array of doubles), `label` and `weight` columns.

        If `val_df` is given, stop after `patience` rounds without improvement in validation AUC
        and return the ensemble as of its best round. The input is scanned three times.
        """
        return cls.fit_each(train_df, n_features, [settings], val_df)[0]

    @classmethod
    def fit_each(
        cls,
        train_df: DataFrame,
        n_features: int,
        variants: Sequence[BoostingSettings],
        val_df: DataFrame | None = None,
    ) -> list["Booster"]:
        """Fit one booster per settings variant concurrently. All must use the same `bins`.

        The data is binned and materialized once. Each fit can use cores the others leave idle.
        """
        n_bins = get_common_setting(variants, "bins")
        totals = _compute_class_totals(train_df, val_df).collect()
        weights = {
            label: weight for is_training, label, _, weight in totals if is_training
        }
        if not weights:
            return [cls(0.0, [[]] * n_features, [], []) for _ in variants]
        # A pseudocount of 0.5 per class keeps the initial log-odds finite with only one class.
        base_margin = round(
            math.log((weights.get(1, 0) + 0.5) / (weights.get(0, 0) + 0.5)), 9
        )
        n_val, n_train = (
            sum(row[2] for row in totals if row[0] == split) for split in (0, 1)
        )
        borders = _compute_bin_borders(train_df, n_train, n_bins)
        train_blocks, val_blocks = (
            Blocks.of(train_df, n_train, borders, base_margin),
            None,
        )
        if val_df is not None:
            val_blocks = Blocks.of(
                _with_unit_weights(val_df), n_val, borders, base_margin
            )

        def fit_variant(settings: BoostingSettings) -> "Booster":
            return cls(
                base_margin, borders, *_boost(train_blocks, val_blocks, settings)
            )

        return run_concurrently(train_df.sparkSession, fit_variant, variants)

    @property
    def n_rounds(self) -> int:
        """The number of boosting rounds in the ensemble."""
        return len(self.trees)

    def first(self, n_rounds: int) -> "Booster":
        """Return the ensemble truncated to its first `n_rounds` trees."""
        return replace(self, trees=self.trees[:n_rounds])

    def probability(self, features: Column | str) -> Column:
        """Return the predicted probability of label 1."""

        def predict(batch: pa.Array) -> pa.Array:
            bins = bin_features(to_feature_matrix(batch), self.borders)
            margin = np.full(len(batch), self.base_margin)
            for tree in self.trees:
                margin += tree.values_at(compute_leaf_indices(tree.splits, bins))
            return pa.array(1 / (1 + np.exp(-margin)))

        return arrow_udf(predict, "double")(features)

    def effects(self, features: Column | str) -> Column:
        """Return the mean log-odds, then feature contributions. They sum to the row's log-odds."""

        def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self.effects_by_batch(batches)

        return arrow_udf(explain, "array<double>")(features)

    def effects_by_batch(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Compute `effects` for a task's feature batches, analysing each tree only once."""
        tree_effects = [tree.effects() for tree in self.trees]
        for batch in batches:
            bins = bin_features(to_feature_matrix(batch), self.borders)
            sums = np.zeros((1 + len(bins), len(batch)))
            sums[0] = sum((mean for mean, _ in tree_effects), self.base_margin)
            for tree, (_, split_effects) in zip(self.trees, tree_effects):
                leaf_indices = compute_leaf_indices(tree.splits, bins)
                for (feature, _), leaf_effects in zip(tree.splits, split_effects):
                    sums[1 + feature] += leaf_effects.take(leaf_indices, mode="wrap")
            yield pa.ListArray.from_arrays(
                range(0, sums.size + 1, len(sums)), sums.T.ravel()
            )

    def gain_by_feature(self) -> np.ndarray:
        """Return each feature's total gain, proportional to the loss reduction from its splits."""
        gains = np.zeros(len(self.borders))
        for tree in self.trees:
            for (feature, _), leaf_effects in zip(tree.splits, tree.effects()[1]):
                gains[feature] += tree.cover @ leaf_effects**2
        return gains

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the ensemble as a single JSON file in a new directory."""
        trees = [
            (tree.splits, tree.values.tolist(), tree.cover.tolist())
            for tree in self.trees
        ]
        write_json(spark, f"{path}/booster.json", vars(self) | {"trees": trees})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Booster":
        """Load an ensemble written by `save`."""
        state = read_json(spark, f"{path}/booster.json")
        trees = [
            Tree(tuple(map(tuple, splits)), np.array(values), np.array(cover))
            for splits, values, cover in state["trees"]
        ]
        return cls(**state | {"trees": trees})


def _boost(
    train_blocks: Blocks, val_blocks: Blocks | None, settings: BoostingSettings
) -> tuple[list[Tree], list[float | None]]:
    """Return the fitted trees and, given `val_blocks`, the AUC curve used for early stopping."""
    stages = grow_trees(train_blocks, settings)
    if val_blocks is None:
        *_, trees = stages
        return trees, []

    curve = []
    best_round = 1
    minority = collect_minority_class(val_blocks)
    for trees in stages:
        # Evaluate infrequently: computing AUC costs more than growing a few surplus trees.
        if len(trees) >= min(settings.rounds, len(curve) + 2 * settings.patience):
            curve += compute_auc_by_round(val_blocks, trees, len(curve), minority)
            best_round = find_best_round(curve, settings.patience)
            if len(curve) >= best_round + settings.patience:
                break
    return trees[:best_round], curve[: best_round + settings.patience]


def _with_unit_weights(df: DataFrame) -> DataFrame:
    return df.select("features", "label", lit(1.0).alias("weight"))


def _compute_class_totals(train_df: DataFrame, val_df: DataFrame | None) -> DataFrame:
    """Compute the distinct row count (by hash) and total weight per dataset and label."""
    df = train_df.select("features", "label", "weight", lit(True).alias("is_training"))
    if val_df is not None:
        df = df.union(_with_unit_weights(val_df).withColumn("is_training", lit(False)))
    counts = df.groupBy(xxhash64("features"), "label", "weight", "is_training").count()
    return counts.groupBy("is_training", "label").agg(
        count("*"), expr("sum(weight * count)")
    )


def _compute_bin_borders(
    df: DataFrame, n_distinct: int, n_bins: int
) -> list[list[float]]:
    uniform_hash = xxhash64(lit("borders"), "features") / 2.0**64 + 0.5
    sample_df = df.filter(uniform_hash <= BORDER_SAMPLE_ROWS / n_distinct)
    sample = (
        sample_df.select("features", "label", "weight")
        .distinct()
        .select("features")
        .toArrow()
    )
    return [
        compute_bin_edges(v, n_bins)
        for v in to_feature_matrix(sample[0].combine_chunks()).T
    ]
