import time
import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from riskframe.model import blocks, curves, fixed_point, sums
from riskframe.model.blocks import Blocks
from riskframe.model.boosting import Booster
from riskframe.model.classifier import DefaultModel
from riskframe.model.histograms import build_histograms
from riskframe.model.settings import DEFAULT_SETTINGS, BoostingSettings
from riskframe.model.trees import Tree
from riskframe.operators.frames import create_small_df
from riskframe.session import MAX_CONCURRENT_ACTIONS, run_concurrently, own_cores
from tests.helpers import pairwise_auc, collect_sorted_rows

FAST_SETTINGS = BoostingSettings(7, learning_rate=0.4, depth=3, trees_per_batch=3)


def make_training_df(spark, features, labels, weights):
    rows = zip(features.tolist(), labels.astype(int).tolist(), weights.tolist())
    return create_small_df(
        spark, rows, "features array<double>, label int, weight double"
    )


def make_noisy_arrays(seed, n_features=3):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(900, n_features)).round(1)
    features[:300] = 0.0
    return features, features[:, 0] + rng.normal(size=900) > 1


def make_noisy_training_df(spark, seed):
    return make_training_df(spark, *make_noisy_arrays(seed), np.ones(900))


def predict_probabilities(booster, df):
    return np.array(df.select(booster.probability("features")).toArrow()[0])


def compute_newton_step(leaf_ids, labels, weights, margins, l2):
    """Return the L2-regularized Newton step for each leaf and the total gain."""
    prob = 1 / (1 + np.exp(-margins))
    gradients = np.bincount(leaf_ids, weights * (labels - prob))
    steps = gradients / (np.bincount(leaf_ids, weights * prob * (1 - prob)) + l2)
    return steps, steps @ gradients


def test_default_settings_fit_leaves_on_residuals_of_all_previous_rounds(spark):
    features, labels = make_noisy_arrays(1, n_features=6)
    weights = np.where(labels, 2.0, 1.0)
    train_df = make_training_df(spark, features, labels, weights)
    booster = Booster.fit(train_df, 6, DEFAULT_SETTINGS)
    assert booster.n_rounds == 700

    margins = np.full(900, np.log((2 * labels.sum() + 0.5) / ((~labels).sum() + 0.5)))
    for tree in booster.trees:
        split_masks = [
            features[:, f] > booster.borders[f][bin_id] for f, bin_id in tree.splits
        ]
        leaf_ids = sum(mask * 2**level for level, mask in enumerate(split_masks))
        margins += (
            0.015
            * compute_newton_step(leaf_ids, labels, weights, margins, 6.0)[0][leaf_ids]
        )
    assert predict_probabilities(booster, train_df) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_single_feature_model_matches_l2_regularized_newton_boosting(spark):
    group = np.repeat([0, 1], [30, 10])
    labels = np.r_[np.arange(30) < 3, np.arange(10) < 7]
    weights = np.where(labels, 2.0, 1.0)
    train_df = make_training_df(spark, group[:, None].astype(float), labels, weights)
    booster = Booster.fit(train_df, 1, BoostingSettings(3, learning_rate=0.5, l2=6.0))

    margins = np.full(40, np.log(20.5 / 30.5))
    for _ in range(3):
        margins += (
            0.5 * compute_newton_step(group, labels, weights, margins, 6.0)[0][group]
        )
    assert predict_probabilities(booster, train_df) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_each_level_selects_highest_gain_split_without_split_noise(spark):
    features, labels = make_noisy_arrays(5)
    booster = Booster.fit(
        make_noisy_training_df(spark, 5),
        3,
        replace(FAST_SETTINGS, rounds=1, split_noise=0.0),
    )
    leaf_ids, margins = np.zeros(900, int), np.full(900, booster.base_margin)
    assert len(booster.trees[0].splits) == FAST_SETTINGS.depth
    for split in booster.trees[0].splits:
        candidates = {
            (f, bin_id): 2 * leaf_ids + (features[:, f] > border)
            for f, borders in enumerate(booster.borders)
            for bin_id, border in enumerate(borders)
        }
        gains = {
            s: compute_newton_step(candidates[s], labels, 1, margins, 6.0)[1]
            for s in candidates
        }
        assert split == max(gains, key=gains.get)
        leaf_ids = candidates[split]


@pytest.mark.parametrize("n_bins", [4, 256])
def test_shared_scan_builds_correct_histograms_for_each_tree(n_bins):
    rng = np.random.default_rng(n_bins)
    bins = rng.integers(0, n_bins, (5, 2000)).astype(np.uint8)
    gradients = (rng.integers(-9, 9, 2000) + 1j).astype(np.complex64)
    candidates = [(feature, i * n_bins // 4) for feature in range(5) for i in range(3)]
    depths = [0, 1, 1, 2, 3, 4, 4, 7, 8, 9, 11]
    trees = dict(
        enumerate(tuple(candidates[n] for n in rng.permutation(15)[:d]) for d in depths)
    )
    actual = dict(build_histograms(bins, gradients, trees, n_bins))
    for tree_id, splits in trees.items():
        leaf_ids = sum(
            (bins[f] > bin_id) * 2**level for level, (f, bin_id) in enumerate(splits)
        )
        expected = np.zeros((5, 2 ** len(splits), n_bins), np.complex64)
        for feature in range(5):
            np.add.at(expected[feature], (leaf_ids, bins[feature]), gradients)
        assert np.array_equal(actual[tree_id], expected)


def test_large_block_scan_does_not_copy_gradients():
    n_rows, rng = 500_000, np.random.default_rng(0)
    bins = rng.integers(0, 4, (2, n_rows), np.uint8)
    labels = rng.integers(0, 2, n_rows)
    block = blocks.Block(bins, labels, np.ones(n_rows), np.zeros(n_rows))
    tracemalloc.start()
    gradients = sums._compute_gradients(block, block.margin)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.2 * gradients.nbytes
    ((_, histogram),) = build_histograms(bins, gradients, {0: ()}, 4)
    assert histogram[1, 0].tolist() == [
        gradients[bins[1] == bin_id].sum() for bin_id in range(4)
    ]


@pytest.mark.parametrize("rows_per_range", [curves.ROWS_PER_RANGE, 50])
def test_validation_curve_matches_exact_auc_at_each_round(
    spark, monkeypatch, rows_per_range
):
    monkeypatch.setattr(curves, "ROWS_PER_RANGE", rows_per_range)
    validation_df = make_noisy_training_df(spark, 6)
    labels = make_noisy_arrays(6)[1]
    booster = Booster.fit(
        make_noisy_training_df(spark, 5), 3, FAST_SETTINGS, validation_df
    )
    assert len(booster.curve) == FAST_SETTINGS.rounds
    assert booster.n_rounds == np.argmax(booster.curve) + 1 > 1
    for n_rounds in range(1, booster.n_rounds + 1):
        scores = predict_probabilities(booster.first(n_rounds), validation_df)
        assert booster.curve[n_rounds - 1] == pytest.approx(
            pairwise_auc(labels, scores)
        )


@pytest.mark.parametrize("rare_label", [0, 1])
def test_validation_curve_skips_score_shuffle_for_small_class(
    spark, monkeypatch, rare_label
):
    monkeypatch.setattr(
        curves, "tallies", lambda *_: pytest.fail("The scores were shuffled")
    )
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 50)
    features, is_rare = make_noisy_arrays(6)
    labels = is_rare == rare_label
    validation_df = make_training_df(spark, features, labels, np.ones(900))
    booster = Booster.fit(
        make_noisy_training_df(spark, 5),
        3,
        replace(FAST_SETTINGS, rounds=1),
        validation_df,
    )
    scores = predict_probabilities(booster, validation_df)
    assert booster.curve == [pytest.approx(pairwise_auc(labels, scores))]


def test_validation_curve_does_not_shuffle_empty_ranges(spark, monkeypatch):
    monkeypatch.setattr(curves, "ROWS_PER_RANGE", 5)
    validation_blocks = Blocks.of(
        make_noisy_training_df(spark, 6), 900, [[0.5], [], []], 0.0
    )
    stump = Tree(((0, 0),), np.array([-1.0, 1.0]), np.ones(2))
    rows = curves.tallies(validation_blocks, [stump], 0).collect()
    assert sorted((row.label, *row.scores) for row in rows) == [
        (0, -1),
        (0, 1),
        (1, -1),
        (1, 1),
    ]
    assert sum(row.counts[0] for row in rows) == 900


@pytest.mark.parametrize(
    ("curve", "best"),
    [
        ([0.5, 0.6, 0.6, 0.6], 2),
        ([0.7, 0.6, 0.8, 0.1], 3),
        ([0.7, 0.6, 0.6, 0.9], 1),
        ([None, None, None], 1),
    ],
)
def test_best_round_is_last_improvement_within_patience(curve, best):
    assert curves.find_best_round(curve, patience=2) == best


def test_early_stopping_triggers_when_patience_is_exhausted(spark):
    settings = BoostingSettings(10_000, depth=2, patience=3)
    single_class_df = make_noisy_training_df(spark, 6).filter("label = 0")
    booster = Booster.fit(
        make_noisy_training_df(spark, 5), 3, settings, single_class_df
    )
    assert (booster.curve, booster.n_rounds) == ([None] * 4, 1)


def test_model_is_independent_of_partitioning(spark):
    train_df = make_noisy_training_df(spark, 5)
    first, second = (
        Booster.fit(train_df.repartition(n_partitions), 3, FAST_SETTINGS)
        for n_partitions in (1, 7)
    )
    assert first.n_rounds == FAST_SETTINGS.rounds
    assert (
        predict_probabilities(first, train_df).tolist()
        == predict_probabilities(second, train_df).tolist()
    )


def test_concurrent_fit_with_fewer_tasks_matches_standalone_fit(spark):
    train_df = make_noisy_training_df(spark, 5)

    def fit_or_get_cores(action_index):
        return (
            own_cores(spark)
            if action_index
            else Booster.fit(train_df, 3, FAST_SETTINGS)
        )

    concurrent_booster, *cores = run_concurrently(
        spark, fit_or_get_cores, range(MAX_CONCURRENT_ACTIONS)
    )
    assert set(cores) == {-(-own_cores(spark) // MAX_CONCURRENT_ACTIONS)}
    assert (
        predict_probabilities(concurrent_booster, train_df).tolist()
        == predict_probabilities(fit_or_get_cores(0), train_df).tolist()
    )


def test_sharded_fit_matches_single_block_fit(spark, monkeypatch):
    train_df = make_noisy_training_df(spark, 5)
    validation_df = make_noisy_training_df(spark, 6)
    unsharded = Booster.fit(train_df, 3, FAST_SETTINGS, validation_df)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 50)
    monkeypatch.setattr(sums, "FAN_IN", 2)
    sharded = Booster.fit(train_df, 3, FAST_SETTINGS, validation_df)
    assert sharded.curve == pytest.approx(unsharded.curve)
    assert predict_probabilities(sharded, train_df) == pytest.approx(
        predict_probabilities(unsharded, train_df)
    )


def test_emits_one_histogram_set_per_core_when_shards_exceed_cores(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 20)
    monkeypatch.setattr(blocks, "_MAX_ROWS_PER_SHARD", 45)
    monkeypatch.setattr(blocks, "own_cores", lambda _: 2)
    train_blocks = Blocks.of(make_noisy_training_df(spark, 5), 900, [[0.5]] * 3, 0.0)
    assert (train_blocks.n_shards, train_blocks.table.rdd.getNumPartitions()) == (20, 2)
    gradient_pass = sums._GradientPass(
        [], [], [()], FAST_SETTINGS, 1, leaf_unit=0.25, histogram_unit=0.25
    )
    partial_sums = train_blocks.table.mapInArrow(
        gradient_pass.sum_shards, "slot bigint, sums binary"
    ).collect()
    hessian_sums = [fixed_point.unpack(row.sums)[1::2].sum() for row in partial_sums]
    assert len(hessian_sums) == 2 and sum(hessian_sums) == 3 * 900


def test_sharded_gradient_pass_cleans_up_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 50)
    monkeypatch.setattr(sums, "FAN_IN", 2)
    train_blocks = Blocks.of(make_noisy_training_df(spark, 5), 900, [[0.5]] * 3, 0.0)
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    _, (gains,) = sums.sum_gradients(train_blocks, [], 0, [()], FAST_SETTINGS)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert gains.argmax() == 0 and not list_shuffle_files() - files_before


def test_sharded_fit_is_identical_across_core_counts(spark, monkeypatch):
    train_df = make_noisy_training_df(spark, 5)
    predictions = []
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 50)
    for cores in (1, 3):
        monkeypatch.setattr(blocks, "own_cores", lambda _, cores=cores: cores)
        predictions.append(
            predict_probabilities(
                Booster.fit(train_df, 3, FAST_SETTINGS), train_df
            ).tolist()
        )
    assert predictions[0] == predictions[1]


@pytest.mark.parametrize("units", [[0, 0], [1, -1, 127, -129], [2**62, -(2**62), 0, 5]])
def test_pack_unpack_round_trip_is_lossless(units):
    assert fixed_point.unpack(fixed_point.pack(np.array(units))).tolist() == units


def test_rare_predictive_category_affects_probability(spark):
    row_id = col("id")
    train_df = spark.range(1010).select(
        when(row_id >= 1000, "rare")
        .when(row_id % 2 == 0, "even")
        .otherwise("odd")
        .alias("kind"),
        (row_id % 97).alias("noise"),
        ((row_id >= 1000) | (row_id % 20 < 2)).cast("int").alias("defaulted"),
    )
    model = DefaultModel.fit(train_df, ["kind", "noise"], FAST_SETTINGS)
    scoring_df = create_small_df(
        spark, [("rare", 5), ("never seen", 5)], "kind string, noise bigint"
    )
    prob_by_category = dict(model.predict(scoring_df).select("kind", "prob").collect())
    assert prob_by_category["rare"] > 2 * prob_by_category["never seen"]


def test_tree_effects_are_computed_once_across_batches(monkeypatch):
    calls, original_effects = [], Tree.effects
    monkeypatch.setattr(
        Tree, "effects", lambda tree: calls.append(tree) or original_effects(tree)
    )
    booster = Booster(
        0.5, [[0.0]], [Tree(((0, 0),), np.array([-1.0, 3.0]), np.ones(2))], []
    )
    effects = booster.effects_by_batch([pa.array([[-2.0]]), pa.array([[2.0]])])
    assert [n.as_py() for batch in effects for n in batch[0]] == pytest.approx(
        [1.5, -2, 1.5, 2]
    )
    assert len(calls) == 1


def test_settings_reject_zero_learning_rate():
    with pytest.raises(ValueError, match="learning_rate"):
        BoostingSettings(learning_rate=0)


def test_feature_importance_ranking_and_save_load_round_trip(spark, tmp_path):
    row_id = col("id")
    train_df = spark.range(600).select(
        when(row_id % 3 == 0, "a").when(row_id % 3 == 1, "b").alias("kind"),
        lit("same").alias("flat_text"),
        lit(None).cast("double").alias("empty"),
        (row_id % 5).alias("lesser"),
        ((row_id % 3 == 2) & (row_id % 5 > 0)).cast("int").alias("defaulted"),
    )
    model = DefaultModel.fit(train_df, train_df.columns[:-1], FAST_SETTINGS)
    assert model.ranked_features() == ["kind", "lesser", "empty", "flat_text"]
    assert model.importance["empty"] == model.importance["flat_text"] == 0
    assert sum(model.importance.values()) == pytest.approx(100)

    model.save(spark, str(tmp_path))
    loaded = DefaultModel.load(spark, str(tmp_path))
    scoring_df = train_df.replace("b", "never seen")
    assert (loaded.settings, loaded.features) == (FAST_SETTINGS, model.features)
    assert collect_sorted_rows(loaded.predict(scoring_df)) == collect_sorted_rows(
        model.predict(scoring_df)
    )


@pytest.mark.parametrize("labels", [[0] * 40, [1], []])
def test_degenerate_training_data_yields_valid_probabilities(spark, labels):
    rows = [(float(i), 1.0, label) for i, label in enumerate(labels)]
    df = create_small_df(
        spark, [*rows, (0.5, 1.0, None)], "x double, flat double, defaulted int"
    )
    model = DefaultModel.fit(df if rows else df.limit(0), ["x", "flat"], FAST_SETTINGS)
    assert all(0 < row.prob < 1 for row in model.predict(df).collect())
    assert model.importance == (
        {"x": 100, "flat": 0} if len(rows) > 1 else {"x": 50, "flat": 50}
    )


def test_fit_raises_without_valid_labels(spark):
    train_df = create_small_df(
        spark, [(1.0, None), (2.0, 7)], "x double, defaulted int"
    )
    with pytest.raises(ValueError, match="No training row"):
        DefaultModel.fit(train_df, ["x"], FAST_SETTINGS)
