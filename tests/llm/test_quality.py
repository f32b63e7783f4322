"""The low-quality texts in this module are deliberately corrupted test data."""

import numpy as np
import pytest

from riskframe.llm.learning import fit_logistic, logistic
from riskframe.llm.quality import (
    FEATURES,
    THRESHOLD,
    QualityModel,
    extract_text_features,
)
from riskframe.llm.queries import quality_scores, read_corpus_table
from riskframe.operators.frames import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, labels, generate_text


def text_of(doc_id):
    """Generate text where the share of words uppercased and suffixed with "!!" grows with the ID's last digit."""
    words = generate_text(100 + doc_id, doc_id).split()
    return " ".join(
        w.upper() + "!!" if n % 10 < doc_id % 10 else w for n, w in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    pairs = [(a, b) for a in range(60) for b in range(60) if a % 10 < b % 10]
    pairs += [(None, 1), (1, 999), (3, 3)]
    pairs = create_small_df(spark, pairs, "winner_id long, loser_id long")
    return QualityModel.from_pairs(
        create_documents_df(spark, [(n, text_of(n)) for n in range(60)]), pairs
    )


def test_pairwise_logistic_fit_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([1.0, -2.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    differences[rng.random(20_000) > logistic(differences @ true_weights)] *= -1
    assert fit_logistic(differences, np.ones(20_000), 0.01) == pytest.approx(
        true_weights, abs=0.08
    )


def test_features_are_computed_independently_per_text():
    texts = ["a b c\na b c", "", "X1!"]
    features = extract_text_features(texts)
    assert np.array_equal(
        features, np.vstack([extract_text_features([text]) for text in texts])
    )
    first_features = dict(zip(FEATURES, features[0]))
    repeated_shares = [
        first_features[f"repeated_{unit}_share"] for unit in ("word", "phrase", "line")
    ]
    assert repeated_shares == [0.5, 0.25, 0.5] and not features[1].any()


def test_unseen_texts_are_ranked_and_filtered_at_exact_quantile(spark, model):
    df = create_documents_df(spark, [(n, text_of(n)) for n in range(60, 160)])
    rows = model.score(df, reject_share=0.3).toPandas()
    assert rows.strength.rank().corr(rows.doc_id % 10) < -0.98
    assert (rows.keep == (rows.strength >= rows.strength.quantile(0.3))).all()
    assert (rows.keep == (rows.score >= THRESHOLD)).all() and rows.keep.sum() == 70
    assert set(model.drop_worst(df, 0.3).toPandas().doc_id) == set(
        rows.doc_id[rows.keep]
    )
    with pytest.raises(ValueError, match="reject_share"):
        model.score(df)


def test_edge_case_rows_are_scored_and_ties_at_cutoff_are_kept(spark, model):
    rows = model.score(
        create_documents_df(spark, EDGE_CASE_ROWS, "score", "strength"), 0.5
    ).toPandas()
    assert len(rows) == len(EDGE_CASE_ROWS) and rows.score.between(0, 1).all()
    assert rows.score[rows.doc_id.isin([1, 2])].nunique() == 1
    assert all(
        row.keep
        for row in model.score(
            create_documents_df(spark, [(1, "same")] * 9), 0.5
        ).collect()
    )
    assert model.score(create_documents_df(spark, []), 0.5).count() == 0


@pytest.mark.parametrize("known", [[], [(5, 1), (6, 1), (1, None)]])
def test_keeps_all_rows_without_preference_pairs(spark, known):
    df = create_documents_df(spark, EDGE_CASE_ROWS)
    rows = QualityModel.from_labels(df, labels(spark, known)).score(df).collect()
    assert [row.keep for row in rows] == [True] * len(EDGE_CASE_ROWS)


def test_held_out_accuracy_on_corpus(spark, medium_tables):
    scores_df = quality_scores(spark, medium_tables).where("held_out")
    rows = scores_df.join(
        read_corpus_table(spark, medium_tables, "labels"), "doc_id"
    ).toPandas()
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() > 0.9
