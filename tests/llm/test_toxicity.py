"""The insults in this module are made-up words."""

import tracemalloc
from random import Random

import numpy as np
import pytest

from riskframe.llm import toxicity
from riskframe.llm.block_max import BLOCK_SIZE, BlockMaxIndex, SparseRows
from riskframe.llm.queries import read_corpus_table, toxicity_scores
from riskframe.llm.ragged import lengths_to_offsets
from riskframe.llm.toxicity import (
    STEM_LENGTHS,
    THRESHOLD,
    ToxicityModel,
    ToxicitySettings,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    labels,
    generate_text,
)

INSULTS = ["grumblewort", "snarkface", "blorghead"]


def to_sparse_rows(dense):
    rows, terms = np.nonzero(dense)
    return SparseRows(lengths_to_offsets((dense > 0).sum(1)), terms, dense[rows, terms])


def to_dense_matrix(rows, n_terms):
    matrix = np.zeros((rows.n_rows, n_terms))
    matrix[rows.owners, rows.terms] = rows.weights
    return matrix


def text_of(seed):
    insults = Random(seed).choices(INSULTS, k=3) if seed % 5 == 0 else []
    return " ".join([generate_text(40 + seed % 60, seed), *insults])


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = create_documents_df(
        spark, [(100 + n, text_of(n)) for n in range(400)] + EDGE_CASE_ROWS
    )
    edge_case_labels = [
        (1, 0),
        (2, None),
        (3, 7),
        (5, 0),
        (5, 0),
        (None, 1),
        (999_999, 1),
    ]
    training_labels = [(100 + n, int(n % 5 == 0)) for n in range(300)]
    return ToxicityModel.fit(
        corpus_df, labels(spark, training_labels + edge_case_labels)
    )


@pytest.mark.parametrize("n_indexed", [0, 3, BLOCK_SIZE, 1000])
def test_search_matches_brute_force_including_ties(n_indexed):
    rng = np.random.default_rng(n_indexed)
    indexed, queries = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.08) / 4
        for n in (n_indexed, 200)
    )
    rows, scores = BlockMaxIndex.build(to_sparse_rows(indexed), 30).search(
        to_sparse_rows(queries), 7
    )
    for top_rows, top_scores, exact_scores in zip(rows, scores, queries @ indexed.T):
        expected_rows = [
            row
            for row in np.argsort(-exact_scores, kind="stable")[:7]
            if exact_scores[row] > 0
        ]
        assert top_rows[top_scores > 0].tolist() == expected_rows
        assert (
            top_scores[top_scores > 0].tolist() == exact_scores[expected_rows].tolist()
        )


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    scored_blocks = []
    original_score_blocks = BlockMaxIndex._score_blocks

    def spy(index, queries, blocks):
        scored_blocks.extend(blocks)
        return original_score_blocks(index, queries, blocks)

    monkeypatch.setattr(BlockMaxIndex, "_score_blocks", spy)
    index = BlockMaxIndex.build(
        to_sparse_rows(np.arange(1.0, 50 * BLOCK_SIZE + 1)[:, None]), 1
    )
    index.search(to_sparse_rows(np.ones((1, 1))), 5)
    assert scored_blocks == [49]


def test_held_out_texts_are_classified_by_exact_nearest_neighbours(spark, model):
    texts = [text_of(n) for n in range(300, 400)]
    rows = (
        model.score(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= THRESHOLD for row in rows] == [
        n % 5 == 0 for n in range(300, 400)
    ]

    example_vectors = model.vectors(
        [text_of(doc_id - 100) for doc_id in model.example_ids.tolist()]
    )
    cosines = (
        to_dense_matrix(model.vectors(texts), len(model.idf))
        @ to_dense_matrix(example_vectors, len(model.idf)).T
    )
    for row, similarities in zip(rows, cosines):
        top_similarities = np.sort(similarities[similarities > 0])[::-1][
            : model.neighbours
        ]
        assert [neighbour.similarity for neighbour in row.evidence] == pytest.approx(
            top_similarities
        )
        assert all(
            neighbour.label == (neighbour.doc_id % 5 == 0) for neighbour in row.evidence
        )


def test_document_frequencies_include_unlabelled_documents(model):
    doc_frequencies = [sum(word in text_of(n) for n in range(400)) for word in INSULTS]
    expected = np.log((401 + len(EDGE_CASE_ROWS)) / (1 + np.array(doc_frequencies))) + 1
    assert all(
        np.isclose(model.idf, value).sum() > len(STEM_LENGTHS) / 2 for value in expected
    )


def test_edge_case_rows_are_scored_without_truncation_and_kept(spark, model):
    df = create_documents_df(spark, EDGE_CASE_ROWS, "score", "_fields", "terms")
    scored_df = model.score(df)
    assert scored_df.columns == [*df.columns, "evidence"]
    assert all(
        0 < row.score < 0.1 and row._fields == "theirs" for row in scored_df.collect()
    )
    toxic_df = create_documents_df(
        spark, [(9, LONG_TEXT + " Snarkfaces!" * 900)], "score", "_fields", "terms"
    )
    assert_same_rows(model.drop_toxic(df.union(toxic_df)), df)
    assert model.score(df.limit(0)).count() == 0


def test_large_text_is_fully_vectorized_with_bounded_memory(model, monkeypatch):
    texts = ["", " ".join(text_of(n) for n in range(100)) * 80, text_of(5)]
    tracemalloc.start()
    chunked_vectors = model.vectors(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 10 * len(texts[1])
    monkeypatch.setattr(toxicity, "BATCH_BYTES", 2 * len(texts[1]))
    assert all(map(np.array_equal, chunked_vectors, model.vectors(texts)))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_model_fitted_without_labels_keeps_all_rows(spark, rows):
    untrained_model = ToxicityModel.fit(
        create_documents_df(spark, rows), labels(spark, [])
    )
    assert untrained_model.drop_toxic(
        create_documents_df(spark, EDGE_CASE_ROWS)
    ).count() == len(EDGE_CASE_ROWS)


def test_max_examples_limits_stored_examples(spark):
    corpus_df = create_documents_df(spark, [(n, text_of(n)) for n in range(400)])
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(400)])
    assert (
        5
        < len(
            ToxicityModel.fit(
                corpus_df, labels_df, ToxicitySettings(max_examples=100)
            ).labels
        )
        < 40
    )


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    benign_text = generate_text(500, 1000)
    rows = [(n, text_of(n)) for n in range(300)]
    rows += [(5 * n, f"{benign_text} snarkface {n}") for n in range(100, 400)]
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n, _ in rows])
    fitted_model = ToxicityModel.fit(
        create_documents_df(spark, rows), labels_df, ToxicitySettings(max_terms=50)
    )
    test_df = create_documents_df(spark, [(1, benign_text), (2, text_of(305))])
    assert [row.doc_id for row in fitted_model.drop_toxic(test_df).collect()] == [1]


def test_learns_rare_insults_and_terms_toxic_only_when_repeated(spark):
    rows = [(n, text_of(n), int(n % 5 == 0)) for n in range(300)]
    rows += [(n, generate_text(50, n) + " wuzzlebonk", 1) for n in range(300, 304)]
    rows += [(n, generate_text(50, n) + " qvorp" * 4, 1) for n in range(310, 316)]
    rows += [(n, generate_text(400, n) + " qvorp", 0) for n in range(320, 330)]
    corpus_df = create_documents_df(spark, [(n, text) for n, text, _ in rows])
    fitted_model = ToxicityModel.fit(
        corpus_df, labels(spark, [(n, label) for n, _, label in rows])
    )
    cases = [(50, " wuzzlebonk"), (50, " qvorp" * 4), (400, " qvorp"), (50, "")]
    test_rows = [
        (n, generate_text(n_words, 900 + n) + suffix)
        for n, (n_words, suffix) in enumerate(cases)
    ]
    assert {
        row.doc_id
        for row in fitted_model.drop_toxic(
            create_documents_df(spark, test_rows)
        ).collect()
    } == {2, 3}


def test_held_out_accuracy_on_corpus(spark, large_tables):
    scores_df = toxicity_scores(spark, large_tables).where("held_out")
    rows = scores_df.join(
        read_corpus_table(spark, large_tables, "labels"), "doc_id"
    ).toPandas()
    assert rows.predicted[rows.toxic == 1].mean() > 0.88
    assert rows.predicted[rows.toxic == 0].mean() < 0.01
    assert rows.score.mean() == pytest.approx(rows.toxic.mean(), abs=0.02)
