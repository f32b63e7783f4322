import os
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskframe.llm import pieces
from riskframe.llm.lattice import Lattice
from riskframe.llm.queries import (
    PIECE_MODEL,
    read_corpus_table,
    sentencepiece_round_trip,
)
from riskframe.operators.frames import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))
LATTICE = Lattice(MODEL_PATH.read_bytes())

# Texts whose tokenization depends on distant characters, or that have no word boundaries.
EDGE_CASE_TEXTS = [
    "a" * 1001,
    "=" * 777 + " " * 333 + "-" * 95,
    generate_text(300, 1).replace(" ", ""),
    "漢字かな😀\n\t" * 60,
    "  two  spaces ▁ and a word mark <s> " * 20,
]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("the rnia=.\n"), min_size=1, max_size=8))
def test_lattice_encoding_matches_sentencepiece(texts):
    encoded = LATTICE.encode([LATTICE.normalize(text) for text in texts])
    assert encoded.to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_max_plus_scan_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    sizes = [2, 3, 1, 4, 2, 3]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def score_path(path):
        return sum(matrix[a, b] for matrix, a, b in zip(matrices, path, path[1:]))

    assert tuple(pieces.find_best_states(matrices)) == max(
        product(*map(range, sizes)), key=score_path
    )
    a, b, c = matrices[:3]
    left_associated = pieces.max_plus_matmul(pieces.max_plus_matmul(a, b), c)
    assert left_associated == pytest.approx(
        pieces.max_plus_matmul(a, pieces.max_plus_matmul(b, c))
    )


@pytest.mark.parametrize("chunk_chars", [17, 100])
def test_encoding_is_independent_of_chunk_boundaries(spark, chunk_chars):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(400, 2),
        *(generate_text(30, 3)[:n] for n in range(95, 125)),
    ]
    encoded_df = pieces.encode(
        create_documents_df(spark, enumerate(texts)), str(MODEL_PATH), chunk_chars
    )
    assert_same_rows(encoded_df, enumerate(REFERENCE_TOKENIZER.encode(texts)))


def test_unigram_encoding_has_optimal_score(spark, tmp_path):
    # The appended protobuf field sets the model type to unigram and keeps the same vocabulary.
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(MODEL_PATH.read_bytes() + b"\x12\x02\x18\x01")
    tokenizer = SentencePieceProcessor(model_file=str(model_path))
    texts = [generate_text(60, 4), "a" * 101]
    for doc_id, ids in pieces.encode(
        create_documents_df(spark, enumerate(texts)), str(model_path), 23
    ).collect():
        reference_score = sum(map(tokenizer.get_score, tokenizer.encode(texts[doc_id])))
        assert (
            sum(map(tokenizer.get_score, ids)) >= reference_score
            and tokenizer.decode(ids) == texts[doc_id]
        )


def test_edge_case_rows_round_trip(spark):
    df = create_documents_df(spark, EDGE_CASE_ROWS, "ids", "row", "chunk")
    decoded_df = pieces.decode(pieces.encode(df, str(MODEL_PATH)), str(MODEL_PATH))
    assert_same_rows(
        decoded_df,
        [
            (n, REFERENCE_TOKENIZER.encode(text or ""), text or "")
            for n, text in EDGE_CASE_ROWS
        ],
    )
    assert (
        pieces.decode(
            pieces.encode(df.limit(0), str(MODEL_PATH)), str(MODEL_PATH)
        ).count()
        == 0
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    rng = np.random.default_rng(1)
    id_lists = [
        rng.integers(0, upper_bound, 6).tolist()
        for upper_bound in (5, 300, 32_000)
        for _ in range(50)
    ]
    rows = [(ids, REFERENCE_TOKENIZER.decode(ids)) for ids in id_lists] + [
        (None, ""),
        ([None, 264], "a"),
    ]
    df = create_small_df(spark, [row[:1] for row in rows], "ids array<int>")
    assert_same_rows(pieces.decode(df, str(MODEL_PATH)), rows)


def test_corpus_encoding_matches_sentencepiece(spark, small_tables):
    corpus = read_corpus_table(spark, small_tables).select("doc_id", "text").collect()
    expected = [
        (n, ids, len(ids), text)
        for n, text in corpus
        for ids in [REFERENCE_TOKENIZER.encode(text)]
    ]
    assert_same_rows(sentencepiece_round_trip(spark, small_tables), expected)
