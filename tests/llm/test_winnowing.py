import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskframe.llm.winnowing import (
    KGRAM_SIZE,
    WINDOW_SIZE,
    fingerprint,
    hash_kgrams,
    build_postings,
    jaccard_similarity,
    winnow,
    with_fingerprints,
)
from riskframe.operators.frames import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)


def brute_force_fingerprints(text, k, window):
    if not text:
        return []
    hashes = hash_kgrams(text, min(k, len(text))).tolist()
    positions = set()
    for start in range(max(1, len(hashes) - window + 1)):
        window_hashes = hashes[start : start + window]
        positions.add(
            start
            + len(window_hashes)
            - 1
            - window_hashes[::-1].index(min(window_hashes))
        )
    return [(hashes[position], position) for position in sorted(positions)]


@given(st.text("ab😀"), st.integers(1, 6), st.integers(1, 9))
def test_selects_rightmost_minimum_hash_per_window(text, k, window):
    assert list(zip(*winnow(text, k, window))) == brute_force_fingerprints(
        text, k, window
    )


@pytest.mark.parametrize(
    "text", [LONG_TEXT[:140_000], "a" * 70_000], ids=["prose", "ties"]
)
def test_fingerprints_match_brute_force_across_block_boundaries(text):
    assert list(
        zip(*winnow(text, KGRAM_SIZE, WINDOW_SIZE))
    ) == brute_force_fingerprints(text, KGRAM_SIZE, WINDOW_SIZE)


def test_kgram_hash_is_independent_of_context():
    text = generate_text(50, 0)
    isolated_hashes = [hash_kgrams(text[n : n + 9], 9)[0] for n in range(len(text) - 8)]
    assert hash_kgrams(text, 9).tolist() == isolated_hashes and len(
        set(isolated_hashes)
    ) > 0.95 * len(isolated_hashes)


@given(st.text(min_size=12, max_size=12), st.lists(st.text(), min_size=4, max_size=4))
def test_shared_passage_at_guarantee_threshold_matches_at_same_relative_offset(
    passage, contexts
):
    first, second = (
        {
            (value, position - len(prefix))
            for value, position in zip(*winnow(prefix + passage + suffix, 5, 8))
        }
        for prefix, suffix in (contexts[:2], contexts[2:])
    )
    assert any(0 <= position < 8 for _, position in first & second)


def test_builds_postings_for_edge_case_rows(spark):
    df = create_documents_df(spark, EDGE_CASE_ROWS, "fingerprint", "hash")
    expected = [
        (doc_id, int(value), int(position))
        for doc_id, text in EDGE_CASE_ROWS
        for value, position in zip(*winnow(text or "", KGRAM_SIZE, WINDOW_SIZE))
    ]
    assert_same_rows(build_postings(with_fingerprints(df)), expected)
    assert with_fingerprints(df).count() == len(EDGE_CASE_ROWS)
    assert with_fingerprints(df.limit(0)).count() == 0


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(600, 1)
    other = generate_text(600, 2)
    edited = text[: len(text) * 2 // 3] + other[: len(text) // 3]
    pairs = [(text, text), (text, edited), (text, other), (None, ""), (None, "x")]
    fingerprints_df = create_small_df(spark, pairs, "a string, b string").select(
        *map(fingerprint, "ab")
    )
    scores = (
        fingerprints_df.toDF("a", "b")
        .select(jaccard_similarity(col("a"), col("b")))
        .collect()
    )
    assert [score for (score,) in scores] == [1, pytest.approx(0.5, abs=0.08), 0, 1, 0]
