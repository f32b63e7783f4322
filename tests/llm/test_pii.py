"""All names, addresses, numbers and keys in this module are synthetic test data."""

import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm import crf, pii
from riskframe.llm.pii_examples import (
    generate_synthetic_sentences,
    build_synthetic_examples,
)
from riskframe.llm.queries import personal_data, read_corpus_table
from riskframe.llm.span_tagger import SPANS_SCHEMA, SpanTagger
from riskframe.operators.frames import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df


def passes_luhn(digits):
    doubled = "".join(str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def reference_pii_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def path_score(path, emissions, transitions):
    transition_score = sum(
        transitions[tag_pair] for tag_pair in pairwise([0, *path, 0])
    )
    return transition_score + sum(row[tag] for row, tag in zip(emissions, path))


@pytest.fixture(scope="module")
def tagger(spark):
    return SpanTagger.fit(build_synthetic_examples(spark))


@given(
    st.lists(
        st.sampled_from([*"a@._+- (1é", "b.c", "0", "256", "1.2.", "4242 4242", "@x.y"])
    )
)
def test_pattern_spans_match_reference(parts):
    assert pii.pattern_spans("".join(parts)) == list(
        reference_pii_spans("".join(parts))
    )


def test_patterns_run_in_linear_time_on_long_words_and_numbers():
    assert pii.pattern_spans("a" * 10**6 + " @ " + "1" * 10**6 + ".2.3.4") == []


def test_viterbi_and_partition_function_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 4, 2, 5])
    emissions = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    expected_tags, expected_log_z = [], 0.0
    for seq_emissions in np.split(emissions, lengths.cumsum()[:-1]):
        scores = {
            p: path_score(p, seq_emissions, transitions)
            for p in product(range(3), repeat=len(seq_emissions))
        }
        expected_tags += max(scores, key=scores.get)
        expected_log_z += np.logaddexp.reduce(list(scores.values()))
    assert crf.viterbi(emissions, transitions, lengths).tolist() == expected_tags
    log_z, marginals, transition_counts = crf.forward_backward(
        emissions, transitions, lengths
    )
    assert log_z == pytest.approx(expected_log_z) and marginals.sum(
        axis=1
    ) == pytest.approx(1)
    perturbation = rng.normal(size=(3, 3)) * 1e-6
    perturbed_log_z = crf.forward_backward(
        emissions, transitions + perturbation, lengths
    )[0]
    assert perturbed_log_z - log_z == pytest.approx(
        np.sum(transition_counts * perturbation), rel=1e-3
    )


@pytest.mark.parametrize("seed", range(5))
def test_pruning_keeps_all_tokens_tagged_by_viterbi(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(3000, 4)) * 2 + [6, 0, 0, 0]
    transitions = rng.normal(size=(4, 4))
    is_candidate = crf.find_candidate_tokens(
        crf.max_gain_over_background(emissions, transitions), transitions
    )
    tags = crf.viterbi(emissions, transitions, np.array([3000]))
    assert tags.any() and not tags[~is_candidate].any() and not is_candidate.all()


def test_tagger_accuracy_on_held_out_sentences(tagger):
    texts, spans = zip(*generate_synthetic_sentences(1000, seed=1))
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in zip(tagger.tag(texts), spans)
            ]
        )
        > 0.95
    )


def test_detects_and_redacts_both_pattern_and_tagger_spans(spark, tagger):
    text = "😀 write to Dr. Orla Venn at o.v@example.org or call 555-010-0199 today"
    df = create_documents_df(spark, [(1, text), (2, f"{LONG_TEXT} {text}")])
    spans = pii.detect_pii(df, tagger).filter("doc_id = 1").first().spans
    assert [
        (span.kind, text[span.start : span.end], span.tagged) for span in spans
    ] == [
        ("email", "o.v@example.org", False),
        ("local_phone", "555-010-0199", True),
        ("name", "Orla Venn", True),
    ]
    redacted = "😀 write to Dr. [NAME] at [EMAIL] or call [LOCAL_PHONE] today"
    expected = [(1, redacted), (2, f"{LONG_TEXT} {redacted}")]
    assert_same_rows(pii.redact_pii(df, tagger), expected)


def test_tagger_detects_card_missed_by_pattern_due_to_adjacent_number(spark, tagger):
    df = create_documents_df(
        spark, [(1, "we saw 1111111111111111 4242424242424242 there")]
    )
    redacted = pii.redact_pii(df, tagger).first().text
    assert redacted == "we saw 1111111111111111 [ACCOUNT] there"


def test_overlapping_spans_are_redacted_once(spark, tagger):
    df = create_documents_df(spark, [(1, "see 10.0.0.1@example.org now")])
    assert pii.redact_pii(df, tagger).first().text == "see [EMAIL] now"


def test_edge_case_rows_have_no_spans_and_are_unchanged(spark, tagger):
    df = create_documents_df(spark, EDGE_CASE_ROWS, "spans", "kind")
    detected_df = pii.detect_pii(df, tagger)
    assert_same_rows(detected_df, [(*row, [], "theirs") for row in EDGE_CASE_ROWS])
    assert_same_rows(pii.redact_pii(df, tagger), df)
    assert pii.detect_pii(df.limit(0), tagger).count() == 0


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("plain", [None]), ("", [{"kind": "x"}])]]
)
def test_tagger_fitted_without_labelled_spans_predicts_no_spans(spark, rows):
    untrained_tagger = SpanTagger.fit(
        create_small_df(spark, rows, f"text string, spans {SPANS_SCHEMA}")
    )
    assert untrained_tagger.tag(["Mr. Venn", ""]) == [[], []]


def test_corpus_pattern_spans_match_reference_and_clean_documents_have_no_spans(
    spark, medium_tables
):
    texts = dict(
        read_corpus_table(spark, medium_tables).select("doc_id", "text").collect()
    )
    rows = personal_data(spark, medium_tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = list(reference_pii_spans(texts[row.doc_id]))
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in pii.PATTERN_KINDS
        )
        assert re.search("[0-9@]", texts[row.doc_id]) or not row.spans
