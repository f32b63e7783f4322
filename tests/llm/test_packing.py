import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm.best_fit import plan_runs
from riskframe.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from riskframe.llm.queries import PACKING_TOKENIZER, packed_pieces, read_corpus_table
from riskframe.operators.frames import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_best_fit_decreasing(lengths, capacity):
    """Return the sorted bin loads from naive best-fit decreasing bin packing."""
    bins = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bins if load + length <= capacity), default=None
        )
        if best_fit_load is None:
            bins.append(length)
        else:
            bins[bins.index(best_fit_load)] += length
    return sorted(bins)


def reference_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def get_contiguous_bin_sizes(placements):
    sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert list(sizes) == list(range(len(sizes)))
    return sorted(sizes.values())


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_planned_runs_match_reference_best_fit_decreasing(case):
    capacity = case[0]
    lengths = case[1] * 3 + case[1][::2]
    placements = [
        (run.first_bin + step, run.first_offset + slot * run.length, run.length)
        for run in plan_runs(Counter(lengths), capacity)
        for step in range(run.n_bins)
        for slot in range(run.per_bin)
    ]
    assert get_contiguous_bin_sizes(placements) == reference_best_fit_decreasing(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_trillions_of_items():
    counts = {length: 10**13 // length**2 + length for length in range(1, 2049)}
    runs = plan_runs(counts, 2048)
    assert sum(run.n_bins * run.per_bin for run in runs) == sum(counts.values())
    assert len(runs) < 20_000


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_pieces_match_reference_tokenizer(spark, name):
    special_text = (
        "It's <|endoftext|>x <|ENDOFTEXT|> <|startoftext|> e ́ ΟΔΟΣ\x1c\x85 12'll"
    )
    rows = [*EDGE_CASE_ROWS, (7, special_text), (8, "a " * 99)]
    df = create_documents_df(spark, rows, "length", "ids")
    pieces_df = tokenize_into_pieces(df, tokenizer_path(name), capacity=100)
    assert_same_rows(pieces_df, reference_pieces(rows, name, 100))


def test_duplicate_pieces_and_skewed_lengths_are_packed_across_partitions(spark):
    lengths = [3] * 300 + [n % 10 + 1 for n in range(200)]
    rows = [
        (None, length, bytes([length]) * 4 * length, "theirs", 0) for length in lengths
    ]
    schema = "doc_id long, length long, ids binary, _row string, offset int"
    df = create_small_df(spark, rows, schema)
    packed_df = pack_pieces(df.repartition(5), 10).filter("_row = 'theirs'")
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    assert get_contiguous_bin_sizes(placements) == reference_best_fit_decreasing(
        lengths, 10
    )
    for sequence in assemble_sequences(packed_df).collect():
        assert sequence.ids == b"".join(bytes([n]) * 4 * n for n in sequence.lengths)
    assert pack_pieces(df.limit(0), 10).count() == 0
    with pytest.raises(ValueError, match="between 1 and 9"):
        pack_pieces(df, 9)


def test_corpus_packing_preserves_all_pieces_and_matches_reference(spark, small_tables):
    corpus = read_corpus_table(spark, small_tables).select("doc_id", "text").collect()
    expected = list(reference_pieces(corpus, PACKING_TOKENIZER, 2048))
    rows = packed_pieces(spark, small_tables).collect()
    assert_same_rows(
        [row[:5] for row in rows], [(*p[:4], zlib.crc32(p[4])) for p in expected]
    )
    sizes = get_contiguous_bin_sizes(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sizes == reference_best_fit_decreasing(
        [piece[3] for piece in expected], 2048
    )
