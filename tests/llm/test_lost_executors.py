import pytest

from riskframe.llm import packing, pieces, simhash
from riskframe.llm.queries import PACKING_TOKENIZER, PIECE_MODEL, get_tokenizer_path
from riskframe.operators import lookups
from tests.llm.corpora import create_documents_df, generate_text
from tests.lost_executors import collect_with_executor_loss


def packed(corpus):
    pieces_df = packing.tokenize_into_pieces(
        corpus, get_tokenizer_path(PACKING_TOKENIZER), 64
    )
    return packing.pack_pieces(pieces_df, 64)


def encoded_in_chunks(corpus):
    return pieces.encode(corpus, get_tokenizer_path(PIECE_MODEL), chunk_chars=64)


@pytest.mark.parametrize(
    "operator", [packed, encoded_in_chunks, simhash.near_duplicate_groups]
)
def test_shuffle_join_results_are_unchanged_after_executor_loss(
    spark, monkeypatch, operator
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    result_df = operator(
        create_documents_df(
            spark, [(n, generate_text(5 + n % 40, n % 40)) for n in range(120)]
        )
    )
    recovered_rows = collect_with_executor_loss(result_df)
    assert sorted(recovered_rows) == sorted(result_df.collect())
    assert {row.doc_id for row in recovered_rows} == set(range(120))
