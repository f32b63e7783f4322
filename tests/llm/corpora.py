"""Small synthetic corpora for tests."""

import string
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.operators.frames import create_small_df

_WORDS = [
    "".join(Random(seed).choices(string.ascii_lowercase + "éß", k=2 + seed % 8))
    for seed in range(3_000)
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    words = Random(seed).choices(_WORDS, k=n_words)
    return " ".join(
        " ".join(words[n : n + 9]).capitalize() + "." for n in range(0, n_words, 9)
    )


LONG_TEXT = generate_text(70_000, 99)

# Null, empty, blank and very long texts; null ids, a duplicate row, and two texts with the same id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, "One row that comes twice."),
    (5, "One row that comes twice."),
    (6, "Two texts share this id."),
    (6, "Ünïcödé 漢字 😀 and more, with a NUL \x00 inside"),
    (None, "A row without an id."),
    (None, None),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], *conflicting_cols: str
) -> DataFrame:
    """Create a `doc_id` and `text` DataFrame, plus a dummy column per name in `conflicting_cols`."""
    df = create_small_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    return df.withColumns({name: lit("theirs") for name in conflicting_cols})


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `label` columns."""
    return create_small_df(spark, rows, "doc_id bigint, label int").coalesce(2)
