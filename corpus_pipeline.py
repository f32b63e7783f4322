"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last preserves the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from riskframe.llm import exact_dedup, packing, pii, queries, simhash
from riskframe.llm.pii_examples import build_synthetic_examples
from riskframe.llm.span_tagger import SpanTagger
from riskframe.llm.toxicity import ToxicityModel
from riskframe.storage import materialize_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents' training labels and drop the documents it flags.

    Null and empty texts are kept. If no document is labeled, nothing is dropped.
    """
    model = ToxicityModel.fit(
        docs, queries.read_training_labels(spark, sf_dir, "toxic")
    )
    return model.drop_toxic(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and treating null as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster (3-word shingles, Hamming distance of at most 3)."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`, keeping every row.

    Null text stays null and gets an `n_chars` of 0.
    """
    redacted_df = pii.redact_pii(docs, SpanTagger.fit(build_synthetic_examples(spark)))
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text"), lit(0)).cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and position in a packed sequence.

    Null or empty text yields a single piece containing only the end-of-document token.
    """
    tokenizer_path = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    return packing.pack_pieces(packing.tokenize_into_pieces(docs, tokenizer_path))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output to shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
