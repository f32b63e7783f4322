"""Jobs that run the operators on the corpus tables. Each takes a SparkSession and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from riskframe.llm import packing, pieces, pii, quality, simhash, toxicity, url_rules
from riskframe.llm.columns import DOC_ID, TEXT
from riskframe.llm.exact_dedup import ExactDeduplicator
from riskframe.llm.learning import LABEL
from riskframe.llm.pii_examples import build_synthetic_examples
from riskframe.llm.span_tagger import SpanTagger
from riskframe.storage import new_shared_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

# URL filtering rules for the crawled pages, as (verdict, host, path).
PAGE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Independent DuckDB SQL reference implementations, used to validate two of the jobs.
EXACT_DUPLICATES_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM contents
"""

URL_VERDICTS_SQL = f"""
WITH places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, host, path) AS (VALUES {", ".join(map(str, PAGE_RULES))})
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM places p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `conversations` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path. The directory defaults to the local `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or "file:" + os.path.abspath(
        os.environ["TOKENIZER_DIR"]
    )
    return f"{tokenizer_dir}/{filename}"


def is_held_out() -> Column:
    """Return true for the 20% of document ids whose labels are held out from training."""
    return crc32(col(DOC_ID).cast("string")) % 5 == 0


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read `doc_id` and `label_col` (aliased to `label`) from `labels`, excluding held-out rows."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select(DOC_ID, col(label_col).alias(LABEL))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the voting examples as `evidence`."""
    documents = read_corpus_table(spark, data_dir)
    model = toxicity.ToxicityModel.fit(
        documents, read_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(model.score(documents), toxicity.THRESHOLD, "evidence")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score (0 to 1) and underlying Bradley-Terry `strength`."""
    documents = read_corpus_table(spark, data_dir)
    model = quality.QualityModel.from_labels(
        documents, read_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(model.score(documents), quality.THRESHOLD, "strength")


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece `ids`, token count and `decoded` text."""
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    decoded_df = pieces.decode(
        pieces.encode(read_corpus_table(spark, data_dir), model_path), model_path
    )
    n_tokens = size(pieces.IDS).cast("bigint")
    return decoded_df.select(
        DOC_ID, pieces.IDS, n_tokens.alias("n_tokens"), col(TEXT).alias("decoded")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex PII span counts and digest, plus all `spans` as a string."""
    tagger = SpanTagger.fit(build_synthetic_examples(spark))
    pii_df = pii.detect_pii(read_corpus_table(spark, data_dir), tagger)
    regex_spans = F.filter("spans", lambda span: ~span["tagged"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(regex_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return pii_df.select(
        DOC_ID,
        *[count_spans(kind).alias(f"n_{kind}") for kind in pii.PATTERN_KINDS],
        sha2(_format_spans(regex_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Map each document to the row kept among its exact duplicates. Reuse `work_dir` to resume."""
    # The braces make the path a glob, which lets the streaming source read a single file too.
    source_glob = f"{data_dir}/{{documents.parquet}}"
    deduplicator = ExactDeduplicator(
        spark, source_glob, work_dir or new_shared_path(spark, "exact-dedup")
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return (
        deduplicator.update()
        .decisions()
        .select(DOC_ID, "keep_id", "group_size", "kept", digest)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `PAGE_RULES` and verdict."""
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts_df = url_rules.apply_url_rules(
        pages, url_rules.create_rules_df(spark, PAGE_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces_df = packing.tokenize_into_pieces(
        read_corpus_table(spark, data_dir), tokenizer_path
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def _select_predictions(
    scored_df: DataFrame, threshold: float, explanation_col: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        DOC_ID, is_held_out().alias("held_out"), "score", predicted, explanation_col
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
