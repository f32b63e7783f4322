"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Token ids are stored as binary arrays of little-endian uint32, the format that trainers
memory-map. Read them with `numpy.frombuffer(ids, "<u4")`.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from riskframe.llm.best_fit import PlacementRun, plan_runs
from riskframe.llm.columns import (
    DOC_ID,
    TEXT,
    text_or_empty,
    iter_text_slices,
    unique_column_name,
)
from riskframe.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from riskframe.llm.word_cache import WORD_BATCH_BYTES, WordCache, cache_per_worker
from riskframe.operators.frames import create_small_df
from riskframe.operators.lookups import prepare_lookup_table
from riskframe.operators.ranges import with_partitioned_running_totals
from riskframe.storage import read_bytes, materialize_as_parquet

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = f"{DOC_ID} bigint, piece int, start bigint, length bigint, ids binary"

_WORDS_PER_CALL = 200


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece` (0-based), `start` within the document, `length`, `ids`.

    Each text is tokenized without added special tokens and terminated with `end_id`, so a null or
    empty text yields only that id. Only documents longer than `capacity` are split, into full pieces and
    a remainder. Rows with null or duplicate ids are processed independently; other columns are dropped.
    """
    spark = documents.sparkSession
    tokenizer = cache_per_worker(
        spark, _BatchTokenizer, read_bytes(spark, tokenizer_path)
    )
    tokenize_and_split = partial(
        _cut, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    texts = documents.select(col(DOC_ID).cast("bigint"), text_or_empty().alias(TEXT))
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, both contiguous from 0.

    Packing is global regardless of partitioning; only the count per length is collected to the driver.
    Pieces of equal length, including duplicate rows, are interchangeable, so their relative placement
    is unspecified. A `length` that is null or outside 1 to `capacity` raises an error.
    """
    row_id_col = unique_column_name(pieces, "_row")
    pieces = pieces.drop("sequence_id", "offset")
    staged = materialize_as_parquet(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    lengths = staged.select(col(row_id_col).alias("row"), "length")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(lengths.groupBy(valid_length).count().collect())
    assigned = _assign_placements(
        _rank_within_length(lengths, counts), plan_runs(counts, capacity)
    )
    placements = assigned.select(col("row").alias(row_id_col), "sequence_id", "offset")
    return staged.join(prepare_lookup_table(placements), row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and the ordered `doc_ids` and `lengths` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", DOC_ID, "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces")[DOC_ID].alias("doc_ids"),
            col("pieces")["length"].alias("lengths"),
        )
    )


def _rank_within_length(lengths: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add `rank` per length, salting frequent lengths into buckets much smaller than a shuffle partition."""
    spark = lengths.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = 1 + sum(counts.values()) // (4 * n_partitions)
    bucket_counts = [
        (length, 1 + count // bucket_size) for length, count in counts.items()
    ]
    bucket_counts = create_small_df(spark, bucket_counts, "length bigint, n bigint")
    salted = lengths.join(broadcast(bucket_counts), "length")
    salt = pmod(xxhash64("row"), "n")
    salted = salted.select("row", "length", salt.alias("part"), lit(1).alias("pieces"))
    ranked = with_partitioned_running_totals(
        salted, ["length"], ["part"], "row", ["pieces"]
    )
    return ranked.select("row", "length", col("pieces_before").alias("rank"))


def _assign_placements(ranked: DataFrame, runs: list[PlacementRun]) -> DataFrame:
    schema = ", ".join(f"{field} bigint" for field in PlacementRun._fields)
    plan = broadcast(create_small_df(ranked.sparkSession, runs, schema))
    return (
        ranked.join(plan, "length")
        .withColumn("within", col("rank") - col("first_rank"))
        .filter("within >= 0 AND within < n_bins * per_bin")
        .withColumn("sequence_id", expr("first_bin + within DIV per_bin"))
        .withColumn("offset", expr("first_offset + within % per_bin * length"))
    )


class _BatchTokenizer:
    """Wraps a `tokenizers` tokenizer, using a word cache when words are encoded independently."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = _find_word_separator(self._tokenizer)
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._separator is None:
            encoded = [
                self._encode_each(texts[chunk].to_pylist())
                for chunk in iter_text_slices(texts)
            ]
            return pa.concat_arrays(encoded)
        return self._cache.encode(pc.ascii_split_whitespace(texts.cast(pa.string())))

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        """Encode one text per call so the library does not start threads that compete with Spark's."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [encode([text])[0].ids for text in texts]
        offsets = lengths_to_offsets([len(row) for row in ids])
        return to_list_array(
            offsets, np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in batches, delimited by a special token, to amortize per-call overhead."""
        separator = self._separator
        lines = [
            separator.join([*batch, ""]) for batch in batched(words, _WORDS_PER_CALL)
        ]
        ids = self._encode_each(lines).values.to_numpy()
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id(separator))
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return to_list_array(
            np.r_[0, word_ends - np.arange(len(word_ends))], np.delete(ids, word_ends)
        )


def _find_word_separator(tokenizer: Tokenizer) -> str | None:
    """Return a special token to delimit words if the tokenizer marks word ends and drops whitespace, or None."""
    text_ids, *per_word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (" a.\n\tb  ", "a.", "b")
    )
    if not getattr(tokenizer.model, "end_of_word_suffix", None) or text_ids != list(
        chain(*per_word_ids)
    ):
        return None
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        t.single_word or t.normalized or t.content.split() != [t.content]
        for t in added_tokens
    ):
        return None
    return min((token.content for token in added_tokens), default=None)


def _cut(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Callable[[], _BatchTokenizer],
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch[TEXT], WORD_BATCH_BYTES):
            encoded = tokenizer().encode(batch[TEXT][chunk])
            sizes = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(sizes - 1), end_id)
            n_pieces = -(-sizes // capacity)
            doc_idx = lengths_to_segment_ids(n_pieces)
            piece_idx = concat_ranges(np.zeros_like(sizes), n_pieces)
            lengths = np.minimum(capacity, sizes[doc_idx] - piece_idx * capacity)
            byte_offsets = (4 * lengths_to_offsets(lengths)).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(ids.astype("<u4")),
            ]
            yield pa.record_batch(
                {
                    DOC_ID: batch[DOC_ID][chunk].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )
