"""SentencePiece encoding and decoding, using a max-plus parallel scan for very large documents.

Large documents are split into fixed-size character chunks, so a boundary may fall inside a piece.
The state at a boundary is the piece covering the preceding character. Each chunk yields a transfer
matrix of best-path weights from every start state to every end state. An associative product of
these matrices resolves the state at each boundary, after which the chunks are backtraced
independently. A single-chunk document has no internal boundaries and only needs the backtrace.
"""

import json
import re
from base64 import b64encode
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from riskframe.llm.columns import DOC_ID, TEXT, text_or_empty, iter_text_slices
from riskframe.llm.lattice import WORD_BOUNDARY_MARKER, Lattice
from riskframe.llm.ragged import to_list_array, lengths_to_offsets, slices_by_size
from riskframe.llm.word_cache import WORD_BATCH_BYTES, WordCache, cache_per_worker
from riskframe.operators.lookups import prepare_lookup_table
from riskframe.storage import read_bytes, materialize_as_parquet

IDS = "ids"

CHUNK_CHARS = 16_384

_CHUNK_SCHEMA = f"{DOC_ID} bigint, row bigint, chunk bigint, {TEXT} string, start bigint, end bigint"
_TRANSFER_SCHEMA = (
    "row bigint, chunk bigint, weights array<double>, overhangs array<bigint>"
)
_SHIFT_SCHEMA = "row bigint, chunk bigint, start_shift bigint, end_shift bigint"

# Approximate characters per forward pass. Each is processed once per start state of its chunk.
_CHARS_PER_BATCH = 32_768

_WORD_START_PATTERN = re.compile(r"(?<=[^ ]) ")

# Matches a well-formed UTF-8 byte sequence.
_UTF8_PATTERN = (
    r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)


class _BoundaryState(NamedTuple):
    """A piece covering the character before a boundary, and how far it extends past the boundary."""

    piece: int
    overhang: int


class _Chunk(NamedTuple):
    """A chunk at `text[start:end]`, surrounded by context from the adjacent chunks."""

    text: str
    start: int
    end: int


class _ChunkEncoder:
    """Encodes individual chunks within a Python worker."""

    def __init__(self, model: bytes) -> None:
        self.lattice = Lattice(model)
        self._cache = WordCache(self.lattice.encode)

    def transfers(
        self, chunks: Sequence[_Chunk]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's transfer matrix and the overhangs of its end states."""
        start_states = [self._states(text, start) for text, start, _ in chunks]
        texts = [
            chunk.text[chunk.start + state.overhang :]
            for chunk, states in zip(chunks, start_states)
            for state in states
        ]
        paths = self.lattice.forward(
            texts, [state.piece for state in chain(*start_states)]
        )
        text_ends = np.split(
            paths.offsets[1:] - 1, np.cumsum([len(states) for states in start_states])
        )
        for (text, _, end), ends in zip(chunks, text_ends):
            piece_ids, overhangs = np.array(self._states(text, end)).T
            positions = ends[:, None] - (len(text) - end) + overhangs
            yield np.where(
                paths.last[positions] == piece_ids, paths.weight[positions], -np.inf
            ), overhangs

    def backtrace(self, texts: list[str]) -> pa.ListArray:
        """Return token ids for normalized texts that start and end on piece boundaries."""
        if not self.lattice.words_stand_alone:
            return self.lattice.encode(texts)
        return self._cache.encode(_split_before_spaces(texts))

    def without_middle(self, chunk: _Chunk) -> _Chunk:
        """Drop a chunk's complete interior words, which add the same weight to every path."""
        text, start, end = chunk
        low = start + self.lattice.longest
        high = max(0, end - self.lattice.longest)
        first_match = _WORD_START_PATTERN.search(text, low, high)
        if first_match is None or not self.lattice.words_stand_alone:
            return chunk
        tail_start = len(text[: text.rindex(" ", low, high)].rstrip(" "))
        return _Chunk(
            text[: first_match.start()] + text[tail_start:],
            start,
            end - tail_start + first_match.start(),
        )

    def _states(self, text: str, boundary: int) -> list[_BoundaryState]:
        piece_ids = self.lattice.piece_ids
        max_piece_length = self.lattice.longest
        states = [
            _BoundaryState(piece_ids[text[start:end]], end - boundary)
            for start in range(max(0, boundary - max_piece_length), boundary)
            for end in range(boundary, min(len(text), start + max_piece_length) + 1)
            if text[start:end] in piece_ids
        ]
        if boundary == 0 or text[boundary - 1] not in piece_ids:
            states.append(_BoundaryState(self.lattice.unknown, 0))
        return states


def encode(
    documents: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return `doc_id` and token `ids` for each input row, matching `sentencepiece` output.

    Supports unigram and BPE models without user-defined symbols. Null or empty text yields no
    ids. Rows with a null or duplicate `doc_id` are encoded independently, and other columns are
    dropped. Ties between equally weighted unigram paths may be broken either way.
    """
    spark = documents.sparkSession
    model = read_bytes(spark, model_file)
    lattice = Lattice(model)
    encoder = cache_per_worker(spark, _ChunkEncoder, model)
    if chunk_chars < lattice.longest:
        raise ValueError(
            f"A chunk must hold the longest piece, of {lattice.longest} characters"
        )
    texts_df = documents.select(col(DOC_ID).cast("bigint"), text_or_empty().alias(TEXT))
    needs_chunking = length(TEXT) > chunk_chars

    single_chunk_df = texts_df.filter(~needs_chunking).mapInArrow(
        partial(_backtrace, encoder=encoder, normalize=True),
        f"{DOC_ID} bigint, {IDS} array<int>",
    )
    encoded_df = single_chunk_df.union(
        _encode_in_chunks(texts_df.filter(needs_chunking), encoder, chunk_chars)
    )
    if lattice.spells_bytes:
        return encoded_df
    # Without byte fallback, consecutive unknown characters collapse into a single unknown id.
    collapsed_ids = F.filter(
        IDS, lambda x, i: (x != lattice.unknown) | ~x.eqNullSafe(get(IDS, i - 1))
    )
    return encoded_df.withColumn(IDS, collapsed_ids)


def decode(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Add `text` decoded from `ids`. Null or empty arrays yield empty text; null ids are skipped.

    Decoding reverses encoding except for the model's normalization, which treats U+2581 as a space.
    Each byte piece that is not part of a valid UTF-8 sequence becomes a replacement character.
    """
    processor = SentencePieceProcessor(
        model_proto=read_bytes(encoded_df.sparkSession, model_file)
    )
    pieces_b64 = [
        b64encode(_piece_to_bytes(processor, i)).decode() for i in range(len(processor))
    ]
    # A single JSON literal, which the optimizer constant-folds, is cheaper to pass than many literals.
    vocab = from_json(lit(json.dumps(pieces_b64)), "array<binary>").cast(
        "array<string>"
    )
    raw_text = coalesce(
        array_join(transform(IDS, lambda piece_id: vocab[piece_id]), ""), lit("")
    )
    text = when(is_valid_utf8(TEXT), col(TEXT)).otherwise(
        _replace_invalid_utf8(col(TEXT))
    )
    if processor.normalize("a").startswith(WORD_BOUNDARY_MARKER):
        text = regexp_replace(text, rf"\A{WORD_BOUNDARY_MARKER}", "")
    text = replace(text, lit(WORD_BOUNDARY_MARKER), lit(" "))
    return encoded_df.withColumn(TEXT, raw_text).withColumn(TEXT, text)


def max_plus_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring (max replaces sum, sum replaces product)."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at each boundary, including the first and last.

    The up-sweep multiplies adjacent matrices in a tree reduction. The down-sweep uses each pair's
    start and end states to select the state between them.
    """
    if len(matrices) == 1:
        return [
            int(state)
            for state in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = list(batched(matrices, 2))
    outer_states = find_best_states(
        [max_plus_matmul(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
    )
    states = outer_states[:1]
    for pair, end_state in zip(pairs, outer_states[1:]):
        if len(pair) == 2:
            states.append(int((pair[0][states[-1]] + pair[1][:, end_state]).argmax()))
        states.append(end_state)
    return states


def _encode_in_chunks(
    texts_df: DataFrame, encoder: Callable[[], _ChunkEncoder], chunk_chars: int
) -> DataFrame:
    indexed_df = texts_df.withColumn("row", monotonically_increasing_id())
    split_into_chunks = partial(_cut, encoder=encoder, chunk_chars=chunk_chars)
    chunks_df = materialize_as_parquet(
        indexed_df.mapInArrow(split_into_chunks, _CHUNK_SCHEMA)
    )
    # Each group holds one small matrix per chunk of a single text, and Spark caps a text at 2 GB.
    shifts_df = (
        chunks_df.mapInArrow(
            partial(_compute_transfer_matrices, encoder=encoder), _TRANSFER_SCHEMA
        )
        .groupBy("row")
        .applyInArrow(_compute_boundary_shifts, _SHIFT_SCHEMA)
    )
    start = col("start") + col("start_shift")
    end = col("end") + col("end_shift")
    aligned_text = substr(TEXT, (start + 1).cast("int"), (end - start).cast("int"))
    return (
        chunks_df.join(prepare_lookup_table(shifts_df), ["row", "chunk"])
        .select(DOC_ID, "row", "chunk", aligned_text.alias(TEXT))
        .mapInArrow(
            partial(_backtrace, encoder=encoder, normalize=False),
            f"{DOC_ID} bigint, row bigint, chunk bigint, {IDS} array<int>",
        )
        .groupBy("row", DOC_ID)
        .agg(flatten(sort_array(collect_list(struct("chunk", IDS)))[IDS]).alias(IDS))
        .drop("row")
    )


def _cut(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], _ChunkEncoder],
    chunk_chars: int,
) -> Iterator[pa.RecordBatch]:
    """Normalize and chunk texts, with enough overlap to cover pieces that cross a boundary."""
    for batch in batches:
        lattice = encoder().lattice
        for row_slice in iter_text_slices(batch[TEXT]):
            row_indices, chunks = [], []
            for row_index, text in enumerate(
                map(lattice.normalize, batch[TEXT][row_slice].to_pylist())
            ):
                for chunk_index, start in enumerate(
                    range(0, max(1, len(text)), chunk_chars)
                ):
                    context_start = max(0, start - lattice.longest)
                    end = min(len(text), start + chunk_chars)
                    context_text = text[context_start : end + lattice.longest]
                    row_indices.append(row_slice.start + row_index)
                    chunks.append(
                        (
                            chunk_index,
                            context_text,
                            start - context_start,
                            end - context_start,
                        )
                    )
            keys = batch.select([DOC_ID, "row"]).take(row_indices)
            columns = [*keys.columns, *map(pa.array, zip(*chunks))]
            yield pa.record_batch(
                columns, [DOC_ID, "row", "chunk", TEXT, "start", "end"]
            )


def _compute_transfer_matrices(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], _ChunkEncoder]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*batch.select(_Chunk._fields).columns)
        chunks = [
            encoder().without_middle(_Chunk(*(value.as_py() for value in row)))
            for row in rows
        ]
        for row_slice in slices_by_size(
            [len(chunk.text) for chunk in chunks], _CHARS_PER_BATCH
        ):
            matrices, overhangs = zip(*encoder().transfers(chunks[row_slice]))
            yield (
                batch.select(["row", "chunk"])[row_slice]
                .append_column(
                    "weights", pa.array([matrix.ravel() for matrix in matrices])
                )
                .append_column("overhangs", pa.array(overhangs))
            )


def _compute_boundary_shifts(transfers: pa.Table) -> pa.Table:
    """Compute the start and end shifts that align one document's chunks to piece boundaries."""
    transfers = transfers.sort_by("chunk")
    overhangs_by_chunk = transfers["overhangs"].to_pylist()
    weights = transfers["weights"].to_numpy()
    states = find_best_states(
        [
            flat.reshape(-1, len(overhangs))
            for flat, overhangs in zip(weights, overhangs_by_chunk)
        ]
    )
    shifts = [
        0,
        *(overhangs[state] for overhangs, state in zip(overhangs_by_chunk, states[1:])),
    ]
    return (
        transfers.select(["row", "chunk"])
        .append_column("start_shift", pa.array(shifts[:-1]))
        .append_column("end_shift", pa.array(shifts[1:]))
    )


def _backtrace(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], _ChunkEncoder],
    normalize: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the text column replaced by token ids."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[TEXT], WORD_BATCH_BYTES):
            texts = batch[TEXT][row_slice].to_pylist()
            if normalize:
                texts = list(map(encoder().lattice.normalize, texts))
            yield batch[row_slice].drop_columns(TEXT).append_column(
                IDS, encoder().backtrace(texts)
            )


def _split_before_spaces(texts: list[str]) -> pa.ListArray:
    """Split each text into words, keeping leading spaces attached to each word."""
    encoded = [text.encode() for text in texts]
    data = b"".join(encoded)
    text_offsets = lengths_to_offsets([len(text) for text in encoded])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
    words = pa.StringArray.from_buffers(len(word_offsets) - 1, *buffers)
    return to_list_array(np.searchsorted(word_offsets, text_offsets), words)


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
    is_special = processor.is_control(piece_id) or processor.is_unknown(piece_id)
    return (processor.decode([piece_id]) if is_special else piece).encode()


def _replace_invalid_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, decoding as Latin-1 so the regex can match bytes."""
    replacement = "\N{REPLACEMENT CHARACTER}".encode().decode("latin-1")
    latin1_text = F.decode(text.cast("binary"), "ISO-8859-1")
    sanitized = regexp_replace(
        latin1_text, rf"\G((?:{_UTF8_PATTERN})*+)[\x80-\xFF]", f"$1{replacement}"
    )
    return F.encode(sanitized, "ISO-8859-1").cast("string")
