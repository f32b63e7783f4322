"""Batched Viterbi segmentation over a SentencePiece vocabulary.

Paths are scored in the max-plus semiring. In a unigram model, a piece's weight is its score. A BPE
model has no such scores, but its encoding is the only path on which every pair of adjacent pieces
encodes to itself (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A BPE piece
therefore has weight 0 if it can follow the previous piece, and negative infinity otherwise. In both
cases the best path matches the output of the `sentencepiece` library.

In this module, pieces and normalized texts use a plain space for the model's word boundary marker.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from riskframe.llm.characters import to_code_points, mix_hashes
from riskframe.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slices_by_size,
)

WORD_BOUNDARY_MARKER = "▁"

# Appending this protobuf field to a serialized model disables all normalization: no character
# map, no added leading space and no whitespace collapsing.
_NO_NORMALIZATION_SPEC = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"

# A unigram model scores an unknown character as its minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

# One past the largest code point. Terminates every string and never appears in a piece.
_END_SENTINEL = 0x110000

_CHARS_PER_BATCH = 100_000
_PAIR_CACHE_BITS = 21


class ViterbiPaths(NamedTuple):
    """The weight and last piece of the best path ending at each position of each string.

    String `s` starts at position `offsets[s]` and ends at `offsets[s + 1] - 1`.
    """

    offsets: np.ndarray
    points: np.ndarray
    weight: np.ndarray
    last: np.ndarray


class Lattice:
    """A trie of a model's pieces, with the Viterbi forward pass and backtrace."""

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.unknown = processor.unk_id()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._texts = [
            (
                ""
                if any(check(n) for check in special_checks)
                else piece.replace(WORD_BOUNDARY_MARKER, " ")
            )
            for n, piece in enumerate(
                processor.id_to_piece(list(range(len(processor))))
            )
        ]
        self.piece_ids = {text: n for n, text in enumerate(self._texts) if text}
        self.longest = max(map(len, self.piece_ids))
        self.words_stand_alone = not any(
            " " in text.lstrip(" ") for text in self.piece_ids
        )
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{n:02X}>" for n in range(256)])
        )
        self.spells_bytes = bool(np.all(self._byte_ids != self.unknown))
        self._lengths = np.array([len(text) or 1 for text in self._texts])
        self._build_trie()

        self._weights = np.zeros(len(self._texts))
        self._neighbours = None
        if _is_unigram(processor):
            self._weights[:] = [processor.get_score(n) for n in range(len(self._texts))]
            self._weights[self.unknown] = self._weights.min() - _UNKNOWN_PENALTY
        else:
            self._neighbours = _BpePairValidator(model, self._texts)

    def normalize(self, text: str) -> str:
        """Apply the model's normalization rules to the text."""
        return self.processor.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")

    def forward(
        self, strings: Sequence[str], previous_ids: Sequence[int] | None = None
    ) -> ViterbiPaths:
        """Run the Viterbi forward pass. `previous_ids` optionally gives the piece preceding each string."""
        sizes = np.array([len(string) + 1 for string in strings])
        offsets = lengths_to_offsets(sizes)
        code_points = to_code_points("\n".join([*strings, ""]))
        code_points[offsets[1:] - 1] = _END_SENTINEL
        best_scores = np.full(len(code_points), -np.inf)
        last_ids = np.full(len(code_points), self.unknown)
        best_scores[offsets[:-1]] = 0.0
        if previous_ids is not None:
            last_ids[offsets[:-1]] = previous_ids

        starts, pieces = self._occurrences(code_points)
        ends = starts + self._lengths[pieces]
        depths = concat_ranges(np.zeros_like(sizes), sizes).astype(
            np.min_scalar_type(sizes.max())
        )[ends]
        depth_order = np.argsort(depths, kind="stable")
        for first, stop in pairwise(lengths_to_offsets(np.bincount(depths))):
            edges = depth_order[first:stop]
            start = starts[edges]
            end = ends[edges]
            piece = pieces[edges]
            scores = best_scores[start] + self._weights[piece]
            if self._neighbours is not None:
                allowed = np.flatnonzero(self._neighbours.allow(last_ids[start], piece))
                end = end[allowed]
                piece = piece[allowed]
                scores = scores[allowed]
            np.maximum.at(best_scores, end, scores)
            is_best = scores == best_scores[end]
            last_ids[end[is_best]] = piece[is_best]
        return ViterbiPaths(offsets, code_points, best_scores, last_ids)

    def encode(self, strings: Sequence[str]) -> pa.ListArray:
        """Encode normalized strings as token ids using a forward pass and a backtrace."""
        chunks = slices_by_size(
            [len(string) + 1 for string in strings], _CHARS_PER_BATCH
        )
        return pa.concat_arrays(
            [self._backtrace(self.forward(strings[chunk])) for chunk in chunks]
        )

    def _backtrace(self, paths: ViterbiPaths) -> pa.ListArray:
        is_piece_end = np.zeros(len(paths.points), bool)
        start = paths.offsets[:-1]
        position = paths.offsets[1:] - 1
        while len(position):
            start, position = start[position > start], position[position > start]
            is_piece_end[position] = True
            position = position - self._lengths[paths.last[position]]
        piece_ends = np.flatnonzero(is_piece_end)
        ids, widths = self._spell_unknown(
            paths.last[piece_ends], paths.points[piece_ends - 1]
        )
        return to_list_array(
            lengths_to_offsets(widths)[np.searchsorted(piece_ends, paths.offsets)], ids
        )

    def _build_trie(self) -> None:
        """Build the trie, where node `n` is the `n`-th distinct piece prefix and the root is -1."""
        prefixes = {
            text[:n]: None for text in self.piece_ids for n in range(1, len(text) + 1)
        }
        nodes = {"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._arcs = pd.Index(
            [
                nodes[text[:-1]] * (_END_SENTINEL + 1) + ord(text[-1])
                for text in prefixes
            ]
        )
        self._piece_at = np.array([self.piece_ids.get(text, -1) for text in prefixes])

    def _occurrences(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and id of every matching piece, shortest pieces first."""
        start = np.flatnonzero(code_points != _END_SENTINEL)
        node = np.full(len(start), -1)
        starts = []
        pieces = []
        for depth in range(self.longest):
            node = self._arcs.get_indexer(
                node * (_END_SENTINEL + 1) + code_points[start + depth]
            )
            piece = np.where(node >= 0, self._piece_at[node], -1)
            if depth == 0:
                piece[piece < 0] = self.unknown
            starts.append(start[piece >= 0])
            pieces.append(piece[piece >= 0])
            start, node = start[node >= 0], node[node >= 0]
        return np.concatenate(starts), np.concatenate(pieces)

    def _spell_unknown(
        self, ids: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters; return the new ids and the token count per input id."""
        is_unknown = ids == self.unknown
        widths = np.ones(len(ids), np.int64)
        encoded_chars = [
            chr(code_point).encode() for code_point in code_points[is_unknown].tolist()
        ]
        widths[is_unknown] = [len(char_bytes) for char_bytes in encoded_chars]
        ids = np.repeat(ids, widths).astype(np.int32)
        ids[ids == self.unknown] = self._byte_ids[
            np.frombuffer(b"".join(encoded_chars), np.uint8)
        ]
        return ids, widths


class _BpePairValidator:
    """Checks whether two BPE pieces can be adjacent, storing results in a direct-mapped cache."""

    def __init__(self, model: bytes, texts: Sequence[str]) -> None:
        self._processor = SentencePieceProcessor(
            model_proto=model + _NO_NORMALIZATION_SPEC
        )
        self._texts = texts
        self._answers = np.full(1 << _PAIR_CACHE_BITS, -1)

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair's concatenated text encodes back to the same two pieces."""
        pairs = left * len(self._texts) + right
        slots = (mix_hashes(pairs.view(np.uint64)) >> (64 - _PAIR_CACHE_BITS)).view(
            np.int64
        )
        entries = self._answers[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            entries[misses] = self._answers[slots[misses]] = (
                2 * new_pairs + self._try(new_pairs)
            )[inverse]
        return entries & 1

    def _try(self, pairs: np.ndarray) -> np.ndarray:
        texts = self._texts
        expected_ids = [
            [n for n in divmod(pair, len(texts)) if texts[n]] for pair in pairs.tolist()
        ]
        pair_texts = ["".join(texts[n] for n in ids) for ids in expected_ids]
        actual_ids = self._processor.encode(pair_texts, num_threads=1)
        return np.array(
            [actual == expected for actual, expected in zip(actual_ids, expected_ids)]
        )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which no other model type supports."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True
