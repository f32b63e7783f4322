"""Span tagging with a conditional random field (CRF) over word shape features.

Words are delimited by whitespace. A word shape maps uppercase letters to `X`, other letters to `x`
and digits to `d`, so `555-0142` becomes `ddd-dddd`; the digits of a long number with a valid check
digit map to `c`. Features come from the shapes of a word and its neighbours, and from whether they
are cue words: words that frequently occur in or near a labelled span.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskframe.llm import crf
from riskframe.llm.characters import CodePointBatch
from riskframe.llm.columns import TEXT, text_or_empty
from riskframe.llm.learning import sample_by_hash
from riskframe.llm.ragged import lengths_to_segment_ids, find_true_runs

# (kind, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]

SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"

MAX_EXAMPLES = 5_000

_CONTEXT_RADIUS = 2
_CONTEXT_OFFSETS = range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)

# Characters stripped from both ends of spans and cue words.
_EDGE_PUNCTUATION = " .,;:!?\"'"

_LONG_NUMBER_PATTERN = re.compile(b"d" * 13 + b"+")

# Minimum frequency for cue words and features; rarer ones would only cause overfitting.
_MIN_COUNT = 4

_L2_PENALTY = 0.05
_MARGIN = 3.0
_WORDS_PER_BATCH = 2_048


class _WordBatch:
    """A tokenized batch of texts. Words with the same shape and cue word share a word type."""

    def __init__(self, texts: Sequence[str], cues: Sequence[str]) -> None:
        characters = CodePointBatch(texts)
        shapes = _compute_shapes(characters)
        starts, ends = find_true_runs(shapes != ord(" "))
        self.lengths = characters.count_per_text(starts)
        self.text_of = lengths_to_segment_ids(self.lengths)
        self.starts, self.ends = (
            positions - characters.offsets[self.text_of] for positions in (starts, ends)
        )

        tokens = _split_at_offsets(characters.translate(_lower_ascii_character), starts)
        self.spellings = pc.ascii_trim(tokens, _EDGE_PUNCTUATION)
        cue_ids = pc.index_in(self.spellings, pa.array(cues, pa.string())).fill_null(
            len(cues)
        )
        encoded_shapes = pc.dictionary_encode(
            pc.ascii_rtrim(_split_at_offsets(shapes, starts), " ")
        )
        type_keys = (
            encoded_shapes.indices.to_numpy().astype(np.int64) * (len(cues) + 1)
            + cue_ids.to_numpy()
        )
        type_ids, unique_keys = pd.factorize(type_keys)
        unique_shapes, cues = encoded_shapes.dictionary.to_pylist(), [*cues, ""]
        self.types = [
            (unique_shapes[key // len(cues)], cues[key % len(cues)])
            for key in unique_keys.tolist()
        ]

        # Pad each text with a sentinel type that represents a missing neighbour.
        self.types.append(("", ""))
        self._places = np.arange(len(starts)) + _CONTEXT_RADIUS * (self.text_of + 1)
        self.padded = np.full(
            len(starts) + _CONTEXT_RADIUS * (len(texts) + 1), len(unique_keys)
        )
        self.padded[self._places] = type_ids

    def traits_by_type(self, feature_ids: Mapping[str, int]) -> np.ndarray:
        """Return one row of feature IDs per word type, using 0 for unknown features."""
        return np.array(
            [
                [
                    feature_ids.get(name, 0)
                    for name in _extract_word_features(*word_type)
                ]
                for word_type in self.types
            ]
        )

    def neighbour_types(
        self, word_indices: slice | np.ndarray = slice(None)
    ) -> list[np.ndarray]:
        """Return the type IDs at each offset in `_CONTEXT_OFFSETS` from the selected words."""
        return [
            self.padded[self._places[word_indices] + offset]
            for offset in _CONTEXT_OFFSETS
        ]


@dataclass(frozen=True)
class SpanTagger:
    """A fitted BIO tagger. Tag 0 is outside any span, `2k + 1` begins kind k, `2k + 2` continues it.

    `weights[n, feature, tag]` is the emission weight of a feature at the `n`-th context offset.
    Unknown features contribute 0.
    """

    kinds: list[str]
    cues: list[str]
    traits: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> "SpanTagger":
        """Train on at most `max_examples` distinct sentences, given as rows of `text` and `spans`.

        A word belongs to a span if it overlaps it. Null spans and spans with a null field are
        ignored. A tagger trained without any spans predicts none.
        """
        sample_df = sample_by_hash(
            examples.select(text_or_empty().alias(TEXT), "spans"), max_examples
        )
        rows = sample_df.collect()
        spans = [
            [s for s in row.spans or [] if s and None not in tuple(s)] for row in rows
        ]
        return cls.from_sentences([row[TEXT] for row in rows], spans)

    @classmethod
    def from_sentences(
        cls, texts: Sequence[str], spans: Sequence[Sequence[Span]]
    ) -> "SpanTagger":
        """Train on in-memory texts and their labelled spans."""
        kinds = sorted({kind for text_spans in spans for kind, _, _ in text_spans})
        words = _WordBatch(texts, [])
        tags = _spans_to_tags(words, spans, kinds)
        if not tags.any():
            return cls(
                [], [], {}, np.zeros((len(_CONTEXT_OFFSETS), 1, 1)), np.zeros((1, 1))
            )

        cues = _select_cue_words(words, tags)
        words = _WordBatch(texts, cues)
        feature_ids = {
            name: i for i, name in enumerate(_select_frequent_features(words), start=1)
        }
        crf_inputs = words.neighbour_types(), words.traits_by_type(feature_ids)
        crf_params = crf.fit(
            *crf_inputs, tags, words.lengths[words.lengths > 0], _L2_PENALTY, _MARGIN
        )
        return cls(kinds, cues, feature_ids, *crf_params)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans on the Viterbi path through each full text."""
        spans = [[] for _ in texts]
        if not self.kinds:
            return spans
        words = _WordBatch(texts, self.cues)
        candidates, emissions = self._doubtful_words(words)
        if not len(candidates):
            return spans
        is_continuation = (np.diff(candidates) == 1) & (
            np.diff(words.text_of[candidates]) == 0
        )
        bounds = np.flatnonzero(np.r_[True, ~is_continuation, True])
        tags = crf.viterbi(emissions, self.transitions, np.diff(bounds))
        kind_ids = (tags - 1) // 2
        is_continuation &= (tags[1:] % 2 == 0) & (np.diff(kind_ids) == 0)
        for first, stop in pairwise(
            np.flatnonzero(np.r_[True, ~is_continuation, True]).tolist()
        ):
            if tags[first] != crf.BACKGROUND_TAG:
                text_index = words.text_of[candidates[first]]
                start = words.starts[candidates[first]]
                end = words.ends[candidates[stop - 1]]
                start, end = _trim_span(texts[text_index], int(start), int(end))
                if start < end:
                    spans[text_index].append((self.kinds[kind_ids[first]], start, end))
        return spans

    def _doubtful_words(self, words: _WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and emission scores of candidate words that may belong to a span."""
        scores_by_type = self.weights[:, words.traits_by_type(self.traits)].sum(axis=2)

        def get_emissions(word_indices: slice | np.ndarray) -> np.ndarray:
            return crf.compute_emissions(
                scores_by_type, words.neighbour_types(word_indices)
            )

        gains = np.empty(len(words.starts))
        for start in range(0, len(gains), _WORDS_PER_BATCH):
            batch_slice = slice(start, start + _WORDS_PER_BATCH)
            gains[batch_slice] = crf.max_gain_over_background(
                get_emissions(batch_slice), self.transitions
            )
        candidates = np.flatnonzero(crf.find_candidate_tokens(gains, self.transitions))
        return candidates, get_emissions(candidates)


def is_valid_card_number(digits: Sequence[str]) -> bool:
    """Return whether the input is a payment card number: 13 to 19 digits passing the Luhn check."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def _compute_shapes(characters: CodePointBatch) -> np.ndarray:
    shapes = characters.translate(_shape_of_character)
    for number_match in _LONG_NUMBER_PATTERN.finditer(shapes.tobytes()):
        digit_slice = slice(*number_match.span())
        if is_valid_card_number(list(map(chr, characters.points[digit_slice]))):
            shapes[digit_slice] = ord("c")
    return shapes


def _shape_of_character(character: str) -> int:
    if character.isalpha():
        return ord("X" if character.isupper() else "x")
    if character.isdecimal():
        return ord("d")
    return _lower_ascii_character(character)


def _lower_ascii_character(character: str) -> int:
    return ord(
        " "
        if character.isspace()
        else character.lower() if character.isascii() else "~"
    )


def _split_at_offsets(characters: np.ndarray, starts: np.ndarray) -> pa.StringArray:
    offsets = np.r_[starts, len(characters)].astype(np.int32)
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(characters)
    )


def _extract_word_features(shape: str, cue: str) -> list[str]:
    """Return the feature names for a word with the given shape and cue word."""
    trimmed = shape.strip(_EDGE_PUNCTUATION)
    short_shape = re.sub(r"(\D)\1+", r"\1", trimmed.replace("d", "0"))
    return [
        f"outline {short_shape}",
        f"holds {''.join(sorted(set(trimmed)))}, size {len(trimmed).bit_length()}",
        f"digit runs {min(5, len(re.findall('d+', trimmed)))}",
        f"ends {shape[-1:] if shape[-1:] in _EDGE_PUNCTUATION else ''}",
        cue and f"cue {cue}",
    ]


def _spans_to_tags(
    words: _WordBatch, spans: Sequence[Sequence[Span]], kinds: list[str]
) -> np.ndarray:
    tags = np.zeros(len(words.starts), np.int64)
    bounds = np.searchsorted(words.text_of, np.arange(len(spans) + 1))
    for (first, stop), text_spans in zip(pairwise(bounds), spans):
        for kind, start, end in text_spans:
            overlaps = (words.starts[first:stop] < end) & (
                words.ends[first:stop] > start
            )
            word_indices = first + np.flatnonzero(overlaps)
            tags[word_indices] = 2 * kinds.index(kind) + 2
            tags[word_indices[:1]] -= 1
    return tags


def _select_cue_words(words: _WordBatch, tags: np.ndarray) -> list[str]:
    is_near_span = (
        np.convolve(tags, np.ones(len(_CONTEXT_OFFSETS)))[
            _CONTEXT_RADIUS:-_CONTEXT_RADIUS
        ]
        > 0
    )
    counts = Counter(words.spellings.filter(is_near_span).to_pylist())
    frequent_words = (word for word, count in counts.items() if count >= _MIN_COUNT)
    return sorted(word for word in frequent_words if re.match("[a-z]{2}", word))


def _select_frequent_features(words: _WordBatch) -> list[str]:
    counts = Counter()
    for word_type, count in zip(words.types, np.bincount(words.padded).tolist()):
        counts.update(dict.fromkeys(_extract_word_features(*word_type), count))
    return sorted(
        feature for feature, count in counts.items() if feature and count >= _MIN_COUNT
    )


def _trim_span(text: str, start: int, end: int) -> tuple[int, int]:
    span = text[start:end]
    return end - len(span.lstrip(_EDGE_PUNCTUATION)), start + len(
        span.rstrip(_EDGE_PUNCTUATION)
    )
