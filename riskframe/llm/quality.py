"""Quality scores learned from preferences between documents, by the Bradley-Terry model.

A document's strength is linear in features of its text, and one document is preferred to another
with probability `logistic(strength - other strength)`. So the weights come from a logistic loss on
the feature differences of preference pairs. Pairs fix no zero point; it is set at a quantile of the
strengths of all documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from riskframe.functions.numbers import sigmoid
from riskframe.llm.characters import (
    CodePointBatch,
    RollingHash,
    flag_duplicates_within_text,
)
from riskframe.llm.columns import DOC_ID, TEXT, map_texts
from riskframe.llm.learning import (
    LABEL,
    sample_by_hash,
    fit_calibration,
    fit_logistic,
    sample_labelled_texts,
)
from riskframe.llm.ragged import to_list_array, lengths_to_segment_ids, find_true_runs
from riskframe.operators.quantiles import exact_quantiles
from riskframe.storage import materialize_as_parquet

THRESHOLD = 0.3

MAX_EXAMPLES = 20_000
MAX_PAIRS = 40_000

FEATURES = (
    "log_characters",
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "log_word_length",
    "short_word_share",
    "log_line_length",
    "repeated_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
)

# A feature's slope may change at these quantiles of it, since too much is as bad as too little.
_KNOT_QUANTILES = (0.0, 0.02, 0.1, 0.5, 0.9, 0.98)

_L2_PENALTY = 1.0

_LINE_BREAK, _SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(7)


@dataclass(frozen=True)
class QualityModel:
    """Fitted strengths. With labels, `calibration` turns them into log-odds of being good."""

    knots: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    calibration: tuple[float, float] | None = None

    @classmethod
    def from_pairs(
        cls, documents: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
    ) -> "QualityModel":
        """Learn from at most `max_pairs` distinct rows of `winner_id` and `loser_id`.

        Pairs with a null or unknown id are ignored. Without any pair, all strengths are 0.
        """
        pairs = materialize_as_parquet(
            sample_by_hash(pairs.select("winner_id", "loser_id"), max_pairs)
        )
        ids = pairs.select(
            explode(array(*pairs.columns)).alias(DOC_ID), lit(1).alias(LABEL)
        )
        ids, _, features = _collect_features(
            sample_labelled_texts(documents, ids, 2 * max_pairs)
        )
        row_of = {doc_id: row for row, doc_id in enumerate(ids.tolist())}
        known = [
            (row_of[a], row_of[b])
            for a, b in pairs.collect()
            if a in row_of and b in row_of
        ]
        return cls._fit(features, *np.array(sorted(known), np.int64).reshape(-1, 2).T)

    @classmethod
    def from_labels(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_pairs: int = MAX_PAIRS,
    ) -> "QualityModel":
        """Learn from pairs of a document with `label` 1 and one with 0, among `max_examples`."""
        _, good, features = _collect_features(
            sample_labelled_texts(documents, labels, max_examples)
        )
        sides = (np.flatnonzero(good), np.flatnonzero(1 - good))
        random = np.random.default_rng(0)
        n_pairs = min(max_pairs, len(sides[0]) * len(sides[1]))
        model = cls._fit(features, *(random.choice(side, n_pairs) for side in sides))
        calibration = fit_calibration(model._strengths(features), good)
        return cls(model.knots, model.scales, model.weights, calibration)

    def strength(self, text: Column | str = TEXT) -> Column:
        """The strength of a whole text. Null counts as empty, which is scored like any text."""
        return map_texts(text, self._strength_array, "double")

    def score(
        self,
        documents: DataFrame,
        reject_share: float | None = None,
        threshold: float = THRESHOLD,
    ) -> DataFrame:
        """One row per input row: `doc_id`, `strength`, `score` from 0 to 1, and `keep`.

        The score rises with the strength, and is `threshold` at the exact `reject_share` quantile
        of all rows' strengths. Rows at or above that are kept, so equal texts stay or go together.
        By default the share is that of bad rows which a model fitted on labels expects among these.
        """
        scored = materialize_as_parquet(
            documents.select(DOC_ID, self.strength().alias("strength"))
        )
        lead = col("strength") - self._cut(scored, reject_share)
        score = sigmoid(lead + math.log(threshold / (1 - threshold)))
        # Rounding must not move a score to the other side of the threshold.
        kept = lit(threshold)
        rejected = lit(math.nextafter(threshold, 0))
        score = when(lead >= 0, greatest(score, kept)).otherwise(least(score, rejected))
        return scored.withColumns({"score": score, "keep": lead >= 0})

    def drop_worst(
        self, documents: DataFrame, reject_share: float | None = None
    ) -> DataFrame:
        """The rows that `score` keeps, unchanged. They are read twice and never shuffled."""
        scored = materialize_as_parquet(
            documents.select(self.strength().alias("strength"))
        )
        return documents.filter(self.strength() >= self._cut(scored, reject_share))

    @classmethod
    def _fit(
        cls, features: np.ndarray, winners: np.ndarray, losers: np.ndarray
    ) -> "QualityModel":
        features = features if len(features) else extract_text_features([""])
        knots = np.quantile(features, _KNOT_QUANTILES, axis=0)
        spread = features.std(axis=0)
        scales = np.where(spread > 1e-9, spread, 1.0)
        basis = _compute_hinge_features(features, knots, scales)
        differences = basis[winners] - basis[losers]
        return cls(
            knots,
            scales,
            fit_logistic(differences, np.ones(len(differences)), _L2_PENALTY),
        )

    def _strengths(self, features: np.ndarray) -> np.ndarray:
        # Summed row by row, so that a text's strength does not depend on its place in a batch.
        return (
            _compute_hinge_features(features, self.knots, self.scales) * self.weights
        ).sum(axis=1)

    def _strength_array(self, texts: list[str]) -> pa.Array:
        return pa.array(self._strengths(extract_text_features(texts)))

    def _cut(self, scored: DataFrame, reject_share: float | None) -> float:
        share = (
            self._expected_bad_share(scored) if reject_share is None else reject_share
        )
        quantile = exact_quantiles(scored, ["strength"], {"cut": share}).first()
        return quantile.cut if quantile else 0.0

    def _expected_bad_share(self, scored: DataFrame) -> float:
        if self.calibration is None:
            raise ValueError("A model fitted on pairs alone needs a reject_share")
        slope, intercept = self.calibration
        share = scored.agg(avg(sigmoid(-slope * col("strength") - intercept))).first()[
            0
        ]
        return round(share or 0.0, 9)


def extract_text_features(texts: list[str]) -> np.ndarray:
    """One row of `FEATURES` per text."""
    characters = CodePointBatch(texts)
    kinds = characters.translate(_classify_character)
    sizes = np.diff(characters.offsets)
    spans = RollingHash(characters.points)
    shares = [
        np.add.reduceat(kinds == kind, characters.offsets[:-1], dtype=np.int32) / sizes
        for kind in (_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL)
    ]
    word_spans = find_true_runs(kinds > _SPACE)
    line_spans = find_true_runs(kinds != _LINE_BREAK)
    in_text = lengths_to_segment_ids(characters.count_per_text(word_spans[0]))
    line_in_text = lengths_to_segment_ids(characters.count_per_text(line_spans[0]))
    words = spans.of(*word_spans)
    word_lengths = word_spans[1] - word_spans[0]
    starts_phrase = np.flatnonzero(in_text[:-2] == in_text[2:])
    phrases = spans.of(word_spans[0][starts_phrase], word_spans[1][starts_phrase + 2])

    def mean(owners: np.ndarray, values: np.ndarray) -> np.ndarray:
        counts = np.bincount(owners, minlength=len(texts))
        return np.bincount(owners, values, len(texts)) / np.maximum(1, counts)

    def repeated_share(owners: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return mean(owners, flag_duplicates_within_text(owners, hashes))

    return np.column_stack(
        [
            np.log(sizes),
            *shares,
            np.log1p(mean(in_text, word_lengths)),
            mean(in_text, word_lengths <= 3),
            np.log1p(mean(line_in_text, line_spans[1] - line_spans[0])),
            repeated_share(in_text, words),
            repeated_share(in_text[starts_phrase], phrases),
            repeated_share(line_in_text, spans.of(*line_spans)),
        ]
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in ".,;:?'\"()-" else _SYMBOL


def _compute_hinge_features(
    features: np.ndarray, knots: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """How far each feature lies above each of its knots; for the lowest, also how far below."""
    beyond = (features[:, None, :] - knots) / scales
    beyond[:, 1:] = np.maximum(0.0, beyond[:, 1:])
    return beyond.reshape(len(features), knots.size)


def _extract_features_batch(texts: list[str]) -> pa.Array:
    return to_list_array(
        np.arange(len(texts) + 1) * len(FEATURES), extract_text_features(texts).ravel()
    )


def _collect_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The examples' ids, labels and features, in an order that depends on content alone."""
    features = map_texts(TEXT, _extract_features_batch, "array<double>")
    table = examples.withColumns({"features": features, TEXT: xxhash64(TEXT)}).toArrow()
    table = table.sort_by([(TEXT, "ascending"), (LABEL, "ascending")])
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return table[DOC_ID].to_numpy(), table[LABEL].to_numpy(), features
