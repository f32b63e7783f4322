"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Terms are words in lower case and their first letters, which stand in for stems in any language.
Over all terms, cosine measures topic, and a few insults in a long text count for nothing. So, as is
usual for nearest-neighbour text classifiers (Yang and Pedersen, ICML 1997), the vectors span only
the terms that mark toxic examples significantly. One more dimension stands for the rest of the text
and weighs as much as that many ordinary words would together, so that a lone hit in a long text
lies far from a string of insults.

A text's neighbours vote with weights that fall with their distance. The vote becomes a probability
by a logistic curve, fitted on how each example is voted on by the other examples.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, log, size, when, xxhash64

from riskframe.llm.block_max import BlockMaxIndex, SparseRows
from riskframe.llm.characters import (
    CodePointBatch,
    RollingHash,
    flag_duplicates_within_text,
)
from riskframe.llm.columns import (
    BATCH_BYTES,
    DOC_ID,
    TEXT,
    map_texts,
    iter_text_slices,
    with_struct_fields,
)
from riskframe.llm.learning import (
    LABEL,
    fit_calibration,
    deduplicate_examples,
    sample_labelled_texts,
    logistic,
)
from riskframe.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_true_runs,
    slices_by_size,
)
from riskframe.operators.lookups import prepare_lookup_table
from riskframe.storage import materialize

THRESHOLD = 0.5

STEM_LENGTHS = range(3, 9)

# The index goes to every executor, so fitting refuses one of more postings (about 40 MB).
MAX_POSTINGS = 4_000_000

# About how often two words of a text are the same, which sets the length of a text's count vector.
_WORD_MATCH_PROBABILITY = 0.002

# Added to each distance, so that an identical neighbour has a finite weight.
_DISTANCE_FLOOR = 0.1

_PASSAGE_PATTERN = re.compile(rf"(?s).{{1,{BATCH_BYTES}}}[^\W_]*")

_TERM_COUNTS_SCHEMA = "struct<terms array<int>, counts array<int>>"
_PREDICTION_SCHEMA = "struct<score double, evidence array<struct<doc_id bigint, label int, similarity double>>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """How to fit the model.

    Attributes:
        neighbours: How many examples vote on a text.
        max_examples: The most labelled rows to learn from; beyond it they are sampled by hash.
        max_terms: The most terms in the vectors.
        min_significance: The least G statistic of a term; chance reaches 15 once in 10,000 terms.
        min_precision: The least share of toxic ones among the examples that hold a term.
    """

    neighbours: int = 9
    max_examples: int = 20_000
    max_terms: int = 2_000
    min_significance: float = 15.0
    min_precision: float = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples. `fallback_vote` is the share of toxic ones among those without terms."""

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    fallback_vote: float
    calibration: tuple[float, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Learn from `labels` (`doc_id`, `label`), with document frequencies of all `documents`.

        If no term is significant, every text scores about the toxic share of the examples. Without
        any example, nothing speaks against a text and it scores below `THRESHOLD`.
        """
        examples = deduplicate_examples(
            sample_labelled_texts(documents, labels, settings.max_examples)
        )
        vocabulary = _select_terms(examples, settings)
        idf = _compute_idf(documents, vocabulary)
        ids, toxic, counts = _collect_counts(examples, vocabulary)
        vectors = _to_normalized_tfidf(counts, idf)

        indexed = _order_by_top_term(vectors)
        others = np.delete(toxic, indexed)
        fallback = (others.sum() + 0.5) / (len(others) + 2)
        ids = ids[indexed]
        toxic = toxic[indexed]
        vectors = vectors.take(indexed)
        index = BlockMaxIndex.build(vectors, len(idf))

        rows, cosines = _find_leave_one_out_neighbours(
            index, vectors, settings.neighbours
        )
        votes = np.r_[
            _weighted_vote(toxic[rows], cosines, fallback),
            np.full(len(others) + 1, fallback),
        ]
        # The last of these examples stands for the empty text, which is never toxic.
        calibration = fit_calibration(votes, np.r_[toxic, others, 0])
        return cls(
            vocabulary,
            idf,
            index,
            ids,
            toxic,
            settings.neighbours,
            fallback,
            calibration,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the probability of being toxic, and the voting examples as `evidence`.

        A score depends on the whole text and on nothing else, so repeated rows score alike. A text
        without known terms, such as a null or empty one, has no evidence and gets the score of
        the examples without any. Equally near examples are ordered by their content.
        """
        return with_struct_fields(documents, self._verdict())

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """The rows that score below `threshold`, unchanged."""
        return documents.filter(self._verdict()["score"] < threshold)

    def vectors(self, texts: list[str]) -> SparseRows:
        """The TF-IDF vectors of the texts, each of length 1 or empty."""
        return _to_normalized_tfidf(_count_terms(texts, self.vocabulary), self.idf)

    def _verdict(self) -> Column:
        return map_texts(TEXT, self._score_texts, _PREDICTION_SCHEMA)

    def _score_texts(self, texts: list[str]) -> pa.Array:
        rows, cosines = self.index.search(self.vectors(texts), self.neighbours)
        found = cosines > 0
        labels = np.zeros(rows.shape, np.int32)
        labels[found] = self.labels[rows[found]]
        slope, intercept = self.calibration
        scores = logistic(
            slope * _weighted_vote(labels, cosines, self.fallback_vote) + intercept
        )
        voters = pa.StructArray.from_arrays(
            [self.example_ids[rows[found]], labels[found], cosines[found]],
            [DOC_ID, LABEL, "similarity"],
        )
        evidence = to_list_array(lengths_to_offsets(found.sum(1)), voters)
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def _hash_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and hash of each occurrence of a word or stem, and each text's number of words."""
    characters = CodePointBatch(texts)
    letters = characters.translate(
        lambda c: ord(c.lower()[0]) if c.isalnum() else 0, np.uint32
    )
    starts, ends = find_true_runs(letters > 0)
    n_words = characters.count_per_text(starts)
    spans = RollingHash(letters)
    owners = [lengths_to_segment_ids(n_words)]
    hashes = [spans.of(starts, ends)]
    for length in STEM_LENGTHS:
        longer = np.flatnonzero(ends - starts > length)
        owners.append(owners[0][longer])
        # Inverting the hash keeps a stem apart from the whole word of the same letters.
        hashes.append(~spans.of(starts[longer], starts[longer] + length))
    return np.concatenate(owners), np.concatenate(hashes).view(np.int64), n_words


def _emit_term_occurrences(
    examples: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """A row for each `term` of each example, and a second one, marked `again`, if it recurs."""
    for batch in examples:
        for part in iter_text_slices(batch[TEXT]):
            owners, hashes, _ = _hash_terms(batch[TEXT][part].to_pylist())
            for again in (False, True):
                later = flag_duplicates_within_text(owners, hashes.view(np.uint64))
                labels = batch[LABEL][part].take(owners[~later])
                marks = pa.repeat(again, len(labels))
                yield pa.record_batch(
                    {"term": hashes[~later], "again": marks, LABEL: labels}
                )
                owners, hashes = owners[later], hashes[later]


def _count_terms(texts: list[str], vocabulary: np.ndarray) -> SparseRows:
    """How often each text holds each term. One more term, always there, counts all its words."""
    width = len(vocabulary) + 1
    n_words = np.zeros(len(texts), np.int64)
    row_starts = np.arange(len(texts) + 1) * width
    hits = [row_starts[1:] - 1]
    for text_of, passages in _iter_passage_batches(texts):
        owners, hashes, lengths = _hash_terms(passages)
        places = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
        hits.append(row_starts[text_of[owners[places >= 0]]] + places[places >= 0])
        np.add.at(n_words, text_of, lengths)
    cells, counts = np.unique(np.concatenate(hits), return_counts=True)
    offsets = np.searchsorted(cells, row_starts)
    counts[offsets[1:] - 1] = n_words
    return SparseRows(
        offsets, (cells % width).astype(np.int32), counts.astype(np.int32)
    )


def _iter_passage_batches(texts: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Small batches of passages, with each one's text. A long text is cut between two words."""
    by_text = [
        _PASSAGE_PATTERN.findall(text) if len(text) > BATCH_BYTES else [text]
        for text in texts
    ]
    passages = list(chain(*by_text))
    text_of = lengths_to_segment_ids([len(own) for own in by_text])
    for part in slices_by_size([len(passage) for passage in passages], BATCH_BYTES):
        yield text_of[part], passages[part]


def _count_terms_batch(texts: list[str], vocabulary: np.ndarray) -> pa.Array:
    offsets, terms, counts = _count_terms(texts, vocabulary)
    fields = [to_list_array(offsets, terms), to_list_array(offsets, counts)]
    return pa.StructArray.from_arrays(fields, ["terms", "counts"])


def _term_counts_column(vocabulary: np.ndarray) -> Column:
    return map_texts(
        TEXT, partial(_count_terms_batch, vocabulary=vocabulary), _TERM_COUNTS_SCHEMA
    )


def _select_terms(examples: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    """The hashes of the terms that toxic examples hold more often than chance explains.

    The insults of a language with few examples vanish beside those of the others. So a second
    search looks only at the examples that hold none of the terms found first.
    """
    common = _rank_significant_terms(examples, settings, settings.max_terms)
    if not 0 < len(common) < settings.max_terms:
        return common
    explained = examples.filter(size(_term_counts_column(common)["terms"]) > 1).select(
        DOC_ID, LABEL
    )
    others = examples.join(prepare_lookup_table(explained), [DOC_ID, LABEL], "anti")
    return np.r_[
        common,
        _rank_significant_terms(others, settings, settings.max_terms - len(common)),
    ]


def _rank_significant_terms(
    examples: DataFrame, settings: ToxicitySettings, limit: int
) -> np.ndarray:
    """The best terms first. What tells may be that a text holds one, or holds it repeatedly."""
    sizes = dict(examples.groupBy(LABEL).count().collect())
    n_toxic = lit(float(sizes.get(1, 0)))
    n_clean = lit(float(sizes.get(0, 0)))
    toxic, clean = col("toxic"), col("clean")
    significance = 2 * (
        _log_likelihood(toxic, clean)
        + _log_likelihood(n_toxic - toxic, n_clean - clean)
        - _log_likelihood(n_toxic, n_clean)
    )
    best = (
        examples.mapInArrow(
            _emit_term_occurrences, f"term bigint, again boolean, {LABEL} int"
        )
        .groupBy("term", "again")
        .agg(F.sum(LABEL).alias("toxic"), F.sum(1 - col(LABEL)).alias("clean"))
        .filter(
            (toxic * n_clean > clean * n_toxic)
            & (significance >= settings.min_significance)
        )
        .filter(toxic >= settings.min_precision * (toxic + clean))
        .groupBy("term")
        .agg(F.max(significance).alias("significance"))
        .orderBy(desc("significance"), "term")
        .limit(limit)
    )
    return np.array([row.term for row in best.collect()], np.int64)


def _log_likelihood(first: Column, second: Column) -> Column:
    """Of two counts, under the shares that they show."""
    parts = [
        when(n > 0, n * log(n / (first + second))).otherwise(0) for n in (first, second)
    ]
    return parts[0] + parts[1]


def _compute_idf(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Counted over all documents. The last term is in each of them, and so counts them."""
    held = documents.select(_term_counts_column(vocabulary)["terms"].alias("terms"))
    frequencies = np.zeros(len(vocabulary) + 1)
    for term, count in held.select(explode("terms")).groupBy("col").count().collect():
        frequencies[term] = count
    return np.log((1 + frequencies[-1]) / (1 + frequencies)) + 1


def _collect_counts(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    """The examples' ids, labels and term counts, in an order that depends on content alone."""
    counted = with_struct_fields(examples, _term_counts_column(vocabulary))
    counted = materialize(counted.withColumn(TEXT, xxhash64(TEXT)))
    if (counted.agg(F.sum(size("terms"))).first()[0] or 0) > MAX_POSTINGS:
        raise ValueError(
            "The examples are too large to index; lower max_examples or max_terms"
        )
    table = counted.toArrow().sort_by([(TEXT, "ascending"), (LABEL, "ascending")])
    terms = table["terms"].combine_chunks()
    counts = table["counts"].combine_chunks()
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    rows = SparseRows(offsets, terms.flatten().to_numpy(), counts.flatten().to_numpy())
    return table[DOC_ID].to_numpy().astype(np.int64), table[LABEL].to_numpy(), rows


def _to_normalized_tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Texts that hold no term of the vocabulary get an empty vector."""
    lengths = np.diff(counts.offsets)
    kept = (lengths > 1)[counts.owners]
    terms = counts.terms[kept]
    frequencies = counts.weights[kept]
    owners = counts.owners[kept]
    as_rest = np.sqrt(frequencies * (1 + _WORD_MATCH_PROBABILITY * frequencies))
    weights = np.where(terms == len(idf) - 1, as_rest, frequencies) * idf[terms]
    norms = np.sqrt(np.bincount(owners, weights**2))
    return SparseRows(
        lengths_to_offsets(lengths * (lengths > 1)), terms, weights / norms[owners]
    )


def _order_by_top_term(vectors: SparseRows) -> np.ndarray:
    """The non-empty rows by their most significant term, then by the weight of their rest."""
    filled = np.flatnonzero(np.diff(vectors.offsets))
    first = vectors.offsets[filled]
    last = vectors.offsets[filled + 1] - 1
    return filled[np.lexsort((vectors.weights[last], vectors.terms[first]))]


def _find_leave_one_out_neighbours(
    index: BlockMaxIndex, vectors: SparseRows, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours of each indexed vector as they would be without that vector."""
    rows, cosines = index.search(vectors, k + 1)
    is_itself = rows == np.arange(len(rows))[:, None]
    others = np.argsort(is_itself, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(rows, others, 1), np.take_along_axis(cosines, others, 1)


def _weighted_vote(
    labels: np.ndarray, cosines: np.ndarray, fallback: float
) -> np.ndarray:
    """The weighted share of toxic neighbours. `fallback` takes part with weight 1."""
    weights = cosines / (1 - cosines + _DISTANCE_FLOOR)
    return ((weights * labels).sum(1) + fallback) / (weights.sum(1) + 1)
