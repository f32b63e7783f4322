"""Shared training utilities: bounded sampling of labelled rows and a small L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, struct, xxhash64

from riskframe.llm.characters import CodePointBatch, RollingHash, mix_hashes
from riskframe.llm.columns import DOC_ID, TEXT, map_texts, text_or_empty
from riskframe.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from riskframe.storage import materialize

LABEL = "label"

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_SHINGLE_WORDS = 5
_MINHASH_BANDS = 4

_LBFGS_HISTORY_SIZE = 10


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to `limit` distinct rows, keeping those with the smallest hashes."""
    df = materialize(df.distinct())
    sample_key = xxhash64(*df.columns) / 2.0**64 + 0.5
    # Prefilter so that each partition does not send `limit` rows to the final task.
    candidates = df.filter(sample_key <= (2 * limit + 100) / max(1, df.count()))
    return candidates.orderBy(sample_key).limit(limit)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Materialize up to `limit` rows of `doc_id`, `text` and `label` for training a classifier.

    Labels other than 0 and 1 are ignored, as are labels with no matching document. An id shared
    by several documents counts once.
    """
    valid_labels = labels.select(DOC_ID, col(LABEL).cast("int")).filter(
        col(LABEL).isin(0, 1)
    )
    texts = documents.select(DOC_ID, text_or_empty().alias(TEXT))
    sampled = texts.join(broadcast(sample_by_hash(valid_labels, limit)), DOC_ID)
    return materialize(sampled.groupBy(DOC_ID, LABEL).agg(F.min(TEXT).alias(TEXT)))


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove most exact and near duplicates within each label from `sample_labelled_texts` output.

    Repeated texts are not independent observations. Counting every copy would make all of their
    words appear predictive of the label.
    """
    rank = struct(xxhash64(TEXT), DOC_ID).alias("rank")
    band_hashes = map_texts(TEXT, _compute_minhash_bands, "array<bigint>").alias(
        "marks"
    )
    hashed = materialize(examples.select(DOC_ID, LABEL, rank, band_hashes))
    hashed = hashed.withColumn("mark", explode("marks"))
    # Both broadcasts are bounded by the number of examples.
    min_ranks = broadcast(
        hashed.groupBy(LABEL, "mark").agg(F.min("rank").alias("first"))
    )
    duplicates = (
        hashed.join(min_ranks, [LABEL, "mark"])
        .filter("rank != first")
        .select(DOC_ID, LABEL)
    )
    return examples.join(broadcast(materialize(duplicates)), [DOC_ID, LABEL], "anti")


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


def fit_logistic(features: np.ndarray, targets: np.ndarray, l2: float) -> np.ndarray:
    """Return the weights that minimize logistic loss plus `l2 / 2` times their squared L2 norm."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            np.sum(np.logaddexp(0.0, logits) - targets * logits)
            + l2 / 2 * weights @ weights
        )
        return loss, (logistic(logits) - targets) @ features + l2 * weights

    return minimize_lbfgs(objective, np.zeros(features.shape[1]))


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to the log-odds of label 1 (Platt scaling).

    Targets use add-one smoothing, so the log-odds stay finite even when the labels are separable.
    """
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    slope, intercept = fit_logistic(
        np.column_stack([scores, np.ones(len(scores))]), targets, 1e-6
    )
    return float(slope), float(intercept)


def minimize_lbfgs(
    objective: Objective, start: np.ndarray, max_steps: int = 200
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. `objective` must return its value and gradient."""
    point, (value, gradient) = start, objective(start)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(point + step)
        while (
            new_value > value + 1e-4 * _dot(gradient, step)
            and np.abs(step).max() > 1e-12
        ):
            step = step / 2
            new_value, new_gradient = objective(point + step)
        gradient_delta = new_gradient - gradient
        if (
            value - new_value <= 1e-9 * max(1.0, abs(value))
            or _dot(step, gradient_delta) <= 0
        ):
            break
        history.append((step, gradient_delta))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _compute_minhash_bands(texts: list[str]) -> pa.Array:
    """Return LSH bands per text, each summing two MinHashes. Near duplicates likely share a band."""
    characters = CodePointBatch([text + " ." * _SHINGLE_WORDS for text in texts])
    starts, ends = find_true_runs(characters.translate(str.isspace) == 0)
    n_words = characters.count_per_text(starts)
    first_words = concat_ranges(
        lengths_to_offsets(n_words)[:-1], n_words - _SHINGLE_WORDS + 1
    )
    hashes = RollingHash(characters.points).of(
        starts[first_words], ends[first_words + _SHINGLE_WORDS - 1]
    )
    offsets = lengths_to_offsets(n_words - _SHINGLE_WORDS + 1)[:-1]
    minhashes = []
    for _ in range(2 * _MINHASH_BANDS):
        hashes = mix_hashes(hashes)
        minhashes.append(np.minimum.reduceat(hashes, offsets))
    band_hashes = np.column_stack(minhashes).reshape(-1, 2).sum(axis=1)
    return to_list_array(
        np.arange(len(texts) + 1) * _MINHASH_BANDS, band_hashes.view(np.int64)
    )


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without `a @ b`, whose threading overhead outweighs the speedup."""
    return float(np.sum(a * b))


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= _dot(step, gradient_delta) / _dot(gradient_delta, gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - _dot(gradient_delta, direction) / _dot(step, gradient_delta)
        ) * step
    return direction
