"""Exact validation AUC per boosting round, and best-round selection for early stopping.

Each row has a score per round, and shuffling them all costs more than training. When one class is
small enough to broadcast, as defaults usually are, each task compares its local rows with that
class and only pair counts are shuffled. Otherwise pairs are counted by score range, as in
`metrics.evaluate`, using one array per shard, round, label and non-empty range.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile, try_divide

from riskframe.model.blocks import Block, Blocks, read_shards
from riskframe.model.trees import Tree
from riskframe.operators.lookups import MAX_BROADCAST_BYTES
from riskframe.operators.metrics import auc_across_ranges
from riskframe.operators.ranges import RANGE_ID

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 10_000

_SAMPLED_ROWS_PER_RANGE = 32

_KEY_SCHEMA = f"round bigint, {RANGE_ID} bigint"
_SCORE_COUNTS_SCHEMA = (
    f"{_KEY_SCHEMA}, label bigint, scores array<double>, counts array<bigint>"
)
_PAIR_COUNTS_SCHEMA = f"{_KEY_SCHEMA}, wins double, defaults double, others double"
_CONCORDANCE_SCHEMA = "round bigint, wins double, pairs double"


def collect_minority_class(val_blocks: Blocks) -> Block | None:
    """Collect the minority class, or return None if it is empty or too large to broadcast."""
    n_rows = min(val_blocks.rows_by_label)
    if 0 < n_rows <= min(ROWS_PER_RANGE, MAX_BROADCAST_BYTES // val_blocks.row_bytes):
        return val_blocks.collect_label(val_blocks.rows_by_label.index(n_rows))
    return None


def compute_auc_by_round(
    val_blocks: Blocks, trees: Sequence[Tree], start: int, few: Block | None = None
) -> list[float | None]:
    """Compute the AUC after each tree from `start` on. Row weights are occurrence counts.

    `few` is the minority class returned by `collect_minority_class`, if any.
    """
    if few is None:
        ranges = tallies(val_blocks, trees, start).groupBy("round", RANGE_ID)
        auc_df = auc_across_ranges(
            ranges.applyInArrow(_count_pairs, _PAIR_COUNTS_SCHEMA), ["round"]
        )
    else:
        count_pairs = partial(_count_minority_pairs, few=few, trees=trees, start=start)
        pairs_df = val_blocks.table.filter("lane = 0").mapInArrow(
            count_pairs, _CONCORDANCE_SCHEMA
        )
        auc_df = pairs_df.groupBy("round").agg(
            try_divide(F.sum("wins"), F.sum("pairs"))
        )
    auc_by_round = dict(auc_df.collect())
    return [auc_by_round.get(round_idx) for round_idx in range(start, len(trees))]


def tallies(val_blocks: Blocks, trees: Sequence[Tree], start: int) -> DataFrame:
    """Return the distinct `scores` and their row counts per shard, round, label and range."""
    cuts = _compute_range_bounds(val_blocks, trees, start)
    count_scores = partial(_count_scores, trees=trees, start=start, cuts=cuts)
    return val_blocks.table.filter("lane = 0").mapInArrow(
        count_scores, _SCORE_COUNTS_SCHEMA
    )


def find_best_round(curve: Sequence[float | None], patience: int) -> int:
    """Return the best round (1-based), stopping after `patience` rounds without improvement."""
    best_round = 1
    for round_num, auc in enumerate(curve[1:], start=2):
        if round_num > best_round + patience:
            break
        if auc is not None and auc > curve[best_round - 1]:
            best_round = round_num
    return best_round


def _iter_staged_predictions(
    batches: Iterator[pa.RecordBatch], trees: Sequence[Tree], start: int
) -> Iterator[tuple[int, Block]]:
    for block in read_shards(batches, trees[:start]):
        for round_idx in range(start, len(trees)):
            block = block.after([trees[round_idx]])
            yield round_idx, block


def _count_minority_pairs(
    batches: Iterator[pa.RecordBatch], few: Block, trees: Sequence[Tree], start: int
) -> Iterator[pa.RecordBatch]:
    """Count total and concordant pairs against the minority class `few`, per shard and round."""
    minority_label = few.label[0]
    few = few.after(trees[:start])
    for shard in read_shards(batches, trees[:start]):
        majority, minority, concordant = (
            shard.only(shard.label != minority_label),
            few,
            [],
        )
        n_pairs = majority.weight.sum() * few.weight.sum()
        for tree in trees[start:]:
            majority, minority = majority.after([tree]), minority.after([tree])
            n_higher = sum(
                _count_concordant_pairs(*a, *b)
                for a, b in product(
                    _sort_scores_with_counts(minority),
                    _sort_scores_with_counts(majority),
                )
            )
            concordant.append(n_higher if minority_label == 1 else n_pairs - n_higher)
        rounds = np.arange(start, len(trees))
        yield pa.record_batch(
            {
                "round": rounds,
                "wins": concordant,
                "pairs": np.full(len(concordant), n_pairs),
            }
        )


def _sort_scores_with_counts(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ascending (scores, counts) for first occurrences and, separately, for duplicates.

    Sorting scores alone is several times faster than sorting them along with their counts.
    """
    duplicate_idx = np.flatnonzero(block.weight != 1)
    duplicate_idx = duplicate_idx[block.margin[duplicate_idx].argsort()]
    first_occurrences = np.sort(block.margin), np.ones(len(block.margin))
    return [
        first_occurrences,
        (block.margin[duplicate_idx], block.weight[duplicate_idx] - 1),
    ]


def _count_concordant_pairs(
    scores: np.ndarray,
    counts: np.ndarray,
    other_scores: np.ndarray,
    other_counts: np.ndarray,
) -> float:
    """Count pairs where a value in `scores` exceeds one in `other_scores`. Ties count as 0.5."""
    cum_counts = np.r_[0.0, other_counts.cumsum()]
    n_less, n_less_equal = (
        cum_counts[other_scores.searchsorted(scores, side)]
        for side in ("left", "right")
    )
    return float(np.sum(counts * (n_less + n_less_equal))) / 2


def _compute_range_bounds(
    val_blocks: Blocks, trees: Sequence[Tree], start: int
) -> dict[int, list[float]]:
    """Estimate per-round score bounds for ranges of `ROWS_PER_RANGE`; empty if one suffices."""
    n_ranges = min(MAX_RANGES, math.ceil(val_blocks.n_rows / ROWS_PER_RANGE))
    if n_ranges <= 1:
        return {}
    step = math.ceil(val_blocks.n_rows / (n_ranges * _SAMPLED_ROWS_PER_RANGE))
    sampler = partial(_sample_scores, trees=trees, start=start, step=step)
    sample_df = val_blocks.table.filter("lane = 0").mapInArrow(
        sampler, "round bigint, score double"
    )
    quantiles = expr(
        f"array({', '.join(f'{n / n_ranges}D' for n in range(1, n_ranges))})"
    )
    return dict(
        sample_df.groupBy("round").agg(percentile("score", quantiles)).collect()
    )


def _sample_scores(
    batches: Iterator[pa.RecordBatch], trees: Sequence[Tree], start: int, step: int
) -> Iterator[pa.RecordBatch]:
    for round_idx, block in _iter_staged_predictions(batches, trees, start):
        scores = block.margin[::step]
        yield pa.record_batch(
            {"round": np.full(len(scores), round_idx), "score": scores}
        )


def _count_scores(
    batches: Iterator[pa.RecordBatch], trees: Sequence[Tree], start: int, cuts: dict
) -> Iterator[pa.RecordBatch]:
    for round_idx, block in _iter_staged_predictions(batches, trees, start):
        for label in np.unique(block.label).tolist():
            scores, inverse = np.unique(
                block.margin[block.label == label], return_inverse=True
            )
            counts = np.bincount(inverse, block.weight[block.label == label]).astype(
                np.int64
            )
            offsets = np.r_[
                0, np.searchsorted(scores, cuts.get(round_idx, [])), len(scores)
            ]
            range_ids = np.flatnonzero(np.diff(offsets))
            split_by_range = partial(
                pa.ListArray.from_arrays, np.r_[offsets[range_ids], len(scores)]
            )
            yield pa.record_batch(
                {
                    "round": np.full(len(range_ids), round_idx),
                    RANGE_ID: range_ids,
                    "label": np.full(len(range_ids), label),
                    "scores": split_by_range(scores),
                    "counts": split_by_range(counts),
                }
            )


def _count_pairs(tallies: pa.Table) -> pa.Table:
    """Count pairs where the default scores higher, for one round and range. Ties count as 0.5."""
    scores, counts = (tallies[name].combine_chunks() for name in ("scores", "counts"))
    labels = tallies["label"].take(pc.list_parent_indices(scores)).to_numpy()
    _, inverse = np.unique(scores.flatten().to_numpy(), return_inverse=True)
    counts = counts.flatten().to_numpy()
    positives, negatives = (
        np.bincount(inverse, counts * (labels == label)) for label in (1, 0)
    )
    return pa.table(
        {
            "round": tallies["round"][:1],
            RANGE_ID: tallies[RANGE_ID][:1],
            "wins": [float(np.sum(positives * (negatives.cumsum() - negatives / 2)))],
            "defaults": [float(positives.sum())],
            "others": [float(negatives.sum())],
        }
    )
