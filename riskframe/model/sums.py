"""Aggregate log loss gradients and Hessians by leaf and bin in one pass over the training data.

Each gradient and its Hessian are packed into the real and imaginary parts of a complex number. Each
tree in the pass is assigned a slot. A slot's sums are aggregated across shards, and histograms are
further reduced to split gains; only these results are collected to the driver.

Each task pre-aggregates its own shards, so shuffle size depends on the number of tasks and barely
on the row count. Shards are summed in fixed point, so the sums, and therefore the trees, are the
same regardless of how shards are assigned to tasks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, spark_partition_id

from riskframe.model.blocks import Block, Blocks, read_blocks, read_shards
from riskframe.model.fixed_point import (
    dequantize,
    pack,
    quantize,
    quantization_step,
    unpack,
)
from riskframe.model.histograms import build_histograms
from riskframe.model.odds import propagate_odds, are_odds_finite
from riskframe.model.settings import BoostingSettings
from riskframe.model.trees import Splits, Tree, compute_leaf_indices
from riskframe.storage import release_shuffles

# Maximum number of upstream tasks whose partial sums one task merges.
FAN_IN = 64

# Histograms only rank splits, so they use single precision. Smaller relative gains count as noise.
_HISTOGRAM_ERROR = 1e-5

# Fixed-point bits for the total weight in leaf sums, and for the mean row weight in histograms.
_LEAF_BITS = 61
_HISTOGRAM_BITS = 14

# Sized so that a chunk's temporary arrays stay in the CPU cache.
_CHUNK_ROWS = 16_000

_SUMS_SCHEMA = "slot bigint, sums binary"


@dataclass(frozen=True)
class _GradientPass:
    """One aggregation pass. Slots index the `unsettled` trees first, then the `growing` trees."""

    settled: Sequence[Tree]
    unsettled: Sequence[Tree]
    growing: Sequence[Splits]
    settings: BoostingSettings
    n_lanes: int
    leaf_unit: float
    histogram_unit: float

    def sum_shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each slot's partial sums over all shards in the task."""
        totals = {}
        for shard in read_shards(batches, self.settled):
            for slot, sums in self._sum_shard(shard):
                quantized = quantize(sums, self._unit(slot))
                totals[slot] = (
                    np.add(totals[slot], quantized, out=quantized)
                    if slot in totals
                    else quantized
                )
        for slot, quantized in totals.items():
            yield pa.record_batch({"slot": [slot], "sums": [pack(quantized)]})

    def finish_lone_block(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute final results directly when one block holds all rows, avoiding a shuffle."""
        for batch in batches:
            for block, lane in zip(
                read_blocks([batch], self.settled), batch["lane"].to_pylist()
            ):
                slot_sums = self._sum_block(block, lane)
                results = {slot: self._finish(slot, sums) for slot, sums in slot_sums}
                if results:
                    yield pa.record_batch(
                        {"slot": list(results), "sums": list(results.values())}
                    )

    def add(self, partials: pa.Table) -> pa.Table:
        """Merge a slot's partial sums into a single row."""
        return partials[:1].set_column(1, "sums", [[pack(_total(partials))]])

    def finish(self, partials: pa.Table) -> pa.Table:
        """Compute a slot's final result from all its partial sums."""
        slot = partials["slot"][0].as_py()
        sums = dequantize(_total(partials), self._unit(slot))
        return pa.table({"slot": [slot], "sums": [self._finish(slot, sums)]})

    def _unit(self, slot: int) -> float:
        return self.leaf_unit if slot < len(self.unsettled) else self.histogram_unit

    def _sum_shard(self, shard: Block) -> Iterator[tuple[int, np.ndarray]]:
        if are_odds_finite(shard, self.unsettled):
            leaf_sums, gradients = propagate_odds(shard, self.unsettled)
            yield from enumerate(leaf_sums)
            yield from self._histograms(shard, gradients, lane=0)
        else:
            yield from self._sum_block(shard, lane=0)

    def _sum_block(self, block: Block, lane: int) -> Iterator[tuple[int, np.ndarray]]:
        margin = block.margin
        for slot, tree in enumerate(self.unsettled):
            leaves = compute_leaf_indices(tree.splits, block.bins)
            if slot % self.n_lanes == lane:
                leaf_sums = np.zeros(len(tree.values), np.complex128)
                np.add.at(leaf_sums, leaves, _compute_gradients(block, margin))
                yield slot, leaf_sums
            margin += tree.values_at(leaves)
        yield from self._histograms(
            block, _compute_gradients(block, margin).astype(np.complex64), lane
        )

    def _histograms(
        self, block: Block, gradients: np.ndarray, lane: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        splits_by_slot = dict(enumerate(self.growing, start=len(self.unsettled)))
        scan_slice = slice(lane, None, self.n_lanes)
        yield from build_histograms(
            block.bins, gradients, splits_by_slot, self.settings.bins, scan_slice
        )

    def _finish(self, slot: int, sums: np.ndarray) -> bytes:
        if slot < len(self.unsettled):
            return sums.tobytes()
        n_leaves = 2 ** len(self.growing[slot - len(self.unsettled)])
        histogram = sums.astype(np.complex64, copy=False).reshape(
            -1, n_leaves, self.settings.bins
        )
        left = histogram.cumsum(axis=2)
        parent = left[:, :, -1:]
        split_score = self._score(left) + self._score(parent - left)
        parent_score = self._score(parent)
        return (split_score - parent_score * (1 + _HISTOGRAM_ERROR)).tobytes()

    def _score(self, sums: np.ndarray) -> np.ndarray:
        return (sums.real * compute_newton_steps(sums, self.settings.l2)).sum(axis=1)


def sum_gradients(
    blocks: Blocks,
    trees: Sequence[Tree],
    n_finalized: int,
    growing_splits: Sequence[Splits],
    settings: BoostingSettings,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return leaf sums for `trees[n_finalized:]` and gains by feature and bin for `growing_splits`.

    A tree's sums are computed after applying all preceding trees, and the gains after all `trees`.
    """
    trees = [tree._replace(cover=None) for tree in trees]
    finalized = trees[blocks.n_trees : n_finalized]
    pending = trees[n_finalized:]
    leaf_unit = quantization_step(blocks.total_weight, _LEAF_BITS)
    histogram_unit = quantization_step(
        blocks.total_weight / blocks.n_rows, _HISTOGRAM_BITS
    )
    grad_pass = _GradientPass(
        finalized,
        pending,
        growing_splits,
        settings,
        blocks.n_lanes,
        leaf_unit,
        histogram_unit,
    )
    if blocks.n_shards == 1:
        result_df = blocks.table.mapInArrow(grad_pass.finish_lone_block, _SUMS_SCHEMA)
    else:
        partials = blocks.table.mapInArrow(grad_pass.sum_shards, _SUMS_SCHEMA)
        n_groups = blocks.n_tasks
        partials = partials.withColumn("group", spark_partition_id())
        while n_groups > FAN_IN:
            n_groups = -(-n_groups // FAN_IN)
            partials = partials.withColumn("group", col("group") % n_groups)
            grouped = partials.groupBy("slot", "group")
            partials = grouped.applyInArrow(
                lambda table: grad_pass.add(table), partials.schema
            )
        result_df = partials.groupBy("slot").applyInArrow(
            lambda table: grad_pass.finish(table), _SUMS_SCHEMA
        )
    results = result_df.toArrow().sort_by("slot")["sums"].to_pylist()
    if blocks.n_shards > 1:
        release_shuffles(result_df)
    leaf_sums = results[: len(pending)]
    gains = results[len(pending) :]
    return (
        [np.frombuffer(sums, np.complex128) for sums in leaf_sums],
        [
            np.frombuffer(buffer, np.float32).reshape(-1, settings.bins)
            for buffer in gains
        ],
    )


def compute_newton_steps(sums: np.ndarray, l2: float) -> np.ndarray:
    """Divide the gradient by the regularized Hessian, giving 0 where there are no rows."""
    return sums.real / (sums.imag + max(l2, 1e-9))


def _total(partials: pa.Table) -> np.ndarray:
    return sum(unpack(sums.as_buffer()) for sums in partials["sums"])


def _compute_gradients(block: Block, margin: np.ndarray) -> np.ndarray:
    gradients = np.empty(len(margin), np.complex128)
    for start in range(0, len(margin), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        # Overflow is safe here: an infinite exponential correctly gives a probability of 0.
        with np.errstate(over="ignore"):
            prob = 1 / (1 + np.exp(-margin[chunk]))
        np.multiply(
            block.weight[chunk], block.label[chunk] - prob, out=gradients.real[chunk]
        )
        np.multiply(block.weight[chunk] * prob, 1 - prob, out=gradients.imag[chunk])
    return gradients
