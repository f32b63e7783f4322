"""Training rows stored as blocks of binned features, which tasks read without any conversion."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from riskframe.model.trees import Tree, compute_leaf_indices, bin_features
from riskframe.session import own_cores
from riskframe.storage import materialize

BLOCK_ROWS = 131_072

# Each shard builds fixed-size histograms, so both shard count and shard size scale with the data.
_ROWS_PER_SQUARED_SHARD = 8_000
_MAX_ROWS_PER_SHARD = 1_000_000

# Each task emits one set of histograms for all its shards, so use at most one task per core,
# unless a task would then exceed this row count.
_MAX_ROWS_PER_TASK = 16_000_000

# A dataset that fits in one block is smaller than its histograms, so parallelize over trees instead
# of rows: trees are distributed across lanes, each with a replica of the block. Every lane applies
# all earlier trees, so more lanes than cores would only duplicate that work.
_ROWS_PER_LANE = 20_000

_ARRAY_DTYPES = {
    "bins": np.uint8,
    "label": np.int8,
    "weight": np.float64,
    "margin": np.float64,
}
_ARRAYS_SCHEMA = ", ".join(f"{name} binary" for name in _ARRAY_DTYPES)
_BLOCK_SCHEMA = f"{_ARRAYS_SCHEMA}, shard bigint, lane bigint, by_label array<bigint>, total_weight double"
_BINNED_SCHEMA = (
    "content bigint, bins binary, label tinyint, weight double, copies bigint"
)


class Block(NamedTuple):
    """Rows in columnar form. `bins` is (n_features, n_rows); `margin` is the current log-odds."""

    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    margin: np.ndarray

    def after(self, trees: Iterable[Tree]) -> "Block":
        """Return a block with the predictions of `trees` added to its margins."""
        margin = self.margin.copy()
        for tree in trees:
            margin += tree.values_at(compute_leaf_indices(tree.splits, self.bins))
        return self._replace(margin=margin)

    def only(self, selector: np.ndarray | slice) -> "Block":
        """Return a block containing only the selected rows."""
        return Block(*(np.ascontiguousarray(array[..., selector]) for array in self))


@dataclass(frozen=True)
class Blocks:
    """A materialized table, one row per block and lane. Margins include the first `n_trees`."""

    table: DataFrame
    rows_by_label: tuple[int, int]
    total_weight: float
    row_bytes: int
    n_shards: int
    n_tasks: int
    n_lanes: int
    n_trees: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, n_rows: int, borders: list[list[float]], margin: float
    ) -> "Blocks":
        """Build blocks sharded by content hash, so training is reproducible on any cluster.

        `n_rows` is the distinct row count. Duplicates are merged into one row with their combined
        weight, so they cannot cause task skew. Features are binned before the shuffle.
        """
        n_cores = own_cores(df.sparkSession)
        n_shards = _shard_count(n_rows)
        n_tasks = min(n_shards, max(n_cores, math.ceil(n_rows / _MAX_ROWS_PER_TASK)))
        n_lanes = min(2 + n_rows // _ROWS_PER_LANE, n_cores) if n_shards == 1 else 1
        table = (
            df.select("features", "label", "weight")
            .withColumn("content", xxhash64("features", "label"))
            .mapInArrow(partial(_bin_features, borders=borders), _BINNED_SCHEMA)
            .withColumn("shard", pmod(F.hash("content"), n_shards))
            .repartitionById(n_tasks, "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_pack_blocks, margin=margin, n_lanes=n_lanes), _BLOCK_SCHEMA
            )
        )
        table = materialize(table.repartition(n_lanes) if n_lanes > 1 else table)
        sum_cols = col("by_label")[0], col("by_label")[1], col("total_weight")
        totals = table.filter("lane = 0").agg(*map(F.sum, sum_cols)).first()
        n_negatives, n_positives, weight = (total or 0 for total in totals)
        row_bytes = len(borders) + sum(
            np.dtype(dtype).itemsize for dtype in _ARRAY_DTYPES.values()
        )
        return cls(
            table,
            (n_negatives, n_positives),
            weight,
            row_bytes,
            n_shards,
            n_tasks,
            n_lanes,
        )

    @property
    def n_rows(self) -> int:
        """The number of distinct rows."""
        return sum(self.rows_by_label)

    def collect_label(self, label: int) -> Block:
        """Collect one class as a block. Check first that its `rows_by_label` is small but not 0."""
        class_df = self.table.filter("lane = 0").mapInArrow(
            partial(_filter_by_label, label=label), _BLOCK_SCHEMA
        )
        return _concat_blocks(read_blocks(class_df.toArrow().to_batches(), []))

    def including(self, trees: Sequence[Tree]) -> "Blocks":
        """Materialize the margins after all `trees`, so later passes need not reapply them."""
        updated_df = self.table.mapInArrow(
            partial(_update_margins, trees=trees[self.n_trees :]), _BLOCK_SCHEMA
        )
        return replace(self, table=materialize(updated_df), n_trees=len(trees))


def to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return features.flatten().to_numpy().reshape(len(features), -1)


def read_blocks(
    batches: Iterable[pa.RecordBatch], trees: Sequence[Tree]
) -> Iterator[Block]:
    """Deserialize a task's blocks and add the predictions of `trees` to their margins."""
    for batch in batches:
        for row in range(len(batch)):
            arrays = [
                np.frombuffer(batch[name][row].as_buffer(), dtype).copy()
                for name, dtype in _ARRAY_DTYPES.items()
            ]
            yield Block(arrays[0].reshape(-1, len(arrays[1])), *arrays[1:]).after(trees)


def read_shards(
    batches: Iterable[pa.RecordBatch], trees: Sequence[Tree]
) -> Iterator[Block]:
    """Like `read_blocks`, but concatenate the blocks of each shard into one."""
    for _, shard_batches in _group_by_shard(batches):
        yield _concat_blocks(read_blocks(shard_batches, trees))


def _shard_count(n_rows: int) -> int:
    if n_rows <= BLOCK_ROWS:
        return 1
    n_shards = math.isqrt(n_rows // _ROWS_PER_SQUARED_SHARD)
    # Multiples of 4 or 12 divide evenly across most small task counts.
    n_shards -= n_shards % (4 if n_shards < 12 else 12)
    return max(4, n_shards, math.ceil(n_rows / _MAX_ROWS_PER_SHARD))


def _group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches into (shard ID, batches) pairs. The input must be sorted by shard."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(np.diff(batch["shard"].to_numpy(), prepend=-1))
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    return groupby(split_batches(), lambda batch: batch["shard"][0].as_py())


def _concat_blocks(blocks: Iterable[Block]) -> Block:
    return Block(*map(np.hstack, zip(*blocks)))


def _serialize_block(block: Block, shard: int, lane: int) -> pa.RecordBatch:
    row = {
        name: [array.astype(_ARRAY_DTYPES[name]).tobytes()]
        for name, array in block._asdict().items()
    }
    label_counts = np.bincount(block.label, minlength=2).tolist()
    totals = {"by_label": [label_counts], "total_weight": [float(block.weight.sum())]}
    return pa.record_batch(row | {"shard": [shard], "lane": [lane]} | totals)


def _update_margins(
    batches: Iterator[pa.RecordBatch], trees: Sequence[Tree]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards_and_lanes = batch["shard"].to_pylist(), batch["lane"].to_pylist()
        yield from map(_serialize_block, read_blocks([batch], trees), *shards_and_lanes)


def _filter_by_label(
    batches: Iterator[pa.RecordBatch], label: int
) -> Iterator[pa.RecordBatch]:
    for block in read_blocks(batches, []):
        if label in block.label:
            yield _serialize_block(block.only(block.label == label), 0, 0)


def _bin_features(
    batches: Iterator[pa.RecordBatch], borders: list[list[float]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_major_bins = pa.py_buffer(
            bin_features(to_feature_matrix(batch["features"]), borders).T.ravel()
        )
        bins = pa.Array.from_buffers(
            pa.binary(len(borders)), len(batch), [None, row_major_bins]
        )
        columns = {
            "content": batch["content"],
            "bins": bins.cast(pa.binary()),
            "label": batch["label"].cast(pa.int8()),
            "weight": batch["weight"].cast(pa.float64()),
            "copies": np.ones(len(batch), np.int64),
        }
        yield from _aggregate_duplicates(pa.table(columns)).to_batches()


def _aggregate_duplicates(table: pa.Table) -> pa.Table:
    keys = [name for name in table.column_names if name != "copies"]
    counts = table.group_by(keys, use_threads=False).aggregate([("copies", "sum")])
    return counts.rename_columns({"copies_sum": "copies"}).select(table.column_names)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], margin: float, n_lanes: int
) -> Iterator[pa.RecordBatch]:
    for shard, shard_batches in _group_by_shard(batches):
        table = _aggregate_duplicates(
            pa.Table.from_batches(shard_batches)
        ).combine_chunks()
        table = table.sort_by([("content", "ascending"), ("weight", "ascending")])
        bins = np.frombuffer(b"".join(table["bins"].to_numpy()), np.uint8).reshape(
            len(table), -1
        )
        weight = table["weight"].to_numpy() * table["copies"].to_numpy()
        shard_block = Block(
            bins.T, table["label"].to_numpy(), weight, np.full(len(table), margin)
        )
        for start in range(0, len(table), BLOCK_ROWS):
            block = shard_block.only(slice(start, start + BLOCK_ROWS))
            yield from (_serialize_block(block, shard, lane) for lane in range(n_lanes))
