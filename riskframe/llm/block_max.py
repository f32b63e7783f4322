"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, SIGIR 2011).

Vectors are split into blocks, and the index stores each term's maximum weight per block. These
maxima give an upper bound on a query's score in each block. Search visits blocks in descending
order of that bound and skips the postings of any block whose bound is below the current k-th best
score.
"""

from typing import NamedTuple

import numpy as np

from riskframe.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slices_by_size,
)

BLOCK_SIZE = 64

# Approximate limit on the number of postings and scores that one batch of queries can access.
_MAX_CELLS_PER_BATCH = 2_000_000


class SparseRows(NamedTuple):
    """CSR sparse vectors with positive weights. Row `r` is at `offsets[r]:offsets[r + 1]`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def n_rows(self) -> int:
        """The number of vectors."""
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        """The row index of each stored entry."""
        return lengths_to_segment_ids(np.diff(self.offsets))

    def take(self, rows: np.ndarray | slice) -> "SparseRows":
        """Select rows in the given order."""
        lengths = np.diff(self.offsets)[rows]
        entry_idx = concat_ranges(self.offsets[:-1][rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.terms[entry_idx], self.weights[entry_idx]
        )


class BlockMaxIndex(NamedTuple):
    """Block-max inverted index. `maxima`, `starts` and `lengths` are indexed by (term, block)."""

    maxima: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, vectors: SparseRows, n_terms: int) -> "BlockMaxIndex":
        """Build the index. Upper bounds are tightest when similar vectors are adjacent."""
        shape = (n_terms, vectors.n_rows // BLOCK_SIZE + 1)
        blocks, slots = np.divmod(vectors.owners, BLOCK_SIZE)
        maxima = np.zeros(shape)
        lengths = np.zeros(shape, np.int32)
        np.maximum.at(maxima, (vectors.terms, blocks), vectors.weights)
        np.add.at(lengths, (vectors.terms, blocks), 1)
        starts = (
            lengths_to_offsets(lengths.ravel())[:-1].reshape(shape).astype(np.int32)
        )
        order = np.lexsort((blocks, vectors.terms))
        return cls(
            maxima,
            starts,
            lengths,
            slots[order].astype(np.uint8),
            vectors.weights[order],
        )

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` row indices and scores per query, breaking ties by lowest row index.

        If fewer than `k` rows share a term with the query, the result is padded with zero scores.
        """
        top_rows = np.zeros((queries.n_rows, k), np.int64)
        top_scores = np.zeros((queries.n_rows, k))
        posting_counts = self.lengths.sum(1)[queries.terms]
        posting_counts = np.bincount(
            queries.owners, posting_counts, queries.n_rows
        ).astype(np.int64)
        matched_idx = np.flatnonzero(posting_counts)
        cell_counts = posting_counts[matched_idx] + self.maxima.shape[1] * BLOCK_SIZE
        for batch_slice in slices_by_size(cell_counts, _MAX_CELLS_PER_BATCH):
            query_idx = matched_idx[batch_slice]
            top_rows[query_idx], top_scores[query_idx] = self._search_group(
                queries.take(query_idx), k
            )
        return top_rows, top_scores

    def _search_group(
        self, queries: SparseRows, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan each query's blocks by descending upper bound, doubling the count each iteration."""
        term_bounds = queries.weights[:, None] * self.maxima[queries.terms]
        # Add a small margin so that floating-point rounding cannot put a bound below a true score.
        upper_bounds = np.add.reduceat(term_bounds, queries.offsets[:-1]) * (1 + 1e-9)
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        top_rows = np.zeros((queries.n_rows, k), np.int64)
        top_scores = np.zeros((queries.n_rows, k))
        n_visited = 0
        while n_visited < upper_bounds.shape[1]:
            blocks = block_order[:, n_visited : 2 * n_visited + 1]
            query_idx, block_pos = np.nonzero(
                np.take_along_axis(upper_bounds, blocks, 1) > top_scores[:, -1:]
            )
            if not len(query_idx):
                break
            block_idx = blocks[query_idx, block_pos]
            block_scores = self._score_blocks(queries.take(query_idx), block_idx)
            pair_idx, slots = np.nonzero(
                (block_scores > 0) & (block_scores >= top_scores[query_idx, -1:])
            )
            candidates = (
                query_idx[pair_idx],
                block_idx[pair_idx] * BLOCK_SIZE + slots,
                block_scores[pair_idx, slots],
            )
            top_rows, top_scores = _merge_top_k(top_rows, top_scores, *candidates)
            n_visited += blocks.shape[1]
        return top_rows, top_scores

    def _score_blocks(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute the dot product of each query with every row in its block."""
        query_idx = queries.owners
        term_block_idx = queries.terms, blocks[query_idx]
        lengths = self.lengths[term_block_idx]
        posting_idx = concat_ranges(self.starts[term_block_idx], lengths)
        products = np.repeat(queries.weights, lengths) * self.weights[posting_idx]
        score_idx = np.repeat(query_idx, lengths) * BLOCK_SIZE + self.slots[posting_idx]
        return np.bincount(score_idx, products, len(blocks) * BLOCK_SIZE).reshape(
            -1, BLOCK_SIZE
        )


def _merge_top_k(
    top_rows: np.ndarray,
    top_scores: np.ndarray,
    query_idx: np.ndarray,
    candidate_rows: np.ndarray,
    candidate_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into each query's current top-k rows and scores."""
    n_queries, k = top_rows.shape
    query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), query_idx])
    candidate_rows = np.concatenate([top_rows.ravel(), candidate_rows])
    candidate_scores = np.concatenate([top_scores.ravel(), candidate_scores])
    order = np.lexsort((candidate_rows, -candidate_scores, query_idx))
    top_idx = order[
        lengths_to_offsets(np.bincount(query_idx))[:-1, None] + np.arange(k)
    ]
    return candidate_rows[top_idx], candidate_scores[top_idx]
