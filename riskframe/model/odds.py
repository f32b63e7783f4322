"""Compute gradients for a sequence of trees with one exponential per row, not per tree and row.

Adding a leaf value to a row's log-odds multiplies its odds by a per-leaf factor. Rows are therefore
passed through all trees in small chunks, updating only their odds.
"""

from collections.abc import Sequence

import numpy as np

from riskframe.model.blocks import Block
from riskframe.model.trees import Tree, compute_compact_leaf_indices

# Beyond this margin (log-odds), the odds risk overflowing a double.
_MAX_MARGIN = 700.0

# Chunk sizes that keep byte arrays and double arrays, respectively, in the CPU cache.
_BYTE_ROWS = 96_000
_DOUBLE_ROWS = 12_000


def are_odds_finite(block: Block, trees: Sequence[Tree]) -> bool:
    """Return whether `propagate_odds` is safe from overflow for any leaf assignment."""
    max_margin_change = sum(np.abs(tree.values).max() for tree in trees)
    return np.abs(block.margin).max() + max_margin_change < _MAX_MARGIN


def propagate_odds(
    block: Block, trees: Sequence[Tree]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each tree's leaf sums given all preceding trees, and each row's final gradient.

    Hessians are stored in the imaginary parts. The per-row gradients are single precision.
    """
    leaf_sums = [np.zeros(len(tree.values), np.complex128) for tree in trees]
    factor_trees = [tree._replace(values=np.exp(-tree.values)) for tree in trees]
    final_gradients = []
    for block_start in range(0, len(block.margin), _BYTE_ROWS):
        sub_block = block.only(slice(block_start, block_start + _BYTE_ROWS))
        leaves_by_tree = [
            compute_compact_leaf_indices(tree.splits, sub_block.bins) for tree in trees
        ]
        for chunk_start in range(0, len(sub_block.margin), _DOUBLE_ROWS):
            chunk = slice(chunk_start, chunk_start + _DOUBLE_ROWS)
            inverse_odds = np.exp(-sub_block.margin[chunk])
            weight = sub_block.weight[chunk]
            weighted_label = weight * sub_block.label[chunk]
            for sums, factor_tree, all_leaves in zip(
                leaf_sums, factor_trees, leaves_by_tree
            ):
                leaves = all_leaves[chunk].astype(np.intp)
                np.add.at(
                    sums,
                    leaves,
                    _compute_gradients(inverse_odds, weight, weighted_label),
                )
                inverse_odds *= factor_tree.values_at(leaves)
            final_gradients.append(
                _compute_gradients(inverse_odds, weight, weighted_label).astype(
                    np.complex64
                )
            )
    return leaf_sums, np.concatenate(final_gradients)


def _compute_gradients(
    inverse_odds: np.ndarray, weight: np.ndarray, weighted_label: np.ndarray
) -> np.ndarray:
    """Compute gradients and Hessians from the odds against label 1 and the weighted labels."""
    gradients = np.empty(len(weight), np.complex128)
    prob = inverse_odds + 1
    weighted_prob = weight * np.reciprocal(prob, out=prob)
    np.subtract(weighted_label, weighted_prob, out=gradients.real)
    np.multiply(weighted_prob, np.subtract(1, prob, out=prob), out=gradients.imag)
    return gradients
