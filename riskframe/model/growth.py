"""Pipelined tree growth: one tree per boosting round, in few passes over the data.

Growing one tree at a time would take a pass per level, 6,300 at the default settings. Instead, each
pass starts a batch of trees and adds a level to every tree in progress. The same pass refits the
leaves of the fully grown trees: each takes the regularized Newton step
`learning_rate * gradient / (hessian + l2)` on the current residuals of all earlier rounds.
A tree has converged once all earlier trees stop changing. Its leaf values then match those that
sequential boosting would fit; only its splits were chosen from slightly stale residuals.
"""

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np

from riskframe.model.blocks import Blocks
from riskframe.model.settings import BoostingSettings
from riskframe.model.sums import compute_newton_steps, sum_gradients
from riskframe.model.trees import Splits, Tree

# Leaf values that change by less than this have converged.
_TOLERANCE = 1e-9

_MAX_UNCONVERGED_BATCHES = 10
_CHECKPOINT_INTERVAL = 200


def grow_trees(blocks: Blocks, settings: BoostingSettings) -> Iterator[list[Tree]]:
    """Yield the converged trees after each pass. The final list has one tree per round."""
    trees: list[Tree] = []
    pending: deque[_PartialTree] = deque()
    n_converged = 0
    while n_converged < settings.rounds:
        growing = []
        # Pause growth while too many trees are unconverged, as happens at a high learning rate.
        if (
            len(trees) - n_converged
            <= _MAX_UNCONVERGED_BATCHES * settings.trees_per_batch
        ):
            unstarted = range(len(trees) + len(pending), settings.rounds)
            pending.extend(
                _PartialTree(n, settings) for n in unstarted[: settings.trees_per_batch]
            )
            growing = [
                partial_tree for partial_tree in pending if not partial_tree.is_grown
            ]

        structures = list(
            dict.fromkeys(partial_tree.splits for partial_tree in growing)
        )
        leaf_sums, gains = sum_gradients(
            blocks, trees, n_converged, structures, settings
        )
        unconverged = trees[n_converged:]
        refitted = [
            _fit_leaf_values(tree.splits, sums, settings)
            for tree, sums in zip(unconverged, leaf_sums)
        ]
        trees[n_converged:] = refitted
        n_converged += _count_converged_trees(unconverged, refitted)
        for partial_tree in growing:
            partial_tree.add_level(gains[structures.index(partial_tree.splits)])
        while pending and pending[0].is_grown:
            splits = pending.popleft().splits
            trees.append(
                _fit_leaf_values(splits, np.zeros(2 ** len(splits), complex), settings)
            )

        yield trees[:n_converged]
        if pending and n_converged - blocks.n_trees >= _CHECKPOINT_INTERVAL:
            blocks = blocks.including(trees[:n_converged])


class _PartialTree:
    """The splits chosen so far for a tree that is still growing."""

    def __init__(self, number: int, settings: BoostingSettings) -> None:
        self.splits: Splits = ()
        self.is_grown = False
        self._settings = settings
        self._noise = np.random.default_rng([settings.seed, number])

    def add_level(self, gains: np.ndarray) -> None:
        """Add the best split across all features, or stop growing if none has positive gain."""
        gains = gains * self._noise.lognormal(
            0.0, self._settings.split_noise, gains.shape
        )
        best_split = tuple(map(int, np.unravel_index(gains.argmax(), gains.shape)))
        if gains[best_split] > 0:
            self.splits += (best_split,)
        self.is_grown = (
            not gains[best_split] > 0 or len(self.splits) == self._settings.depth
        )


def _fit_leaf_values(
    splits: Splits, leaf_sums: np.ndarray, settings: BoostingSettings
) -> Tree:
    return Tree(
        splits,
        settings.learning_rate * compute_newton_steps(leaf_sums, settings.l2),
        leaf_sums.imag,
    )


def _count_converged_trees(previous: Sequence[Tree], refitted: Sequence[Tree]) -> int:
    """Count trees whose predecessors are unchanged: up to and including the first that changed."""
    for count, (old, new) in enumerate(zip(previous, refitted), start=1):
        if np.abs(new.values - old.values).max() > _TOLERANCE:
            return count
    return len(refitted)
