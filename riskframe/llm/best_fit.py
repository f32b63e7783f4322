"""Best-fit decreasing bin packing for any number of items, using only a histogram of lengths.

Items are placed in descending length order, each into the open bin with the least remaining
capacity that fits it. A segment tree over the remaining capacities finds that bin in logarithmic
time (Ding et al., "Fewer Truncations Improve Language Modeling", ICML 2024). Items of equal length
pack identically into equally full bins, so a single lookup places a whole run of them. The plan
matches a single global pass over all items, but its size depends only on the bin capacity.
"""

from collections.abc import Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """A run of items, ranked within their `length`, that fill consecutive bins identically.

    Starting at `first_bin`, each bin receives `per_bin` items, beginning at `first_offset`.
    """

    length: int
    first_rank: int
    n_bins: int
    per_bin: int
    first_bin: int
    first_offset: int


class OpenBins:
    """Ranges of bin IDs grouped by remaining capacity and indexed by a max segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        """Register bins that each have `free_space` remaining. Full bins are ignored."""
        if free_space and bins:
            self._ranges[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit bins for `length` as `(free_space, bins)`. Return None if none fit."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._ranges[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def plan_runs(length_counts: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Plan bin assignments from the item count per length. Bin IDs are contiguous from 0."""
    if any(length is None or not 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    open_bins = OpenBins(capacity)
    runs = []
    n_opened = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        n_placed = 0
        while n_remaining := count - n_placed:
            best_fit = open_bins.take_tightest(length)
            if best_fit is None:
                n_new_bins = -(-n_remaining // (capacity // length))
                best_fit = capacity, range(n_opened, n_opened + n_new_bins)
                n_opened += n_new_bins
            free_space, bins = best_fit
            # After receiving an item, a bin remains the best fit as long as another item fits.
            per_bin = min(free_space // length, n_remaining)
            n_bins = min(len(bins), n_remaining // per_bin)
            runs.append(
                PlacementRun(
                    length, n_placed, n_bins, per_bin, bins.start, capacity - free_space
                )
            )
            open_bins.add(free_space, bins[n_bins:])
            open_bins.add(free_space - per_bin * length, bins[:n_bins])
            n_placed += n_bins * per_bin
    return runs
