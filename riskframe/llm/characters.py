"""Flat code point arrays for batches of text, and rolling hashes over arbitrary spans."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

from riskframe.llm.ragged import lengths_to_offsets

# Odd 64-bit constants: the polynomial hash base and the bit-mixing multiplier.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


def to_code_points(text: str) -> np.ndarray:
    """Convert `text` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


class CodePointBatch:
    """Concatenated code points of texts, each newline-terminated so no word spans two texts."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.points = to_code_points("\n".join([*texts, ""]))
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self._alphabet = np.flatnonzero(np.bincount(self.points)).tolist()

    def translate(
        self, char_fn: Callable[[str], int], dtype: type = np.uint8
    ) -> np.ndarray:
        """Map every character through `char_fn`, calling it once per distinct character."""
        lookup_table = np.zeros(max(self._alphabet, default=0) + 1, dtype)
        lookup_table[self._alphabet] = [
            char_fn(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup_table.take(self.points)

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the `positions` that fall within each text. They must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))


class RollingHash:
    """Polynomial hashes modulo 2**64 over spans of `values`, each computed from two prefix sums."""

    def __init__(self, values: np.ndarray) -> None:
        terms = (values.astype(np.uint64) + np.uint64(1)) * _powers(
            _HASH_BASE, len(values)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._unshift = _powers(pow(_HASH_BASE, -1, 2**64), len(values) + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash each span. The hash depends only on the span's values, not on its offset."""
        return mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 hashes so that the high bits depend on all input bits."""
    return (hashes ^ (hashes >> np.uint64(31))) * np.uint64(_MIX_MULTIPLIER)


def flag_duplicates_within_text(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that already occurred earlier in the same text."""
    return pd.Index(hashes + mix_hashes(text_idx.view(np.uint64))).duplicated()


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
