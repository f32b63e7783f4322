"""Document fingerprinting with winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Each character k-gram is hashed with a rolling hash. In each sliding window of `window` hashes, the
minimum (rightmost on ties) is selected along with its position. Two texts that share a passage of
at least `k + window - 1` characters are guaranteed to share a hash from it, while shared passages
shorter than `k` are ignored.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrays_zip,
    coalesce,
    inline,
    lit,
    size,
    try_divide,
)

from riskframe.llm.characters import RollingHash, to_code_points
from riskframe.llm.columns import DOC_ID, TEXT, map_texts
from riskframe.llm.ragged import to_list_array, lengths_to_offsets

KGRAM_SIZE = 25
WINDOW_SIZE = 40

HASH_BITS = 48

# Long texts are winnowed in overlapping blocks, sized so that a hash (high bits) and its position
# in the block (low bits) pack into 64 bits.
_BLOCK_SIZE = 1 << (64 - HASH_BITS)

_FINGERPRINT_SCHEMA = "struct<hashes array<bigint>, positions array<int>>"


def fingerprint(
    text: Column | str, k: int = KGRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Return the full text's selected k-gram `hashes` and their start `positions` in code points.

    A null or empty text has no hashes. A text shorter than `k` is treated as a single k-gram, and
    one with fewer than `window` k-grams as a single window.
    """
    if k < 1 or not 1 <= window <= _BLOCK_SIZE // 2:
        raise ValueError(
            f"k must be positive, and window between 1 and {_BLOCK_SIZE // 2}"
        )
    return map_texts(
        text, partial(_winnow_texts, k=k, window=window), _FINGERPRINT_SCHEMA
    )


def with_fingerprints(
    documents: DataFrame, k: int = KGRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add a `fingerprint` column. Identical texts get identical fingerprints."""
    return documents.withColumn("fingerprint", fingerprint(TEXT, k, window))


def build_postings(fingerprints: DataFrame) -> DataFrame:
    """Explode fingerprints into (`doc_id`, `hash`, `position`) rows for finding shared passages."""
    pairs = arrays_zip("fingerprint.hashes", "fingerprint.positions")
    return fingerprints.select(DOC_ID, inline(pairs).alias("hash", "position"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def hash_kgrams(text: str, k: int) -> np.ndarray:
    """Return the rolling hash of each character k-gram."""
    hashes = RollingHash(to_code_points(text)).of(
        slice(0, len(text) - k + 1), slice(k, None)
    )
    return hashes >> np.uint64(64 - HASH_BITS)


def winnow(text: str, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected hashes of a text and their positions, ordered by position."""
    if not text:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    k = min(k, len(text))
    window = min(window, len(text) - k + 1)
    hashes, positions, last_position = [], [], -1
    for start in range(0, len(text) - k - window + 2, _BLOCK_SIZE - window + 1):
        kgram_hashes = hash_kgrams(text[start : start + _BLOCK_SIZE + k - 1], k)
        min_indices = _rightmost_minima(kgram_hashes, window)
        new_indices = min_indices[start + min_indices > last_position]
        last_position = start + min_indices[-1]
        hashes.append(kgram_hashes[new_indices])
        positions.append(start + new_indices)
    return np.concatenate(hashes).view(np.int64), np.concatenate(positions).astype(
        np.int32
    )


def _rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of sliding-window minima. Each pass doubles the width covered."""
    reverse_positions = np.arange(
        _BLOCK_SIZE - len(hashes), _BLOCK_SIZE, dtype=np.uint64
    )[::-1]
    keys = hashes * np.uint64(_BLOCK_SIZE) + reverse_positions
    width = 1
    while width < window:
        step = min(width, window - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    unique_keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    return _BLOCK_SIZE - 1 - (unique_keys % np.uint64(_BLOCK_SIZE)).view(np.int64)


def _winnow_texts(texts: list[str], k: int, window: int) -> pa.Array:
    hashes, positions = zip(*(winnow(text, k, window) for text in texts))
    offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes])
    fields = [
        to_list_array(offsets, np.concatenate(arrays)) for arrays in (hashes, positions)
    ]
    return pa.StructArray.from_arrays(fields, ["hashes", "positions"])
