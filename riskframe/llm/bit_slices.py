"""Compute Hamming distances between 64-bit fingerprints, 64 at a time, using bit slicing.

Each block of 64 fingerprints is transposed so that word `b` holds bit `b` of every fingerprint. A
single XOR then compares one query bit against the whole block. The 64 distances accumulate in
carry-save counters, with one word per binary digit. A block is pruned as soon as all of its
distances exceed the radius.
"""

import numpy as np

from riskframe.llm.components import merge_labels
from riskframe.llm.ragged import concat_ranges, slices_by_size

BITS = 64

_ALL_BITS_MASK = np.uint64(2**BITS - 1)

_EARLY_EXIT_INTERVAL = 8
_COMPARISON_BATCH_SIZE = 16_384


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits along the last axis into 64-bit words. Inverse of `unpack_bits`."""
    return (
        np.packbits(bits.ravel(), bitorder="little")
        .view("<u8")
        .reshape(bits.shape[:-1])
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: `planes[b, block]` holds bit `b` of the block's fingerprints."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    return pack_bits(unpack_bits(padded).T.reshape(BITS, -1, BITS))


def find_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query against the fingerprints in its block selected by `lane_masks`.

    Return the query index and fingerprint index of every match within Hamming distance `radius`.
    """
    # Bias the counters so that a distance of radius + 1 overflows the most significant bit.
    counter_width = radius.bit_length()
    bias = 2**counter_width - 1 - radius
    counters = [
        np.full(len(queries), _ALL_BITS_MASK * np.uint64(bias >> n & 1))
        for n in range(counter_width)
    ]
    query_idx = np.arange(len(queries))
    for bit in range(BITS):
        carry = (
            planes[bit, blocks]
            ^ (queries >> np.uint64(bit) & np.uint64(1)) * _ALL_BITS_MASK
        )
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        lane_masks = lane_masks & ~carry
        if (bit + 1) % _EARLY_EXIT_INTERVAL == 0:
            active_idx = np.flatnonzero(lane_masks)
            query_idx, queries, blocks, lane_masks, *counters = (
                values[active_idx]
                for values in (query_idx, queries, blocks, lane_masks, *counters)
            )
    match_idx, lane_idx = np.nonzero(unpack_bits(lane_masks))
    return query_idx[match_idx], blocks[match_idx] * BITS + lane_idx


def cluster_within_buckets(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component.

    Fingerprints in the same bucket are connected if their Hamming distance is at most `radius`.
    Buckets are contiguous, and `bucket_ends` holds the exclusive end of each fingerprint's bucket.
    """
    planes = to_bit_planes(fingerprints)
    labels = np.arange(len(fingerprints))
    query_positions = np.flatnonzero(labels + 1 < bucket_ends)
    first_blocks = (query_positions + 1) // BITS
    n_blocks = (bucket_ends[query_positions] - 1) // BITS - first_blocks + 1
    for batch_slice in slices_by_size(n_blocks, _COMPARISON_BATCH_SIZE):
        query_idx = np.repeat(query_positions[batch_slice], n_blocks[batch_slice])
        blocks = concat_ranges(first_blocks[batch_slice], n_blocks[batch_slice])
        lane_masks = _lane_mask_from(query_idx + 1 - blocks * BITS) & ~_lane_mask_from(
            bucket_ends[query_idx] - blocks * BITS
        )
        match_idx, neighbor_idx = find_within_radius(
            planes, fingerprints[query_idx], blocks, lane_masks, radius
        )
        labels = merge_labels(labels, query_idx[match_idx], neighbor_idx)
    return labels


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    shift = np.clip(first_lane, 0, BITS - 1).astype(np.uint64)
    return np.where(first_lane < BITS, _ALL_BITS_MASK << shift, np.uint64(0))
