"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and bit-sliced comparison.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. If the bits are split
into `radius + 1` bands, two fingerprints within the Hamming radius match on at least one band. Each
band's value is therefore a bucket key, and only fingerprints in the same bucket are compared.
Oversized buckets are split recursively on their remaining bits. This preserves every match, and it
terminates because the number of unmasked bits bounds the distinct fingerprints in a bucket. Each
bucket emits a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from riskframe.llm.bit_slices import (
    BITS,
    unpack_bits,
    cluster_within_buckets,
    pack_bits,
)
from riskframe.llm.columns import (
    DOC_ID,
    TEXT,
    map_texts,
    text_or_empty,
    unique_column_name,
)
from riskframe.llm.components import find_connected_components
from riskframe.operators.frames import union_all
from riskframe.operators.lookups import prepare_lookup_table
from riskframe.storage import materialize, materialize_as_parquet

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
SEED = 42

MAX_BUCKET_SIZE = 8192

_BUCKET_COLUMNS = ["mask", "key"]

# The largest batch whose per-bit counts cannot overflow uint16.
_SHINGLES_PER_BATCH = 65_535


def simhash(text: Column | str = TEXT, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a bigint.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of `shingle_words`
    consecutive words is joined with spaces and hashed with XXH64; a shorter text forms a single
    shingle. A fingerprint bit is 1 if it is set in more than half of the hashes. A text with no
    words, including null, has fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints are connected if their Hamming distance is at most `radius`. `component_id` is the
    smallest ID in the row's connected component, and is null only if all of its IDs are null.
    """
    hashed_df = documents.select(
        DOC_ID, simhash(TEXT, shingle_words).alias("fingerprint")
    )
    grouped_df = _with_group_minimum(
        materialize_as_parquet(hashed_df), col(DOC_ID), radius
    )
    return grouped_df.select(DOC_ID, "fingerprint", col("least").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate group, unchanged.

    If several rows share that ID, as exact duplicates do, only one is kept.
    """
    key_col = unique_column_name(documents, "_identity")
    row_key = struct(
        col(DOC_ID).isNull().alias("nameless"),
        col(DOC_ID).alias("id"),
        xxhash64(text_or_empty()).alias("content"),
    )
    hashed_df = documents.select(row_key, simhash(TEXT, shingle_words)).toDF(
        key_col, "fingerprint"
    )
    duplicate_keys_df = materialize(
        _with_group_minimum(materialize_as_parquet(hashed_df), col(key_col), radius)
        .groupBy(key_col, (col(key_col) == col("least")).alias("wins"))
        .count()
        .filter("NOT wins OR count > 1")
    )
    keyed_df = documents.withColumn(key_col, row_key)
    deduped_df = keyed_df.join(
        prepare_lookup_table(duplicate_keys_df.select(key_col)), key_col, "anti"
    )
    tied_keys_df = duplicate_keys_df.filter("wins").select(key_col)
    if not tied_keys_df.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(
                prepare_lookup_table(tied_keys_df), key_col, "semi"
            ).dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)


def build_spanning_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) that span each connected component of matching fingerprints."""
    if radius < 0 or 2**radius > max_bucket_size:
        raise ValueError(
            f"A radius of {radius} needs buckets of at least 2**radius fingerprints"
        )
    distinct_df = materialize(fingerprints.select("fingerprint").distinct())
    bucketed_df = distinct_df.withColumn("mask", lit(0).cast("bigint"))
    masks = [0]
    completed_dfs = []
    while masks:
        bucketed_df = _split_buckets(bucketed_df, masks, radius)
        sizes_df = bucketed_df.groupBy(_BUCKET_COLUMNS).count()
        oversized_df = prepare_lookup_table(
            sizes_df.filter(col("count") > max_bucket_size).select(_BUCKET_COLUMNS)
        )
        # A mask selects the bits of a bucket key. Collecting is safe because the number of masks
        # does not grow with the data.
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        completed_dfs.append(
            bucketed_df.join(oversized_df, _BUCKET_COLUMNS, "anti")
            if masks
            else bucketed_df
        )
        if masks:
            bucketed_df = materialize(
                bucketed_df.join(oversized_df, _BUCKET_COLUMNS, "semi")
            )
    sorted_df = (
        union_all(completed_dfs)
        .repartition(*_BUCKET_COLUMNS)
        .sortWithinPartitions(*_BUCKET_COLUMNS)
    )
    return sorted_df.mapInArrow(
        partial(_link_buckets, radius=radius), "a bigint, b bigint"
    )


def _with_group_minimum(hashed_df: DataFrame, value: Column, radius: int) -> DataFrame:
    """Add `least`, the minimum of `value` over each row's connected component."""
    roots_df = find_connected_components(build_spanning_edges(hashed_df, radius)).toDF(
        "fingerprint", "root"
    )
    joined_df = hashed_df.join(prepare_lookup_table(roots_df), "fingerprint", "left")
    joined_df = joined_df.withColumn("root", coalesce("root", "fingerprint"))
    groups_df = joined_df.groupBy("root").agg(
        F.min(value).alias("least"), count("*").alias("size")
    )
    duplicate_groups_df = prepare_lookup_table(
        groups_df.filter("size > 1").drop("size")
    )
    return joined_df.join(duplicate_groups_df, "root", "left").withColumn(
        "least", coalesce("least", value)
    )


def _split_buckets(bucketed_df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each fingerprint into `radius + 1` sub-buckets, one per band of its unmasked bits."""
    mask_map = create_map(
        *chain(
            *[
                (_signed_long_literal(mask), _refine_masks(mask, radius))
                for mask in masks
            ]
        )
    )
    exploded_df = bucketed_df.withColumn("mask", explode(mask_map[col("mask")]))
    bucket_key = col("fingerprint").bitwiseAND(col("mask"))
    return exploded_df.select("mask", bucket_key.alias("key"), "fingerprint")


def _refine_masks(mask: int, radius: int) -> Column:
    unmasked_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    return array(
        *[
            _signed_long_literal(mask | sum(unmasked_bits[band :: radius + 1]))
            for band in range(radius + 1)
        ]
    )


def _signed_long_literal(bits: int) -> Column:
    return lit((bits + 2 ** (BITS - 1)) % 2**BITS - 2 ** (BITS - 1)).cast("bigint")


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for rows in _iter_complete_buckets(batches):
        bounds = np.r_[_find_bucket_starts(rows), len(rows)]
        fingerprints = rows[:, -1].copy()
        bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
        roots = fingerprints[
            cluster_within_buckets(fingerprints.view(np.uint64), bucket_ends, radius)
        ]
        is_non_root = roots != fingerprints
        yield pa.record_batch({"a": fingerprints[is_non_root], "b": roots[is_non_root]})


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the sorted rows as matrices of complete buckets.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    pending = np.empty((0, len(_BUCKET_COLUMNS) + 1), np.int64)
    for batch in batches:
        rows = np.vstack([pending, np.column_stack(batch.columns)])
        complete, pending = np.split(rows, _find_bucket_starts(rows)[-1:])
        if len(complete):
            yield complete
    if len(pending):
        yield pending


def _find_bucket_starts(rows: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)])


def _compute_fingerprints(texts: list[str], shingle_words: int) -> pa.Array:
    fingerprint_bits = np.array([_majority_bits(text, shingle_words) for text in texts])
    return pa.array(pack_bits(fingerprint_bits).view(np.int64))


def _majority_bits(text: str, shingle_words: int) -> np.ndarray:
    # bytes.lower() and bytes.split() are ASCII-only, as the fingerprint definition requires.
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)
