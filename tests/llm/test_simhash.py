import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from riskframe.llm.bit_slices import cluster_within_buckets
from riskframe.llm.components import find_connected_components
from riskframe.llm.queries import read_corpus_table, simhash_groups
from riskframe.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    build_spanning_edges,
)
from riskframe.operators.frames import create_small_df
from tests.helpers import assert_same_rows, spark_settings
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    adjacency = [
        np.flatnonzero(np.bitwise_count(values ^ value) <= radius) for value in values
    ]
    labels = np.arange(len(values))
    while (
        labels
        != (
            min_labels := np.array(
                [labels[neighbours].min() for neighbours in adjacency]
            )
        )
    ).any():
        labels = min_labels
    return labels


def generate_clustered_fingerprints(count, seed):
    """Generate chains of fingerprints a few bit flips apart that mostly share their upper bits.

    Some steps exceed the Hamming radius, so they do not form an edge.
    """
    rng, values = Random(seed), [2**64 - 1]
    while len(values) < count:
        bits = rng.sample(range(rng.choice([24, 24, 64])), rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits))
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_clustering_matches_popcount_reference(radius):
    distinct = generate_clustered_fingerprints(400, radius).view(np.uint64)
    values = np.random.default_rng(0).choice(distinct, 500)
    bounds = [0, 1, 64, 70, 333, 500]
    bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
    expected = [
        a + reference_connected_components(values[a:b], radius)
        for a, b in zip(bounds, bounds[1:])
    ]
    assert (
        cluster_within_buckets(values, bucket_ends, radius).tolist()
        == np.concatenate(expected).tolist()
    )


@pytest.mark.parametrize("max_bucket", [8, 8192])
def test_splitting_oversized_buckets_preserves_connectivity(spark, max_bucket):
    values = generate_clustered_fingerprints(600, 1)
    df = create_small_df(spark, zip(values.tolist() * 2), "fingerprint bigint")
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        components_df = find_connected_components(
            build_spanning_edges(df, 3, max_bucket)
        )
    expected = zip(
        values.tolist(),
        values[reference_connected_components(values.view(np.uint64), 3)].tolist(),
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in expected if node != root]
    )


def test_chain_and_star_components_are_rooted_at_minimum_node(spark):
    chain = Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(1000, 3000)),
        (7, 7),
        (None, 1),
    ]
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 1000) for n in [*range(1001, 3000), 5000]
    ]
    assert_same_rows(
        find_connected_components(create_small_df(spark, edges, "a bigint, b bigint")),
        expected,
    )


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    rows = [*EDGE_CASE_ROWS, (0, LONG_TEXT + " end")]
    conflicting_columns = ["fingerprint", "_identity", "root"]
    df = create_documents_df(spark, rows, *conflicting_columns)
    groups_df = near_duplicate_groups(df).select("doc_id", "component_id")
    assert_same_rows(
        groups_df, zip([row[0] for row in rows], [1, 1, 1, 0, 5, 5, 6, 6, None, 1, 0])
    )
    expected = [rows[n] for n in (0, 4, 6, 7, 8, 10)]
    assert_same_rows(
        drop_near_duplicates(df),
        create_documents_df(spark, expected, *conflicting_columns),
    )
    assert drop_near_duplicates(df.limit(0)).count() == 0


def test_corpus_groups_match_all_pairs_comparison(spark, large_tables):
    corpus_df = read_corpus_table(spark, large_tables).select("doc_id", "text")
    ids, texts = zip(*sorted(corpus_df.collect()))
    values = [reference_simhash(text) for text in texts]
    components = [
        ids[root_index] for root_index in reference_connected_components(values, 3)
    ]
    assert len(set(components)) < len(set(values))
    expected = zip(ids, (f"{value:016x}" for value in values), components)
    assert_same_rows(simhash_groups(spark, large_tables), expected)
