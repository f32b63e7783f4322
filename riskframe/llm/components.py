"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, lit

from riskframe.operators.lookups import prepare_lookup_table
from riskframe.storage import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to `root`, the smallest node in its component.

    The number of iterations is logarithmic in the component size. Adjacency lists are never
    collected: each node's minimum neighbour is aggregated, then joined back with a skew-tolerant join.
    """
    edges = _materialize_edges(pairs.select(greatest("a", "b"), least("a", "b")))
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union `src` with `dst` in memory and return the smallest index in each element's component."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize the distinct edges from `node` to a smaller `root`, dropping self-loops."""
    return materialize(edges.toDF("node", "root").filter("node != root").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    endpoints = edges.select("node", lit(1).alias("down")).union(
        edges.select("root", lit(0))
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("down") + 1 - F.min("down")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0


def _with_min_root(edges: DataFrame, join_key: str) -> DataFrame:
    min_roots = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )
    return edges.join(prepare_lookup_table(min_roots), join_key, "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return _materialize_edges(
        _with_min_root(edges, "root").select("node", coalesce("least", "root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    endpoints = explode(array("node", "root"))
    return _materialize_edges(_with_min_root(edges, "node").select(endpoints, "least"))
