"""Spark session configuration and helpers for running independent actions concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance, not results.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

# Thread-local Spark property holding the number of concurrent actions, including the current one.
_CONCURRENT_ACTIONS_PROPERTY = "riskframe.concurrentActions"


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The caller sets the master."""
    return SparkSession.builder.appName("riskframe").config(map=RECOMMENDED_SETTINGS)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Call `action` on each item in a thread pool, so that their Spark jobs share the cluster."""
    items = list(items)
    concurrency = _get_concurrent_action_count(spark) * min(
        len(items), MAX_CONCURRENT_ACTIONS
    )

    def run_action(item: Any) -> Any:
        spark.sparkContext.setLocalProperty(
            _CONCURRENT_ACTIONS_PROPERTY, str(concurrency)
        )
        return action(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def own_cores(spark: SparkSession) -> int:
    """Return the cluster's core count, or this action's share in `run_concurrently`, rounded up."""
    return math.ceil(
        spark.sparkContext.defaultParallelism / _get_concurrent_action_count(spark)
    )


def _get_concurrent_action_count(spark: SparkSession) -> int:
    return int(spark.sparkContext.getLocalProperty(_CONCURRENT_ACTIONS_PROPERTY) or 1)
