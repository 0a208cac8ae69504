"""Helpers for creating and configuring a Spark session and running concurrent actions on it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    # Joins of sales to their dimensions rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default cache size of 100, so repeated steps and batches would recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
}

# Per-task input size limits and target rows per shuffle partition, used by :func:`small_tasks`.
SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 * 2**20,
}
ROWS_PER_PARTITION = 500_000


def start_session(
    app_name: str = "tillwise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. Master, memory and partitions are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(largest: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so that the task count scales with the input. Triggers a count of ``largest``.

    Spark sizes tasks by compressed bytes, and narrow rows use ten times as much memory in a sort or hash table. Unlike
    a fixed ``repartition``, this still allows broadcast joins, skew handling and partial aggregation. Stricter session
    settings are preserved. Only actions are affected, so materialize the result inside the block.
    """
    spark = largest.sparkSession
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: str(limit)
        for key, limit in SMALL_TASK_BYTES.items()
        if to_bytes(spark.conf.get(key)) > limit
    }
    min_partitions = largest.count() // ROWS_PER_PARTITION + 1
    for key in (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ):
        if int(spark.conf.get(key) or min_partitions) < min_partitions:
            settings[key] = str(min_partitions)
    with session_settings(spark, settings):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Straggler tasks of one action overlap with the other actions instead of leaving the cluster idle. Each action
    inherits the caller's job group, so cancelling the group cancels them all.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
