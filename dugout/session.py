"""Spark session configuration and parallelism helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Streaming state is never evicted, so use RocksDB to keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reduce the overhead of repeated codegen and plan descriptions, which is noticeable in wide, multi-stage plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JSON and frontiers compress well, so even a small shuffle holds enough work for all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

_MAX_CONCURRENT_ACTIONS = 4
_TASKS_PER_CORE = 3

# Enough writers for a season's round or week partitions. Beyond this, a task falls back to sorting its remaining rows.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 40


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` are left to the cluster's configuration."""
    return (
        SparkSession.builder.appName("dugout")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def compute_partitions(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy work on small inputs, which Spark would otherwise coalesce.

    A few tasks per core are enough, unless dynamic allocation adds executors as tasks queue up.
    """
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return shuffle_partitions(spark)
    return min(
        shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily let write tasks keep one file open per partition, unless the session already configures this.

    By default, a task first sorts its rows by partition, and a full Parquet split does not fit in its memory.
    The setting is session-wide, so no other thread may start a partitioned write in the session while it is active.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_SETTING)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so that stages with few tasks don't leave the cluster idle."""
    with_local_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(with_local_properties(action)) for action in actions]
    return [future.result() for future in futures]
