"""Spark session builders and the settings that the library relies on."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Defaults applied to any session that does not set its own value.
PREFERRED_SETTINGS = {
    # Unlike the INT96 default, this encoding has statistics, so time range filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Price data compresses well and spans many table partitions, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}

# By default, partition discovery runs one task per directory. Launching a task takes longer than listing one symbol.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MIN_LISTING_TASKS = 32

# Applied only to sessions created by the library.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs have many stages in common. These two settings let jobs and micro-batches reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The streaming state holds several days of trade IDs, which is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. All date and time arithmetic uses UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    listing_tasks = max(MIN_LISTING_TASKS, 2 * spark.sparkContext.defaultParallelism)
    for name, value in {
        **PREFERRED_SETTINGS,
        LISTING_PARALLELISM_KEY: str(listing_tasks),
    }.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each query's shuffle files as soon as it finishes and its result is stored."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a configured session on the master specified by spark-submit."""
    builder = SparkSession.builder.appName("wickline").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure_session(builder.getOrCreate())


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for tables of up to a few gigabytes."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -XX:MetaspaceSize=512m",
    }
    return build_session({**local_settings, **(settings or {})})


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so small stages do not leave cores idle, and return their results.

    Waits for all steps to finish before raising any failure. Steps must not write to the same directory.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
