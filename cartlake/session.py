"""Helpers for creating and configuring a Spark session and sharing it between jobs."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings the jobs' query plans rely on. Also applied to externally created sessions.
JOB_DEFAULTS = {
    # Unlike INT96, microsecond timestamps carry the statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Splitting skewed join partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Based on compressed file size alone, millions of IDs can look small enough to broadcast.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Otherwise each task sorts its rows by partition before writing, even for a single day.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}
SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Exact distinct counts keep one state row per ID, which may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.metricsEnabled": "true",
    "spark.sql.streaming.minBatchesToRetain": "5",
    # A run generates several hundred classes, and streams reuse theirs in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
LOCAL_MODE_DEFAULTS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=400m",
    # By default each sort and aggregation allocates up to 64 MB up front, regardless of row count.
    "spark.buffer.pageSize": "2m",
    # Without its native library, Hadoop spawns a process for each checksum file and each rename.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.ui.showConsoleProgress": "false",
}
MAX_CONCURRENT_JOBS = 8


def create_session(
    app_name: str = "cartlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session for the lake's jobs. Master and resources are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    return configure_session(
        builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def create_local_session(
    cores: int | None = None,
    memory: str = "4g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a local-mode session for development and tests."""
    cores = cores or os.cpu_count()
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_session(
        settings={**LOCAL_MODE_DEFAULTS, **resource_settings, **(settings or {})}
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the time zone to UTC, used throughout the lake, and apply any unset `JOB_DEFAULTS`."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in JOB_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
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


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently, so stragglers do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
