"""SparkSession configuration and concurrent execution of independent steps."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs rely on that can only be configured at session level.
JOB_SETTINGS = {
    # The default timestamp encoding has no statistics, which prevents file skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, a partition is split only above 256 MB and five times the median size. These are compressed
    # sizes, and a task needs five times as much memory to sort the data for a join.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams accept arbitrarily late data, so their state must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Additional settings for sessions created by this library.
APPLICATION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession configured for the jobs. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("aislewise").config(
        map={**APPLICATION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_default_settings(builder.getOrCreate())


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` to a session without overriding values that are already set."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks in one step don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
