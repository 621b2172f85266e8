"""Spark session setup and tuning for these jobs. The settings do not affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression takes longer than many small queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches reuse query plans, and a run needs more than the default 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds custom classes, so executors can skip remote class lookups when compiling generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streams accept arbitrarily late data, so their state would eventually outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("titlemill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def min_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Use at least ``num_partitions`` partitions for shuffles that run within a ``with`` block."""
    return temporary_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": max(
                num_partitions, shuffle_partitions(spark)
            )
        },
    )
