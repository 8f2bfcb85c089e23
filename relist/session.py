"""Spark session setup for the CLI, and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static settings that can only be applied at Spark startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Observed write metrics arrive as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # One job compiles more than the default 100 classes, and streams reuse them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster configuration or spark-submit can override.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split partitions skewed by a hot agency or listing, even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing 1 MB of compressed JSON takes a second, so spread even small inputs across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    # Streaming state holds one row per changed key, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Master and sizing come from spark-submit."""
    startup_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings)
        .getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply config `overrides` without affecting the original."""
    cloned_session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - cloned_session.conf.getAll.items())
    for key, value in {**inherited, **overrides}.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key instead of treating the document as invalid.

    Spark only exposes this as a session setting. Results depend on it, so every table and payload
    reader enables it rather than relying on the caller.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Intended for steps that write their results to storage. Restores the previous setting on exit.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key, None)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(config_key)
        else:
            spark.conf.set(config_key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Results are returned in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
