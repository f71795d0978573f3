"""Helpers for Spark session creation, configuration and concurrent job submission."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Batch jobs favour GC throughput over short pauses. Transparent huge pages are Linux-only.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
)

# Spark sizes partitions by compressed bytes, but coded rows are many times larger in memory.
SMALL_TASKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = Lock()


def create_local_session(
    cores: int | str = "*", memory: str = "8g", **settings: str
) -> SparkSession:
    """Create a session tuned for one machine. On a cluster, ``spark-submit`` supplies the settings."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8" if cores == "*" else str(cores),
        # Coded statistics compress to a few bytes per row, so even 1 MB is a large partition.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # On small inputs, query planning and code generation take longer than execution.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("lintel")
    return builder.config(map={**defaults, **settings}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not explicitly configured on the session.

    Settings are reference-counted and unset when the last context using them exits.
    """
    with _conf_lock:
        managed_keys = [
            key
            for key in settings
            if (spark, key) in _conf_ref_counts or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently, so that straggler tasks do not leave executors idle.

    Waits for all actions to finish, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
