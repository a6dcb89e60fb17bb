"""Spark session configuration and job submission helpers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own JARs, and per-session class loaders force every stream to recompile generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SPARK_CONFIG = {
    "spark.log.level": "ERROR",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    # Batch jobs benefit more from high GC throughput than from short pauses.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Parallelize file scans and shuffles of only a few megabytes across multiple cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, resource sizing is left to ``spark-submit`` and the cluster."""
    builder = SparkSession.builder.appName("tillwatch").config(map=DEFAULT_SPARK_CONFIG)
    if master:
        builder = builder.master(master)
        if is_local_master(master):
            builder = builder.config(map=LOCAL_SPARK_CONFIG)
    return builder.config(map=dict(config or {})).getOrCreate()


def is_local_master(master: str) -> bool:
    """Return whether the master URL runs Spark locally."""
    return master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first exception is raised, so no writes are left in progress.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_modules_by_value(*module_names: str) -> None:
    """Register modules for pickling by value, so their functions are serialized with the tasks that call them.

    Executors still need NumPy and pandas, but do not need this package installed.
    """
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
