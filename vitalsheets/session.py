"""Spark session configuration for these jobs, and a helper for running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # Adaptive query execution (AQE) sizes shuffle partitions and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The static planner chooses broadcast joins by file size, which underestimates this highly
    # compressible text. AQE knows the actual sizes at runtime, so its threshold can be higher.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Checkpoints hold personal data, so they should not outlive their DataFrames.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report run generates more classes than the default codegen cache holds. With artifact
    # isolation, each stream would also compile its own copies.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` are the cluster's."""
    settings = {**SETTINGS, **(overrides or {})}
    return (
        SparkSession.builder.appName("vitalsheets").config(map=settings).getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, action: Callable, arg_tuples: Iterable[tuple]
) -> None:
    """Run an action concurrently for each argument tuple, to avoid leaving executors idle.

    Waits for all calls to finish, then raises the first error, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), *args)
            for args in arg_tuples
        ]
    for future in futures:
        future.result()
