"""Spark session configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sales rows are narrow and numeric, and at least 10x larger in a sort or aggregation than in a shuffle or file.
    # With Spark's default partition sizes, tasks would hold millions of rows and spill.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    # JSON objects may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load has more stages than fit in the default codegen cache, and periodic loads repeat those stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def apply_job_settings(
    spark: SparkSession, settings: Mapping[str, str] = JOB_SETTINGS
) -> SparkSession:
    """Apply `settings` to the session without overriding values that are already set."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and cluster size come from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("starforge").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_job_settings(builder.getOrCreate())


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle.

    Results are returned in argument order. If any action fails, all finish before the first error in that order
    is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
