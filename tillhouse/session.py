"""SparkSession setup for the CLI and tests.

Job results do not depend on session settings such as time zone or ANSI mode. These defaults only improve
performance and make printed timestamps easier to read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed partitions (e.g. a flagship store or best seller) even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cleaning is CPU-intensive per byte, so even a small file split is worth its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # Parquet has no statistics for the default INT96 timestamps, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with `DEFAULT_SPARK_CONF`, overridden by `settings`. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Future[Result]]:
    """Run `func` on all items concurrently so their Spark jobs share the cluster, and block until all have finished."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
