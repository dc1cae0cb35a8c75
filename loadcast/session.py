"""Spark session configuration and helpers for running jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only improve performance; job results do not depend on them.
SETTINGS = {
    # Unlike the default INT96, this encoding has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the call site of every column expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def session_builder(app_name: str = "loadcast") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run a Spark action for each item in a thread pool, so jobs can use cores that would otherwise be idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent job steps concurrently using ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)
