"""Spark session setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    # Adaptive query execution splits skewed partitions in joins on company, sector and town.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 shuffle partitions, Spark would otherwise average the block sizes and miss skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Avoid rendering the full plan description on every adaptive plan update.
    "spark.sql.ui.explainMode": "simple",
    # A refresh generates more classes than the default cache holds (100), forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings; master and resources come from spark-submit."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("jobweave").config(map=options).getOrCreate()


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run tasks that submit Spark jobs concurrently, so executors stay busy during final stages.

    Waits for all tasks, then returns their results in order or raises the first failure.
    """
    # Wrap each task separately so that each thread gets its own copy of the job properties.
    tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [pool.submit(copy_context().run, task) for task in tasks]
    return [future.result() for future in futures]
