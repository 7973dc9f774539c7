"""Spark session setup, parallelism helpers and temporary configuration overrides."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 6
ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 500_000


def build_session(
    app_name: str = "signalyard", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``.

    The master and resources are configured by the launcher.
    """
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that AQE cannot size from its input."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``row_count`` rows, capped at ``task_count``."""
    return max(1, min(task_count(spark), math.ceil(row_count / ROWS_PER_TASK)))


def min_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the fewest tasks that saturate the cores with at most ``MAX_ROWS_PER_TASK`` rows each.

    This bounds partition size for any input and spares iterative jobs the repeated overhead of
    many small tasks, each of which reports metrics for the entire upstream plan.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(row_count / (cores * MAX_ROWS_PER_TASK))
    return max(1, min(waves * cores, math.ceil(row_count / ROWS_PER_TASK)))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Override SQL settings for actions run inside the block and restore them on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The threads inherit the caller's job group, so cancelling the group cancels every action.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
