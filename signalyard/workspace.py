"""Materialization of intermediate tables in the cluster's shared directory.

Jobs truncate their lineage by writing a table under ``spark.checkpoint.dir``. A materialized table
survives executor loss, supports column pruning, and gives the planner accurate size statistics,
which lets Spark choose a broadcast join or split a skewed join in the next step.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from signalyard import storage
from signalyard.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A work table is only read after its write has succeeded, so it needs no _SUCCESS marker.
_WORK_TABLE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

_PROCESS_FOLDER_NAME = f"signalyard-{uuid.uuid4().hex}"
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors; only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="signalyard-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory if it is unset.

    Without one, Spark ML's iterative algorithms silently skip checkpointing.
    """
    shared_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)


def _get_process_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/{_PROCESS_FOLDER_NAME}"


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this process's work directory."""
    return f"{_get_process_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _delete_work_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = storage.resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def cleanup_work_folders(spark: SparkSession) -> None:
    """Delete this process's work directories. Call only when no result depends on them."""
    _delete_work_folder(spark, _get_process_folder(spark))


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], Any], /, **metrics: Column
) -> dict[str, Any]:
    """Run an action on a DataFrame and collect aggregate metrics in the same pass."""
    if not metrics:
        action(rows)
        return {}
    observation = Observation()
    action(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a DataFrame to a work table; return the table and the metrics observed on write."""
    spark = rows.sparkSession
    path = new_work_path(spark, "table")

    def write(observed_df: DataFrame) -> None:
        observed_df.write.options(**_WORK_TABLE_OPTIONS).parquet(path)

    metric_values = run_with_metrics(rows, write, **metrics)
    table = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_FOLDERS[table] = path
    return table, metric_values


def pin(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back, truncating its lineage."""
    return materialize_with_metrics(rows)[0]


def drop_materialized(*tables: DataFrame) -> None:
    """Delete materialized tables that are no longer needed; other DataFrames are ignored."""
    for table in tables:
        if path := _MATERIALIZED_FOLDERS.pop(table, None):
            _delete_work_folder(table.sparkSession, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
