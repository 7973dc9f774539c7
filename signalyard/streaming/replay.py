"""Replay a stored table as a stream to backfill or test a streaming job."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from signalyard import storage
from signalyard.sources.tables import SCHEMAS, load, repartition_if_needed, table_path
from signalyard.workspace import new_work_path

BATCH_BYTES_PER_CORE = 2**30
MIN_FILE_BYTES = 2**21

# Spark skips new files older than this, relative to the newest file. Its default is one week.
_MAX_FILE_AGE = "100000d"


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of input bytes per batch for this cluster."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that reads each new file once, regardless of modification time."""
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE)


def replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table from its existing files, in batches sized for the cluster."""
    path = table_path(data_dir, table_name)
    # The file source requires a directory or a glob, so convert a single file path to a glob.
    source = f"{path[:-1]}[{path[-1]}]" if storage.is_file(spark, path) else path
    reader = create_file_stream_reader(spark).schema(SCHEMAS[table_name])
    return reader.option("maxBytesPerTrigger", batch_bytes(spark)).parquet(source)


def replay_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Stream a table, repartitioning if needed for expensive per-row processing."""
    return repartition_if_needed(
        replay_table(spark, data_dir, table_name), data_dir, table_name
    )


def replay_in_batches(
    spark: SparkSession, data_dir: str, table_name: str, min_batches: int = 3
) -> DataFrame:
    """Stream a table in at least ``min_batches`` batches.

    Batches consist of whole files, so a table with too few files is read from a repartitioned copy.
    """
    path = table_path(data_dir, table_name)
    df = load(spark, data_dir, table_name)
    num_files = len(df.inputFiles())
    size = storage.get_path_summary(spark, path).size
    if num_files < min_batches:
        files_per_batch = min(
            spark.sparkContext.defaultParallelism, math.ceil(size / MIN_FILE_BYTES)
        )
        path = new_work_path(spark, "replay")
        num_files = min_batches * files_per_batch
        df.repartition(num_files).write.parquet(path)
    min_batches = max(min_batches, math.ceil(size / batch_bytes(spark)))
    reader = create_file_stream_reader(spark).schema(SCHEMAS[table_name])
    return reader.option(
        "maxFilesPerTrigger", max(1, num_files // min_batches)
    ).parquet(path)
