"""File utilities for any Hadoop file system available to the session (HDFS, S3, local)."""

import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class PathSummary(NamedTuple):
    """File count and total size in bytes under a path."""

    files: int
    size: int


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, for readers unaware of the default file system."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_path_summary(spark: SparkSession, path: str) -> PathSummary:
    """Return the file count and total size in bytes under a path."""
    fs, hadoop_path = resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return PathSummary(summary.getFileCount(), summary.getLength())


def count_row_groups(spark: SparkSession, file: str) -> int:
    """Count the row groups in a Parquet file. Each row group is read by a single task."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    fs, hadoop_path = resolve_path(spark, file)
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file via a rename. Fail if the path already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")
