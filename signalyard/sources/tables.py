"""Load the input tables for the built-in queries, each stored as ``<name>.parquet``."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from signalyard import storage

_LINES = "line_no bigint, raw_line string"

SCHEMAS = {
    "conn_messages": "msg_id bigint, logged_at timestamp, msg_key string, msg_value string",
    "server_list": _LINES,
    "ip_ranges": "start_ip bigint, end_ip bigint, geo_fields array<string>",
    "location_points": (
        "write_id bigint, point_time timestamp, action_code string, ext_svrip_status string, "
        "country string, province string, city string, isp string, point_count bigint"
    ),
    "access_log": _LINES,
    "page_views": "view_id bigint, viewed_at timestamp, raw_line string",
    "posts": "post_id bigint, posted_at timestamp, topic string, user_id bigint, body string",
    "user_writes": (
        "write_id bigint, written_at timestamp, user_id bigint, fname string, lname string, "
        "profile_json string"
    ),
    "edge_lines": _LINES,
    "rating_lines": _LINES,
    "movie_lines": _LINES,
    "labeled_points": (
        "point_id bigint, observed_at timestamp, features array<double>, category string, "
        "treated boolean, binary_label int, class_label int, real_label double, lifetime double, "
        "censor int, sparse_line string"
    ),
}

# Compressed input size that justifies a separate parsing task. Spark's own splits are larger.
MIN_BYTES_PER_TASK = 400 * 2**10
MIN_SPLIT_BYTES = 4 * 2**20


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def get_repartition_count(spark: SparkSession, folder: str, name: str) -> int | None:
    """Return the target partition count, or None if scan parallelism already exceeds half of it."""
    num_files, size_bytes = storage.get_path_summary(spark, table_path(folder, name))
    target_tasks = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(size_bytes / MIN_BYTES_PER_TASK),
    )
    scan_tasks = max(num_files, 1)
    if 2 * scan_tasks <= target_tasks and size_bytes > scan_tasks * MIN_SPLIT_BYTES:
        row_groups = storage.count_row_groups(
            spark, unquote(load(spark, folder, name).inputFiles()[0])
        )
        scan_tasks = min(
            scan_tasks * row_groups, math.ceil(size_bytes / MIN_SPLIT_BYTES)
        )
    return target_tasks if 2 * scan_tasks <= target_tasks else None


def repartition_if_needed(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Repartition a batch or streaming table scan to parallelize expensive per-row work.

    Tables with few row groups are repartitioned by row index. Others are returned unchanged.
    """
    num_partitions = get_repartition_count(rows.sparkSession, folder, name)
    return (
        rows.repartition(num_partitions, "_metadata.row_index")
        if num_partitions
        else rows
    )


def load_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if needed to parallelize expensive per-row work."""
    return repartition_if_needed(load(spark, folder, name), folder, name)
