"""Commands for processing text and record files."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import lines
from signalyard.reporting import report
from signalyard.sources import access_log, csv_files, json_records, record_files
from signalyard.sources.text import check_round_trip, read_lines


def word_count(spark: SparkSession, path: str) -> DataFrame:
    """Count the words in a text file or directory."""
    return lines.count_words(read_lines(spark, path, line_end="\n"), "raw_line")


def sort_integers(spark: SparkSession, path: str) -> DataFrame:
    """Sort the integers in a text file or directory and add a sort index."""
    return lines.sort_integers(read_lines(spark, path)).orderBy("sort_index")


def log_traffic(spark: SparkSession, path: str) -> DataFrame:
    """Compute request and byte totals from a web server access log file or directory."""
    return access_log.traffic_totals(read_lines(spark, path))


def check_storage(spark: SparkSession, path: str, copy: str) -> DataFrame:
    """Copy text to a new directory on shared storage and verify that no words were lost."""
    return check_round_trip(read_lines(spark, path), "raw_line", copy)


def read_records(
    spark: SparkSession,
    path: str,
    reader_schema: str | None = None,
    file_format: Literal["parquet", "avro"] = "parquet",
) -> DataFrame:
    """Read record files with an optional reader schema, given as Avro JSON or SQL DDL."""
    return record_files.read_records(spark, path, reader_schema, file_format)


def json_sql(
    spark: SparkSession, path: str, statement: str = "SELECT * FROM records"
) -> DataFrame:
    """Query JSON Lines as the view ``records``, e.g. 'SELECT record:address.city ...'."""
    records_df = json_records.parse_json_records(read_lines(spark, path), "raw_line")
    report("json records", schema=json_records.infer_schema(records_df))
    records_df.createOrReplaceTempView("records")
    return spark.sql(statement)


def csv_sql(
    spark: SparkSession,
    path: str,
    statement: str = "SELECT * FROM records",
    columns: str | None = None,
    line_feeds_in_values: bool = False,
) -> DataFrame:
    """Query CSV files with a header as the view ``records``, inferring the schema if not given.

    Set ``line_feeds_in_values`` if quoted values may span multiple lines; each file is then read
    by a single task.
    """
    records_df = csv_files.read_csv(spark, path, columns, line_feeds_in_values)
    report("csv table", columns=dict(records_df.dtypes), rows=records_df.count())
    records_df.createOrReplaceTempView("records")
    return spark.sql(statement)
