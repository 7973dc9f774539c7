"""Read streaming sources into a common record schema and project it onto a known table schema.

A record has ``record_id``, ``time``, ``topic``, ``key`` and ``value``. Sources without an event
time use the batch timestamp instead.
"""

from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.sources.tables import SCHEMAS
from signalyard.streaming.replay import batch_bytes, create_file_stream_reader

BATCH_RECORDS_PER_CORE = 2_000_000

_TABLE_PROJECTIONS = {
    "conn_messages": (
        "record_id AS msg_id",
        "time AS logged_at",
        "key AS msg_key",
        "value AS msg_value",
    ),
    "page_views": ("record_id AS view_id", "time AS viewed_at", "value AS raw_line"),
    "posts": (
        "record_id AS post_id",
        "time AS posted_at",
        "topic",
        "try_cast(key AS bigint) AS user_id",
        "value AS body",
    ),
}


def build_kafka_options(source: str, cores: int) -> dict[str, str | int]:
    """Build options to read a ``kafka://`` source from the earliest offsets.

    The maximum batch size scales with ``cores``.
    """
    url = urlsplit(source)
    return {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": url.path.strip("/"),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": BATCH_RECORDS_PER_CORE * cores,
        "minPartitions": cores,
    }


def kafka_to_records(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the common record schema."""
    return messages.select(
        F.xxhash64("topic", "partition", "offset").alias("record_id"),
        F.col("timestamp").alias("time"),
        "topic",
        F.col("key").cast("string"),
        F.col("value").cast("string"),
    )


def _lines_to_records(lines: DataFrame, topic: str) -> DataFrame:
    return lines.select(
        F.xxhash64("value").alias("record_id"),
        F.current_timestamp().alias("time"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        "value",
    )


def _open_source(
    spark: SparkSession, source: str, table: str, file_format: str
) -> DataFrame:
    url = urlsplit(source)
    if url.scheme == "kafka":
        options = build_kafka_options(source, spark.sparkContext.defaultParallelism)
        records = kafka_to_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    elif url.scheme == "socket":
        reader = spark.readStream.format("socket").options(
            host=url.hostname, port=url.port
        )
        records = _lines_to_records(reader.load(), source)
    else:
        reader = create_file_stream_reader(spark).option(
            "maxBytesPerTrigger", batch_bytes(spark)
        )
        if file_format != "text":
            return reader.schema(SCHEMAS[table]).format(file_format).load(source)
        records = _lines_to_records(reader.text(source), source)
    return records.selectExpr(*_TABLE_PROJECTIONS[table])


def union_streams(streams: list[DataFrame]) -> DataFrame:
    """Union streams that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, streams)


def open_stream(
    spark: SparkSession, sources: list[str], table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read one or more sources as a single stream with the schema of ``table``.

    A source is ``kafka://host:port/topic,topic`` (requires Spark's Kafka package),
    ``socket://host:port``, or a directory whose new files are each read once. Files in ``text``
    format are read line by line; files in any other format must match the table's schema.
    """
    return union_streams(
        [_open_source(spark, source, table, file_format) for source in sources]
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files in a directory as one ``raw_line`` row per line."""
    reader = create_file_stream_reader(spark)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path).withColumnRenamed("value", "raw_line")
