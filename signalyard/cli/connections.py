"""Commands for the connection-quality application."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from signalyard.cli.pacing import FileFormat, TriggerOptions
from signalyard.connections import hourly, ingest
from signalyard.connections.measurements import Directory
from signalyard.connections.point_store import PointStore
from signalyard.sources.text import read_lines
from signalyard.streaming.inputs import open_stream
from signalyard.streaming.runtime import RunningJob


def _load_directory(spark: SparkSession, server_list: str, ip_ranges: str) -> Directory:
    return Directory.load(read_lines(spark, server_list), spark.read.parquet(ip_ranges))


def connection_quality(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    server_list: str,
    ip_ranges: str,
    file_format: FileFormat = "parquet",
    pace: TriggerOptions = TriggerOptions("60 seconds"),
) -> RunningJob:
    """Grade a stream of connection reports and write six per-minute measurements to a store.

    The source is kafka://host:port/topic or a watched directory. The server list is a text file
    with one valid address per line, and the IP ranges are a Parquet table.
    """
    directory = _load_directory(spark, server_list, ip_ranges)
    records_df = open_stream(spark, [source], "conn_messages", file_format)
    return ingest.start_quality_stream(
        records_df, directory, pace.run(checkpoint, store)
    )


def import_points(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    pace: TriggerOptions = TriggerOptions("60 seconds"),
) -> RunningJob:
    """Upsert location points from externally written Parquet files in a watched directory."""
    points_df = open_stream(spark, [source], "location_points")
    return ingest.start_point_import(points_df, pace.run(checkpoint, store))


def hourly_top(
    spark: SparkSession, store: str, now: str | None = None, imported: bool = False
) -> DataFrame:
    """Publish the previous hour's worst-performing locations; schedule this hourly.

    ``now`` is an ISO timestamp, interpreted as UTC if it has no time zone. Set ``imported`` to rank
    the imported points instead of the streamed ones.
    """
    run_time = datetime.fromisoformat(now) if now else datetime.now(UTC)
    point_store = PointStore(spark, store)
    reader = point_store.imported.read if imported else None
    return hourly.run_hourly(
        point_store, run_time.replace(tzinfo=run_time.tzinfo or UTC), reader
    )


def backfill_top(
    spark: SparkSession, store: str, start: str, end: str, imported: bool = False
) -> DataFrame:
    """Backfill the worst-performing locations for every hour in [start, end).

    Both bounds are given as 'YYYY-MM-DD HH:00:00' in UTC+8.
    """
    point_store = PointStore(spark, store)
    return hourly.run_backfill(
        point_store, start, end, point_store.imported.read if imported else None
    )


def load_reports(
    spark: SparkSession, reports: str, store: str, server_list: str, ip_ranges: str
) -> DataFrame:
    """Backfill measurements for complete minutes from a Parquet archive of reports."""
    point_store = PointStore(spark, store)
    directory = _load_directory(spark, server_list, ip_ranges)
    ingest.backfill_stored_reports(spark.read.parquet(reports), directory, point_store)
    return point_store.minutes.read()


def compact_store(spark: SparkSession, store: str, target: str) -> DataFrame:
    """Compact a store's current points into a new directory; stop its writers first."""
    return PointStore(spark, store).compact_into(target).minutes.read()
