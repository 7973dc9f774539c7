"""Streaming and batch jobs that ingest connection reports into the point store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.connections import measurements
from signalyard.connections.geolocation import LOCATION_COLUMNS
from signalyard.connections.measurements import LOCATION_TAGS, SERVER_TAGS, Directory
from signalyard.connections.messages import (
    ACCEPTED,
    DROPPED,
    QUARANTINED,
    validate_messages,
    filter_by_verdict,
)
from signalyard.connections.point_store import PointStore
from signalyard.reporting import report
from signalyard.session import run_concurrently
from signalyard.streaming.rollup import Rollup
from signalyard.streaming.runtime import RunningJob, StreamRun
from signalyard.workspace import cached, pin

# Location points can be recomputed independently per location. Failure points have no location
# and share per-minute totals, so all failure points in a minute are recomputed together.
_INDEPENDENT_TAGS = ("point_time", "ext_svrip_status", *LOCATION_COLUMNS)


def _select_report_fields(validated: DataFrame, *fields: str) -> DataFrame:
    """Select report fields, keeping the raw payload only for quarantined rows to save space."""
    is_quarantined = F.col("verdict") == QUARANTINED
    raw_columns = (
        F.when(is_quarantined, F.col(name)).alias(name)
        for name in ("msg_key", "msg_value")
    )
    return validated.select("msg_id", "logged_at", *raw_columns, "verdict", *fields)


def _get_intact_messages(records: DataFrame) -> DataFrame:
    messages = validate_messages(records).where(F.col("verdict") != DROPPED)
    return _select_report_fields(messages, "ip", *SERVER_TAGS)


def _enrich_and_count(validated: DataFrame, lookups: Directory) -> DataFrame:
    enriched = lookups.describe(filter_by_verdict(validated, ACCEPTED))
    return measurements.count_by_tag_sets(enriched, SERVER_TAGS, LOCATION_TAGS)


def start_quality_stream(
    records: DataFrame, lookups: Directory, run: StreamRun
) -> RunningJob:
    """Validate streaming reports and update per-minute measurements in the store at ``run.output``.

    Reports are aggregated by event time (``logged_at``), however late they arrive. Each
    micro-batch adds its partial counts to the rollup state and writes the affected points.
    """
    spark = records.sparkSession
    store = PointStore(spark, run.output)
    quarantine = store.quarantine(run.generation(spark))
    rollup = Rollup(
        run,
        "point_time",
        measurements.minute_points,
        store.minutes,
        scope=_INDEPENDENT_TAGS,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_get_intact_messages(batch)) as messages:
            _, counts = run_concurrently(
                batch.sparkSession,
                lambda: quarantine.append(
                    filter_by_verdict(messages, QUARANTINED), batch_id
                ),
                lambda: rollup.add(
                    _enrich_and_count(messages, lookups),
                    batch_id,
                    **measurements.build_segment_aggregates()
                ),
            )
        report("connection batch", batch=batch_id, **counts)

    return RunningJob([run.start(records, process_batch)], store.minutes.read)


def write_quarantined_reports(validated: DataFrame, path: str) -> DataFrame:
    """Write the raw quarantined reports to a new directory and return every report's verdict."""
    verdicts = pin(_select_report_fields(validated))
    filter_by_verdict(verdicts, QUARANTINED).drop("verdict").write.parquet(path)
    return verdicts.select("msg_id", "verdict")


def backfill_stored_reports(
    records: DataFrame, lookups: Directory, store: PointStore
) -> None:
    """Upsert per-minute measurements from stored reports, replacing those minutes' points."""
    counts = pin(_enrich_and_count(validate_messages(records), lookups))
    store.minutes.upsert(store.minutes.gathered(measurements.minute_points(counts)))


def start_point_import(writes: DataFrame, run: StreamRun) -> RunningJob:
    """Upsert a stream of precomputed location points into the store at ``run.output``."""
    table = PointStore(writes.sparkSession, run.output).imported
    points = writes.withColumn("measurement", F.lit(measurements.LOCATION_MEASUREMENT))
    return run.start_upserts(points, table)
