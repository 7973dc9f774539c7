"""Streaming page view metrics over tab-separated lines of URL, status, zip code and user ID."""

from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.clock import floor_time, window_ends
from signalyard.operators.joins import fits_broadcast, materialise_lookup
from signalyard.stores.batch_log import BatchLog
from signalyard.stores.keyed_table import KeyedTable
from signalyard.stores.schemas import column_definitions
from signalyard.streaming.rollup import Rollup
from signalyard.streaming.runtime import RunningJob, StreamRun
from signalyard.streaming.windows import aggregate_by_period, aggregate_by_window

VIEW_LINE_PATTERN = r"\A[^\t]*+\t\d{1,9}\t\d{1,9}\t\d{1,9}(?:\t|\z)"
STATUS_OK = 200

Metric = Literal[
    "page-counts",
    "sliding-page-counts",
    "zip-error-rate",
    "active-users",
    "known-users",
]


def parse_views(lines: DataFrame) -> DataFrame:
    """Parse lines into typed page views, dropping malformed lines and ignoring extra fields."""
    return (
        lines.where(F.col("raw_line").rlike(VIEW_LINE_PATTERN))
        .withColumn("field", F.split("raw_line", "\t", 5))
        .selectExpr(
            "view_id",
            "viewed_at",
            "field[0] AS url",
            "int(field[1]) AS status",
            "int(field[2]) AS zip_code",
            "bigint(field[3]) AS user_id",
        )
    )


def start_page_counts(views: DataFrame, run: StreamRun, seconds: int = 1) -> RunningJob:
    """Count views per page in each period."""
    events = run.watermarked(views, "viewed_at")
    counts = aggregate_by_period(
        events, "viewed_at", seconds, "url", view_count=F.count("*")
    )
    return run.maintain(counts, ["batch_start", "url"])


def start_sliding_page_counts(
    views: DataFrame, run: StreamRun, length: int = 10, slide: int = 2
) -> RunningJob:
    """Count views per page over a sliding window of ``length`` seconds."""
    events = run.watermarked(views, "viewed_at")
    counts = aggregate_by_window(
        events, "viewed_at", length, slide, "url", view_count=F.count("*")
    )
    return run.maintain(counts, ["window_end", "url"])


def start_zip_error_rate(
    views: DataFrame,
    run: StreamRun,
    length: int = 30,
    slide: int = 2,
    threshold: float = 0.05,
) -> RunningJob:
    """Compute the error rate per zip code and flag rates above ``threshold``."""
    counts = aggregate_by_window(
        run.watermarked(views, "viewed_at"),
        "viewed_at",
        length,
        slide,
        "zip_code",
        view_count=F.count("*"),
        error_count=F.count_if(F.col("status") != STATUS_OK),
    )
    rate = F.col("error_count") / F.col("view_count")
    rates = counts.withColumns({"error_rate": rate, "flagged": rate > threshold})
    return run.maintain(rates, ["window_end", "zip_code"])


def active_users(sightings: DataFrame, length: int, slide: int) -> DataFrame:
    """Count distinct users per ``window_end`` from rows of ``second`` and ``user_id``.

    Only a user's first row in each window is counted, which avoids a distinct aggregation.
    Skew is limited because even a crawler has at most one row per second per batch.
    """
    prev_ts = F.lag(F.unix_seconds("second")).over(
        Window.partitionBy("user_id").orderBy("second")
    )
    return (
        sightings.withColumn("counted_until", prev_ts + length)
        .withColumn("end", F.explode(window_ends("second", length, slide)))
        .where(
            F.col("counted_until").isNull() | (F.col("end") > F.col("counted_until"))
        )
        .groupBy(F.timestamp_seconds("end").alias("window_end"))
        .agg(F.count("*").alias("active_users"))
    )


def start_active_users(
    views: DataFrame, run: StreamRun, length: int = 15, slide: int = 2
) -> RunningJob:
    """Track the exact distinct user count over a sliding window of ``length`` seconds."""

    def deduplicate(batch: DataFrame) -> DataFrame:
        return batch.select(
            floor_time("viewed_at", 1).alias("second"), "user_id"
        ).distinct()

    schema = "window_end timestamp, active_users bigint"
    output = KeyedTable(
        views.sparkSession,
        run.output,
        schema,
        keys=["window_end"],
        time_key="window_end",
    )
    count_users = partial(active_users, length=length, slide=slide)
    return Rollup(run, "second", count_users, output, reach=length).start(
        views, deduplicate
    )


def _filter_users_in_batch(users: DataFrame, visits: DataFrame) -> DataFrame:
    """Filter ``users`` to those in the batch, using a broadcast semi join to avoid shuffling it.

    Return ``users`` unchanged if the batch has too many user IDs to broadcast.
    """
    visitor_ids = visits.select("user_id").distinct()
    if fits_broadcast(visitor_ids.count(), numbers_per_row=1):
        return users.join(F.broadcast(visitor_ids), "user_id", "left_semi")
    return users


def start_known_users(views: DataFrame, run: StreamRun, users: DataFrame) -> RunningJob:
    """Join views with the ``users`` lookup table and append the matches; its IDs must be unique.

    A small lookup table is broadcast. A larger one is first filtered to each batch's users, and
    adaptive query execution handles join skew caused by crawlers.
    """
    spark = views.sparkSession
    visits = views.select(
        "view_id", floor_time("viewed_at", 1).alias("batch_start"), "user_id"
    )
    lookup, can_broadcast, _ = materialise_lookup(users)
    user_cols = [name for name in users.columns if name != "user_id"]
    schema = column_definitions(
        visits.join(lookup, "user_id").select(*visits.columns, *user_cols)
    )
    output = BatchLog(spark, run.own_output(spark), schema)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        known_df = (
            F.broadcast(lookup)
            if can_broadcast
            else _filter_users_in_batch(lookup, batch)
        )
        output.append(batch.join(known_df, "user_id"), batch_id)

    return RunningJob([run.start(visits, append_batch)], output.read)


def start_metric(
    metric: Metric, lines: DataFrame, run: StreamRun, users: DataFrame | None = None
) -> RunningJob:
    """Start the job for the named metric with its default window settings."""
    views = parse_views(lines)
    match metric:
        case "page-counts":
            return start_page_counts(views, run)
        case "sliding-page-counts":
            return start_sliding_page_counts(views, run)
        case "zip-error-rate":
            return start_zip_error_rate(views, run)
        case "active-users":
            return start_active_users(views, run)
        case "known-users" if users is not None:
            return start_known_users(views, run, users)
        case "known-users":
            raise ValueError("the metric known-users needs a list of users")
    raise ValueError(
        f"unknown metric {metric!r}; choose one of {', '.join(get_args(Metric))}"
    )
