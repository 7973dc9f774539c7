"""Windowed aggregations for both streaming and batch DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.streaming.runtime import RunningJob, StreamRun


def aggregate_by_period(
    rows: DataFrame, time_col: str, seconds: int, /, *keys: str, **values: Column
) -> DataFrame:
    """Aggregate by ``keys`` and epoch-aligned tumbling windows starting at ``batch_start``."""
    grouped = rows.groupBy(F.window(time_col, f"{seconds} seconds"), *keys)
    return grouped.agg(*(expr.alias(name) for name, expr in values.items())).select(
        F.col("window.start").alias("batch_start"), *keys, *values
    )


def aggregate_by_window(
    rows: DataFrame,
    time_col: str,
    length: int,
    slide: int,
    /,
    *keys: str,
    **values: Column,
) -> DataFrame:
    """Aggregate by ``keys`` and sliding windows.

    Each ``window_end`` is a multiple of ``slide`` seconds since the epoch.
    """
    window = F.window(
        time_col, f"{length} seconds", f"{slide} seconds", f"{-length % slide} seconds"
    )
    grouped = rows.groupBy(window, *keys)
    return grouped.agg(*(expr.alias(name) for name, expr in values.items())).select(
        F.col("window.end").alias("window_end"), *keys, *values
    )


def start_event_counts(
    events: DataFrame, run: StreamRun, time_col: str, seconds: int = 2
) -> RunningJob:
    """Count the rows of any stream per tumbling window."""
    counts = aggregate_by_period(
        run.watermarked(events, time_col), time_col, seconds, event_count=F.count("*")
    )
    return run.maintain(counts, ["batch_start"])
