"""Time arithmetic on epoch seconds, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600

# A half-open interval [start, end) in epoch seconds.
TimeRange = tuple[int, int]


def floor_epoch(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round a timestamp down to the start of its interval, in epoch seconds."""
    epoch = F.unix_seconds(timestamp)
    return epoch - F.pmod(epoch, F.lit(interval_seconds))


def floor_time(timestamp: Column | str, interval_seconds: int) -> Column:
    """Return the start of the enclosing epoch-aligned interval as a timestamp."""
    return F.timestamp_seconds(floor_epoch(timestamp, interval_seconds))


def in_time_range(timestamp_col: str, start: int, end: int) -> Column:
    """Check that a timestamp is in [start, end), in epoch seconds. Supports predicate pushdown."""
    column = F.col(timestamp_col)
    return (column >= F.timestamp_seconds(F.lit(start))) & (
        column < F.timestamp_seconds(F.lit(end))
    )


def window_ends(timestamp: Column | str, length: int, slide: int) -> Column:
    """Return the end, in epoch seconds, of every sliding window that contains the timestamp.

    Windows are ``length`` seconds long and end on multiples of ``slide``.
    """
    if not 0 < slide <= length:
        raise ValueError("the slide must be positive and no longer than the window")
    first_end = floor_epoch(timestamp, slide) + slide
    return F.sequence(
        first_end, F.unix_seconds(timestamp) + length, F.lit(slide).cast("bigint")
    )
