"""Hourly rankings of locations by connection failures with an invalid server address."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.connections.messages import ADDRESS_INVALID, ACTION_FAILED
from signalyard.connections.point_store import PointStore
from signalyard.functions.clock import SECONDS_PER_HOUR, TimeRange, floor_time
from signalyard.functions.numbers import round_to_hundredths
from signalyard.operators.keyed import latest_per_key, top_per_group

# Measurement names for the rankings by failure count and by failure rate.
COUNT_RANKING_MEASUREMENT = "svr_ip_hour_count_info"
RATE_RANKING_MEASUREMENT = "svr_ip_hour_rate_info"

# Operators enter timestamps in this format, in UTC+8.
LOCAL_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
LOCAL_ZONE = timezone(timedelta(hours=8))

_LOCATION_KEYS = ("province", "city", "isp")

LocationReader = Callable[[TimeRange | None], DataFrame]


@dataclass(frozen=True)
class RankingConfig:
    """Ranking settings: country filter, top-N size and minimum traffic for the rate ranking."""

    country: str = "中国"
    length: int = 30
    min_traffic: int = 500


def aggregate_by_location(
    points: DataFrame, country: str = RankingConfig.country
) -> DataFrame:
    """Compute hourly ``total_count`` and ``invalid_count`` per location.

    ``invalid_count`` is null when there are no invalid-address failures.
    """
    is_invalid = (F.col("action_code") == ACTION_FAILED) & (
        F.col("ext_svrip_status") == ADDRESS_INVALID
    )
    return (
        points.where(F.col("country") == country)
        .groupBy(
            floor_time("point_time", SECONDS_PER_HOUR).alias("hour_start"),
            *_LOCATION_KEYS,
        )
        .agg(
            F.sum(F.when(is_invalid, F.col("point_count"))).alias("invalid_count"),
            F.sum("point_count").alias("total_count"),
        )
    )


def rank_locations(
    points: DataFrame, config: RankingConfig = RankingConfig()
) -> DataFrame:
    """Compute each hour's top locations by failure count and by failure rate in a single pass.

    Rates are rounded to two decimals before ranking. Ties are broken by province, city and ISP.
    """
    is_rate_ranking = F.col("measurement") == RATE_RANKING_MEASUREMENT
    rate = round_to_hundredths(F.try_divide("invalid_count", "total_count"))
    candidates = (
        aggregate_by_location(points, config.country)
        .where(F.col("invalid_count").isNotNull())
        .withColumn(
            "measurement",
            F.explode(F.lit([COUNT_RANKING_MEASUREMENT, RATE_RANKING_MEASUREMENT])),
        )
        .where(~is_rate_ranking | (F.col("total_count") >= config.min_traffic))
        .select(
            F.col("hour_start").alias("point_time"),
            "measurement",
            F.lit(ADDRESS_INVALID).alias("ext_svrip_status"),
            F.lit(config.country).alias("country"),
            *_LOCATION_KEYS,
            F.when(~is_rate_ranking, F.col("invalid_count")).alias("invalid_count"),
            F.when(is_rate_ranking, rate).alias("rate"),
        )
    )
    sort_order = [F.desc("invalid_count"), F.desc("rate"), *_LOCATION_KEYS]
    group_keys = ["point_time", "measurement"]
    return top_per_group(
        candidates, group_keys, sort_order, config.length, "place_rank"
    )


def publish_top_locations(
    store: PointStore,
    span: TimeRange | None,
    read_locations: LocationReader | None = None,
    config: RankingConfig = RankingConfig(),
) -> DataFrame:
    """Recompute and upsert the rankings for ``span`` (all hours if None); return the stored rows.

    Reads the store's location points unless ``read_locations`` is given. Previously ranked
    locations that drop out because of late-arriving data are soft-deleted with a null rank.
    """
    ranked = rank_locations((read_locations or store.locations)(span), config)
    keys = store.hours.keys
    tombstones = store.top_places(span).select(*keys)
    updates = ranked.unionByName(tombstones, allowMissingColumns=True)
    store.hours.upsert(latest_per_key(updates, keys, ["place_rank"]))
    return store.top_places(span)


def get_previous_hour_range(now: datetime) -> TimeRange:
    """Return the last full UTC hour before ``now``."""
    end = int(now.timestamp() // SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    return end - SECONDS_PER_HOUR, end


def parse_local_hour_range(start: str, end: str) -> TimeRange:
    """Parse two hour-aligned local timestamps, such as '2024-03-09 22:00:00', into a range."""
    span = _parse_local_hour(start), _parse_local_hour(end)
    if span[1] < span[0]:
        raise ValueError(f"the range ends at {end}, before it starts at {start}")
    return span


def _parse_local_hour(text: str) -> int:
    parsed = datetime.strptime(text, LOCAL_TIME_FORMAT).replace(tzinfo=LOCAL_ZONE)
    if parsed.minute or parsed.second or parsed.strftime(LOCAL_TIME_FORMAT) != text:
        raise ValueError(f"not a whole hour in the form YYYY-MM-DD HH:00:00: {text!r}")
    return int(parsed.timestamp())


def format_local_time(epoch_seconds: int) -> str:
    """Format epoch seconds as a local timestamp string."""
    return datetime.fromtimestamp(epoch_seconds, LOCAL_ZONE).strftime(LOCAL_TIME_FORMAT)


def run_hourly(
    store: PointStore, now: datetime, read_locations: LocationReader | None = None
) -> DataFrame:
    """Run the scheduled job that publishes rankings for the last full hour before ``now``."""
    return publish_top_locations(store, get_previous_hour_range(now), read_locations)


def run_backfill(
    store: PointStore,
    start: str,
    end: str,
    read_locations: LocationReader | None = None,
) -> DataFrame:
    """Backfill the rankings for every hour in [start, end), given in local time."""
    return publish_top_locations(
        store, parse_local_hour_range(start, end), read_locations
    )
