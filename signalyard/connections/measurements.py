"""Per-minute connection quality measurements.

Messages are pre-aggregated into per-minute counts by server and by location (``tallies``). These
partial counts can be unioned across batches, and every measurement is derived from them, so the
raw messages are shuffled only once, after map-side aggregation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.connections.geolocation import (
    LOCATION_COLUMNS,
    build_ip_index,
    with_geolocation,
)
from signalyard.connections.messages import (
    ACTION_CONNECTED,
    ACTION_FAILED,
    build_server_lookup,
    with_server_status,
)
from signalyard.functions.clock import SECONDS_PER_MINUTE, floor_time
from signalyard.operators.joins import reshuffle_for_skew_join
from signalyard.operators.ranges import RangeIndex
from signalyard.session import run_concurrently

# Values of ext_is_appa (the route) and of ext_server_type.
DIRECT, ACCELERATED = 0, 1
GATEWAY, REPEATER = 100, 101

_FAILURE_CONDITION = f"action_code = '{ACTION_FAILED}'"
_SUCCESS_CONDITION = f"action_code = '{ACTION_CONNECTED}'"
_GATEWAY_FAILURE_CONDITION = f"{_FAILURE_CONDITION} AND ext_server_type = {GATEWAY}"

SEGMENT_CONDITIONS = {
    "intact_count": "true",
    "fail_count": _FAILURE_CONDITION,
    "direct_success": f"{_SUCCESS_CONDITION} AND ext_is_appa = {DIRECT}",
    "direct_gateway_fail": f"{_GATEWAY_FAILURE_CONDITION} AND ext_is_appa = {DIRECT}",
    "direct_msgrepeater_fail": f"{_FAILURE_CONDITION} AND ext_server_type = {REPEATER}",
    "appa_gateway_success": f"{_SUCCESS_CONDITION} AND ext_is_appa = {ACCELERATED}",
    "appa_gateway_fail": f"{_GATEWAY_FAILURE_CONDITION} AND ext_is_appa = {ACCELERATED}",
}


@dataclass(frozen=True)
class FailureMeasurement:
    """A segment's per-server failure count, with the per-minute total of ``traffic`` segments."""

    name: str
    counted: str
    traffic: tuple[str, ...]
    by_error_code: bool = False


_DIRECT_SEGMENTS = ("direct_success", "direct_gateway_fail", "direct_msgrepeater_fail")
_ACCELERATED_SEGMENTS = ("appa_gateway_success", "appa_gateway_fail")

SERVER_MEASUREMENTS = (
    FailureMeasurement("direct_gateway_fail", "direct_gateway_fail", _DIRECT_SEGMENTS),
    FailureMeasurement(
        "direct_msgrepeater_fail", "direct_msgrepeater_fail", _DIRECT_SEGMENTS
    ),
    FailureMeasurement("appa_gateway_fail", "appa_gateway_fail", _ACCELERATED_SEGMENTS),
    FailureMeasurement("total_fail", "fail_count", ("intact_count",)),
)
ERROR_CODE_MEASUREMENT = FailureMeasurement(
    "error_code_fail", "fail_count", ("intact_count",), by_error_code=True
)
LOCATION_MEASUREMENT = "location_info"

SERVER_TAGS = (
    "action_code",
    "ext_is_appa",
    "ext_server_type",
    "ext_svrip",
    "ext_res_errorcode",
)
LOCATION_TAGS = ("action_code", "ext_svrip_status", *LOCATION_COLUMNS)


@dataclass(frozen=True)
class Directory:
    """Lookup tables for message enrichment: the valid servers and the IP geolocation index."""

    servers: DataFrame
    addresses: RangeIndex

    @classmethod
    def load(cls, server_lines: DataFrame, ip_ranges: DataFrame) -> "Directory":
        """Build both lookups once for reuse across batches."""
        spark = server_lines.sparkSession
        return cls(
            *run_concurrently(
                spark,
                lambda: build_server_lookup(server_lines),
                lambda: build_ip_index(ip_ranges),
            )
        )

    def describe(self, messages: DataFrame) -> DataFrame:
        """Enrich messages with server status and geolocation."""
        return with_geolocation(
            with_server_status(messages, self.servers), self.addresses
        )


def count_by_tag_sets(messages: DataFrame, *tag_sets: tuple[str, ...]) -> DataFrame:
    """Count ``messages`` per ``point_time`` and tag set; tags outside a row's set are null."""
    bucketed = messages.withColumn(
        "point_time", floor_time("logged_at", SECONDS_PER_MINUTE)
    )
    grouping_sets = [["point_time", *tags] for tags in tag_sets]
    columns = list(dict.fromkeys(name for names in grouping_sets for name in names))
    grouped = (
        bucketed.groupingSets(grouping_sets, *columns)
        if len(grouping_sets) > 1
        else bucketed.groupBy(*columns)
    )
    return grouped.agg(F.count("*").alias("messages"))


def build_segment_aggregates() -> dict[str, Column]:
    """Build aggregate expressions that sum the per-server counts for each segment."""
    return {
        name: F.expr(
            f"coalesce(sum(if(ext_svrip IS NOT NULL AND {condition}, messages, 0)), 0)"
        )
        for name, condition in SEGMENT_CONDITIONS.items()
    }


def count_by_segment(tallies: DataFrame) -> DataFrame:
    """Return the per-minute message count for each segment."""
    aggregates = (expr.alias(name) for name, expr in build_segment_aggregates().items())
    return tallies.groupBy("point_time").agg(*aggregates)


def build_failure_points(
    tallies: DataFrame, measurements: tuple[FailureMeasurement, ...]
) -> DataFrame:
    """Compute ``fail_count`` and ``total_count`` per minute, measurement and failing server.

    Server addresses are client-supplied, so their cardinality per minute is unbounded. Totals are
    therefore added with a join rather than a window partitioned by minute.
    """
    measurement_structs = ", ".join(
        f"named_struct('measurement', '{measurement.name}', "
        f"'counted', {SEGMENT_CONDITIONS[measurement.counted]}, "
        f"'error_code', if({measurement.by_error_code}, ext_res_errorcode, NULL), "
        f"'total_count', {' + '.join(measurement.traffic)})"
        for measurement in measurements
    )
    server_counts = tallies.where("ext_svrip IS NOT NULL")
    error_code = F.col("error_code").alias("ext_res_errorcode")
    return (
        server_counts.where(_FAILURE_CONDITION)
        .join(reshuffle_for_skew_join(count_by_segment(server_counts)), "point_time")
        .selectExpr(
            "point_time",
            "ext_svrip",
            "messages",
            f"inline(array({measurement_structs}))",
        )
        .where("counted")
        .groupBy("point_time", "measurement", "ext_svrip", error_code, "total_count")
        .agg(F.sum("messages").alias("fail_count"))
    )


def location_points(tallies: DataFrame) -> DataFrame:
    """Compute ``point_count`` per minute, action, server status and location."""
    return (
        tallies.where("ext_svrip_status IS NOT NULL")
        .groupBy("point_time", *LOCATION_TAGS)
        .agg(F.sum("messages").alias("point_count"))
        .withColumn("measurement", F.lit(LOCATION_MEASUREMENT))
    )


def minute_points(tallies: DataFrame) -> DataFrame:
    """Compute all six measurements; tags and fields that do not apply to one are null."""
    failures = build_failure_points(
        tallies, (*SERVER_MEASUREMENTS, ERROR_CODE_MEASUREMENT)
    )
    return failures.unionByName(location_points(tallies), allowMissingColumns=True)
