"""Time-series store for points keyed by measurement, tags and timestamp."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.connections.measurements import LOCATION_MEASUREMENT, LOCATION_TAGS
from signalyard.functions.clock import TimeRange, in_time_range
from signalyard.operators.keyed import latest_per_key
from signalyard.sources.tables import SCHEMAS
from signalyard.stores.batch_log import BatchLog
from signalyard.stores.keyed_table import KeyedTable

_SERIES_SCHEMA = "point_time timestamp, measurement string"
_LOCATION_SCHEMA = (
    "ext_svrip_status string, country string, province string, city string, isp string"
)
_LOCATION_TAGS = ("ext_svrip_status", "country", "province", "city", "isp")


@dataclass(frozen=True)
class PointStore:
    """A directory with one table per writer, so that jobs can run concurrently."""

    spark: SparkSession
    path: str

    def _table(
        self, name: str, schema: str, tags: tuple[str, ...], **options
    ) -> KeyedTable:
        keys = ("point_time", "measurement", *tags)
        return KeyedTable(
            self.spark,
            f"{self.path}/{name}",
            schema,
            keys,
            time_key="point_time",
            **options,
        )

    @property
    def minutes(self) -> KeyedTable:
        """The table of all six per-minute measurements."""
        return self._table(
            "minutes",
            f"{_SERIES_SCHEMA}, ext_svrip string, ext_res_errorcode int, action_code string, {_LOCATION_SCHEMA}, "
            "fail_count bigint, total_count bigint, point_count bigint",
            ("ext_svrip", "ext_res_errorcode", *LOCATION_TAGS),
        )

    @property
    def hours(self) -> KeyedTable:
        """The table of both hourly rankings. A null ``place_rank`` marks a soft-deleted entry."""
        schema = f"{_SERIES_SCHEMA}, place_rank int, {_LOCATION_SCHEMA}, invalid_count bigint, rate double"
        return self._table("hours", schema, _LOCATION_TAGS)

    @property
    def imported(self) -> KeyedTable:
        """The table of externally written location points; the highest ``write_id`` wins."""
        return self._table(
            "imported",
            f"measurement string, point_time timestamp, action_code string, {_LOCATION_SCHEMA}, "
            "point_count bigint, write_id bigint",
            LOCATION_TAGS,
            precedence=("write_id",),
            by_series=True,
        )

    def quarantine(self, generation: str) -> BatchLog:
        """Return the log of complete but unparseable raw reports for one stream generation."""
        path = f"{self.path}/quarantine/{generation}"
        return BatchLog(self.spark, path, SCHEMAS["conn_messages"])

    def locations(self, span: TimeRange | None = None) -> DataFrame:
        """Read the per-minute location points."""
        return self.minutes.read(span).where(
            F.col("measurement") == LOCATION_MEASUREMENT
        )

    def top_places(self, span: TimeRange | None = None) -> DataFrame:
        """Read the hourly rankings, excluding soft-deleted entries."""
        return self.hours.read(span).where(F.col("place_rank").isNotNull())

    def compact_into(self, path: str) -> "PointStore":
        """Compact into a new store, omitting superseded points and quarantined reports."""
        compacted = PointStore(self.spark, path)
        self.minutes.compact_into(compacted.minutes.path)
        self.hours.compact_into(compacted.hours.path)
        self.imported.compact_into(compacted.imported.path)
        return compacted


def current_locations(writes: DataFrame, span: TimeRange | None = None) -> DataFrame:
    """Deduplicate a raw log of location writes, keeping the latest write for each point."""
    if span:
        writes = writes.where(in_time_range("point_time", *span))
    return latest_per_key(writes, ("point_time", *LOCATION_TAGS), ["write_id"])
