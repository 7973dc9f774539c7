"""Look up a client's location and ISP by IP address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.network import MAX_IPV4_ADDRESS, ipv4_to_long
from signalyard.operators.ranges import RangeIndex

LOCATION_COLUMNS = ("country", "province", "city", "isp")
UNKNOWN = "unknown"

# With 8,192 addresses per bucket, a lookup compares only a few ranges, and bucketing adds at most
# about half a million rows even if the database covers the entire IPv4 address space.
BUCKET_BITS = 13


def build_ip_index(ranges_df: DataFrame) -> RangeIndex:
    """Build a range index over the IP database (``start_ip``, ``end_ip``, ``geo_fields``).

    ``geo_fields`` holds the country, province, city, owner and a '/'-separated list of ISPs. A
    record with fewer fields still matches its range, but its location columns are null.
    """
    geo_fields = F.when(F.size("geo_fields") > 4, F.col("geo_fields"))
    locations_df = ranges_df.select(
        "start_ip",
        "end_ip",
        geo_fields[0].alias("country"),
        geo_fields[1].alias("province"),
        geo_fields[2].alias("city"),
        F.substring_index(geo_fields[4], "/", 1).alias("isp"),
    )
    return RangeIndex.build(
        locations_df, "start_ip", "end_ip", (0, MAX_IPV4_ADDRESS), BUCKET_BITS
    )


def with_geolocation(messages_df: DataFrame, ip_index: RangeIndex) -> DataFrame:
    """Add location columns for each message's ``ip``, filling missing values with 'unknown'."""
    numeric_ip_df = messages_df.withColumn("_address", ipv4_to_long(F.col("ip")))
    enriched_df = ip_index.attach(numeric_ip_df, "_address").drop("_address")
    return enriched_df.fillna(UNKNOWN, subset=list(LOCATION_COLUMNS))
