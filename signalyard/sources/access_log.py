"""Parsing and aggregation of web server access logs in Combined Log Format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Combined Log Format: IP, identity, user, timestamp, request, status, bytes, referer, user agent.
LOG_LINE_PATTERN = (
    r'(?s)^([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+-]\d{4})\] "(.+?)" (\d{3}) ([\d-]+) '
    r'"([^"]+)" "([^"]+)".*'
)
ANONYMOUS_USER = '"-"'

_GROUP_KEYS = ("ip", "user_name", "request")


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse lines into ``ip``, ``user_name``, ``request`` and ``size``, all null if malformed."""
    # Rewriting the line needs one regex match, whereas extracting each group would need four.
    # The request goes last because it is the only field that can contain spaces.
    rewritten = F.regexp_replace("raw_line", f"{LOG_LINE_PATTERN}|^.*", "$7 $1 $3 $5")
    size, *keys = (F.nullif(F.get("fields", index), F.lit("")) for index in range(4))
    return lines.select(F.split(rewritten, " ", 4).alias("fields")).select(
        *(value.alias(name) for name, value in zip(_GROUP_KEYS, keys)),
        F.when(size.rlike(r"\A\d{1,15}\z"), size.cast("bigint")).alias("size"),
    )


def traffic_totals(lines: DataFrame) -> DataFrame:
    """Aggregate request count and total bytes by client IP, user and request.

    Anonymous requests and malformed lines are grouped into one row with all three keys null.
    """
    is_authenticated = F.col("user_name") != ANONYMOUS_USER
    keys = [F.when(is_authenticated, F.col(name)).alias(name) for name in _GROUP_KEYS]
    return (
        parse_requests(lines)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("request_count"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("total_bytes"),
        )
    )
