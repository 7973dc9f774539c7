"""Parse and validate raw connection reports.

A report is a JSON array whose first element describes one connection attempt. Its ``ext`` field
is an object or, from some clients, a JSON-encoded string.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions import json_values as json
from signalyard.operators.joins import lookup_side
from signalyard.operators.projection import evaluate_once

# Action codes for failed and successful connections.
ACTION_FAILED = "msg_server_fail"
ACTION_CONNECTED = "msg_server_con"

# Server address statuses. The first two are also sentinel values for the address itself.
ADDRESS_MISSING = "svr_ip_missing"
ADDRESS_BLANK = "svr_ip_null"
ADDRESS_VALID = "svr_ip_valid"
ADDRESS_INVALID = "svr_ip_invalid"

MISSING_INT_SENTINEL = -1

ACCEPTED = "accepted"
DROPPED = "dropped"
QUARANTINED = "quarantined"

_CLIENT_FIELDS = ("ct_code", "app_version", "ip")
_TEXT_FIELDS = (*_CLIENT_FIELDS, "action_code")
_EXT_KEYS = ("is_appa", "svrip", "res_errorcode", "server_type")
_EXT_FIELDS = tuple(f"ext_{key}" for key in _EXT_KEYS)


def validate_messages(records: DataFrame) -> DataFrame:
    """Parse the report in ``msg_value`` into typed fields and add a validation ``verdict``.

    A report is dropped if it is not a connection event or lacks a required key, quarantined if it
    is complete but a value in ``ext`` cannot be parsed, and accepted otherwise. The typed fields
    are only meaningful for accepted reports. Each JSON string is parsed once, inside the JVM.
    """
    typed = _with_typed_fields(_parse_report_json(records))
    is_parseable = _all_not_null(_EXT_FIELDS)
    verdict = F.when(
        _is_intact(), F.when(is_parseable, ACCEPTED).otherwise(QUARANTINED)
    )
    output_columns = (*records.columns, *_TEXT_FIELDS, *_EXT_FIELDS)
    return evaluate_once(typed, *output_columns, verdict=verdict.otherwise(DROPPED))


def _parse_report_json(records: DataFrame) -> DataFrame:
    """Add ``_report`` (the first element), ``_ext`` and, if ``ext`` is a string, ``_ext_text``."""
    report_schema = json.build_object_schema((*_TEXT_FIELDS, "ext"))
    ext_schema = json.build_object_schema(_EXT_KEYS)
    ext = F.col("_report.ext")
    reports = json.with_parsed_json(
        records, "_report", "msg_value", "[0]", report_schema
    )
    with_ext_text = reports.withColumn("_ext_text", json.variant_to_string(ext))
    parsed = json.with_parsed_json(with_ext_text, "_ext", "_ext_text", kind=ext_schema)
    return parsed.withColumn("_ext", F.coalesce("_ext", ext.try_cast(ext_schema)))


def _with_typed_fields(reports: DataFrame) -> DataFrame:
    """Extract report fields into typed columns; unparseable ``ext`` values become null."""
    ext, address = F.col("_ext"), F.col("ext_svrip")
    typed = reports.withColumns(
        {
            **{
                name: json.variant_to_string(F.col(f"_report.{name}"))
                for name in _TEXT_FIELDS
            },
            "ext_is_appa": json.variant_to_int(ext["is_appa"]),
            "ext_svrip": json.variant_to_string(ext["svrip"]),
            "ext_res_errorcode": json.variant_to_int(
                ext["res_errorcode"], MISSING_INT_SENTINEL
            ),
            "ext_server_type": json.variant_to_int(
                ext["server_type"], MISSING_INT_SENTINEL
            ),
        }
    )
    is_blank = address.rlike(r"\A\p{IsWhite_Space}*\z")
    sentinel = F.when(ext["svrip"].isNull(), ADDRESS_MISSING).when(
        is_blank, ADDRESS_BLANK
    )
    return typed.withColumn("ext_svrip", sentinel.otherwise(address))


def _is_intact() -> Column:
    """Check that the report is a connection event with all client fields and ``is_appa``."""
    has_key = F.col("_ext.is_appa").isNotNull()
    has_element = F.array_contains(
        F.col("_report.ext").try_cast("array<string>"), "is_appa"
    )
    has_route = F.coalesce(
        F.col("_ext_text").contains("is_appa"), has_key | has_element
    )
    has_client_fields = _all_not_null(f"_report.{name}" for name in _CLIENT_FIELDS)
    return (
        F.col("action_code").isin(ACTION_FAILED, ACTION_CONNECTED)
        & has_client_fields
        & has_route
    )


def _all_not_null(columns: Iterable[str]) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_by_verdict(validated: DataFrame, verdict: str) -> DataFrame:
    """Return the validated records with the given verdict."""
    return validated.where(F.col("verdict") == verdict)


def get_accepted_messages(records: DataFrame) -> DataFrame:
    """Return the accepted reports with their typed fields."""
    return filter_by_verdict(validate_messages(records), ACCEPTED)


def build_server_lookup(lines: DataFrame) -> DataFrame:
    """Build a deduplicated lookup table from the server list, one address per ``raw_line``."""
    address = F.btrim("raw_line", F.lit(" \t\n\r\x0b\f"))
    return lookup_side(lines.select(address.alias("valid_address")).distinct())


def with_server_status(messages: DataFrame, servers: DataFrame) -> DataFrame:
    """Add ``ext_svrip_status``. Matching is exact, so whitespace-padded addresses are invalid."""
    address = F.col("ext_svrip")
    status = (
        F.when(address.isin(ADDRESS_MISSING, ADDRESS_BLANK), address)
        .when(F.col("valid_address").isNotNull(), ADDRESS_VALID)
        .otherwise(ADDRESS_INVALID)
    )
    joined = messages.join(servers, address == F.col("valid_address"), "left")
    return joined.withColumn("ext_svrip_status", status).drop("valid_address")
