"""Connection-quality queries."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.connections import geolocation, hourly, ingest, measurements, messages
from signalyard.connections.measurements import LOCATION_TAGS, SERVER_TAGS, Directory
from signalyard.connections.point_store import PointStore, current_locations
from signalyard.functions.clock import SECONDS_PER_HOUR
from signalyard.sources.tables import load, load_repartitioned
from signalyard.streaming.replay import replay_in_batches, replay_repartitioned
from signalyard.streaming.runtime import StreamRun
from signalyard.workspace import pin, new_work_path


def _load_directory(spark: SparkSession, folder: str) -> Directory:
    return Directory.load(
        load(spark, folder, "server_list"), load(spark, folder, "ip_ranges")
    )


def _load_accepted_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.get_accepted_messages(
        load_repartitioned(spark, folder, "conn_messages")
    )


def _create_point_store(spark: SparkSession) -> PointStore:
    return PointStore(spark, new_work_path(spark, "points"))


def _time_range(writes: DataFrame) -> tuple[int, int]:
    epoch = F.unix_seconds("point_time")
    min_epoch, max_epoch = writes.select(F.min(epoch), F.max(epoch)).first()
    return min_epoch or 0, max_epoch or 0


def message_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw report's validation status and write quarantined reports unchanged."""
    validated = messages.validate_messages(
        load_repartitioned(spark, folder, "conn_messages")
    )
    return ingest.write_quarantined_reports(
        validated, new_work_path(spark, "quarantine")
    )


def message_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten accepted reports into typed columns and add the server IP status."""
    servers = messages.build_server_lookup(load(spark, folder, "server_list"))
    return messages.with_server_status(
        _load_accepted_messages(spark, folder), servers
    ).select(
        "msg_id",
        "logged_at",
        "ct_code",
        "app_version",
        "action_code",
        "ext_is_appa",
        "ext_svrip",
        "ext_svrip_status",
        "ext_res_errorcode",
        "ext_server_type",
    )


def message_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the client's location and ISP for each accepted report."""
    ip_index = geolocation.build_ip_index(load(spark, folder, "ip_ranges"))
    return geolocation.with_geolocation(
        _load_accepted_messages(spark, folder).select("msg_id", "ip"), ip_index
    )


def connection_slice_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count successes and failures by minute and route."""
    return measurements.count_by_segment(
        measurements.count_by_tag_sets(
            _load_accepted_messages(spark, folder), SERVER_TAGS
        )
    )


def server_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count failures by server, minute and route, with the route's total message count."""
    tag_counts = pin(
        measurements.count_by_tag_sets(
            _load_accepted_messages(spark, folder), SERVER_TAGS
        )
    )
    points = measurements.build_failure_points(
        tag_counts, measurements.SERVER_MEASUREMENTS
    )
    return points.select(
        "point_time", "measurement", "ext_svrip", "fail_count", "total_count"
    )


def error_code_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count failures by server, minute and error code, with the minute's total message count."""
    tag_counts = pin(
        measurements.count_by_tag_sets(
            _load_accepted_messages(spark, folder), SERVER_TAGS
        )
    )
    points = measurements.build_failure_points(
        tag_counts, (measurements.ERROR_CODE_MEASUREMENT,)
    )
    return points.select(
        "point_time", "ext_svrip", "ext_res_errorcode", "fail_count", "total_count"
    )


def minute_place_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages by minute, action, server status and location."""
    enriched = _load_directory(spark, folder).describe(
        _load_accepted_messages(spark, folder)
    )
    return measurements.count_by_tag_sets(enriched, LOCATION_TAGS).withColumnRenamed(
        "messages", "point_count"
    )


def connection_quality_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming job over all reports and return the stored per-minute measurements."""
    records = replay_repartitioned(spark, folder, "conn_messages")
    run = StreamRun.scratch(spark)
    return ingest.start_quality_stream(
        records, _load_directory(spark, folder), run
    ).finish()


def point_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all location points in micro-batches and return the store's contents."""
    writes = replay_in_batches(spark, folder, "location_points")
    return ingest.start_point_import(writes, StreamRun.scratch(spark)).finish()


def hourly_place_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate message counts and invalid-server-IP failures by hour and location."""
    return hourly.aggregate_by_location(
        current_locations(load(spark, folder, "location_points"))
    )


def hourly_top_places(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly job as of the latest point's timestamp and return its location rankings."""
    writes = load(spark, folder, "location_points")
    now = datetime.fromtimestamp(_time_range(writes)[1], UTC)
    return hourly.run_hourly(
        _create_point_store(spark), now, partial(current_locations, writes)
    )


def hourly_top_places_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all hours that have points and return the published location rankings."""
    writes = load(spark, folder, "location_points")
    first_hour, last_hour = (
        epoch - epoch % SECONDS_PER_HOUR for epoch in _time_range(writes)
    )
    start = hourly.format_local_time(first_hour)
    end = hourly.format_local_time(last_hour + SECONDS_PER_HOUR)
    return hourly.run_backfill(
        _create_point_store(spark), start, end, partial(current_locations, writes)
    )


def messages_to_hourly_top(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw reports into the per-minute store and rank each hour's top failing locations."""
    store = _create_point_store(spark)
    records = load_repartitioned(spark, folder, "conn_messages")
    ingest.backfill_stored_reports(records, _load_directory(spark, folder), store)
    return hourly.publish_top_locations(store, span=None)


def _json_integer_sql(key: str, absent: str) -> str:
    value_sql = f"(ext ->> '$.{key}')"
    return f"""CASE
        WHEN NOT json_exists(ext, '$.{key}') THEN {absent}
        WHEN json_type(ext, '$.{key}') = 'BOOLEAN' THEN ({value_sql} = 'true')::INT
        WHEN json_type(ext, '$.{key}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            OR regexp_full_match({value_sql}, ' *[+-]?[0-9]+ *')
        THEN try_cast(trunc(try_cast({value_sql} AS DOUBLE)) AS INT) END"""


def _json_string_sql(document: str, key: str) -> str:
    return f"if(json_type({document}, '$.{key}') = 'VARCHAR', {document} ->> '$.{key}', NULL)"


_GRADED = rf"""
reports AS (
    SELECT msg_id, logged_at, try_cast(msg_value AS JSON) -> '$[0]' AS report FROM conn_messages),
opened AS (
    SELECT *,
        json_exists(report, '$.ct_code') AND json_exists(report, '$.app_version')
        AND json_exists(report, '$.ip')
        AND (report ->> '$.action_code') IN ('msg_server_fail', 'msg_server_con')
        AND CASE json_type(report, '$.ext')
            WHEN 'OBJECT' THEN json_exists(report, '$.ext.is_appa')
            WHEN 'VARCHAR' THEN contains(report ->> '$.ext', 'is_appa')
            WHEN 'ARRAY' THEN list_contains(report ->> '$.ext[*]', 'is_appa') END AS intact,
        try_cast(report ->> '$.ext' AS JSON) AS ext
    FROM reports),
typed AS (
    SELECT msg_id, logged_at, intact, report ->> '$.action_code' AS action_code,
        {_json_string_sql("report", "ct_code")} AS ct_code,
        {_json_string_sql("report", "app_version")} AS app_version,
        {_json_string_sql("report", "ip")} AS ip,
        {_json_integer_sql("is_appa", "NULL")} AS ext_is_appa,
        {_json_integer_sql("res_errorcode", "-1")} AS ext_res_errorcode,
        {_json_integer_sql("server_type", "-1")} AS ext_server_type,
        if(json_exists(ext, '$.svrip'), {_json_string_sql("ext", "svrip")}, 'svr_ip_missing') AS svrip
    FROM opened),
graded AS (
    SELECT *, make_timestamp(epoch_us(logged_at) // 60000000 * 60000000) AS point_time,
        if(regexp_full_match(svrip, '[\t-\r\x85\p{{Z}}]*'), 'svr_ip_null', svrip) AS ext_svrip,
        action_code = 'msg_server_fail' AS failed,
        CASE WHEN intact IS NOT TRUE THEN 'dropped'
            WHEN ext_is_appa IS NULL OR ext_res_errorcode IS NULL OR ext_server_type IS NULL
                OR svrip IS NULL THEN 'quarantined'
            ELSE 'accepted' END AS verdict
    FROM typed),
accepted AS (SELECT * FROM graded WHERE verdict = 'accepted')"""

_DESCRIBED = rf"""{_GRADED},
classified AS (
    SELECT *, CASE WHEN ext_svrip IN ('svr_ip_missing', 'svr_ip_null') THEN ext_svrip
        WHEN ext_svrip IN (
            SELECT regexp_replace(raw_line, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') FROM server_list)
        THEN 'svr_ip_valid' ELSE 'svr_ip_invalid' END AS ext_svrip_status
    FROM accepted),
octets AS (
    SELECT DISTINCT ip, try_cast(string_split(ip, '.') AS BIGINT[]) AS octet FROM accepted
    WHERE regexp_full_match(ip, '([0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}')),
owners AS (
    SELECT ip, if(len(geo_fields) > 4, geo_fields, NULL) AS geo
    FROM octets JOIN ip_ranges
        ON ((octet[1] * 256 + octet[2]) * 256 + octet[3]) * 256 + octet[4]
            BETWEEN start_ip AND end_ip
    WHERE list_max(octet) <= 255
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY start_ip DESC) = 1),
described AS (
    SELECT classified.*, coalesce(geo[1], 'unknown') AS country,
        coalesce(geo[2], 'unknown') AS province, coalesce(geo[3], 'unknown') AS city,
        coalesce(string_split(geo[5], '/')[1], 'unknown') AS isp
    FROM classified LEFT JOIN owners USING (ip)),
points AS (
    SELECT point_time, action_code, ext_svrip_status, country, province, city, isp,
        count(*) AS point_count
    FROM described GROUP BY ALL)"""

_FAILURES = """
routed AS (
    SELECT *, CASE WHEN NOT failed AND ext_is_appa = 0 THEN 'direct_success'
        WHEN NOT failed AND ext_is_appa = 1 THEN 'appa_gateway_success'
        WHEN failed AND ext_server_type = 101 THEN 'direct_msgrepeater_fail'
        WHEN failed AND ext_server_type = 100 AND ext_is_appa = 0 THEN 'direct_gateway_fail'
        WHEN failed AND ext_server_type = 100 AND ext_is_appa = 1 THEN 'appa_gateway_fail'
        END AS route
    FROM accepted),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY point_time) AS in_minute,
        count(*) OVER (PARTITION BY point_time, split_part(route, '_', 1)) AS on_route
    FROM routed),
by_server AS (
    SELECT point_time, route AS measurement, ext_svrip, count(*) AS fail_count,
        on_route AS total_count
    FROM sized WHERE failed AND route IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT point_time, 'total_fail', ext_svrip, count(*), in_minute
    FROM sized WHERE failed GROUP BY ALL),
by_error_code AS (
    SELECT point_time, ext_svrip, ext_res_errorcode, count(*) AS fail_count,
        in_minute AS total_count
    FROM sized WHERE failed GROUP BY ALL)"""

_WRITTEN_POINTS = """
points AS (
    SELECT * REPLACE (make_timestamp(epoch_us(point_time)) AS point_time) FROM location_points
    QUALIFY write_id = max(write_id) OVER (
        PARTITION BY point_time, action_code, ext_svrip_status, country, province, city, isp))"""

_PLACE_TOTALS = """
totals AS (
    SELECT date_trunc('hour', point_time) AS hour_start, province, city, isp,
        (sum(point_count) FILTER (
            action_code = 'msg_server_fail' AND ext_svrip_status = 'svr_ip_invalid'
        ))::BIGINT AS invalid_count,
        sum(point_count)::BIGINT AS total_count
    FROM points WHERE country = '中国' GROUP BY ALL)"""

_TOP_PLACES = f"""{_PLACE_TOTALS},
candidates AS (
    SELECT hour_start, 'svr_ip_hour_count_info' AS measurement, province, city, isp,
        invalid_count, NULL::DOUBLE AS rate
    FROM totals WHERE invalid_count IS NOT NULL
    UNION ALL
    SELECT hour_start, 'svr_ip_hour_rate_info', province, city, isp,
        NULL, printf('%.2f', invalid_count / total_count)::DOUBLE
    FROM totals WHERE invalid_count IS NOT NULL AND total_count >= 500),
top_places AS (
    SELECT hour_start AS point_time, measurement,
        row_number() OVER (PARTITION BY hour_start, measurement ORDER BY invalid_count DESC,
            rate DESC, province NULLS FIRST, city NULLS FIRST, isp NULLS FIRST)::INT AS place_rank,
        'svr_ip_invalid' AS ext_svrip_status, '中国' AS country, province, city, isp,
        invalid_count, rate
    FROM candidates QUALIFY place_rank <= 30)"""

MESSAGE_VALIDATION_SQL = f"WITH {_GRADED} SELECT msg_id, verdict FROM graded"

MESSAGE_FLATTEN_SQL = f"""WITH {_DESCRIBED}
SELECT msg_id, make_timestamp(epoch_us(logged_at)) AS logged_at, ct_code, app_version, action_code,
    ext_is_appa, ext_svrip, ext_svrip_status, ext_res_errorcode, ext_server_type
FROM classified"""

MESSAGE_GEOLOCATION_SQL = f"""WITH {_DESCRIBED}
SELECT msg_id, ip, country, province, city, isp FROM described"""

CONNECTION_SLICE_COUNTS_SQL = f"""WITH {_GRADED}, {_FAILURES}
SELECT point_time, count(*) AS intact_count, count(*) FILTER (failed) AS fail_count,
    count(*) FILTER (route = 'direct_success') AS direct_success,
    count(*) FILTER (route = 'direct_gateway_fail') AS direct_gateway_fail,
    count(*) FILTER (route = 'direct_msgrepeater_fail') AS direct_msgrepeater_fail,
    count(*) FILTER (route = 'appa_gateway_success') AS appa_gateway_success,
    count(*) FILTER (route = 'appa_gateway_fail') AS appa_gateway_fail
FROM routed GROUP BY point_time"""

SERVER_FAILURE_COUNTS_SQL = f"WITH {_GRADED}, {_FAILURES} SELECT * FROM by_server"

ERROR_CODE_FAILURES_SQL = f"WITH {_GRADED}, {_FAILURES} SELECT * FROM by_error_code"

MINUTE_PLACE_COUNTS_SQL = f"WITH {_DESCRIBED} SELECT * FROM points"

CONNECTION_QUALITY_STREAM_SQL = f"""WITH {_DESCRIBED}, {_FAILURES}
SELECT point_time, measurement, ext_svrip, ext_res_errorcode, action_code, ext_svrip_status,
    country, province, city, isp, fail_count, total_count, point_count
FROM (
    SELECT * FROM by_server
    UNION ALL BY NAME SELECT *, 'error_code_fail' AS measurement FROM by_error_code
    UNION ALL BY NAME SELECT *, 'location_info' AS measurement FROM points)"""

POINT_STORE_UPSERT_SQL = f"""WITH {_WRITTEN_POINTS}
SELECT 'location_info' AS measurement, * EXCLUDE (write_id), write_id FROM points"""

HOURLY_PLACE_TOTALS_SQL = (
    f"WITH {_WRITTEN_POINTS}, {_PLACE_TOTALS} SELECT * FROM totals"
)

HOURLY_TOP_PLACES_SQL = f"""WITH {_WRITTEN_POINTS}, {_TOP_PLACES}
SELECT * FROM top_places
WHERE point_time = (SELECT date_trunc('hour', max(point_time)) - INTERVAL 1 HOUR FROM points)"""

HOURLY_TOP_PLACES_BACKFILL_SQL = (
    f"WITH {_WRITTEN_POINTS}, {_TOP_PLACES} SELECT * FROM top_places"
)

MESSAGES_TO_HOURLY_TOP_SQL = (
    f"WITH {_DESCRIBED}, {_TOP_PLACES} SELECT * FROM top_places"
)
