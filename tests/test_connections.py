"""Test connection reports, their measurements and the hourly rankings. All reports are synthetic."""

import json
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from signalyard.connections import hourly, ingest, messages
from signalyard.connections.measurements import Directory
from signalyard.connections.point_store import PointStore, current_locations
from signalyard.plans import connections as plans
from signalyard.sources.local import create_local_dataframe
from signalyard.sources.tables import SCHEMAS, load
from signalyard.stores import journal
from signalyard.streaming.replay import replay_table
from signalyard.streaming.runtime import StreamRun
from tests.reports import IP_RANGES, make_location_write, make_report_json
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    executed_plan,
    finished_tasks,
    number_lines,
    collect_rows,
    rows_written_between,
    parametrize_sql_queries,
    write_parquet,
    write_table,
)

VALID_REPORT = make_report_json(
    {"is_appa": 0, "svrip": "192.0.2.1", "server_type": 100}
)

VALIDATION_CASES = [
    (VALID_REPORT, "accepted"),
    (VALID_REPORT[:-1] + ", 5]", "accepted"),
    (f" {VALID_REPORT}\n", "accepted"),
    (make_report_json({"is_appa": True}, ct_code=None, ip=7), "accepted"),
    (
        make_report_json({"is_appa": " +01 ", "server_type": 100.9, "svrip": "\u3000"}),
        "accepted",
    ),
    (
        make_report_json(
            json.dumps({"is_appa": 1, "svrip": " 192.0.2.1"}), ip="10.0.0.15"
        ),
        "accepted",
    ),
    (
        make_report_json({"is_appa": 1, "res_errorcode": -(2**31)}, ip="10.0.0.256"),
        "accepted",
    ),
    (
        make_report_json({"is_appa": 2, "server_type": 101, "svrip": "svr_ip_null"}),
        "accepted",
    ),
    (make_report_json({"is_appa": 0}, "msg_server_con", ip="010.0.1.0"), "accepted"),
    (make_report_json({"is_appa": 0}, "msg_server_con", ip="10.0.0.5\n"), "accepted"),
    (make_report_json({"is_appa": 0}, "msg_server_con", ip="10.0.0.30"), "accepted"),
    (make_report_json({"is_appa": 1, "res_errorcode": 2**31}), "quarantined"),
    (make_report_json({"is_appa": None}), "quarantined"),
    (make_report_json({"is_appa": "1.0"}), "quarantined"),
    (make_report_json({"is_appa": "\t1"}), "quarantined"),
    (make_report_json({"is_appa": 1, "svrip": None}), "quarantined"),
    (make_report_json({"is_appa": 1, "svrip": 0}), "quarantined"),
    (make_report_json({"is_appa": 1, "server_type": None}), "quarantined"),
    (make_report_json(["is_appa"]), "quarantined"),
    (make_report_json("was_is_appa"), "quarantined"),
    (make_report_json('{"is_appa": 1} and more'), "quarantined"),
    (make_report_json({"was_is_appa": 1}), "dropped"),
    (make_report_json(["was_is_appa"]), "dropped"),
    (make_report_json(None), "dropped"),
    (make_report_json({"is_appa": 1}, "room_enter"), "dropped"),
    (VALID_REPORT.replace('"ip"', '"IP"'), "dropped"),
    (VALID_REPORT[1:-1], "dropped"),
    (f"[{VALID_REPORT}]", "dropped"),
    (VALID_REPORT + " trailing", "dropped"),
    (VALID_REPORT + "]", "dropped"),
    (VALID_REPORT[:-9], "dropped"),
    ("[]", "dropped"),
    ("", "dropped"),
    (None, "dropped"),
    (VALID_REPORT + ',"end of text"] junk', "dropped"),
    (make_report_json('{"is_appa": 1},"end of text"]'), "quarantined"),
]

RECORDS = [(n, at(n * 7), None, text) for n, (text, _) in enumerate(VALIDATION_CASES)]


def write_ip_ranges(data_dir) -> str:
    write_table(
        data_dir,
        "server_list",
        number_lines(["192.0.2.1\r", " 192.0.2.1", "", "# remark"]),
    )
    return write_table(data_dir, "ip_ranges", IP_RANGES)


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("connections")
    write_table(data_dir, "conn_messages", RECORDS + RECORDS[:3])
    writes = [make_location_write(0, 0, None, 5), make_location_write(1, 0, None, 7)]
    for index, (city, failures) in enumerate(
        [("", 625), ("b", 375), ("B", 575), ("c", 5)], 1
    ):
        writes.append(make_location_write(2 * index, 60, city, failures))
        writes.append(
            make_location_write(
                2 * index + 1, 3599, city, 1000 - failures, failed=False
            )
        )
    write_table(
        data_dir, "location_points", [*writes, make_location_write(99, 3600, "next", 1)]
    )
    return write_ip_ranges(data_dir)


@parametrize_sql_queries(plans)
def test_query_matches_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), tables, sql)


@parametrize_sql_queries(plans)
def test_query_matches_sql_on_edge_cases(spark, odd_tables, query, sql):
    assert_matches_sql(query(spark, odd_tables), odd_tables, sql)


def test_message_validation_assigns_expected_verdicts(spark, odd_tables):
    verdicts = dict(collect_rows(plans.message_validation(spark, odd_tables)))
    assert [
        (payload, verdicts[n]) for n, (payload, _) in enumerate(VALIDATION_CASES)
    ] == VALIDATION_CASES


def test_flattened_rows_and_counts_match_expected_values(spark, tmp_path):
    payloads = [
        make_report_json({"is_appa": 0, "svrip": "192.0.2.1", "server_type": 100}),
        make_report_json({"is_appa": 1, "svrip": "192.0.2.1 ", "server_type": "101"}),
        make_report_json(
            json.dumps({"is_appa": 1, "svrip": " ", "server_type": 100}), ct_code=5
        ),
        make_report_json({"is_appa": "0", "res_errorcode": 7}, "msg_server_con"),
        make_report_json({"is_appa": 1}, "room_enter"),
    ]
    records = [(n, at(n), None, payload) for n, payload in enumerate(payloads)]
    write_table(
        tmp_path,
        "conn_messages",
        [records[0], *records, (9, at(60), None, payloads[3])],
    )
    data_dir = write_ip_ranges(tmp_path)
    failed = "msg_server_fail"
    connected = "msg_server_con"
    assert collect_rows(plans.message_flatten(spark, data_dir)) == [
        (0, at(0), "web", "1", failed, 0, "192.0.2.1", "svr_ip_valid", -1, 100),
        (0, at(0), "web", "1", failed, 0, "192.0.2.1", "svr_ip_valid", -1, 100),
        (1, at(1), "web", "1", failed, 1, "192.0.2.1 ", "svr_ip_invalid", -1, 101),
        (2, at(2), None, "1", failed, 1, "svr_ip_null", "svr_ip_null", -1, 100),
        (3, at(3), "web", "1", connected, 0, "svr_ip_missing", "svr_ip_missing", 7, -1),
        (
            9,
            at(60),
            "web",
            "1",
            connected,
            0,
            "svr_ip_missing",
            "svr_ip_missing",
            7,
            -1,
        ),
    ]
    assert collect_rows(plans.connection_slice_counts(spark, data_dir)) == [
        (at(0), 5, 4, 1, 2, 1, 0, 1),
        (at(60), 1, 0, 1, 0, 0, 0, 0),
    ]
    assert collect_rows(plans.server_failure_counts(spark, data_dir)) == [
        (at(0), "appa_gateway_fail", "svr_ip_null", 1, 1),
        (at(0), "direct_gateway_fail", "192.0.2.1", 2, 4),
        (at(0), "direct_msgrepeater_fail", "192.0.2.1 ", 1, 4),
        (at(0), "total_fail", "192.0.2.1", 2, 5),
        (at(0), "total_fail", "192.0.2.1 ", 1, 5),
        (at(0), "total_fail", "svr_ip_null", 1, 5),
    ]


def test_duplicate_json_keys_use_last_value(spark):
    payload = VALID_REPORT.replace(
        '"is_appa": 0', '"is_appa": "x", "is_appa": 1'
    ).replace("[{", '[{"ip": 1,')
    records = spark.createDataFrame([(payload,)], "msg_value string")
    accepted = messages.get_accepted_messages(records).select("ip", "ext_is_appa")
    assert collect_rows(accepted) == [("10.0.0.5", 1)]


def test_geolocation_parses_payload_once_and_uses_broadcast_hash_join(spark, tables):
    plan = executed_plan(plans.message_geolocation(spark, tables))
    assert plan.count("concat([, msg_value") == 1
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_rate_rounding_uses_binary_float_value(spark, odd_tables):
    ranked = plans.hourly_top_places(spark, odd_tables).where("rate IS NOT NULL")
    assert collect_rows(ranked.select("place_rank", "rate")) == [
        (1, 0.62),
        (2, 0.57),
        (3, 0.38),
        (4, 0.01),
    ]


def test_stream_handles_restarts_replays_and_late_data(spark, tmp_path, reports):
    data_dir = write_ip_ranges(tmp_path / "tables")
    lookups = Directory.load(
        load(spark, data_dir, "server_list"), load(spark, data_dir, "ip_ranges")
    )
    run = StreamRun(str(tmp_path / "checkpoint"), str(tmp_path / "store"))

    def ingest_batch(name, records):
        source_dir = tmp_path / "tables" / "conn_messages.parquet"
        write_parquet(source_dir / f"{name}.parquet", SCHEMAS["conn_messages"], records)
        stream = replay_table(spark, data_dir, "conn_messages")
        return ingest.start_quality_stream(stream, lookups, run).finish()

    ingest_batch("first", RECORDS[1::2] + [(100, at(86_400), None, VALID_REPORT)])
    # Delete the commit log so the first batch is replayed, simulating a crash just before the commit.
    for commit in (tmp_path / "checkpoint" / "main" / "commits").iterdir():
        commit.unlink()
    points = ingest_batch("late", RECORDS[::2])

    assert_matches_sql(points, data_dir, plans.CONNECTION_QUALITY_STREAM_SQL)
    quarantine = PointStore(spark, run.output).quarantine(run.generation(spark)).read()
    malformed = sorted(
        (payload,) for payload, verdict in VALIDATION_CASES if verdict == "quarantined"
    )
    assert collect_rows(quarantine.select("msg_value")) == malformed
    batches = reports("connection batch")
    assert [(b["batch"], b["intact_count"]) for b in batches] == [
        (0, 6),
        (0, 6),
        (1, 6),
    ]

    updated = ingest_batch(
        "one more",
        [(101, at(1), None, VALID_REPORT), (102, at(200), None, VALID_REPORT)],
    )
    assert_matches_sql(updated, data_dir, plans.CONNECTION_QUALITY_STREAM_SQL)
    assert set(rows_written_between(points, updated)) == set(
        collect_rows(updated)
    ) - set(collect_rows(points))


def test_upsert_keeps_latest_write_across_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "MAX_FOLDERS", 2)
    schema = "point_time timestamp, city string, point_count bigint, write_id bigint"
    first = [
        (at(0), None, 1, 9),
        (at(0), "", 2, 2),
        (at(0.5), "", 3, 3),
        (None, "a", 4, 4),
    ]
    first += [(at(60), "a", 5, None), (at(120), "a", 6, None), (at(3600), "a", 7, 5)]
    second = [(at(0), None, 11, 1), (at(0), "", None, 8), (None, "a", 14, 7)]
    second += [(at(60), "a", 15, 6), (at(3600), "a", 17, 5)]
    table = PointStore(spark, str(tmp_path)).imported
    for batch in (first * 2, [], second, first[:-1]):
        table.upsert(create_local_dataframe(spark, batch, schema))
    stored = collect_rows(
        table.read().select("point_time", "city", "point_count", "write_id")
    )
    assert_same_rows(
        stored, [first[0], first[2], (at(120), "a", None, None), *second[1:]]
    )


def import_twice(spark, path, point_time_expr: str, city_expr: str):
    """Upsert 30,000 points twice and return the table. Time and city are SQL expressions over ``id``."""
    table = PointStore(spark, str(path)).imported
    points = spark.range(30_000).withColumns(
        {
            "point_time": F.expr(point_time_expr),
            "city": F.expr(city_expr),
            "point_count": F.hash("id") % 50,
        }
    )
    for id_offset in (0, 30_000):
        table.upsert(points.withColumn("write_id", F.col("id") + id_offset))
    return table


def test_merging_imported_points_avoids_shuffling_tags_per_point(spark, tmp_path):
    minute_expr = "timestamp_seconds(id DIV 2000 * 60)"
    city_expr = "md5(string(id % 2000))"
    table = import_twice(spark, tmp_path, minute_expr, city_expr)
    shuffle_bytes = []
    results = []
    for reader in (table, replace(table, by_series=False)):
        with finished_tasks(spark) as tasks:
            results.append(collect_rows(reader.read()))
        shuffle_bytes.append(
            sum(task.shuffleWriteMetrics().bytesWritten() for task in tasks)
        )
    assert results[0] == results[1] and len(results[0]) == 30_000
    assert shuffle_bytes[0] < shuffle_bytes[1] / 2


def test_skewed_series_is_merged_across_multiple_tasks(spark, tmp_path):
    table = import_twice(spark, tmp_path, "timestamp_micros(id)", "'a'")
    with finished_tasks(spark) as tasks:
        assert collect_rows(table.read().select("write_id")) == [
            (n,) for n in range(30_000, 60_000)
        ]
    assert max(task.shuffleReadMetrics().recordsRead() for task in tasks) < 20_000


def test_rerun_replaces_stale_rankings_and_preserves_other_hours(spark, tmp_path):
    store = PointStore(spark, str(tmp_path))

    def publish(hour_range, writes):
        df = spark.createDataFrame(writes, SCHEMAS["location_points"])
        read_locations = partial(current_locations, df)
        hourly.publish_top_locations(
            store, hour_range, read_locations, hourly.RankingConfig(length=1)
        )
        return collect_rows(
            store.top_places().select("point_time", "place_rank", "city")
        )

    initial = [
        make_location_write(1, 0, "old", 5),
        make_location_write(2, 3600, "other", 5),
    ]
    assert publish(None, initial) == publish(None, initial)
    late = [
        make_location_write(3, 10, "new", 9),
        make_location_write(4, 3610, "outside", 9),
    ]
    first_hour = hourly.get_previous_hour_range(at(3600))
    assert publish(first_hour, initial + late) == [
        (at(0), 1, "new"),
        (at(3600), 1, "other"),
    ]


def test_previous_hour_range():
    start = int(at(0).timestamp())
    assert hourly.get_previous_hour_range(at(7200) - timedelta(microseconds=1)) == (
        start,
        start + 3600,
    )


def test_backfill_range_is_local_time():
    start = int(at(0).timestamp())
    hour_range = hourly.parse_local_hour_range(
        "2024-01-01 08:00:00", "2024-01-01 10:00:00"
    )
    assert hour_range == (start, start + 7200)


@pytest.mark.parametrize(
    "start",
    [
        "2024-01-01",
        "2024-01-01 08:30:00",
        "2024-1-1 08:00:00",
        "2024-01-02 00:00:00",
        "soon",
    ],
)
def test_backfill_rejects_invalid_ranges(start):
    with pytest.raises(ValueError):
        hourly.parse_local_hour_range(start, "2024-01-01 10:00:00")
