"""Tests for file sources and stores. All user profiles and malformed records are synthetic."""

import json
import math
import time
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from signalyard import storage
from signalyard.plans import sources as plans
from signalyard.session import scoped_settings
from signalyard.sources import csv_files, record_files, text
from signalyard.sources import tables as table_files
from signalyard.sources.local import create_local_dataframe
from signalyard.sources.points import parse_points, format_point
from signalyard.stores import catalog, cells, journal, sales
from signalyard.stores.batch_log import BatchLog
from signalyard.stores.keyed_table import KeyedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    executed_plan,
    number_lines,
    collect_rows,
    parametrize_sql_queries,
    write_parquet,
    write_table,
)

PROFILES = [
    '{"name": "a", "age": 13, "address": {"city": "c"}, "favorite_numbers": [3, 3, -1]}',
    ' {"name": 7, "age": "019", "address": "nowhere", "favorite_color": "red"}',
    '{"name": "", "age": 15.0, "favorite_color": 4, "favorite_numbers": [1, 2.5]}',
    '{"name": "b", "age": " 15", "favorite_numbers": [1, 4294967296]}',
    '{"name": "c", "age": 20, "favorite_numbers": ["1"]}',
    '{"name": null, "age": 19}',
    '{"name": "d", "age": 15} trailing',
    '[{"name": "e", "age": 15}]',
    '{"name": "cut", "age": 1',
    "",
    None,
    '{"name": "f", "age": 15},"end of text"] junk',
]
NAMES = [("x", None), (None, ""), (' "q"\n', "é"), (None, None)]


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("sources")
    writes = [
        (n, at((7 * n) % 3 + 0.0005), n % 5, *NAMES[n % 4], profile)
        for n, profile in enumerate(PROFILES)
    ]
    write_table(data_dir, "user_writes", writes)
    texts = ["a\tb\r\nc\rd  ", "", None, "\n", "é e", "é e"]
    write_table(
        data_dir, "documents", number_lines(texts), "doc_id bigint, text string"
    )
    end_of_day = datetime(2024, 1, 1, 23, 59, 59, 999999)
    line_items = [
        (1, 2.0, None, end_of_day),
        (1, -5.0, None, end_of_day),
        (None, 1.0, 2.0, None),
    ]
    line_items += [(2, math.nan, 1.0, None), (3, None, 1.0, datetime(2024, 1, 2))]
    schema = "l_partkey bigint, l_quantity double, l_extendedprice double, l_shipdate timestamp_ntz"
    return write_table(data_dir, "lineitem", line_items, schema)


@parametrize_sql_queries(plans)
def test_query_matches_sql(spark, tables, odd_tables, query, sql):
    for data_dir in (tables, odd_tables):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_teenager_query_requires_integer_age(spark, odd_tables, reports):
    assert collect_rows(plans.people_json_query(spark, odd_tables)) == [
        (0, "a", 13, "c", None),
        (1, "7", 19, None, None),
        (5, None, 19, None, None),
    ]
    assert "favorite_numbers: ARRAY" in reports("people")[0]["schema"]


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        plans.text_round_trip_check(spark, str(tmp_path))


def test_upsert_replaces_only_matching_keys(spark, tmp_path):
    schema = "time timestamp, tag string, value int"
    table = KeyedTable(
        spark, str(tmp_path / "t"), schema, ["time", "tag"], time_key="time"
    )
    assert collect_rows(table.read()) == []
    table.upsert(
        create_local_dataframe(
            spark, [(at(0), None, 1), (at(0), "", 2), (at(7200), "", 3)], schema
        )
    )
    table.upsert(create_local_dataframe(spark, [(at(0), None, None)], schema))
    expected = [(at(0), None, None), (at(0), "", 2), (at(7200), "", 3)]
    assert collect_rows(table.read()) == expected

    start = int(at(0).timestamp())
    recent_df = table.read((start + 3600, start + 7201))
    assert collect_rows(recent_df) == expected[2:] and len(recent_df.inputFiles()) == 1
    assert "Exchange" not in executed_plan(recent_df)
    compacted = table.compact_into(str(tmp_path / "compacted"))
    assert collect_rows(compacted.read()) == expected
    assert spark.read.parquet(*compacted.read().inputFiles()).count() == len(expected)


def test_last_write_wins_despite_clock_rollback(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), "key int, total double", ["key"])
    table.upsert(create_local_dataframe(spark, [(1, 2.0)], table.columns))
    monkeypatch.setattr(time, "time_ns", lambda: 0)
    monkeypatch.setattr(time, "time", lambda: 0.0)
    replace(table).upsert(create_local_dataframe(spark, [(1, 9.0)], table.columns))
    assert collect_rows(table.read()) == [(1, 9.0)]


def test_uncommitted_upsert_is_not_visible(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("connection lost")

    table = KeyedTable(spark, str(tmp_path), "key int, total double", ["key"])
    table.upsert(create_local_dataframe(spark, [(1, 2.0)], table.columns))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "write_note", fail_commit)
        table.upsert(create_local_dataframe(spark, [(1, 5.0), (2, 5.0)], table.columns))
    table.upsert(create_local_dataframe(spark, [(3, 9.0)], table.columns))
    assert collect_rows(table.read()) == [(1, 2.0), (3, 9.0)]


def test_scanned_directory_count_stays_bounded_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "MAX_FOLDERS", 3)
    schema = "time timestamp, key int, value int"
    table = KeyedTable(
        spark, str(tmp_path / "table"), schema, ["time", "key"], time_key="time"
    )
    log = BatchLog(spark, str(tmp_path / "log"), schema)
    rows = []
    for batch_id in range(9):
        rows.append((at(0), batch_id % 4, batch_id))
        table.upsert(create_local_dataframe(spark, rows[-1:], schema))
        log.append(create_local_dataframe(spark, rows[-1:], schema), batch_id)
        for store in (table, log):
            assert len({Path(file).parent for file in store.read().inputFiles()}) <= 3
    assert (collect_rows(table.read()), collect_rows(log.read())) == (
        sorted(rows[-4:]),
        sorted(rows),
    )
    assert log.holds(8) and not log.holds(9)


def test_upsert_sales_overwrites_totals_and_preserves_other_products(spark, tmp_path):
    table = sales.open_sales_table(spark, str(tmp_path / "sales"))
    for orders in ([(1, 2.0), (2, 5.0)], [(1, 3.0), (1, 4.0), (2, None)]):
        orders_df = create_local_dataframe(
            spark, orders, "product int, quantity double"
        )
        totals_df = sales.upsert_sales(table, orders_df, "product", "quantity")
    assert collect_rows(totals_df) == [(1, 7.0), (2, 5.0)]


def test_repartitions_only_tables_with_too_few_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_files, "MIN_BYTES_PER_TASK", 1)
    monkeypatch.setattr(table_files, "MIN_SPLIT_BYTES", 1)
    arrow_table = pa.table({"id": [7] * 4000})
    parallelism = spark.sparkContext.defaultParallelism
    pq.write_table(arrow_table, tmp_path / "one.parquet")
    pq.write_table(
        arrow_table, tmp_path / "many.parquet", row_group_size=4000 // parallelism
    )
    single_group_df, multi_group_df = (
        table_files.load_repartitioned(spark, str(tmp_path), name)
        for name in ("one", "many")
    )
    assert (
        len(set(collect_rows(single_group_df.select(F.spark_partition_id()))))
        == parallelism
    )
    assert "Exchange" not in executed_plan(multi_group_df)


def test_batch_log_ignores_replays_and_failed_attempts(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "x int")
    write_parquet(tmp_path / "rows" / "unfinished" / "part.parquet", "x int", [(9,)])
    for batch_id in (0, 0, 1):
        log.append(
            create_local_dataframe(spark, [(batch_id,), (batch_id,)], "x int"), batch_id
        )
    assert collect_rows(log.read()) == [(0,), (0,), (1,), (1,)]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [None, "", " padded ", 'a "b", c', "two\nlines", "back\\slash", "é"]
    rows = [(n, value, at(n + 0.000001), 0.1 * n) for n, value in enumerate(texts)]
    df = create_local_dataframe(
        spark, rows, "n int, value string, time timestamp, x double"
    )
    assert csv_files.write_csv(df, str(tmp_path / "csv"))
    assert (
        collect_rows(csv_files.read_csv(spark, str(tmp_path / "csv"), df.schema))
        == rows
    )


def test_csv_without_multiline_values_is_splittable(spark, tmp_path):
    df = spark.range(0, 900, 1, 1).selectExpr("id", "'a,b' AS text")
    path = str(tmp_path / "csv")
    multiline = csv_files.write_csv(df, path)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        loaded_df = csv_files.read_csv(spark, path, df.schema, multiline)
        assert loaded_df.rdd.getNumPartitions() > 3 and collect_rows(
            loaded_df
        ) == collect_rows(df)


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"line {n}" for n in range(300)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]))
    (tmp_path / "b.txt").write_text("\n".join(lines[100:]))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        assert collect_rows(
            text.read_numbered_lines(spark, str(tmp_path))
        ) == number_lines(lines)


def test_avro_reader_schema_selects_nested_fields(spark, tmp_path):
    schema = "id bigint, tags map<string,binary>, home struct<city:string,zip:int>, n array<int>"
    records_df = create_local_dataframe(
        spark, [(1, {"k": b"v"}, {"city": "c", "zip": 5}, [1])], schema
    )
    record_files.write_records(records_df, str(tmp_path / "records"))
    home_type = {
        "type": "record",
        "fields": [{"name": "city", "type": ["string", "null"]}],
    }
    fields = {
        "tags": {"type": "map", "values": {"type": "fixed", "size": 1}},
        "home": home_type,
    }
    reader_schema = {
        "type": "record",
        "fields": [{"name": n, "type": t} for n, t in fields.items()],
    }
    projected_df = record_files.read_records(
        spark, str(tmp_path / "records"), json.dumps(reader_schema)
    )
    assert projected_df.first().asDict(True) == {
        "tags": {"k": b"v"},
        "home": {"city": "c"},
    }
    with pytest.raises(ValueError):
        record_files.avro_to_spark_type(["int", "string"])


def test_catalog_table_is_created_once_and_appended_to(spark, tmp_path, reports):
    (tmp_path / "pairs.txt").write_text(
        "1\x01a\n1\x01b\n\x01no key\n2\n3\x01unmatched\n"
    )
    for _ in range(2):
        catalog.load_key_values(
            spark, "pairs", str(tmp_path / "pairs.txt"), str(tmp_path / "t")
        )
    records_df = create_local_dataframe(
        spark, [(1, None), (2, "two")], "key bigint, value string"
    )
    joined_rows = collect_rows(catalog.join_with_records("pairs", records_df))
    assert Counter(joined_rows) == {
        ("a", 1, None): 2,
        ("b", 1, None): 2,
        (None, 2, "two"): 2,
    }
    assert [metrics["rows"] for metrics in reports("catalog table")] == [5, 10]


def test_cells_round_trip_through_scan_encoding(spark, odd_tables, reports):
    stored_df = plans.cell_store_put(spark, odd_tables)
    decoded_df = cells.decode_and_report_scan(
        cells.encode_scan(stored_df), ["fname", "lname"]
    )
    values = {
        (key, qualifier): value
        for key, _, qualifier, value, _ in collect_rows(stored_df)
    }
    cell_counts = Counter(key for key, _ in values)
    assert_same_rows(
        collect_rows(decoded_df.drop("last_millis")),
        [
            (k, n, values.get((k, "fname")), values.get((k, "lname")))
            for k, n in cell_counts.items()
        ],
    )
    assert reports("cell scan") == [{"rows": len(cell_counts)}]


def test_counts_words_in_binary_column(spark, tmp_path):
    paragraphs = [
        (1, "é  a ".encode()),
        (1, "é  a ".encode()),
        (2, b"\xff a"),
        (3, None),
    ]
    writes_df = create_local_dataframe(
        spark,
        [(key, para, at(0), key) for key, para in paragraphs],
        "key int, para binary, written_at timestamp, write_id bigint",
    )
    store = cells.open_cell_store(spark, str(tmp_path / "store"), "binary")
    store.upsert(cells.to_cells(writes_df, "key", "words", ["para"]))
    counts_df = cells.count_stored_words(store, "para", str(tmp_path / "counts"))
    assert collect_rows(counts_df) == [("", 1), ("a", 2), ("é", 1), ("�", 1)]


def test_points_round_trip_through_text(spark):
    lines = [
        "(1,[0.5,2])",
        "-1,1e-9 3",
        "0 1  2",
        "1,1",
        "1,1 2 3",
        "x,1 2",
        "1,NaN 2",
        "",
    ]
    points_df = parse_points(
        create_local_dataframe(spark, [(line,) for line in lines], "raw_line string"), 2
    )
    expected = [(-1.0, (1e-9, 3.0)), (0.0, (1.0, 2.0)), (1.0, (0.5, 2.0))]
    assert collect_rows(points_df) == expected
    reparsed_df = parse_points(
        points_df.select(format_point("label").alias("raw_line")), 2
    )
    assert collect_rows(reparsed_df) == expected
