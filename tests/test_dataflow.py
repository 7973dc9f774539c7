"""Test counting, sorting, grouping and sampling queries. All log lines are synthetic."""

import math
from collections import Counter

import pytest

from signalyard.plans import dataflow as plans
from tests.support import (
    assert_matches_sql,
    at,
    number_lines,
    collect_rows,
    run_sql,
    parametrize_sql_queries,
    write_table,
)


def make_log_line(user='"ann"', size="10", address="192.0.2.1", request="GET /"):
    return f'{address} - {user} [01/Jan/2024:00:00:00 +0000] "{request}" 200 {size} "r" "agent"'


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("dataflow")
    texts = ["a  A\n\na\ta\r\n", "", None, " é é ", " é é "]
    write_table(
        data_dir, "documents", number_lines(texts), "doc_id bigint, text string"
    )
    log = [
        make_log_line(),
        make_log_line() + " more\n",
        make_log_line(size="-"),
        make_log_line(size="9" * 16),
    ]
    log += [
        make_log_line('"-"', "5000000000"),
        make_log_line("-"),
        make_log_line(address="::1"),
        "",
        "cut",
    ]
    write_table(data_dir, "access_log", number_lines(log))
    write_table(
        data_dir,
        "edge_lines",
        number_lines(["3 -1  3", "1\t2 007", "9" * 19, "+4 -0 5\n", ""]),
    )
    messages = [(1, at(2), None, "é"), (1, at(2), None, "é"), (2, at(1), None, None)]
    return write_table(data_dir, "conn_messages", [*messages, (3, at(0), "", None)])


@parametrize_sql_queries(plans)
def test_query_matches_sql(spark, tables, odd_tables, query, sql):
    for data_dir in (tables, odd_tables):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_anonymous_and_malformed_lines_are_grouped_under_null_key(spark, odd_tables):
    assert collect_rows(plans.access_log_stats(spark, odd_tables)) == [
        (None, None, None, 4, 5_000_000_000),
        ("192.0.2.1", '"ann"', "GET /", 4, 20),
        ("192.0.2.1", "-", "GET /", 1, 10),
    ]


def test_random_split(spark, tables):
    split_by_id = dict(collect_rows(plans.random_split(spark, tables)))
    assert len(split_by_id) == run_sql(tables, "FROM labeled_points").num_rows
    sizes = Counter(split_by_id.values())
    assert set(sizes) == {"train", "test"}
    assert abs(sizes["test"] - 0.2 * len(split_by_id)) <= 2 * math.sqrt(
        len(split_by_id)
    )


def test_random_sample(spark, tables, reports):
    sizes = dict(
        collect_rows(plans.random_sample(spark, tables).groupBy("method").sum("draws"))
    )
    (metrics,) = reports("sample sizes")
    assert sizes["fixed_size"] == metrics["fixed_size"] == metrics["rows"] // 10
    assert abs(sizes["fraction"] - metrics["expected"]) <= 5 * math.sqrt(
        metrics["expected"]
    )


def test_random_sample_rejects_empty_table(spark, tmp_path):
    with pytest.raises(ValueError):
        plans.random_sample(spark, write_table(tmp_path, "labeled_points", []))


def test_stratified_sample(spark, tables, reports):
    label_counts = Counter(
        run_sql(tables, "SELECT class_label FROM labeled_points")[0].to_pylist()
    )
    sample_sizes = (
        plans.stratified_sample(spark, tables)
        .groupBy("method", "class_label")
        .sum("draws")
    )
    for method, label, sample_size in collect_rows(sample_sizes):
        tolerance = 0 if method == "exact" else 5 * math.sqrt(label_counts[label] / 10)
        assert (
            label is not None
            and abs(sample_size - math.ceil(label_counts[label] / 10)) <= tolerance
        )
    (class_proportions,) = reports("class shares")
    assert class_proportions["exact"] == pytest.approx(
        class_proportions["input"], abs=0.01
    )
