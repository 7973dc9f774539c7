"""Tests comparing general-purpose operators and column expressions with plain Python results."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalyard import storage
from signalyard.functions import vectors
from signalyard.functions.clock import floor_time, window_ends
from signalyard.functions.distributions import two_sided_p_value
from signalyard.functions.network import ipv4_to_long
from signalyard.functions.numbers import round_to_hundredths
from signalyard.functions.text import split_on_space_drop_trailing
from signalyard.operators import joins, ordering, sampling
from signalyard.operators.ranges import RangeIndex
from signalyard.session import scoped_settings
from signalyard.sources.local import create_local_dataframe
from signalyard.workspace import pin, drop_materialized, get_shared_folder
from tests.support import (
    MANY_PARTITIONS,
    assert_same_rows,
    at,
    executed_plan,
    collect_rows,
)


def evaluate_expression(spark, values, data_type, expression):
    df = create_local_dataframe(spark, enumerate(values), f"n int, x {data_type}")
    return [value for _, value in collect_rows(df.select("n", expression))]


def test_rounding_matches_printf(spark):
    rates = [
        count / total for total in (8, 200, 600, 1000) for count in range(total + 1)
    ]
    rounded = evaluate_expression(
        spark, rates, "double", round_to_hundredths(F.col("x"))
    )
    assert rounded == [float(f"{rate:.2f}") for rate in rates]


def test_ipv4_to_long_parses_only_valid_addresses(spark):
    addresses = [
        "0.0.0.0",
        "255.255.255.255",
        "001.2.03.4",
        "1.2.3.256",
        "1.2.3",
        " 1.2.3.4",
        None,
    ]
    parsed = evaluate_expression(spark, addresses, "string", ipv4_to_long(F.col("x")))
    assert parsed == [0, 2**32 - 1, 0x01020304, None, None, None, None]


def test_split_on_space_drops_trailing_empty_tokens(spark):
    tokens = evaluate_expression(
        spark,
        ["", "  ", " a  b\t ", None],
        "string",
        split_on_space_drop_trailing(F.col("x")),
    )
    assert tokens == [("",), (), ("", "a", "", "b\t"), None]


def test_time_arithmetic_ignores_session_time_zone(spark):
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert evaluate_expression(
            spark, [at(3599.9)], "timestamp", floor_time("x", 3600)
        ) == [at(0)]
    start = int(at(0).timestamp())
    ends = evaluate_expression(
        spark, [at(0), at(1.5)], "timestamp", window_ends("x", 5, 2)
    )
    assert ends == [(start + 2, start + 4), (start + 2, start + 4, start + 6)]


def test_all_finite_rejects_empty_null_and_non_finite_vectors(spark):
    arrays = [
        [1.0, -2.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf, 0.0],
        [math.inf],
    ]
    finite = evaluate_expression(
        spark, arrays, "array<double>", vectors.all_finite("x")
    )
    assert finite == [True] + [False] * 6


@pytest.mark.parametrize("width", [3, vectors.MAX_UNROLLED_TERMS + 5])
def test_vector_arithmetic(spark, width):
    point, other = np.random.default_rng(1).normal(size=(2, width))
    expression = F.array(vectors.dot("x", other), vectors.squared_distance("x", other))
    (result,) = evaluate_expression(
        spark, [point.tolist()], "array<double>", expression
    )
    assert result == pytest.approx((point @ other, ((point - other) ** 2).sum()))


def test_p_values_match_closed_forms(spark):
    closed_forms = {
        1.0: lambda t: 1 - 2 * math.atan(t) / math.pi,
        2.0: lambda t: 1 - t / math.sqrt(2 + t * t),
        1e15: lambda t: math.erfc(t / math.sqrt(2)),
    }
    cases = [(t, dof) for dof in closed_forms for t in (0.0, 0.3, -2.0, 5.5, 4000.0)]
    df = create_local_dataframe(
        spark, [*cases, (None, None)], "t double, freedom double"
    )
    null_row, *results = collect_rows(
        df.withColumn("p", two_sided_p_value("t", "freedom"))
    )
    assert null_row == (None, None, None)
    for t, dof, p_value in results:
        assert p_value == pytest.approx(closed_forms[dof](abs(t)), rel=1e-8, abs=1e-300)


def test_running_aggregates_span_partitions(spark):
    values = random.Random(3).choices(range(-50, 50), k=400)
    df = create_local_dataframe(spark, enumerate(values), "n int, x bigint")
    with scoped_settings(spark, MANY_PARTITIONS):
        running_df = ordering.running_aggregates(
            df, ["n"], total=(F.sum, "x"), top=(F.max, "x")
        )
        assert "SinglePartition" not in executed_plan(running_df)
        result = collect_rows(running_df)
    assert result == list(
        zip(range(400), values, accumulate(values), accumulate(values, max))
    )


def test_sorting_distributes_skewed_value_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "NUMBERS_PER_CHUNK", 7)
    values = [5] * 300 + list(range(-20, 20))
    df = create_local_dataframe(spark, [(value,) for value in values], "x bigint")
    with scoped_settings(spark, MANY_PARTITIONS):
        result = ordering.sorted_positions(df, "x", "place")
        assert collect_rows(result) == list(enumerate(sorted(values)))
        partition_counts = Counter(collect_rows(result.select(F.spark_partition_id())))
    assert max(partition_counts.values()) < len(values) / 3


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_BYTES, 0])
def test_range_lookup_with_overlaps(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(5)
    ranges = [
        (s, s + rng.randrange(-2, 60), f"r{s}") for s in rng.sample(range(-20, 260), 25)
    ]
    ranges_df = create_local_dataframe(
        spark, ranges, "low bigint, high bigint, name string"
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        index = RangeIndex.build(ranges_df, "low", "high", (0, 255), bucket_bits=4)
        joined = index.attach(spark.range(256), "id")
        assert ("BroadcastHashJoin" in executed_plan(joined)) == bool(broadcast_limit)
        result = collect_rows(joined)
    matches = [
        max((r for r in ranges if r[0] <= n <= r[1]), default=[None])
        for n in range(256)
    ]
    assert result == [(n, match[-1]) for n, match in enumerate(matches)]


def test_join_with_aggregate_splits_skewed_partition(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with scoped_settings(spark, skew_join_conf):
        joined = df.join(
            joins.reshuffle_for_skew_join(df.groupBy("key").count()), "key"
        )
        total = joined.selectExpr("sum(count)", "max(id)")
        assert total.collect()[0][0] == 20_000**2 + 40_000
    assert "skew=true" in executed_plan(total)


def test_cached_table_salts_hot_key_and_joins_without_reshuffle(spark):
    count = 240_000
    df = spark.range(count).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    with joins.resident(df, "key", count) as table:
        joined = table.join(
            spark.range(count).selectExpr("id AS key", "id + 1 AS value")
        )
        partition_counts = joined.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.expr("value > key"))
        )
        sizes = [size for _, size in partition_counts.collect()]
        assert "Exchange" not in executed_plan(joined).split("InMemoryTableScan")[0]
    assert sum(sizes) == count and max(sizes) < count / 4


def test_anti_join_preserves_duplicates_and_is_null_safe(spark):
    df = create_local_dataframe(spark, [(1,), (1,), (2,), (2,), (None,)], "x int")
    assert (
        collect_rows(
            joins.anti_join_rows(
                df, create_local_dataframe(spark, [(2,), (None,)], "x int")
            )
        )
        == [(1,)] * 2
    )


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    def split(num_partitions, seed):
        split_col = sampling.weighted_split("id", {"a": 6, "b": 3, "c": 1}, seed)
        return collect_rows(
            spark.range(5000, numPartitions=num_partitions).select("id", split_col)
        )

    assert split(1, seed=1) == split(7, seed=1) != split(7, seed=2)
    sizes = Counter(name for _, name in split(3, seed=1))
    assert sizes == pytest.approx({"a": 3000, "b": 1500, "c": 500}, abs=120)


@pytest.mark.parametrize(
    ("fraction", "replacement"), [(0.1, True), (2.5, True), (0.3, False)]
)
def test_sample_by_fraction(spark, fraction, replacement):
    sample = sampling.sample_fraction(
        spark.range(10_000), "id", fraction, 1, replacement
    )
    draws = [count for _, count in collect_rows(sample)]
    assert sum(draws) == pytest.approx(10_000 * fraction, abs=400 * math.sqrt(fraction))
    assert min(draws) == 1 and (max(draws) > 1) == replacement


def test_large_sampling_fraction_gives_poisson_counts(spark):
    draws = sampling.sample_fraction(spark.range(10_000), "id", 900, 1).toPandas().draws
    assert draws.mean() == pytest.approx(900, abs=1) and draws.var() == pytest.approx(
        900, rel=0.05
    )


def test_exact_samples_have_exact_sizes(spark):
    sizes = {"big": 3000, "thirty": 30, "odd": 31, None: 1}
    strata = [name for name, size in sizes.items() for _ in range(size)]
    df = create_local_dataframe(spark, enumerate(strata), "id bigint, stratum string")
    with scoped_settings(spark, MANY_PARTITIONS):
        stratified_df = sampling.sample_strata_exactly(df, "id", "stratum", 0.1, seed=1)
        totals = collect_rows(stratified_df.groupBy("stratum").sum("draws"))
        unstratified = collect_rows(sampling.sample_exactly(df, "id", 5000, seed=1))
    assert_same_rows(totals, [("big", 300), ("thirty", 3), ("odd", 4), (None, 1)])
    assert sum(draws for *_, draws in unstratified) == 5000
    assert sum(draws for n, _, draws in unstratified if n < 1531) == pytest.approx(
        2500, abs=150
    )


def test_materialized_tables_are_stored_in_shared_folder(spark):
    files = pin(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_drop_materialized_preserves_source_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    tables = spark.read.parquet(str(tmp_path / "given")), pin(spark.range(3))
    drop_materialized(*tables)
    assert [storage.exists(spark, table.inputFiles()[0]) for table in tables] == [
        True,
        False,
    ]
