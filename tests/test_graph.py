"""Test graph algorithms against reference SQL and brute-force implementations."""

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalyard import session
from signalyard.graph import (
    affinity,
    closure,
    components,
    pagerank,
    partitioning,
    power_iteration,
)
from signalyard.graph.propagation import resident_edges
from signalyard.plans import graph as plans
from signalyard.sources.edges import parse_edges, parse_string_edges
from signalyard.sources.local import create_local_dataframe
from signalyard.sources.tables import load
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    finished_tasks,
    number_lines,
    collect_rows,
    parametrize_sql_queries,
    write_table,
)

EDGE_CASE_LINES = [
    "1 2",
    "1 2",
    " 2\t3 x",
    "3  1",
    "2 1",
    "3 4",
    "4 1",
    "5 5",
    "# 6 7",
    "8",
    "9 x",
    "",
]
EDGE_CASE_LINES += [
    "010 11",
    "11 12",
    "12 13",
    "13 14",
    "14 15",
    "1" * 19 + " 2",
    "16 17\r",
]
EDGE_CASE_LINES += [f"100 {leaf}" for leaf in range(101, 115)] + ["101 100", "101 102"]


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("graph")
    vectors = [[0.0, 0.0], [0.0, 0.0], [1.1, 0.0], [1.3, 0.0], [0.0], [0.1], [], None]
    vectors += [[math.nan, 0.0], [None, 0.0]]
    write_table(
        data_dir,
        "embeddings",
        number_lines(vectors),
        "vec_id bigint, embedding array<float>",
    )
    return write_table(data_dir, "edge_lines", number_lines(EDGE_CASE_LINES))


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def collect_edges(spark, data_dir):
    edges = []
    for _, line in collect_rows(load(spark, data_dir, "edge_lines")):
        endpoints = [field for field in line.replace("\t", " ").split(" ") if field][:2]
        if len(endpoints) == 2 and all(
            set(vertex) <= set("0123456789") and len(vertex) <= 18
            for vertex in endpoints
        ):
            edges.append(tuple(map(int, endpoints)))
    return sorted(edges)


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def flood_fill(edges):
    adjacency, labels = build_adjacency(edges), {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (vertex := stack.pop()) not in labels:
                labels[vertex] = root
                stack += adjacency[vertex]
    return sorted(labels.items())


@parametrize_sql_queries(plans)
def test_query_matches_sql(spark, tables, odd_tables, query, sql):
    for data_dir in (tables, odd_tables):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_parse_edges_matches_expected_values(spark, folder):
    lines = create_local_dataframe(
        spark, number_lines(EDGE_CASE_LINES[:19]), "line_no bigint, raw_line string"
    )
    assert collect_rows(parse_edges(lines)) == [
        *[(1, 2), (1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (4, 1), (5, 5)],
        *[(10, 11), (11, 12), (12, 13), (13, 14), (14, 15)],
    ]
    assert collect_rows(
        parse_edges(load(spark, folder, "edge_lines"))
    ) == collect_edges(spark, folder)


def test_pagerank_with_string_ids_matches_expected_values(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    lines = [
        "/a /A",
        " /a\t/A ",
        "/a é/ more",
        "/A /A",
        "é/ /a",
        "lonely",
        "",
        "/start /a",
    ]
    links = parse_string_edges(
        create_local_dataframe(
            spark, number_lines(lines), "line_no bigint, raw_line string"
        )
    )
    prev_ranks = {
        "/a": 0.15 + 0.85 * 2,
        "/A": 0.15 + 0.85 * 1.5,
        "é/": 0.15 + 0.85 * 0.5,
    }
    contribs = {
        "/a": prev_ranks["é/"],
        "/A": prev_ranks["/a"] / 2 + prev_ranks["/A"],
        "é/": prev_ranks["/a"] / 2,
    }
    ranks = dict(collect_rows(pagerank.rank_named_pages(links, iterations=2)))
    assert ranks == pytest.approx(
        {url: 0.15 + 0.85 * total for url, total in contribs.items()}
    )


def test_transitive_closure_writes_each_pair_once(spark, reports):
    reachable_pairs = closure.transitive_closure(
        spark.range(9).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert collect_rows(reachable_pairs) == list(combinations(range(10), 2))
    assert reports("transitive closure") == [{"pairs": 45}]


def test_salting_high_degree_vertex_preserves_ranks(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 8)
    ranks = plans.pagerank_fixed_rounds(spark, odd_tables)
    assert_matches_sql(ranks, odd_tables, plans.PAGERANK_FIXED_ROUNDS_SQL)


@pytest.mark.parametrize(("edges_per_core", "waves"), [(50, 1), (100, 1), (250, 3)])
def test_partition_count_scales_with_edge_count_on_cluster(
    spark, monkeypatch, edges_per_core, waves
):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 100)
    cores = spark.sparkContext.defaultParallelism
    edges = spark.range(cores * edges_per_core).selectExpr(
        "id AS src", "id + 1 AS dst", "1D share"
    )
    with session.scoped_settings(spark, {"spark.sql.shuffle.partitions": 25 * cores}):
        with resident_edges(edges) as matrix:
            assert matrix.rows.rdd.getNumPartitions() == waves * cores


def test_converged_pagerank_matches_linear_system_solution(spark, folder, reports):
    edges = collect_edges(spark, folder)
    ranks = dict(collect_rows(plans.pagerank_converged(spark, folder)))
    vertex_index = {
        vertex: n for n, vertex in enumerate(sorted(build_adjacency(edges)))
    }
    transition_matrix = np.zeros((len(vertex_index), len(vertex_index)))
    for src, dst in edges:
        transition_matrix[vertex_index[dst], vertex_index[src]] += 1
    transition_matrix /= np.maximum(transition_matrix.sum(axis=0), 1)
    expected = np.linalg.solve(
        np.eye(len(vertex_index)) - 0.85 * transition_matrix,
        np.full(len(vertex_index), 0.15),
    )
    assert ranks == pytest.approx(dict(zip(vertex_index, expected)), rel=0.01)
    assert min(ranks.values()) == 0.15
    (metrics,) = reports("pagerank")
    assert (metrics["vertices"], metrics["edges"]) == (len(vertex_index), len(edges))
    assert metrics["change"] <= 0.001


def test_connected_components_match_flood_fill(spark, tables, odd_tables, reports):
    for data_dir in (tables, odd_tables):
        expected = flood_fill(collect_edges(spark, data_dir))
        assert collect_rows(plans.connected_components(spark, data_dir)) == expected
        assert reports("connected components")[-1]["components"] == len(
            {c for _, c in expected}
        )


def test_connected_components_converge_quickly_on_long_chain(spark, reports):
    chain = spark.range(1, 300).selectExpr("id AS src", "id + 1 AS dst")
    assert collect_rows(components.connected_components(chain)) == [
        (n, 1) for n in range(1, 301)
    ]
    assert reports("connected components")[0]["levels"] < 20


def test_power_iteration_clusters_are_ranges_of_smoothed_values(spark, folder, reports):
    adjacency = build_adjacency(
        (a, b) for a, b in collect_edges(spark, folder) if a != b
    )
    values = {vertex: len(neighbours) for vertex, neighbours in adjacency.items()}
    for _ in range(10):
        values = {
            v: np.mean([values[u] for u in neighbours])
            for v, neighbours in adjacency.items()
        }
    clusters = defaultdict(list)
    for vertex, cluster in collect_rows(plans.power_iteration_clusters(spark, folder)):
        clusters[cluster].append(values.pop(vertex))
    assert not values and sorted(clusters) == [0, 1, 2]
    assert all(
        max(clusters[a]) <= min(clusters[b]) + 1e-9 for a, b in pairwise(range(3))
    )
    assert reports("power iteration clusters") == [
        {"sizes": [len(clusters[n]) for n in range(3)]}
    ]


def test_outlier_does_not_cause_empty_clusters(spark):
    pairs = [(1, 2, 1.0), (3, 4, 1.0001), (5, 6, 1e9)]
    affinities = create_local_dataframe(
        spark, pairs, "src bigint, dst bigint, weight double"
    )
    clusters = collect_rows(
        power_iteration.power_iteration_clusters(affinities, 3, iterations=1)
    )
    assert [cluster for _, cluster in clusters] == [0, 0, 1, 1, 2, 2]


def test_affinities_are_exact_across_regions_and_cells(spark):
    rng = random.Random(1)
    points = [[rng.uniform(-4, 4), rng.uniform(-1, 1)] for _ in range(120)] + [
        [0.5, 0.5]
    ] * 60
    df = create_local_dataframe(
        spark, enumerate(points), "id bigint, vector array<double>"
    )
    pairs = affinity.compute_gaussian_affinities(
        df, "id", "vector", floor=0.2, cell_size=15
    )
    all_pairs = [
        (i, j, math.exp(-(math.dist(a, b) ** 2) / 2) / math.sqrt(2 * math.pi))
        for (i, a), (j, b) in combinations(enumerate(points), 2)
    ]
    assert_same_rows(
        collect_rows(pairs), [pair for pair in all_pairs if pair[2] >= 0.2]
    )
    assert "Cartesian" not in executed_plan(
        pairs
    ) and "NestedLoop" not in executed_plan(pairs)


def brute_force_affinities(points, min_affinity):
    ids, vectors = (np.array(column) for column in zip(*points))
    squared_distances = ((vectors[:, None] - vectors) ** 2).sum(axis=2)
    affinities = np.exp(-squared_distances / 2) / math.sqrt(2 * math.pi)
    i, j = np.nonzero((ids[:, None] < ids) & (affinities >= min_affinity))
    return list(zip(ids[i].tolist(), ids[j].tolist(), affinities[i, j].tolist()))


def make_unit_vectors(count):
    vectors = np.random.default_rng(1).normal(size=(count, 16))
    return list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )


@pytest.mark.parametrize(
    ("cell_size", "copies"), [(450, 1), (225, 3), (113, 6), (45, 12)]
)
def test_inseparable_points_have_expected_shuffle_replication_factor(
    spark, cell_size, copies
):
    points = make_unit_vectors(900)
    df = create_local_dataframe(spark, points, "id bigint, vector array<double>")
    pairs = affinity.compute_gaussian_affinities(
        df, "id", "vector", floor=0.2, cell_size=cell_size
    )
    with finished_tasks(spark) as tasks:
        assert_same_rows(collect_rows(pairs), brute_force_affinities(points, 0.2))
    assert (
        sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks)
        == copies * 900
    )


def test_duplicate_vectors_produce_bounded_tiles_and_balanced_partitions(spark):
    points = spark.range(9000).selectExpr("id", "array(1D) AS vector", "1 AS length")
    tiles = affinity._assign_tiles(
        affinity._assign_regions_and_borders(points, np.ones((1, 1)), 1.2),
        max_points=500,
    )
    sizes = (
        tiles.groupBy("tile", F.spark_partition_id().alias("part")).count().toPandas()
    )
    assert sizes["count"].max() <= 1000
    assert sizes["part"].value_counts().max() == math.ceil(
        len(sizes) / session.task_count(spark)
    )


def test_affinities_handle_edge_cases_and_duplicate_ids(spark):
    schema = "id bigint, vector array<double>"
    points = make_unit_vectors(60)
    points += [*points[:10], (60, points[0][1])]
    points_1d = [(61, [0.0]), (62, [0.5]), (63, [9.0])]
    invalid_points = enumerate([None, [], [None], [math.nan], [math.inf]], start=64)
    df = create_local_dataframe(spark, [*points, *points_1d, *invalid_points], schema)
    pairs = affinity.compute_gaussian_affinities(
        df, "id", "vector", floor=0.2, cell_size=8
    )
    expected = brute_force_affinities(points, 0.2) + brute_force_affinities(
        points_1d, 0.2
    )
    assert_same_rows(collect_rows(pairs), expected)
    empty_df = create_local_dataframe(spark, [], schema)
    assert (
        collect_rows(
            affinity.compute_gaussian_affinities(empty_df, "id", "vector", floor=0.2)
        )
        == []
    )


def test_distant_clusters_are_never_paired(spark):
    centroids = 9 * np.eye(6)[1:]
    vectors = centroids.repeat(20, axis=0) + np.random.default_rng(1).normal(
        0, 0.2, (100, 6)
    )
    rows = [(n, vector, 6) for n, vector in enumerate(vectors.tolist())]
    points = create_local_dataframe(
        spark, rows, "id bigint, vector array<double>, length int"
    )
    tiles = affinity._assign_tiles(
        affinity._assign_regions_and_borders(points, centroids, reach=1.2),
        max_points=20,
    )
    assert collect_rows(tiles.select("id")) == [(n,) for n in range(100)]


def test_every_strategy_assigns_each_edge_to_one_partition(spark, folder):
    edges = collect_edges(spark, folder)
    totals = (
        plans.edge_partition_sizes(spark, folder).groupBy("strategy").sum("edge_count")
    )
    assert dict(collect_rows(totals)) == dict.fromkeys(
        partitioning.STRATEGIES, len(edges)
    )
    grid = partitioning.partition_edges(
        parse_edges(load(spark, folder, "edge_lines")), "grid", 9
    )
    assignments = collect_rows(grid.withColumn("part", F.spark_partition_id()))
    assert [row[:2] for row in assignments] == edges
    partitions_by_vertex = defaultdict(set)
    for src, dst, partition_id in assignments:
        partitions_by_vertex[src].add(partition_id)
        partitions_by_vertex[dst].add(partition_id)
    assert max(map(len, partitions_by_vertex.values())) <= 5
