"""Tests for pattern mining, column statistics and decompositions. Posts and views are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest

from signalyard.mining import matrices, patterns, similarity
from signalyard.plans import mining as plans
from signalyard.sources.libsvm import load_sparse_points
from signalyard.sources.local import create_local_dataframe
from tests.points import (
    collect_sorted_columns,
    load_sparse_as_dense,
    usable,
    write_edge_case_points,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    number_lines,
    collect_rows,
    parametrize_sql_queries,
    write_table,
)

BODIES = [
    "a b c",
    "b a a",
    "c  b a",
    "a b",
    "a B\tc",
    "",
    "",
    None,
    "～ \U0001f600",
    "c",
]


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("mining")
    posts = [(n, at(n), "chat", 1, body) for n, body in number_lines(BODIES)]
    write_table(folder, "posts", [*posts, posts[-2]])
    return write_edge_case_points(folder)


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@parametrize_sql_queries(plans)
def test_query_matches_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), folder, sql)


def test_min_support_count_avoids_floating_point_error():
    assert 0.07 * 100 > 7 and patterns.min_support_count(0.07, 100) == 7


def enumerate_sequential_patterns(visits: set[tuple[int, str]]) -> set[tuple]:
    return {
        tuple(
            tuple(url for _, url in itemset)
            for _, itemset in groupby(subset, key=lambda v: v[0])
        )
        for size in range(1, 6)
        for subset in combinations(sorted(visits), size)
    }


def test_sequential_patterns_match_brute_force_enumeration(spark, tmp_path):
    rng = random.Random(1)
    views = [(0, at(0), "/\tbroken")]
    visits_by_user = defaultdict(set)
    for user in range(12):
        for _ in range(14 if user > 1 else 1):
            second = rng.uniform(0, 240)
            url = (
                rng.choice(["/", "/", "/", "/A", "/a", "", f"/{user}"])
                if user
                else "/rare"
            )
            views.append((len(views), at(second), f"{url}\t200\t1\t{user:03d}"))
            visits_by_user[user].add((second // 60, url))
    support = Counter(
        pattern
        for visits in visits_by_user.values()
        for pattern in enumerate_sequential_patterns(visits)
    )
    expected = sorted(
        (pattern, count) for pattern, count in support.items() if count >= 6
    )
    folder = write_table(tmp_path, "page_views", views + views[:9])
    assert collect_rows(plans.sequential_patterns(spark, folder)) == expected
    assert max(sum(map(len, pattern)) for pattern, _ in expected) >= 4


def test_chi_square_selection_writes_selected_columns(spark, odd_tables, reports):
    selected = plans.chi_square_selection(spark, odd_tables, count=2).where("selected")
    indices = collect_sorted_columns(selected)["column_index"]
    reduced = collect_sorted_columns(
        spark.read.parquet(reports("selected columns")[0]["reduced_points"])
    )
    assert (
        reduced["features"] == load_sparse_as_dense(odd_tables)[0][:, indices - 1]
    ).all()


def pairwise_cosine_similarities(matrix: np.ndarray) -> list[tuple]:
    is_nonzero = (matrix != 0).astype(float)
    norms = np.linalg.norm(matrix, axis=0)
    gram = matrix.T @ matrix
    cooccurring_pairs = np.argwhere(np.triu(is_nonzero.T @ is_nonzero, 1)).tolist()
    return [
        (i + 1, j + 1, float(gram[i, j] / norms[i] / norms[j]))
        for i, j in cooccurring_pairs
    ]


def test_column_similarities_match_numpy(spark, folder, reports):
    pairs = collect_rows(plans.column_similarities(spark, folder))
    assert_same_rows(
        [pair[:3] for pair in pairs],
        pairwise_cosine_similarities(load_sparse_as_dense(folder)[0]),
    )
    exact, estimates = np.array(pairs)[:, 2:].T
    errors = abs(estimates - exact)
    assert errors.mean() <= 0.03 and (errors / exact)[exact >= 0.1].mean() <= 0.2
    assert reports("column similarities") == [
        {"mean_absolute_error": pytest.approx(errors.mean())}
    ]


def test_exact_similarities_on_wide_matrix(spark):
    rng = np.random.default_rng(2)
    matrix = rng.integers(1, 9, (40, 3000)) * (rng.random((40, 3000)) < 0.01)
    lines = [
        " ".join(["0", *(f"{i}:{x}" for i, x in enumerate(row, 1) if x)])
        for row in matrix
    ]
    lines_df = create_local_dataframe(
        spark, number_lines(lines), "point_id bigint, line string"
    ).coalesce(1)
    pairs = similarity.exact_similarities(load_sparse_points(lines_df, "line"))
    assert_same_rows(collect_rows(pairs), pairwise_cosine_similarities(matrix))


def test_principal_components_are_eigenvectors(spark, folder):
    covariance = np.cov(usable(folder)["features"].T)
    result = collect_sorted_columns(plans.principal_components(spark, folder))
    components = result["direction"]
    variances = result["variance"]
    assert components @ components.T == pytest.approx(np.eye(10), abs=1e-9)
    assert components @ covariance @ components.T == pytest.approx(
        np.diag(variances), abs=1e-9
    )
    assert (np.diff(variances) <= 0).all()


def test_pca_projects_onto_top_components_without_centring(spark, folder):
    features = usable(folder)["features"]
    expected = features @ np.linalg.eigh(np.cov(features.T)).eigenvectors[:, :-4:-1]
    result = collect_sorted_columns(plans.pca_projection(spark, folder))
    signs = np.sign((result["projected"] * expected).sum(axis=0))
    assert result["projected"] == pytest.approx(expected * signs, abs=1e-8)
    assert result["projected_length"] == pytest.approx(np.linalg.norm(expected, axis=1))


def test_singular_values(spark, folder):
    expected = np.linalg.svd(usable(folder)["features"], compute_uv=False)
    result = collect_sorted_columns(plans.singular_values(spark, folder))
    assert result["singular_value"] == pytest.approx(expected)


def test_single_row_has_one_nonzero_singular_value_and_no_components(spark):
    point = create_local_dataframe(spark, [([3.0, 4.0],)], "features array<double>")
    assert_same_rows(
        collect_rows(matrices.singular_values(point, 2)), [(1, 5.0), (2, 0.0)]
    )
    assert matrices.principal_components(point, 2).isEmpty()


def test_pca_is_numerically_stable_with_large_offset(spark):
    points = create_local_dataframe(
        spark, [([1e9 + n, 1e9],) for n in (0, 1, 2)], "features array<double>"
    )
    assert collect_sorted_columns(matrices.principal_components(points, 2))[
        "variance"
    ].tolist() == [1, 0]


def test_association_rules_match_expected_values(spark, tmp_path):
    bodies = ["a b c", "c  b a a", "a b", "b a", "a", "b", "b", "x y", "", "", None]
    folder = write_table(
        tmp_path, "posts", [(n, at(0), "t", 1, b) for n, b in enumerate(bodies)]
    )
    assert collect_rows(plans.association_rules(spark, folder)) == [
        ("a", "b", 4, 0.8),
        ("a c", "b", 2, 1.0),
        ("b c", "a", 2, 1.0),
        ("c", "a", 2, 1.0),
        ("c", "b", 2, 1.0),
    ]
