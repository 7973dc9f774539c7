"""Test impact-ordered top-k search against brute-force inner product search."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalyard.llm import queries
from signalyard.llm.impact_shard import Shard
from signalyard.llm.top_k import ImpactIndex
from signalyard.sources.local import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, executed_plan, collect_rows, write_table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"
COMPONENTS = (
    st.integers(-2, 2) | st.integers(-300, 300) | st.integers(-(2**63), 2**63 - 1)
)


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    def score(left: list[int], right: list[int]) -> int:
        return min(max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1)

    results = []
    for query_id, query in query_rows:
        scored = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return results


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(*[COMPONENTS] * 3), min_size=1, max_size=25), st.integers(1, 4)
)
def test_shard_search_is_exact_across_int64_range(vectors, k):
    rows = list(enumerate(vectors))
    matrix = np.array(vectors)
    non_self_mask = ~np.eye(len(rows), dtype=bool)
    results = Shard.build(np.arange(len(rows)), matrix).search(matrix, non_self_mask, k)
    assert list(zip(*results)) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, rows, k)
    ]


def test_postings_scan_terminates_early_for_heavy_tailed_vectors():
    matrix = (np.random.default_rng(1).laplace(size=(3000, 32)) ** 3 * 20).clip(
        -3000, 3000
    )
    shard = Shard.build(np.arange(3000), matrix.astype(np.int64))
    assert (np.diff(np.abs(shard.impacts)) <= 0).all()
    candidate_mask, skipped_postings = shard.possible_members(
        shard.vectors[:20], np.ones((3000, 20), bool), 5
    )
    assert (
        skipped_postings > sum(map(len, shard.postings)) / 3
        and candidate_mask.mean() < 0.05
    )


@pytest.mark.parametrize("components", [2**19, 32 * 40])
def test_search_across_shards_and_blocks_with_duplicate_vectors(
    spark, tmp_path, components
):
    vectors = np.random.default_rng(2).integers(-200, 200, (300, 8))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = create_local_dataframe(spark, rows, VECTORS_SCHEMA)
    ImpactIndex.build(vectors_df, components).shards.write.parquet(
        str(tmp_path / "index")
    )
    index = ImpactIndex(spark.read.parquet(str(tmp_path / "index")))
    result_df = index.search(vectors_df.where("vec_id < 100"), 5, components=components)
    assert collect_rows(result_df) == brute_force_top_k(rows, rows[:100], 5)
    assert "Cartesian" not in executed_plan(
        result_df
    ) and "NestedLoop" not in executed_plan(result_df)


def test_handles_edge_cases(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [0, 0, 0]),
        (5, [-1, 1, 7] + [1] * 5000),
    ]
    rows = [*valid_rows, valid_rows[0], (None, [9, 9]), (6, None), (7, [None, 9])]
    vectors_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, VECTORS_SCHEMA), "shard", "score", "rank"
    )
    index = ImpactIndex.build(vectors_df)
    assert collect_rows(index.search(vectors_df, 9)) == brute_force_top_k(
        valid_rows, valid_rows, 9
    )
    assert collect_rows(
        index.search(vectors_df.where("vec_id = 2"), 1, exclude_self=False)
    ) == [(2, 1, 2, 9)]
    assert index.search(vectors_df.limit(0), 1).collect() == []
    assert ImpactIndex.build(vectors_df.limit(0)).search(vectors_df, 1).collect() == []


def test_query_matches_sql(spark, tables, tmp_path):
    vectors = [[0.5, -0.001], [0.5, -0.001], [-3.0, 1e4], [0.0, 0.0], None]
    vectors += [[math.nan, 1.0], [math.inf, 1.0], [None, 1.0]]
    rows = [(50 * n - 50, vector) for n, vector in enumerate(vectors)]
    edge_case_dir = write_table(
        tmp_path, "embeddings", rows, "vec_id bigint, embedding array<float>"
    )
    for table_dir in (tables, edge_case_dir):
        result_df = queries.top_inner_products(spark, table_dir)
        assert_matches_sql(result_df, table_dir, queries.TOP_INNER_PRODUCTS_SQL)
