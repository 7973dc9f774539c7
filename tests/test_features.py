"""Test feature queries against reference SQL and their definitions. All texts are synthetic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from signalyard.features import numeric, text
from signalyard.features.categories import CategoryIndex
from signalyard.plans import features as plans
from signalyard.sources.local import create_local_dataframe
from tests.points import collect_sorted_columns, write_edge_case_points
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    executed_plan,
    number_lines,
    collect_rows,
    parametrize_sql_queries,
    write_table,
)

TEXTS = [
    "The cat  THE\tcat\x0bsat",
    "the cat É é é",
    "a_b-c d'e",
    "",
    None,
    " \n",
    "é",
]


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("features")
    posts = [(n, at(n), "chat", 1, body) for n, body in number_lines(TEXTS)]
    write_table(data_dir, "posts", posts + posts[:2])
    write_table(
        data_dir,
        "documents",
        number_lines(TEXTS + TEXTS[:1]),
        "doc_id bigint, text string",
    )
    return write_edge_case_points(data_dir)


@parametrize_sql_queries(plans)
def test_query_matches_sql(spark, tables, odd_tables, query, sql):
    for data_dir in (tables, odd_tables):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_term_counts_avoid_shuffle(spark, odd_tables):
    assert "Exchange" not in executed_plan(
        plans.vocabulary_term_counts(spark, odd_tables)
    )


def test_oversized_vocabulary_falls_back_to_join(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(text, "MAX_SHARED_VOCABULARY_BYTES", 0)
    counts = plans.vocabulary_term_counts(spark, odd_tables)
    assert "Join" in executed_plan(counts)
    assert_matches_sql(counts, odd_tables, plans.VOCABULARY_TERM_COUNTS_SQL)


def test_custom_vocabulary_is_used_unchanged(spark, odd_tables):
    terms = [(1, "cat"), (0, "unseen"), (2, "d'e")]
    vocabulary = create_local_dataframe(spark, terms, "term_index int, word string")
    counts = collect_rows(plans.vocabulary_term_counts(spark, odd_tables, vocabulary))
    assert counts[:3] == [(1, (1,), (2,)), (2, (), ()), (3, (2,), (1,))]


@pytest.mark.parametrize("buckets", [3, 1000])
def test_hashed_tf_idf_matches_definition(spark, buckets):
    documents = create_local_dataframe(
        spark, number_lines(TEXTS), "id bigint, body string"
    )
    result = collect_rows(text.compute_hashed_tf_idf(documents, "id", "body", buckets))
    bucket_by_word = {word: bucket for _, word, _, bucket, _, _ in result}
    word_counts_by_doc = {
        doc_id: Counter(map(bytes.decode, (body or "").lower().encode().split()))
        for doc_id, body in number_lines(TEXTS)
    }
    tf_by_bucket = defaultdict(Counter)
    for doc_id, counts in word_counts_by_doc.items():
        for word, count in counts.items():
            tf_by_bucket[bucket_by_word[word]][doc_id] += count
    expected = []
    for doc_id, counts in word_counts_by_doc.items():
        for word, count in counts.items():
            bucket = bucket_by_word[word]
            idf = math.log((len(TEXTS) + 1) / (len(tf_by_bucket[bucket]) + 1))
            expected.append(
                (doc_id, word, count, bucket, idf, idf * tf_by_bucket[bucket][doc_id])
            )
    assert_same_rows(result, expected)


def test_hashed_tf_idf_balances_buckets_and_deduplicates_posts(spark, tables):
    rows = collect_rows(
        plans.hashed_tf_idf(spark, tables).select("post_id", "word", "bucket")
    )
    assert len(rows) == len(set(rows))
    sizes = Counter(bucket for _, bucket in {row[1:] for row in rows})
    assert (
        set(sizes) <= set(range(1000))
        and max(sizes.values()) <= 10 + sizes.total() / 100
    )


def test_quantile_buckets_are_monotonic_and_evenly_sized(spark, tables, odd_tables):
    for data_dir in (tables, odd_tables):
        result = collect_sorted_columns(
            plans.quantile_buckets(spark, data_dir).select("real_label", "bucket")
        )
        assert (
            np.isfinite(result["real_label"]).all()
            and (np.diff(result["bucket"]) >= 0).all()
        )
        proportions = np.bincount(result["bucket"]) / len(result["bucket"])
        assert proportions == pytest.approx([1 / 3] * 3, abs=0.01)


def test_one_hot_can_keep_last_category_and_returns_null_for_unseen_values(spark):
    index = CategoryIndex.fit(
        create_local_dataframe(spark, ["b", "b", "a"], "kind string"), "kind"
    )
    encoded = index.encode(
        create_local_dataframe(spark, ["a", "b", "c"], "kind string"), "kind", "number"
    )
    vectors = encoded.select("kind", index.one_hot("number", drop_last=False))
    assert collect_rows(vectors) == [("a", (0.0, 1.0)), ("b", (1.0, 0.0)), ("c", None)]


def test_inverse_cosine_transform_restores_features(spark):
    points = create_local_dataframe(
        spark, [([1.0, -2.0, 0.5, 4.0],)], "features array<double>"
    )
    spectrum = numeric.with_cosine_transform(points).selectExpr(
        "coefficients AS features"
    )
    restored = numeric.with_cosine_transform(spectrum, inverse=True).select(
        "coefficients"
    )
    assert_same_rows(collect_rows(restored), collect_rows(points))


@pytest.mark.parametrize(
    "query", [plans.feature_scaling, plans.categorical_feature_index]
)
def test_no_valid_points_returns_empty_result_with_same_schema(
    spark, tables, tmp_path, query
):
    data_dir = write_table(tmp_path, "labeled_points", [(1, at(0), [1.0])])
    result = query(spark, data_dir)
    assert result.collect() == [] and result.dtypes == query(spark, tables).dtypes


def test_tokens_and_bigrams_match_expected_values(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "posts", [(1, at(0), "t", 1, " The cat's\tTHE É-a_b")] * 2
    )
    words = ("the", "cat's", "the", "é-a_b")
    bigrams = ("the cat's", "cat's the", "the é-a_b")
    assert collect_rows(plans.tokens_and_bigrams(spark, data_dir)) == [
        (1, words, ("the", "cat", "s", "the", "a_b"), ("cat's", "é-a_b"), bigrams)
    ]
    documents = create_local_dataframe(spark, [(1, "a b;;C")], "id int, text string")
    tokens = text.tokenize(documents, "id", "text", token_separator=";").first()
    assert tokens.plain_tokens == ["a b", "c"]
