"""Test Poisson resampling against the theoretical distribution and the target source weights."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalyard.llm import queries
from signalyard.llm.mixing import mix_sources, poisson_quantile
from signalyard.sources.local import create_local_dataframe
from signalyard.sources.tables import load
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    source_expr = (
        "CASE WHEN id < 8100 THEN 'web' WHEN id < 9000 THEN 'books' END AS source"
    )
    return spark.range(9100).selectExpr(
        "id AS doc_id", "string(id) AS text", source_expr
    )


def inverse_cdf(probability: float, mean: float) -> int:
    count, cdf = 0, math.exp(-mean)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_poisson_quantile_matches_inverse_cdf(spark):
    probabilities = [1e-9, 0.01, 0.3, 0.5, 0.9, 1 - 1e-7]
    means = [0.0, 0.01, 1.0, 7.5, 90.0, 5000.0]
    cases = [(probability, mean) for probability in probabilities for mean in means]
    df = create_local_dataframe(spark, cases, "uniform double, mean double")
    counts = df.withColumn("count", poisson_quantile(F.col("uniform"), F.col("mean")))
    assert collect_rows(counts) == [(*case, inverse_cdf(*case)) for case in cases]


def test_source_proportions_match_weights_and_counts_are_poisson(skewed):
    mix = mix_sources(
        skewed, {"web": 5, "books": 4, None: 1, "absent": 9}, epochs=2
    ).toPandas()
    proportions = mix.source.fillna("none").value_counts() / 18_200
    assert proportions.to_dict() == pytest.approx(
        {"web": 0.5, "books": 0.4, "none": 0.1}, abs=0.02
    )
    counts = np.bincount(mix.doc_id, minlength=9100)[:8100]
    assert [counts.mean(), counts.var()] == pytest.approx([9100 / 8100] * 2, rel=0.06)
    assert (
        mix.groupby("doc_id").replica.max() + 1 == mix.groupby("doc_id").size()
    ).all()
    assert (
        mix.position.is_monotonic_increasing
        and abs(mix.doc_id.corr(mix.position)) < 0.03
    )


def test_temperature_sampling_rebalances_sources_regardless_of_partitioning(skewed):
    size = F.when(F.col("source") == "books", 9).otherwise(1)
    mixes = [
        mix_sources(docs, size=size).collect()
        for docs in (skewed, skewed.repartition(5))
    ]
    assert mixes[0] == mixes[1]
    rates = {row.source: row.rate for row in mixes[0]}
    scale = 16_300 / 190
    assert rates == pytest.approx(
        {"web": scale / 90, "books": scale / 90, None: scale / 10}
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (1, "", "a", 0),
        (2, "x" * 10**6, "a", -3),
        (3, "t", "b", 1),
    ]
    docs = create_local_dataframe(
        spark, rows + rows[-1:], "doc_id bigint, text string, source string, n int"
    )
    mix = mix_sources(
        with_conflicting_columns(docs, "rate", "replica", "position"),
        epochs=9,
        size=F.col("n"),
    )
    assert_conflicting_columns_preserved(mix)
    replica_counts = Counter(collect_rows(mix.select("doc_id", "replica")))
    assert {(doc_id, n) for (doc_id, _), n in replica_counts.items()} == {
        (None, 1),
        (1, 1),
        (2, 1),
        (3, 2),
    }
    assert mix_sources(docs.limit(0)).count() == mix_sources(docs, {}).count() == 0
    with pytest.raises(ValueError):
        mix_sources(docs, {"a": -1})


def test_query_preserves_approximate_row_count_without_python_udfs(spark, tables):
    mix = queries.source_mix(spark, tables)
    assert mix.count() == pytest.approx(
        load(spark, tables, "documents").count(), rel=0.1
    )
    assert "Python" not in executed_plan(
        mix
    ) and "SinglePartition" not in executed_plan(mix)
