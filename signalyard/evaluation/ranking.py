"""Ranking metrics that compare recommendations with each user's relevant items."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.numbers import safe_divide
from signalyard.operators.joins import reshuffle_for_skew_join


def _relevance_at_rank(place: int) -> Column:
    return F.array_contains("places", place).cast("int")


def _precision_at_k(k: int) -> Column:
    return sum(map(_relevance_at_rank, range(1, k + 1))) / k


def _ndcg_at_k(k: int) -> Column:
    discounts = [1 / math.log2(rank + 1) for rank in range(1, k + 1)]
    idcg = F.lit([0.0, *accumulate(discounts)])[
        F.least("relevant", F.lit(k)).cast("int")
    ]
    return safe_divide(
        sum(
            _relevance_at_rank(rank) * discount
            for rank, discount in enumerate(discounts, 1)
        ),
        idcg,
    )


def _average_precision() -> Column:
    precisions = F.transform("places", lambda rank, i: (i + 1) / rank)
    return safe_divide(
        F.aggregate(precisions, F.lit(0.0), lambda acc, x: acc + x), "relevant"
    )


def compute_ranking_metrics(
    rankings: DataFrame,
    relevant_items: DataFrame,
    length: int,
    cutoffs: Sequence[int] = (1, 3, 5),
) -> DataFrame:
    """Compute mean precision and NDCG at each cutoff, and mean average precision at ``length``.

    ``rankings`` has ``user_id`` and the ranked ``items``; ``relevant_items`` has ``user_id`` and
    ``item``. Users with no relevant items score 0. Relevant items are counted, never collected
    into an array; only the ranks of hits are collected, at most ``length`` per user.
    """
    rankings = rankings.select("user_id", "items")
    rank = F.array_position("items", F.col("item"))
    # An inner join lets Spark split skewed user_id partitions; the union restores unmatched users.
    joined = (
        relevant_items.select("user_id", "item")
        .distinct()
        .join(reshuffle_for_skew_join(rankings), "user_id")
    )
    per_user = (
        joined.unionByName(rankings, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.count("item").alias("relevant"),
            F.sort_array(F.collect_set(F.when(rank.between(1, length), rank))).alias(
                "places"
            ),
        )
    )
    metrics = [
        *(("precision", k, _precision_at_k(k)) for k in cutoffs),
        *(("ndcg", k, _ndcg_at_k(k)) for k in cutoffs),
        ("map", length, _average_precision()),
    ]
    means = (
        F.struct(
            F.lit(name).alias("metric"),
            F.lit(k).alias("cutoff"),
            F.avg(expr).alias("score"),
        )
        for name, k, expr in metrics
    )
    return per_user.select(F.array(*means).alias("means")).select(F.inline("means"))
