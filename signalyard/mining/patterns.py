"""Frequent itemsets, association rules and sequential patterns."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.operators.joins import lookup_side
from signalyard.reporting import report
from signalyard.sources.local import create_local_dataframe
from signalyard.workspace import cached, pin, materialize_with_metrics


def min_support_count(support: float, total: int) -> int:
    """Return ``ceil(support * total)``, computed without floating-point error."""
    if not 0 < support <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    return math.ceil(Fraction(str(support)) * total)


def _count_to_support(count: int, total: int) -> float:
    """Return a support for which Spark's ``ceil(support * total)`` is exactly ``count``."""
    return (count - 0.5) / total


def frequent_itemsets(transactions: DataFrame, min_share: float) -> DataFrame:
    """Mine frequent itemsets with FP-Growth, returning sorted ``items`` and their ``frequency``.

    Each input row must hold distinct ``items``. Empty transactions count toward the total.
    """
    with cached(transactions.select("items")) as baskets_df:
        total = baskets_df.count()
        if total:
            fp_growth = FPGrowth(
                minSupport=_count_to_support(min_support_count(min_share, total), total)
            )
            frequent_df = fp_growth.fit(baskets_df).freqItemsets
        else:
            frequent_df = baskets_df.withColumn("freq", F.lit(0).cast("bigint"))
        itemsets_df, metrics = materialize_with_metrics(
            frequent_df.select(
                F.sort_array("items").alias("items"), F.col("freq").alias("frequency")
            ),
            frequent_sets=F.count("*"),
        )
    report("frequent item sets", transactions=total, **metrics)
    return itemsets_df


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Return the ``antecedent`` -> single ``consequent`` rules that meet ``min_confidence``."""
    antecedents_df = itemsets.select(
        F.col("items").alias("antecedent"), F.col("frequency").alias("base")
    )
    return (
        itemsets.where(F.size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
        .join(antecedents_df, "antecedent")
        .selectExpr(
            "antecedent", "consequent", "frequency", "frequency / base AS confidence"
        )
        .where(F.col("confidence") >= min_confidence)
    )


def sequential_patterns(
    events: DataFrame, min_share: float, max_items: int
) -> DataFrame:
    """Mine sequential patterns with PrefixSpan, returning each ``pattern`` and its ``frequency``.

    ``events`` must have ``sequence_id``, ``step`` and ``item``. Infrequent items are filtered out
    before sequences are assembled, so even a web crawler's sequence is bounded by its number of
    steps times the small number of frequent items.
    """
    deduplicated_df = pin(events.select("sequence_id", "step", "item").distinct())
    min_count = min_support_count(
        min_share, deduplicated_df.select("sequence_id").distinct().count()
    )
    frequent_items_df = (
        deduplicated_df.groupBy("item")
        .agg(F.count_distinct("sequence_id").alias("holders"))
        .where(F.col("holders") >= min_count)
    )
    sequences_df, metrics = materialize_with_metrics(
        deduplicated_df.join(lookup_side(frequent_items_df), "item", "left_semi")
        .groupBy("sequence_id", "step")
        .agg(F.collect_list("item").alias("items"))
        .groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("step", "items")))["items"].alias(
                "sequence"
            )
        ),
        count=F.count("*"),
    )
    if not metrics["count"]:
        pattern_type = dict(sequences_df.dtypes)["sequence"]
        return create_local_dataframe(
            events.sparkSession, [], f"pattern {pattern_type}, frequency bigint"
        )
    prefix_span = PrefixSpan(
        minSupport=_count_to_support(min_count, metrics["count"]),
        maxPatternLength=max_items,
    )
    return prefix_span.findFrequentSequentialPatterns(sequences_df).select(
        F.transform("sequence", lambda items: F.sort_array(items)).alias("pattern"),
        F.col("freq").alias("frequency"),
    )
