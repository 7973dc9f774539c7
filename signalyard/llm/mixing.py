"""Mix sources to target weights by Poisson replication.

A source's sampling rate is its target size divided by its input size. Each document's replica count
is Poisson-distributed with that mean. Sampling is hash-based, so task retries and reruns produce
the same mix. Rows are grouped by source only to sum their sizes, so source skew adds no cost.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.numbers import deterministic_uniform
from signalyard.llm.rows import unique_column_name, with_struct_fields
from signalyard.operators.joins import lookup_side_with_metrics
from signalyard.operators.ordering import explode_ranges
from signalyard.operators.sampling import SEED
from signalyard.reporting import report
from signalyard.session import task_count

MAX_RATE_WITHOUT_REPARTITION = 16

# Beyond this distance from the mean, the tail probability is negligible at double precision.
_TAIL_STDDEVS = 9
_SMALL_MEAN_MARGIN = 20


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``uniform``.

    Probabilities are relative to that of the lowest count considered, to avoid underflow.
    """
    tail_width = _TAIL_STDDEVS * F.sqrt(mean)
    min_count = F.greatest(F.floor(mean - tail_width), F.lit(0))
    counts = F.sequence(min_count + 1, F.ceil(mean + tail_width) + _SMALL_MEAN_MARGIN)

    def make_state(count: Column, probability: Column, remaining: Column) -> Column:
        return F.struct(
            count.alias("count"), probability.alias("chance"), remaining.alias("left")
        )

    def advance(acc: Column, count: Column) -> Column:
        probability = acc["chance"] * mean / count
        return make_state(count, probability, acc["left"] - probability)

    total_mass = -F.aggregate(
        counts, make_state(min_count, F.lit(1.0), F.lit(-1.0)), advance
    )["left"]
    return F.aggregate(
        counts,
        make_state(min_count, F.lit(1.0), uniform * total_mass - 1),
        lambda acc, count: F.when(acc["left"] < 0, acc).otherwise(advance(acc, count)),
    )["count"]


def _lookup_source_weight(
    source: Column, weights: Mapping[str | None, float]
) -> Column:
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    entries = [
        (name, float(weight)) for name, weight in weights.items() if name is not None
    ]
    weight_map = F.create_map(*(F.lit(part) for entry in entries for part in entry))
    source_weight = F.try_element_at(weight_map.cast("map<string, double>"), source)
    return F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
        F.nvl(source_weight, F.lit(0.0))
    )


def _with_sampling_rates(
    docs: DataFrame,
    size: Column,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> tuple[DataFrame, float]:
    """Return the documents with their source's sampling ``rate``, along with the maximum rate."""
    join_key = F.struct(F.col("source").cast("string").alias("name"))
    source_sizes = docs.groupBy(join_key.alias("key")).agg(
        F.sum(size.cast("double")).alias("size")
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(F.col("key.name"), weights)
    )
    source_col = unique_column_name(docs, "_source")
    source = F.col(source_col)
    sources, metrics = lookup_side_with_metrics(
        source_sizes.select(
            F.struct("key", "size", weight.alias("weight")).alias(source_col)
        ),
        sources=F.count("*"),
        size=F.sum(source["size"]),
        weight=F.sum(source["weight"]),
        top_ratio=F.max(source["weight"] / source["size"]),
    )
    report("source mix", **metrics)
    scale = epochs * metrics["size"] / metrics["weight"] if metrics["weight"] else 0.0
    rate = scale * source["weight"] / source["size"]
    docs_with_rates = (
        docs.join(sources, join_key == source["key"])
        .withColumn("rate", rate)
        .drop(source_col)
    )
    return docs_with_rates, scale * (metrics["top_ratio"] or 0)


def _replicate_rows(docs: DataFrame, count: Column, max_rate: float) -> DataFrame:
    """Repeat each row ``count`` times, numbering the copies in ``replica``.

    A small, heavily weighted source occupies few partitions, so it is repartitioned before the
    explode to avoid skew.
    """
    last_col = unique_column_name(docs, "_last")
    first, last = F.lit(0), F.col(last_col)
    sampled = with_struct_fields(docs, F.struct((count - 1).alias(last_col))).where(
        last >= first
    )
    is_high_rate = (
        F.col("rate") > MAX_RATE_WITHOUT_REPARTITION
        if max_rate > MAX_RATE_WITHOUT_REPARTITION
        else F.lit(False)
    )
    local_replicas = sampled.where(~is_high_rate).withColumn(
        "replica", F.explode(F.sequence(first, last))
    )
    return local_replicas.union(
        explode_ranges(sampled.where(is_high_rate), first, last, "replica")
    ).drop(last_col)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Resample documents to give each ``source`` its target share, in a global random order.

    Shares follow ``weights``, normalized over the sources present; unlisted sources are dropped.
    Without weights, shares are proportional to source size raised to ``1 / temperature``. A source's
    size is the sum of ``size`` (such as a token count), or its document count by default. The
    expected output size is ``epochs`` times the input size.

    Adds ``rate``, ``replica`` (zero-based) and ``position``, a sort key in [0, 1) that orders rows
    within and across partitions.

    A null source is treated as its own source, and sizes that are null or below 1 count as 1. Rows
    with null ids or null, empty or long texts are sampled normally; rows with the same id and text
    get the same random values. The result is empty if the input is empty or no source has a
    positive weight.
    """
    if temperature <= 0 or epochs < 0:
        raise ValueError("the temperature must be positive and the epochs not negative")
    doc_size = F.lit(1) if size is None else F.greatest(size, F.lit(1))
    hash_col = unique_column_name(docs, "_identity")
    docs_with_rates, max_rate = _with_sampling_rates(
        docs, doc_size, weights, temperature, epochs
    )
    count = poisson_quantile(deterministic_uniform(seed, hash_col), F.col("rate"))
    replicas = (
        _replicate_rows(
            docs_with_rates.withColumn(hash_col, F.xxhash64("doc_id", "text")),
            count,
            max_rate,
        )
        .withColumn("position", deterministic_uniform(seed, hash_col, "replica"))
        .drop(hash_col)
    )
    # Positions are uniform, so partition bounds are known without a global sort's sampling pass.
    num_partitions = task_count(docs.sparkSession)
    partition_id = F.floor(F.col("position") * num_partitions).cast("int")
    return replicas.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "position"
    )
