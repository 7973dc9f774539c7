"""Edge partitioning strategies and their effect on partition balance and vertex replication."""

import math
from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PartitionStrategy = Literal["random", "canonical", "source", "grid"]
STRATEGIES = get_args(PartitionStrategy)


def edge_partition_id(strategy: PartitionStrategy, parts: int) -> Column:
    """Return an edge's partition ID under the given strategy.

    'random' colocates parallel edges, and 'canonical' does so regardless of direction.
    'source' colocates a vertex's outgoing edges. 'grid' replicates a vertex to at most about
    2 * sqrt(parts) partitions.
    """

    def hash_to_bucket(num_buckets: int, *endpoints: Column | str) -> Column:
        return F.pmod(F.xxhash64(*endpoints), F.lit(num_buckets))

    width = math.ceil(math.sqrt(parts))
    match strategy:
        case "random":
            return hash_to_bucket(parts, "src", "dst")
        case "canonical":
            return hash_to_bucket(
                parts, F.least("src", "dst"), F.greatest("src", "dst")
            )
        case "source":
            return hash_to_bucket(parts, "src")
        case "grid":
            return (
                hash_to_bucket(width, "src") * width + hash_to_bucket(width, "dst")
            ) % parts
    raise ValueError(
        f"unknown strategy {strategy!r}; choose one of {', '.join(STRATEGIES)}"
    )


def partition_edges(
    edges: DataFrame, strategy: PartitionStrategy, parts: int
) -> DataFrame:
    """Repartition the edges into ``parts`` Spark partitions using the given strategy."""
    return edges.repartitionById(parts, edge_partition_id(strategy, parts).cast("int"))


def compute_partition_sizes(
    edges: DataFrame, parts: int, strategies: Sequence[str] = STRATEGIES
) -> DataFrame:
    """Count the edges and distinct vertices per ``strategy`` and partition (``part``)."""
    assignments = [
        F.struct(
            F.lit(name).alias("strategy"),
            edge_partition_id(name, parts).cast("int").alias("part"),
        )
        for name in strategies
    ]
    return (
        edges.select(F.inline(F.array(*assignments)), "src", "dst")
        .withColumn("vertex", F.explode(F.array("src", "dst")))
        .groupBy("strategy", "part")
        .agg(
            F.expr("count(*) DIV 2").alias("edge_count"),
            F.count_distinct("vertex").alias("vertex_count"),
        )
    )
