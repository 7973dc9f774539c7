"""PageRank: rank(v) = 0.15 + 0.85 * the sum of incoming contributions. Ranks are not normalized."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.graph.propagation import (
    CHECKPOINT_INTERVAL,
    deliveries,
    iterate,
    normalize_edge_weights,
    resident_edges,
)
from signalyard.graph.structure import vertices
from signalyard.reporting import report
from signalyard.workspace import pin, materialize_with_metrics

RESET_PROBABILITY = 0.15
DAMPING_FACTOR = 0.85


def _next_rank() -> Column:
    return F.expr(
        f"{RESET_PROBABILITY}D + {DAMPING_FACTOR}D * sum(value * share) AS value"
    )


def rank_linked_pages(edges: DataFrame, iterations: int) -> DataFrame:
    """Compute ``page_rank`` over deduplicated links for a fixed number of iterations.

    Pages with outgoing links start at rank 1. A page that receives no contributions is dropped
    from the ranks and stops contributing.
    """
    links = pin(edges.distinct()).withColumn("weight", F.lit(1))
    initial_ranks = links.select(
        F.col("src").alias("vertex"), F.lit(1.0).alias("value")
    ).distinct()
    with resident_edges(normalize_edge_weights(links, "src")) as matrix:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            return deliveries(matrix, ranks).groupBy("vertex").agg(_next_rank())

        ranks, _ = iterate(initial_ranks, update_ranks, iterations)
    return ranks.withColumnRenamed("value", "page_rank")


def _digest(column: str) -> Column:
    return F.unhex(F.substring(F.sha2(column, 256), 1, 32))


def rank_named_pages(links: DataFrame, iterations: int) -> DataFrame:
    """Run ``rank_linked_pages`` on links between URL strings; return ``url`` and ``page_rank``.

    URLs are hashed to 128-bit digests, so iteration cost does not depend on URL length.
    """
    links = pin(links.distinct())
    edges = links.select(_digest("src").alias("src"), _digest("dst").alias("dst"))
    urls = links.select(F.col("dst").alias("url")).distinct()
    ranks = rank_linked_pages(edges, iterations)
    return urls.join(ranks, _digest("url") == F.col("vertex")).select(
        "url", "page_rank"
    )


def rank_vertices(
    edges: DataFrame, tolerance: float = 0.001, iterations: int | None = None
) -> DataFrame:
    """Compute ``page_rank`` for every vertex, weighting duplicate edges by their count.

    Runs until no rank changes by more than ``tolerance`` or, if given, for exactly ``iterations``.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    weighted_edges, edge_metrics = materialize_with_metrics(
        edges.groupBy("src", "dst").agg(F.count("*").alias("weight")),
        edges=F.sum("weight"),
    )
    all_vertices = vertices(weighted_edges)
    # A zero-weight self-loop keeps each vertex in every aggregation and carries its previous
    # rank, which avoids an outer join per iteration.
    self_loops = all_vertices.selectExpr(
        "vertex AS src", "vertex AS dst", "0D AS share"
    )
    previous_rank = F.expr("max(if(share = 0, value, NULL)) AS previous")
    metric_exprs = {
        "vertices": F.count("*"),
        "total_rank": F.sum("value"),
        "change": F.expr("coalesce(max(abs(value - previous)), 0D)"),
    }
    with resident_edges(
        normalize_edge_weights(weighted_edges, "src").unionByName(self_loops)
    ) as matrix:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            return (
                deliveries(matrix, ranks)
                .groupBy("vertex")
                .agg(_next_rank(), previous_rank)
            )

        num_iterations = CHECKPOINT_INTERVAL if iterations is None else iterations
        ranks, metrics = iterate(
            all_vertices.withColumn("value", F.lit(RESET_PROBABILITY)),
            update_ranks,
            num_iterations,
            **metric_exprs,
        )
        while iterations is None and metrics["change"] > tolerance:
            ranks, metrics = iterate(
                ranks, update_ranks, CHECKPOINT_INTERVAL, **metric_exprs
            )
            num_iterations += CHECKPOINT_INTERVAL
    report(
        "pagerank",
        edges=edge_metrics["edges"] or 0,
        iterations=num_iterations,
        **metrics,
    )
    return ranks.select("vertex", F.col("value").alias("page_rank"))
