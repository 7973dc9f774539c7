"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Every vertex merges into the neighbour, or itself, that comes first in a random order. The graph
shrinks by a constant factor each time, so the number of levels grows with the logarithm of its
size, not with its diameter, and each level is cheaper than the one before.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.graph.structure import symmetrize_edges, canonicalize_edges
from signalyard.operators.joins import lookup_side_with_metrics
from signalyard.reporting import report
from signalyard.workspace import pin, materialize_with_metrics, drop_materialized

# Reusing an ordering for a second level lets a hub's leaves merge into the hub's new leader.
_LEVELS_PER_SEED = 2


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidate_expr = (
        f"if(xxhash64({seed}, dst) < xxhash64({seed}, src), dst, src) AS first"
    )
    return (
        symmetrize_edges(edges)
        .selectExpr("src AS vertex", candidate_expr)
        .groupBy("vertex")
        .agg(F.expr(f"min_by(first, xxhash64({seed}, first)) AS leader"))
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = (
        edges.join(leaders.toDF("src", "src_leader"), "src")
        .join(leaders.toDF("dst", "dst_leader"), "dst")
        .selectExpr("src_leader AS src", "dst_leader AS dst")
    )
    return canonicalize_edges(relabelled.where("src != dst"))


def _resolve_components(levels: list[DataFrame]) -> DataFrame:
    """Map each vertex to its final leader, joining the levels from smallest to largest."""
    assignments = levels[-1]
    for leaders in reversed(levels[:-1]):
        assignments = leaders.join(
            assignments.toDF("leader", "later"), "leader", "left"
        ).select("vertex", F.coalesce("later", "leader").alias("leader"))
    return assignments


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` with its ``component``, identified by the smallest vertex in it."""
    remaining_edges, levels = pin(edges), []
    while True:
        levels.append(
            pin(_select_leaders(remaining_edges, seed=len(levels) // _LEVELS_PER_SEED))
        )
        contracted, metrics = materialize_with_metrics(
            _contract(remaining_edges, levels[-1]), edges=F.count("*")
        )
        drop_materialized(remaining_edges)
        remaining_edges = contracted
        if not metrics["edges"]:
            break
    assignments = pin(_resolve_components(levels))
    drop_materialized(*levels)
    component_ids, metrics = lookup_side_with_metrics(
        assignments.groupBy("leader").agg(F.min("vertex").alias("component")),
        components=F.count("*"),
    )
    report("connected components", levels=len(levels), **metrics)
    return assignments.join(component_ids, "leader").select("vertex", "component")
