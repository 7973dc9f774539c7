"""Triangle counting that is robust to high-degree vertices (Suri and Vassilvitskii, 2011).

Each edge is oriented towards its higher-degree endpoint, which limits every vertex to
sqrt(2 * edges) successors regardless of its degree. Each triangle is then found exactly once by
intersecting the successors of an edge's endpoints, without enumerating pairs of neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.graph.structure import degrees, canonicalize_edges
from signalyard.reporting import report
from signalyard.workspace import pin, materialize_with_metrics


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Count triangles per ``vertex``, ignoring edge direction, duplicate edges and self-loops."""
    canonical_edges = pin(canonicalize_edges(edges))
    vertex_degrees = pin(degrees(canonical_edges))
    oriented_edges = (
        canonical_edges.where("src != dst")
        .join(vertex_degrees.toDF("src", "src_degree"), "src")
        .join(vertex_degrees.toDF("dst", "dst_degree"), "dst")
        .selectExpr(
            "if(src_degree <= dst_degree, src, dst) AS low",
            "if(src_degree <= dst_degree, dst, src) AS high",
        )
    )
    successors = pin(
        oriented_edges.groupBy("low").agg(F.collect_list("high").alias("above_low"))
    )
    triangles = (
        successors.where(F.size("above_low") > 1)
        .withColumn("high", F.explode("above_low"))
        .join(successors.toDF("high", "above_high"), "high")
        .select(
            "low",
            "high",
            F.explode(F.array_intersect("above_low", "above_high")).alias("top"),
        )
    )
    triangle_vertices = triangles.selectExpr(
        "explode(array(low, high, top)) AS vertex", "1L AS triangles"
    )
    counts, metrics = materialize_with_metrics(
        triangle_vertices.unionByName(
            vertex_degrees.selectExpr("vertex", "0L AS triangles")
        )
        .groupBy("vertex")
        .agg(F.sum("triangles").alias("triangle_count")),
        corners=F.sum("triangle_count"),
    )
    report("triangles", total=(metrics["corners"] or 0) // 3)
    return counts
