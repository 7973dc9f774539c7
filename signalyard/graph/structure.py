"""Vertices, degrees and adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.operators.joins import anti_join_rows
from signalyard.operators.keyed import count_elements
from signalyard.workspace import pin


def degrees(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` of each ``vertex``. Self-loops count twice."""
    return count_elements(edges, F.array("src", "dst"), "vertex", "degree")


def vertices(edges: DataFrame) -> DataFrame:
    """Return each distinct ``vertex`` that appears in an edge."""
    return degrees(edges).select("vertex")


def degree_histogram(edges: DataFrame) -> DataFrame:
    """Count the vertices with each degree."""
    return degrees(edges).groupBy("degree").agg(F.count("*").alias("vertex_count"))


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``src`` <= ``dst`` and deduplicate them. Self-loops are kept."""
    return edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single scan, preserving other columns."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *other_cols)


def one_way_links(edges: DataFrame) -> DataFrame:
    """Return the edges that have no reverse edge, preserving duplicates."""
    edges = pin(edges)
    return anti_join_rows(edges, edges.selectExpr("dst AS src", "src AS dst"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return the sorted ``targets`` of each source ``vertex``, preserving duplicates.

    Each list must fit in a single row; the algorithms in this package do not depend on these
    lists. Duplicate edges are shuffled as counts and only expanded in the final list.
    """
    target_counts = (
        edges.groupBy("src", "dst")
        .agg(F.count("*").cast("int").alias("copies"))
        .groupBy(F.col("src").alias("vertex"))
        .agg(F.sort_array(F.collect_list(F.struct("dst", "copies"))).alias("runs"))
    )
    targets = F.flatten(
        F.transform("runs", lambda run: F.array_repeat(run["dst"], run["copies"]))
    )
    return target_counts.select(
        "vertex",
        targets.alias("targets"),
        F.size("runs").cast("bigint").alias("distinct_targets"),
    )
