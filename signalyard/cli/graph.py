"""Commands that run graph algorithms on edge list files."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from signalyard.graph import (
    closure,
    components,
    pagerank,
    partitioning,
    power_iteration,
    structure,
    triangles,
)
from signalyard.sources.edges import parse_edges, parse_string_edges
from signalyard.sources.text import read_lines, write_delimited


def _read_edges(spark: SparkSession, path: str) -> DataFrame:
    return parse_edges(read_lines(spark, path))


def _export_as_text(result: DataFrame, path: str | None) -> DataFrame:
    if path:
        write_delimited(result, path)
    return result


def rank_pages(spark: SparkSession, links: str, iterations: int = 10) -> DataFrame:
    """Run a fixed number of PageRank iterations on the distinct links in a file of URL pairs."""
    return pagerank.rank_named_pages(
        parse_string_edges(read_lines(spark, links)), iterations
    )


def rank_vertices(
    spark: SparkSession,
    edges: str,
    tolerance: float = 0.001,
    iterations: int | None = None,
    text_output: str | None = None,
) -> DataFrame:
    """Run PageRank until it converges within a tolerance, or for a fixed number of iterations."""
    ranks_df = pagerank.rank_vertices(_read_edges(spark, edges), tolerance, iterations)
    return _export_as_text(ranks_df, text_output)


def analyse_graph(
    spark: SparkSession,
    analysis: Literal[
        "components", "triangles", "closure", "degrees", "adjacency", "one-way"
    ],
    edges: str,
    text_output: str | None = None,
) -> DataFrame:
    """Compute the selected structural property of a graph."""
    analysis_fn = {
        "components": components.connected_components,
        "triangles": triangles.triangle_counts,
        "closure": closure.transitive_closure,
        "degrees": structure.degree_histogram,
        "adjacency": structure.adjacency_lists,
        "one-way": structure.one_way_links,
    }[analysis]
    return _export_as_text(analysis_fn(_read_edges(spark, edges)), text_output)


def cluster_graph(
    spark: SparkSession, edges: str, clusters: int = 3, iterations: int = 10
) -> DataFrame:
    """Run power iteration clustering on a graph's vertices."""
    affinities_df = power_iteration.build_unit_affinities(_read_edges(spark, edges))
    return power_iteration.power_iteration_clusters(affinities_df, clusters, iterations)


def partition_graph(
    spark: SparkSession,
    edges: str,
    strategy: partitioning.PartitionStrategy,
    parts: int,
) -> DataFrame:
    """Partition the edges; saving the result writes one file per partition."""
    return partitioning.partition_edges(_read_edges(spark, edges), strategy, parts)
