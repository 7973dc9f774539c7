"""Queries over the link graph."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.graph import (
    affinity,
    closure,
    components,
    pagerank,
    partitioning,
    power_iteration,
    structure,
    triangles,
)
from signalyard.sources.edges import EDGE_LINE_PATTERN, parse_edges
from signalyard.sources.tables import load, load_repartitioned
from signalyard.sources.text import write_delimited
from signalyard.workspace import pin, new_work_path

_EDGES = f"""edges AS (
    SELECT regexp_extract(raw_line, '{EDGE_LINE_PATTERN}', 1)::BIGINT AS src,
        regexp_extract(raw_line, '{EDGE_LINE_PATTERN}', 2)::BIGINT AS dst
    FROM edge_lines WHERE regexp_matches(raw_line, '{EDGE_LINE_PATTERN}')),
ends AS (SELECT unnest([src, dst]) AS vertex FROM edges)"""


def _load_edges(spark: SparkSession, folder: str) -> DataFrame:
    return parse_edges(load_repartitioned(spark, folder, "edge_lines"))


def pagerank_fixed_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Run ten PageRank iterations over the deduplicated edges."""
    return pagerank.rank_linked_pages(_load_edges(spark, folder), iterations=10)


PAGERANK_FIXED_ROUNDS_SQL = f"""WITH RECURSIVE {_EDGES},
links AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS targets FROM (SELECT DISTINCT * FROM edges)),
ranks(step, vertex, page_rank) AS (
    SELECT DISTINCT 0, src, 1::DOUBLE FROM links
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(page_rank / targets)
    FROM ranks JOIN links ON vertex = src WHERE step < 10 GROUP BY step, dst)
SELECT vertex, page_rank FROM ranks WHERE step = 10"""


def pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Return the converged PageRank of every vertex and write the ranks as TSV."""
    ranks = pagerank.rank_vertices(_load_edges(spark, folder), tolerance=0.001)
    write_delimited(ranks, new_work_path(spark, "ranks"))
    return ranks


def pagerank_all_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Run ten PageRank iterations over all vertices, counting duplicate edges."""
    return pagerank.rank_vertices(_load_edges(spark, folder), iterations=10)


PAGERANK_ALL_VERTICES_SQL = f"""WITH RECURSIVE {_EDGES},
links AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges
    UNION ALL SELECT DISTINCT vertex, vertex, 0 FROM ends),
ranks(step, vertex, page_rank) AS (
    SELECT DISTINCT 0, vertex, 0.15::DOUBLE FROM ends
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(page_rank * share)
    FROM ranks JOIN links ON vertex = src WHERE step < 10 GROUP BY step, dst)
SELECT vertex, page_rank FROM ranks WHERE step = 10"""


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Label each vertex with the smallest vertex ID in its connected component."""
    return components.connected_components(_load_edges(spark, folder))


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the triangles that contain each vertex."""
    return triangles.triangle_counts(_load_edges(spark, folder))


TRIANGLE_COUNTS_SQL = f"""WITH {_EDGES},
pairs AS (
    SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high FROM edges WHERE src != dst),
corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS corner
    FROM pairs a JOIN pairs b ON b.low = a.high JOIN pairs c ON c.low = a.low AND c.high = b.high)
SELECT vertex, count(corner) AS triangle_count
FROM (SELECT DISTINCT vertex FROM ends) LEFT JOIN corners ON corner = vertex GROUP BY vertex"""


def transitive_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of vertices connected by a directed path."""
    return closure.transitive_closure(_load_edges(spark, folder)).toDF(
        "from_vertex", "to_vertex"
    )


TRANSITIVE_CLOSURE_SQL = f"""WITH RECURSIVE {_EDGES},
paths(from_vertex, to_vertex) AS (
    SELECT src, dst FROM edges
    UNION SELECT from_vertex, dst FROM paths JOIN edges ON to_vertex = src)
SELECT * FROM paths"""


def degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertex count for each degree and write the histogram as TSV."""
    histogram = pin(structure.degree_histogram(_load_edges(spark, folder)))
    write_delimited(histogram, new_work_path(spark, "degrees"))
    return histogram


DEGREE_HISTOGRAM_SQL = f"""WITH {_EDGES}
SELECT degree, count(*) AS vertex_count
FROM (SELECT count(*) AS degree FROM ends GROUP BY vertex) GROUP BY degree"""


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Build a sorted adjacency list for each source vertex."""
    return structure.adjacency_lists(_load_edges(spark, folder))


ADJACENCY_LISTS_SQL = f"""WITH {_EDGES}
SELECT src AS vertex, list(dst ORDER BY dst) AS targets, count(DISTINCT dst) AS distinct_targets
FROM edges GROUP BY src"""


def one_way_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return edges that have no reverse edge, preserving duplicates."""
    return structure.one_way_links(_load_edges(spark, folder)).toDF(
        "from_vertex", "to_vertex"
    )


ONE_WAY_LINKS_SQL = f"""WITH {_EDGES}
SELECT link.src AS from_vertex, link.dst AS to_vertex
FROM edges link ANTI JOIN edges back ON back.src = link.dst AND back.dst = link.src"""


def edge_partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the edges and vertices in each of 16 partitions for every partitioning strategy."""
    return partitioning.compute_partition_sizes(_load_edges(spark, folder), parts=16)


def power_iteration_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run power iteration clustering on the vertices with three clusters and ten iterations."""
    affinities = power_iteration.build_unit_affinities(_load_edges(spark, folder))
    return power_iteration.power_iteration_clusters(
        affinities, clusters=3, iterations=10
    )


def pair_affinities(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of embeddings with a Gaussian similarity of at least 0.2."""
    embeddings = load(spark, folder, "embeddings")
    return affinity.compute_gaussian_affinities(
        embeddings, "vec_id", "embedding", floor=0.2
    )


PAIR_AFFINITIES_SQL = """
WITH points AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) > 0
        AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
pairs AS MATERIALIZED (
    SELECT a.vec_id AS left_id, b.vec_id AS right_id,
        exp(-pow(list_distance(a.vector, b.vector), 2) / 2) / sqrt(2 * pi()) AS affinity
    FROM points a JOIN points b ON len(a.vector) = len(b.vector) AND a.vec_id < b.vec_id)
SELECT * FROM pairs WHERE affinity >= 0.2"""
