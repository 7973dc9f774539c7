"""Transitive closure by path doubling (the "smart" algorithm of Ioannidis, 1986).

Given all pairs up to distance d, joining them with the pairs at exactly d yields all pairs up to
2d. This takes a logarithmic number of joins and produces few duplicates. Each pair is materialized
once, in the iteration that finds it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.reporting import report
from signalyard.workspace import materialize_with_metrics


def _materialize_paths(paths: DataFrame) -> tuple[DataFrame, dict]:
    return materialize_with_metrics(
        paths, pairs=F.count("*"), longest=F.max("distance")
    )


def _extend_paths(
    known_paths: DataFrame, new_paths: DataFrame, depth: int
) -> DataFrame:
    """Return the pairs whose distance is greater than ``depth`` and at most ``2 * depth``."""
    frontier = new_paths.where(F.col("distance") == depth).selectExpr(
        "src", "dst AS via"
    )
    extended = frontier.join(known_paths.toDF("via", "dst", "distance"), "via")
    shortest = extended.groupBy("src", "dst").agg(
        (F.min("distance") + depth).alias("distance")
    )
    return shortest.join(known_paths, ["src", "dst"], "left_anti")


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every (``src``, ``dst``) pair connected by a directed path of one or more edges."""
    depth = 1
    new_paths, metrics = _materialize_paths(
        edges.selectExpr("src", "dst", "1L AS distance").distinct()
    )
    known_paths = new_paths
    num_pairs = metrics["pairs"]
    while metrics["longest"] == depth:
        new_paths, metrics = _materialize_paths(
            _extend_paths(known_paths, new_paths, depth)
        )
        known_paths = known_paths.union(new_paths)
        num_pairs = num_pairs + metrics["pairs"]
        depth *= 2
    report("transitive closure", pairs=num_pairs)
    return known_paths.select("src", "dst")
