"""Power iteration clustering (Lin and Cohen, 2010)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.graph.propagation import (
    deliveries,
    iterate,
    normalize_edge_weights,
    resident_edges,
)
from signalyard.graph.structure import symmetrize_edges, canonicalize_edges
from signalyard.reporting import report
from signalyard.workspace import pin

MAX_KMEANS_ITERATIONS = 100
HISTOGRAM_BINS = 4096


def build_unit_affinities(edges: DataFrame) -> DataFrame:
    """Assign affinity 1 to each distinct undirected edge, excluding self-loops."""
    return canonicalize_edges(edges.where("src != dst")).withColumn(
        "weight", F.lit(1.0)
    )


def run_power_iteration(affinities: DataFrame, iterations: int) -> DataFrame:
    """Initialize each ``vertex`` to its weighted degree, then repeatedly average its neighbours.

    ``affinities`` must list each undirected edge once, as ``src``, ``dst`` and a positive
    ``weight``.
    """
    edges = symmetrize_edges(pin(affinities))
    initial_values = edges.groupBy(F.col("src").alias("vertex")).agg(
        F.sum("weight").alias("value")
    )
    weighted_mean = F.expr("sum(value * share) AS value")
    with resident_edges(normalize_edge_weights(edges, "dst")) as matrix:
        values, _ = iterate(
            initial_values,
            lambda df: deliveries(matrix, df).groupBy("vertex").agg(weighted_mean),
            iterations,
        )
    return values


def _build_histogram(values: DataFrame, clusters: int) -> np.ndarray:
    """Return (min, count, mean) rows for a bounded number of bins, in ascending order.

    The smallest distinct values each get their own bin, so there are enough bins to fill every
    cluster even if an outlier would otherwise force all other values into one bin.
    """
    smallest = [value for (value,) in values.distinct().orderBy("value").take(clusters)]
    if not smallest:
        return np.empty((0, 3))
    low = smallest[-1]
    high = values.select(F.max("value")).first()[0]
    value = F.col("value")
    bin_index = F.floor((value - low) / ((high - low) / HISTOGRAM_BINS or 1.0))
    bins = values.groupBy(
        F.least(value, F.lit(low)), F.greatest(bin_index, F.lit(0))
    ).agg(
        F.min(value).alias("least"),
        F.count("*").alias("count"),
        F.avg(value).alias("mean"),
    )
    return np.array(sorted(bins.select("least", "count", "mean").collect()))


def _find_cluster_boundaries(histogram: np.ndarray, clusters: int) -> np.ndarray:
    """Run k-means on the bins and return each cluster's first bin index. No cluster is empty."""
    _, counts, means = histogram.T
    starts = np.unique(np.arange(clusters) * len(histogram) // clusters)
    for _ in range(MAX_KMEANS_ITERATIONS):
        centres = np.add.reduceat(counts * means, starts) / np.add.reduceat(
            counts, starts
        )
        new_starts = np.append(
            0, np.searchsorted(means, (centres[:-1] + centres[1:]) / 2)
        )
        if (
            np.array_equal(new_starts, starts)
            or not np.diff(new_starts, append=len(means)).all()
        ):
            break
        starts = new_starts
    return starts


def _cluster_index(lower_bounds: np.ndarray) -> Column:
    return sum(
        ((F.col("value") >= float(bound)).cast("int") for bound in lower_bounds),
        F.lit(0),
    )


def power_iteration_clusters(
    affinities: DataFrame, clusters: int, iterations: int
) -> DataFrame:
    """Assign each non-isolated vertex a ``cluster``, numbered by ascending embedding value."""
    values = run_power_iteration(affinities, iterations)
    histogram = _build_histogram(values.select("value"), clusters)
    starts = (
        _find_cluster_boundaries(histogram, clusters)
        if len(histogram)
        else np.empty(0, dtype=int)
    )
    cluster_sizes = np.add.reduceat(histogram[:, 1], starts).astype(int)
    report("power iteration clusters", sizes=cluster_sizes.tolist())
    return values.select(
        "vertex", _cluster_index(histogram[starts[1:], 0]).alias("cluster")
    )
