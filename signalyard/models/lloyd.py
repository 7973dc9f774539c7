"""Lloyd's k-means from given initial centres, using one aggregation per iteration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.vectors import nearest_centre
from signalyard.reporting import report
from signalyard.sources.local import create_local_dataframe
from signalyard.workspace import cached


@dataclass(frozen=True)
class KMeansResult:
    """The final centres, the cluster sizes from the last iteration and the iteration count."""

    centres: np.ndarray
    counts: np.ndarray
    iterations: int

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per cluster."""
        clusters = enumerate(zip(self.centres.tolist(), self.counts.tolist()))
        return create_local_dataframe(
            spark,
            [
                (cluster_id, centre, count, self.iterations)
                for cluster_id, (centre, count) in clusters
            ],
            "cluster int, centre array<double>, point_count bigint, rounds int",
        )


def cluster_sums(df: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign points to the nearest centre and return each cluster's size and ``features`` sum."""
    num_features = centres.shape[1]
    sums_expr = F.expr(
        f"array({', '.join(f'sum(features[{i}])' for i in range(num_features))})"
    )
    cluster = nearest_centre("features", centres)["cluster"]
    counts = np.zeros(len(centres), dtype=np.int64)
    sums = np.zeros(centres.shape)
    for cluster_id, count, vector_sum in (
        df.groupBy(cluster).agg(F.count("*"), sums_expr).collect()
    ):
        counts[cluster_id], sums[cluster_id] = count, vector_sum
    return counts, sums


def run_lloyd_kmeans(
    df: DataFrame, initial_centres: np.ndarray, tolerance: float
) -> KMeansResult:
    """Run Lloyd's algorithm until the sum of squared centre shifts is at most ``tolerance``.

    Empty clusters keep their previous centre.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    centres = np.array(initial_centres, dtype=float)
    shift = np.inf
    iterations = 0
    if not len(centres):
        return KMeansResult(centres, np.zeros(0, dtype=np.int64), iterations)
    with cached(df.select("features")) as features_df:
        while shift > tolerance:
            counts, sums = cluster_sums(features_df, centres)
            new_centres = np.divide(
                sums, counts[:, None], out=centres.copy(), where=counts[:, None] > 0
            )
            shift = float(((new_centres - centres) ** 2).sum())
            centres, iterations = new_centres, iterations + 1
            report("k-means iteration", iteration=iterations, shift=shift)
    return KMeansResult(centres, counts, iterations)
