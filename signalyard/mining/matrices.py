"""PCA and SVD of a tall-and-skinny matrix whose rows are stored in ``features``.

Spark aggregates the rows into a small square matrix, which is then decomposed on the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.vectors import dot, squared_distance
from signalyard.operators.blocks import sum_over_blocks
from signalyard.operators.moments import compute_moments
from signalyard.sources.local import create_local_dataframe

# With a Gram matrix, singular values below this fraction of the largest are lost to rounding error.
NEGLIGIBLE_FRACTION = 1e-6


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit-length ``directions``, one per row, sorted by descending ``variances``."""

    variances: np.ndarray
    directions: np.ndarray

    def project(self, k: int) -> Column:
        """Project ``features`` onto the top ``k`` components, without centring."""
        return F.array(
            *(dot("features", direction) for direction in self.directions[:k])
        )


def compute_principal_components(covariances: np.ndarray) -> PrincipalComponents:
    """Compute all principal components, making each one's largest-magnitude loading positive."""
    variances, eigenvectors = np.linalg.eigh(covariances)
    directions = eigenvectors.T[::-1]
    max_loadings = np.take_along_axis(
        directions, np.abs(directions).argmax(axis=1)[:, None], axis=1
    )
    return PrincipalComponents(
        np.maximum(variances[::-1], 0.0), directions * np.sign(max_loadings)
    )


def principal_components(points: DataFrame, width: int) -> DataFrame:
    """Return each ``component``'s ``variance`` and ``direction``; empty for under two points."""
    moments = compute_moments(points, "features")
    rows = []
    if moments.count > 1:
        pca = compute_principal_components(moments.covariance(sample=True))
        rows = zip(range(1, width + 1), pca.variances.tolist(), pca.directions.tolist())
    schema = "component int, variance double, direction array<double>"
    return create_local_dataframe(points.sparkSession, rows, schema)


def with_pca_projection(points: DataFrame, width: int, k: int) -> DataFrame:
    """Add ``projected``, the projection onto the top ``k`` components, and its L2 norm."""
    moments = compute_moments(points, "features")
    pca = compute_principal_components(
        moments.covariance() if moments.count > 1 else np.eye(width)
    )
    norm = F.sqrt(squared_distance("projected", [0.0] * k))
    projected_df = points.withColumn("projected", pca.project(k))
    return projected_df.withColumn("projected_length", norm)


def singular_values(points: DataFrame, width: int) -> DataFrame:
    """Return each ``component``'s ``singular_value``, descending, with negligible ones set to 0."""
    gram = sum_over_blocks(
        points.select("features"), lambda block: block.T @ block, (width, width)
    )
    values = np.sqrt(np.maximum(np.linalg.eigvalsh(gram)[::-1], 0.0))
    values[values < NEGLIGIBLE_FRACTION * values[0]] = 0.0
    rows = enumerate(values.tolist(), start=1)
    return create_local_dataframe(
        points.sparkSession, rows, "component int, singular_value double"
    )
