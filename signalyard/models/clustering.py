"""K-means, bisecting k-means and Gaussian mixtures over ``features``."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.features.numeric import VECTOR_COLUMN, with_vector
from signalyard.functions.vectors import (
    matrix_literal,
    nearest_centre,
    squared_distance,
)
from signalyard.models.training import Trained, require_non_empty
from signalyard.operators.blocks import as_numpy
from signalyard.operators.sampling import SEED
from signalyard.reporting import report
from signalyard.workspace import cached

# EM has converged once an iteration improves the log-likelihood per point by less than this.
LIKELIHOOD_TOLERANCE = 1e-4


def _with_centres(model_name: str, model: Model, clustered_df: DataFrame) -> Trained:
    centres = np.array(model.clusterCenters())
    report(
        model_name, centres=centres.round(6).tolist(), cost=model.summary.trainingCost
    )
    cluster = F.col("cluster")
    distances = F.array(*(squared_distance("features", centre) for centre in centres))
    columns = {
        "centre": matrix_literal(centres)[cluster],
        "squared_distance": distances[cluster],
    }
    return Trained(model, clustered_df.withColumns(columns))


def kmeans(
    points: DataFrame,
    clusters: int,
    max_iterations: int = 10,
    start: str = "k-means||",
    seed: int = SEED,
) -> Trained:
    """Fit k-means and add each point's nearest ``cluster``, ``centre`` and ``squared_distance``.

    ``start`` is the initialisation mode: 'k-means||' for well-separated centres, or 'random'.
    """
    estimator = KMeans(
        featuresCol=VECTOR_COLUMN, k=clusters, maxIter=max_iterations, initMode=start
    )
    # Spark's block solver fails if there are fewer distinct points than clusters.
    model = (
        estimator.setSolver("row")
        .setSeed(seed)
        .fit(with_vector(require_non_empty(points)))
    )
    nearest_cluster = nearest_centre("features", model.clusterCenters())["cluster"]
    return _with_centres(
        "k-means", model, points.withColumn("cluster", nearest_cluster)
    )


def bisecting_kmeans(
    points: DataFrame, clusters: int, max_iterations: int = 10, seed: int = SEED
) -> Trained:
    """Fit bisecting k-means (divisive clustering) and add the same columns as ``kmeans``."""
    vectors_df = with_vector(require_non_empty(points))
    estimator = BisectingKMeans(
        featuresCol=VECTOR_COLUMN, predictionCol="cluster", k=clusters, seed=seed
    )
    model = estimator.setMaxIter(max_iterations).fit(vectors_df)
    return _with_centres(
        "bisecting k-means", model, model.transform(vectors_df).drop(VECTOR_COLUMN)
    )


@dataclass(frozen=True)
class GaussianMixtureFit:
    """A fitted Gaussian mixture with full covariance matrices."""

    weights: np.ndarray
    centres: np.ndarray
    covariances: np.ndarray

    def likeliest_component(self) -> Column:
        """Return the index of the component with the highest weighted density at ``features``.

        Densities are compared in log space. Spark's own model adds a constant to them, which
        assigns every distant outlier to the first component.
        """
        variances, eigenvectors = np.linalg.eigh(self.covariances)
        variances = np.maximum(variances, 1e-12)
        whitening_matrices = eigenvectors / np.sqrt(variances)[:, None, :]
        log_offsets = np.log(self.weights) - np.log(variances).sum(axis=1) / 2
        centres = self.centres

        @F.arrow_udf("int")
        def predict_component(features: pa.Array) -> pa.Array:
            whitened = (as_numpy(features) - centres[:, None, :]) @ whitening_matrices
            scores = log_offsets[:, None] - (whitened**2).sum(axis=2) / 2
            return pa.array(scores.argmax(axis=0), pa.int32())

        return predict_component("features")


def fit_gaussian_mixture(
    points: DataFrame,
    num_components: int,
    max_iterations: int = 100,
    tolerance: float = LIKELIHOOD_TOLERANCE,
    seed: int = SEED,
) -> GaussianMixtureFit:
    """Fit a mixture by EM until the log-likelihood gain per point falls below ``tolerance``."""
    with cached(
        with_vector(require_non_empty(points)).select(VECTOR_COLUMN)
    ) as vectors_df:
        estimator = GaussianMixture(
            featuresCol=VECTOR_COLUMN, k=num_components, maxIter=max_iterations
        )
        model = (
            estimator.setSeed(seed)
            .setTol(tolerance * vectors_df.count())
            .fit(vectors_df)
        )
    gaussians = model.gaussiansDF.collect()
    return GaussianMixtureFit(
        np.array(model.weights),
        np.array([gaussian["mean"].toArray() for gaussian in gaussians]),
        np.array([gaussian["cov"].toArray() for gaussian in gaussians]),
    )
