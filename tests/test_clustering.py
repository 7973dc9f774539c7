"""Test clustering algorithms against NumPy reference implementations."""

import numpy as np
import pytest

from signalyard.models import clustering
from signalyard.plans import models as plans
from signalyard.sources.local import create_local_dataframe
from tests.points import collect_sorted_columns, usable
from tests.support import collect_rows


def squared_distances(features, centroids):
    return ((features[:, None] - centroids) ** 2).sum(axis=2)


def total_sum_of_squares(features):
    return ((features - features.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("query", [plans.kmeans_clusters, plans.bisecting_kmeans])
def test_kmeans_converges_to_six_compact_clusters(spark, point_tables, query):
    features = usable(point_tables)["features"]
    result = collect_sorted_columns(query(spark, point_tables))
    clusters = result["cluster"]
    costs = result["squared_distance"]
    assert set(clusters) == set(range(6))
    assert costs == pytest.approx(((features - result["centre"]) ** 2).sum(axis=1))
    assert costs.sum() < total_sum_of_squares(features) / 2
    assert (
        sum(total_sum_of_squares(features[clusters == n]) for n in range(6))
        > 0.95 * costs.sum()
    )
    if query is plans.kmeans_clusters:
        centroids = np.unique(result["centre"], axis=0)
        assert costs == pytest.approx(
            squared_distances(features, centroids).min(axis=1)
        )


@pytest.mark.parametrize("method", [clustering.kmeans, clustering.bisecting_kmeans])
def test_fewer_distinct_points_than_clusters(spark, method):
    points = create_local_dataframe(
        spark, [([0.0, 1.0],), ([5.0, 5.0],)] * 4, "features array<double>"
    )
    scored = method(points, 6).scored.select("cluster", "squared_distance")
    assert collect_rows(scored) == [(0, 0.0)] * 4 + [(1, 0.0)] * 4
    with pytest.raises(ValueError, match="no rows"):
        method(points.limit(0), 6)


def test_kmeans_convergence_matches_lloyds_algorithm(spark, point_tables, reports):
    features = usable(point_tables)["features"]
    centroids, shifts = features[:6], []
    while not shifts or shifts[-1] > 0.001:
        assignments = squared_distances(features, centroids).argmin(axis=1)
        clusters = [features[assignments == n] for n in range(6)]
        new_centroids = np.array(
            [
                points.mean(axis=0) if len(points) else c
                for points, c in zip(clusters, centroids)
            ]
        )
        shifts.append(((new_centroids - centroids) ** 2).sum())
        centroids = new_centroids
    result = collect_sorted_columns(plans.kmeans_until_converged(spark, point_tables))
    assert result["centre"] == pytest.approx(centroids)
    assert result["point_count"].tolist() == list(map(len, clusters))
    assert [
        metrics["shift"] for metrics in reports("k-means iteration")
    ] == pytest.approx(shifts)


def log_density(features, mean, covariance):
    deviations = features - mean
    squared_mahalanobis = (deviations @ np.linalg.inv(covariance) * deviations).sum(
        axis=1
    )
    return (
        -(squared_mahalanobis + np.linalg.slogdet(2 * np.pi * covariance).logabsdet) / 2
    )


def test_mixture_preserves_point_count_and_mean(spark, odd_points):
    features = usable(odd_points)["features"][:, :8]
    result = collect_sorted_columns(plans.gaussian_mixture(spark, odd_points))
    assert result["weight"].sum() == pytest.approx(1)
    assert result["point_count"].sum() == len(features)
    assert result["weight"] @ result["centre"] == pytest.approx(features.mean(axis=0))


def test_mixture_outperforms_single_gaussian_and_labels_by_max_posterior(
    spark, tables, reports
):
    features = usable(tables)["features"][:, :8]
    result = collect_sorted_columns(plans.gaussian_mixture(spark, tables))
    components = zip(
        result["weight"], result["centre"], result["covariance"].reshape(6, 8, 8)
    )
    weighted_log_probs = np.array(
        [np.log(w) + log_density(features, mean, cov) for w, mean, cov in components]
    )
    baseline_log_probs = log_density(
        features, features.mean(axis=0), np.cov(features.T, ddof=0)
    )
    assert (
        np.logaddexp.reduce(weighted_log_probs).mean() >= baseline_log_probs.mean() + 1
    )
    labelled = collect_sorted_columns(
        spark.read.parquet(reports("gaussian mixture")[0]["labelled_points"])
    )
    assert (labelled["component"] == weighted_log_probs.argmax(axis=0)).all()
    assert (
        result["point_count"] == np.bincount(labelled["component"], minlength=6)
    ).all()
