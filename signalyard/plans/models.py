"""Queries that train a model on the labelled points."""

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.evaluation.regression import rmse
from signalyard.features.numeric import VECTOR_COLUMN, with_named_features, with_vector
from signalyard.functions.vectors import normalize_negative_zeros
from signalyard.models import classifiers, clustering, curves, linear, lloyd, tuning
from signalyard.models.formula import SUMMARY_COLUMNS, FormulaModel, fit_formula
from signalyard.models.gradient import GradientLogistic
from signalyard.models.linear import ElasticNetPenalty
from signalyard.models.training import with_holdout
from signalyard.models.trees import TreeSettings, train_trees
from signalyard.plans.inputs import (
    FEATURE_NAMES,
    VALID_POINTS_CTE,
    NUM_FEATURES,
    load_training_points,
    sparse_points,
)
from signalyard.reporting import report
from signalyard.session import run_concurrently
from signalyard.sources.local import create_local_dataframe
from signalyard.workspace import run_with_metrics, new_work_path

CLUSTERS = 6
SPARSE_FIT = ElasticNetPenalty(strength=0.3, mix=0.8, max_iterations=10)


def _load_feature_vectors(spark: SparkSession, folder: str, *labels: str) -> DataFrame:
    return with_vector(load_training_points(spark, folder, *labels)).drop("features")


def _split(
    spark: SparkSession, folder: str, test_share: float, *labels: str
) -> DataFrame:
    return with_holdout(_load_feature_vectors(spark, folder, *labels), test_share)


def logistic_elastic_net(
    spark: SparkSession, folder: str, penalty: ElasticNetPenalty = SPARSE_FIT
) -> DataFrame:
    """Return elastic net logistic regression coefficients for ``binary_label``."""
    points = _load_feature_vectors(spark, folder, "binary_label")
    model = linear.fit_sparse_logistic(points, "binary_label", penalty)
    return linear.coefficient_table(spark, model, FEATURE_NAMES)


def linear_regression_elastic_net(
    spark: SparkSession, folder: str, penalty: ElasticNetPenalty = SPARSE_FIT
) -> DataFrame:
    """Return elastic net linear regression coefficients for ``real_label``."""
    model = linear.fit_sparse_linear(
        _load_feature_vectors(spark, folder, "real_label"), "real_label", penalty
    )
    return linear.coefficient_table(spark, model, FEATURE_NAMES)


def linear_regression_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Train ridge regression on an 80/20 split and predict ``real_label`` for all points."""
    points = _split(spark, folder, 0.2, "real_label")
    return linear.train_regression(points, "real_label", ElasticNetPenalty(0.01)).scored


def logistic_regression_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Every point's margin under a logistic classifier trained on four fifths of them."""
    points = _split(spark, folder, 0.2, "binary_label")
    return linear.train_linear_classifier(
        points, "binary_label", "logistic", ElasticNetPenalty(0.01)
    ).scored


def linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Train a linear SVM on an 80/20 split and return margins for all points."""
    points = _split(spark, folder, 0.2, "binary_label")
    return linear.train_linear_classifier(
        points, "binary_label", "hinge", ElasticNetPenalty(0.01)
    ).scored


def sparse_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``linear_svm``, but with an L1 penalty that zeroes the weights of weak features."""
    points = _split(spark, folder, 0.2, "binary_label")
    return linear.train_linear_classifier(
        points, "binary_label", "hinge", ElasticNetPenalty(0.01, mix=1.0)
    ).scored


def one_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's three log-odds and predicted class from one-vs-rest logistic models."""
    points = _split(spark, folder, 0.2, "class_label")
    return linear.train_one_vs_rest(points, "class_label", classes=3).scored


def multinomial_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's three class probabilities from multinomial logistic regression.

    The model uses a 60/40 train/test split.
    """
    points = _split(spark, folder, 0.4, "class_label")
    return classifiers.train_multinomial(points, "class_label", classes=3).scored


def libsvm_logistic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Every sparse point's log-odds under a logistic classifier trained on four fifths of them."""
    points = sparse_points(spark, folder)
    binary_points = points.rows.where("label IN (0, 1)")
    split = with_holdout(
        binary_points.select("point_id", "label", points.vector().alias(VECTOR_COLUMN)),
        0.2,
    )
    return classifiers.train_logistic_classifier(
        split, "label", classes=(0.0, 1.0)
    ).scored


def logistic_gradient_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Return logistic regression weights after five batch gradient descent steps from zero."""
    estimator = GradientLogistic(
        labelCol="binary_label", weights=[0.0] * NUM_FEATURES, maxIter=5
    )
    weights = estimator.fit(
        load_training_points(spark, folder, "binary_label")
    ).getOrDefault("weights")
    return create_local_dataframe(
        spark, enumerate(weights, start=1), "feature int, weight double"
    )


_GRADIENT_STEP = ", ".join(
    f"w[{i}] - sum(features[{i}] * pull)" for i in range(1, NUM_FEATURES + 1)
)

LOGISTIC_GRADIENT_DESCENT_SQL = f"""WITH RECURSIVE {VALID_POINTS_CTE},
signed AS MATERIALIZED (
    SELECT features, 2 * binary_label - 1 AS y FROM usable WHERE binary_label IN (0, 1)),
steps(step, w) AS (
    SELECT 0, {[0.0] * NUM_FEATURES}::DOUBLE[]
    UNION ALL
    SELECT step + 1, [{_GRADIENT_STEP}]
    FROM (
        SELECT *, y * (1 / (1 + exp(least(-y * list_dot_product(w, features), 700))) - 1) AS pull
        FROM steps, signed WHERE step < 5)
    GROUP BY step, w)
SELECT generate_subscripts(w, 1)::INT AS feature, unnest(w) AS weight FROM steps WHERE step = 5"""


def _describe_formula_models(
    spark: SparkSession,
    folder: str,
    describe: Callable[[FormulaModel, DataFrame, str], Iterable],
) -> list[tuple]:
    """Fit a GLM per family and return the rows from ``describe``, prefixed with the family.

    Families with no training data are skipped.
    """

    def fit(family: str, formula: str, label: str, *extra_cols: str) -> list[tuple]:
        points = with_named_features(
            load_training_points(spark, folder, label, *extra_cols), FEATURE_NAMES
        )
        if points.isEmpty():
            return []
        model = fit_formula(points, formula, family)
        return [(family, *row) for row in describe(model, points, label)]

    gaussian, binomial = run_concurrently(
        spark,
        lambda: fit("gaussian", "real_label ~ f1 + category", "real_label", "category"),
        lambda: fit("binomial", "binary_label ~ f1 + f2", "binary_label"),
    )
    return gaussian + binomial


def formula_glm(spark: SparkSession, folder: str) -> DataFrame:
    """Fit Gaussian and binomial GLMs from R-style formulas and return their coefficients."""

    def describe_model(model: FormulaModel, points: DataFrame, label: str) -> Iterable:
        training_rmse = (
            model.predict(points)
            .select(rmse(label, "prediction", F.lit(True)))
            .first()[0]
        )
        report("formula model", label=label, training_rmse=training_rmse)
        return model.coefficients.items()

    rows = _describe_formula_models(spark, folder, describe_model)
    return create_local_dataframe(
        spark, rows, "family string, term string, coefficient double"
    )


def formula_glm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return standard errors, test statistics, p-values and deviance for both formula GLMs."""
    rows = _describe_formula_models(spark, folder, lambda model, *_: model.summary())
    return create_local_dataframe(spark, rows, f"family string, {SUMMARY_COLUMNS}")


def regression_grid_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's predictions from 12 grid search candidates and the refitted best model."""
    points = load_training_points(spark, folder, "real_label")
    return tuning.validate_regression_grid(points, "real_label").drop("features")


def naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the sparse points with naive Bayes, excluding any with negative feature values."""
    points = sparse_points(spark, folder)
    nonnegative_points = points.rows.where(
        F.coalesce(F.array_min("entries"), F.lit(0)) >= 0
    )
    split = with_holdout(
        nonnegative_points.select(
            "point_id", "label", points.vector().alias(VECTOR_COLUMN)
        ),
        0.2,
    )
    return classifiers.train_naive_bayes(
        split, "label", new_work_path(spark, "model")
    ).scored


def multilayer_perceptron(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's class probabilities from an MLP with hidden layer sizes 5 and 4."""
    points = _split(spark, folder, 0.4, "class_label")
    return classifiers.train_perceptron(
        points, "class_label", layers=(NUM_FEATURES, 5, 4, 3)
    ).scored


def survival_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each point's survival time scale and its 30% and 60% quantiles."""
    points = _load_feature_vectors(spark, folder, "lifetime", "censor").where(
        "lifetime > 0"
    )
    quantiles = {"quantile_30": 0.3, "quantile_60": 0.6}
    result = curves.train_survival(points, "lifetime", "censor", quantiles)
    return result.scored.drop("lifetime", "censor")


def isotonic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ``real_label`` from the first feature with non-decreasing isotonic regression."""
    points = load_training_points(spark, folder, "real_label")
    split = with_holdout(
        points.selectExpr("point_id", "features[0] AS f1", "real_label"), 0.4
    )
    return curves.train_isotonic(
        split, "f1", "real_label", new_work_path(spark, "model")
    ).scored


def _train_and_score_trees(
    spark: SparkSession, folder: str, kind: str, class_label: str
) -> DataFrame:
    df = load_training_points(spark, folder, class_label, "real_label")
    vectors = with_vector(
        df.withColumn("features", normalize_negative_zeros("features"))
    ).drop("features")
    points = with_holdout(vectors, 0.2)
    path = new_work_path(spark, "model")
    return train_trees(
        points, TreeSettings(kind), path, class_label, "real_label"
    ).scored


def decision_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's leaf and prediction from a classification and a regression tree."""
    input_cols = ("point_id", "class_label", "real_label", "held_out")
    output_cols = ("class_leaf", "predicted_class", "value_leaf", "predicted_value")
    return _train_and_score_trees(spark, folder, "tree", "class_label").select(
        *input_cols, *output_cols
    )


def random_forests(spark: SparkSession, folder: str) -> DataFrame:
    """Score all points with a random forest classifier and regressor of ten trees each."""
    return _train_and_score_trees(spark, folder, "forest", "class_label")


def boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Score all points with a boosted binary classifier and regressor of ten trees each."""
    return _train_and_score_trees(spark, folder, "boosted", "binary_label")


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point to the nearest of six k-means centroids."""
    points = load_training_points(spark, folder)
    return clustering.kmeans(points, CLUSTERS).scored.drop("features")


def bisecting_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point to one of six clusters using bisecting k-means."""
    points = load_training_points(spark, folder)
    return clustering.bisecting_kmeans(points, CLUSTERS).scored.drop("features")


def kmeans_until_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Return the converged k-means centroids, initialised from the first six points."""
    points = load_training_points(spark, folder)
    initial_centroids = np.array(
        [row["features"] for row in points.orderBy("point_id").take(CLUSTERS)]
    )
    return lloyd.run_lloyd_kmeans(points, initial_centroids, tolerance=0.001).as_table(
        spark
    )


def gaussian_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a six-component Gaussian mixture to the eight continuous features.

    Return each component's parameters and size, and write the point assignments to Parquet.
    """
    points = load_training_points(spark, folder)
    points = points.withColumn("features", F.slice("features", 1, 8))
    mixture = clustering.fit_gaussian_mixture(points, CLUSTERS)
    path = new_work_path(spark, "components")
    sizes = run_with_metrics(
        points.select("point_id", mixture.likeliest_component().alias("component")),
        lambda assignments: assignments.write.parquet(path),
        sizes=F.array(*(F.count_if(F.col("component") == n) for n in range(CLUSTERS))),
    )["sizes"]
    report("gaussian mixture", sizes=sizes, labelled_points=path)
    params = (
        mixture.weights,
        mixture.centres,
        mixture.covariances.reshape(CLUSTERS, -1),
    )
    return create_local_dataframe(
        spark,
        zip(range(CLUSTERS), *(param.tolist() for param in params), sizes),
        "component int, weight double, centre array<double>, covariance array<double>, "
        "point_count bigint",
    )
