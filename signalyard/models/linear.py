"""Linear classification and regression on the ML feature vector column ``VECTOR_COLUMN``."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.evaluation.binary import compute_threshold_curves
from signalyard.evaluation.multiclass import (
    compute_class_metrics,
    compute_confusion_matrix,
)
from signalyard.evaluation.regression import rmse
from signalyard.features.numeric import VECTOR_COLUMN
from signalyard.functions.vectors import argmax
from signalyard.models.hinge import HingeModel, fit_hinge
from signalyard.models.training import (
    Trained,
    is_test,
    require_non_empty,
    split_sizes,
    training_rows,
)
from signalyard.reporting import report
from signalyard.session import run_concurrently
from signalyard.sources.local import create_local_dataframe
from signalyard.workspace import pin, materialize_with_metrics

# Classifiers stop once the relative improvement in the objective falls below this tolerance,
# since each extra iteration costs a full pass over the data.
TOLERANCES = {"logistic": 1e-4, "hinge": 1e-3}

Loss = Literal["logistic", "hinge"]


@dataclass(frozen=True)
class ElasticNetPenalty:
    """Elastic net regularisation settings: ``mix`` is 0 for pure L2 and 1 for pure L1."""

    strength: float = 0.0
    mix: float = 0.0
    max_iterations: int = 100

    def params(self) -> dict:
        """Return the settings as Spark ML parameters."""
        return {
            "regParam": self.strength,
            "elasticNetParam": self.mix,
            "maxIter": self.max_iterations,
        }


class SummaryFreeLogisticRegression(LogisticRegression):
    """Logistic regression that drops the training summary and keeps only ``objective_history``.

    A binary summary references the session and is serialised with the model for every scoring task.
    Spark 4.1 cannot serialise a session that has observed metrics, so scoring would fail.
    """

    def _fit(self, dataset: DataFrame) -> Model:
        model = super()._fit(dataset)
        java_model = model._java_obj
        model.objective_history = list(java_model.summary().objectiveHistory())
        java_model.setSummary(dataset.sparkSession._jvm.scala.Option.empty())
        return model


def coefficient_table(
    spark: SparkSession, model: Model, feature_names: Sequence[str]
) -> DataFrame:
    """Return a fitted model's ``coefficient`` for each ``term``, with the intercept first."""
    rows = [
        ("intercept", model.intercept),
        *zip(feature_names, model.coefficients.toArray().tolist()),
    ]
    return create_local_dataframe(spark, rows, "term string, coefficient double")


def fit_sparse_logistic(
    df: DataFrame, label_col: str, penalty: ElasticNetPenalty
) -> LogisticRegressionModel:
    """Fit a logistic regression, report training metrics and set the threshold to maximise F1."""
    estimator = SummaryFreeLogisticRegression(
        featuresCol=VECTOR_COLUMN, labelCol=label_col, family="binomial"
    )
    model = estimator.setParams(**penalty.params()).fit(require_non_empty(df))
    scored_df = model.transform(df).select(
        label_col, vector_to_array("probability")[1].alias("score")
    )
    curves = compute_threshold_curves(scored_df, "score", label_col)
    report(
        "logistic training",
        objective=model.objective_history,
        roc=curves.roc_outline(),
        area_roc=curves.area_roc,
        best_threshold=curves.best_threshold,
    )
    # Subtract an epsilon: the curves predict 1 when score >= threshold, but the model uses >.
    return model.setThreshold(max(curves.best_threshold - 1e-12, 0.0))


def fit_sparse_linear(
    df: DataFrame, label_col: str, penalty: ElasticNetPenalty
) -> LinearRegressionModel:
    """Fit a linear regression and report its training and its errors."""
    estimator = LinearRegression(
        featuresCol=VECTOR_COLUMN, labelCol=label_col, **penalty.params()
    )
    model = estimator.fit(require_non_empty(df))
    summary = model.summary
    quartiles = summary.residuals.approxQuantile(
        "residuals", [0.0, 0.25, 0.5, 0.75, 1.0], 0.001
    )
    report(
        "linear training",
        objective=summary.objectiveHistory,
        residual_quartiles=quartiles,
        rmse=summary.rootMeanSquaredError,
        r2=summary.r2,
    )
    return model


def train_regression(
    df: DataFrame, label_col: str, penalty: ElasticNetPenalty
) -> Trained:
    """Fit a linear regression on the training rows and report its held-out error."""
    estimator = LinearRegression(
        featuresCol=VECTOR_COLUMN, labelCol=label_col, **penalty.params()
    )
    model = estimator.fit(training_rows(df))
    scored_df, metrics = materialize_with_metrics(
        model.transform(df).drop(VECTOR_COLUMN),
        test_rmse=rmse(label_col, "prediction", is_test()),
        **split_sizes(),
    )
    report("linear regression", **metrics)
    return Trained(model, scored_df)


def with_margin(
    df: DataFrame, model: Model | HingeModel, output_col: str = "margin"
) -> DataFrame:
    """Add each row's margin under a binary linear model (the log-odds for logistic regression)."""
    if isinstance(model, HingeModel):
        return df.withColumn(output_col, model.margin(VECTOR_COLUMN))
    margin = vector_to_array("rawPrediction")[1].alias(output_col)
    return model.transform(df).select(*df.columns, margin)


def fit_linear_classifier(
    train_df: DataFrame,
    label_col: str,
    loss: Loss,
    penalty: ElasticNetPenalty,
    fit_intercept: bool,
    tolerance: float,
) -> tuple[Model | HingeModel, list[float]]:
    """Fit a linear classifier on 0/1 labels and return the model and its objective history.

    Regularisation applies to the unstandardised weights and excludes the intercept.
    """
    if loss == "hinge":
        l1_penalty = penalty.strength * penalty.mix
        l2_penalty = penalty.strength * (1 - penalty.mix)
        solver_args = penalty.max_iterations, fit_intercept, tolerance
        return fit_hinge(
            train_df, VECTOR_COLUMN, label_col, l1_penalty, l2_penalty, *solver_args
        )
    estimator = SummaryFreeLogisticRegression(
        family="binomial", tol=tolerance, standardization=False, **penalty.params()
    )
    estimator.setParams(
        featuresCol=VECTOR_COLUMN, labelCol=label_col, fitIntercept=fit_intercept
    )
    model = estimator.fit(train_df)
    return model, model.objective_history


def train_linear_classifier(
    df: DataFrame,
    label_col: str,
    loss: Loss,
    penalty: ElasticNetPenalty,
    fit_intercept: bool = False,
    tolerance: float | None = None,
) -> Trained:
    """Train a linear classifier on 0/1 labels and report its test ROC AUC and PR AUC.

    Adds ``margin`` and ``prediction`` columns. Without an intercept, the decision boundary passes
    through the origin.
    """
    tolerance = TOLERANCES[loss] if tolerance is None else tolerance
    model, history = fit_linear_classifier(
        training_rows(df), label_col, loss, penalty, fit_intercept, tolerance
    )
    margins_df = with_margin(df, model).drop(VECTOR_COLUMN)
    scored_df, split_counts = materialize_with_metrics(
        margins_df.withColumn("prediction", (F.col("margin") > 0).cast("int")),
        **split_sizes(),
    )
    curves = compute_threshold_curves(scored_df.where(is_test()), "margin", label_col)
    auc_metrics = {"area_roc": curves.area_roc, "area_pr": curves.area_pr}
    report("linear boundary", loss=history, **split_counts, **auc_metrics)
    return Trained(model, scored_df)


def train_one_vs_rest(
    df: DataFrame,
    label_col: str,
    classes: int,
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
    fit_intercept: bool = True,
    tolerance: float = TOLERANCES["logistic"],
) -> Trained:
    """Fit one logistic regression per class concurrently and add ``margins`` and ``prediction``.

    Spark's built-in one-vs-rest model scores row by row in Python; these models score in the JVM.
    """
    train_df = training_rows(df)

    def fit_binary_model(class_index: int) -> LogisticRegressionModel:
        binary_df = train_df.withColumn(
            label_col, (F.col(label_col) == class_index).cast("int")
        )
        estimator = SummaryFreeLogisticRegression(
            family="binomial", fitIntercept=fit_intercept, **penalty.params()
        )
        return estimator.setParams(
            featuresCol=VECTOR_COLUMN, labelCol=label_col, tol=tolerance
        ).fit(binary_df)

    models = run_concurrently(
        df.sparkSession, *(partial(fit_binary_model, i) for i in range(classes))
    )
    margin_cols = [f"_margin_{class_index}" for class_index in range(classes)]
    scored_df = df
    for margin_col, model in zip(margin_cols, models):
        scored_df = with_margin(scored_df, model, margin_col)
    scored_df = scored_df.withColumn("margins", F.array(*margin_cols)).drop(
        VECTOR_COLUMN, *margin_cols
    )
    scored_df = pin(scored_df.withColumn("prediction", argmax("margins")))
    confusion_df = pin(
        compute_confusion_matrix(scored_df.where(is_test()), label_col, "prediction")
    )
    fpr_df = (
        compute_class_metrics(confusion_df)
        .select("label", "false_positive_rate")
        .dropna()
    )
    report(
        "one-vs-rest",
        confusion=sorted(map(tuple, confusion_df.collect())),
        false_positive_rates=dict(sorted(fpr_df.collect())),
    )
    return Trained(models, scored_df)
