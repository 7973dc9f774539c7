"""Logistic regression, naive Bayes and multilayer perceptron classifiers."""

from collections.abc import Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier, NaiveBayes
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.evaluation.multiclass import (
    accuracy,
    compute_class_metrics,
    compute_confusion_matrix,
)
from signalyard.features.numeric import VECTOR_COLUMN
from signalyard.functions.vectors import argmax
from signalyard.models.linear import (
    SummaryFreeLogisticRegression,
    ElasticNetPenalty,
    fit_linear_classifier,
    with_margin,
)
from signalyard.models.training import (
    MAX_CLASSES,
    Trained,
    class_index,
    distinct_labels,
    is_test,
    saved_and_reloaded,
    split_sizes,
    training_rows,
)
from signalyard.operators.sampling import SEED
from signalyard.reporting import report
from signalyard.workspace import cached, pin, materialize_with_metrics


def _with_probabilities(points: DataFrame, model: Model) -> DataFrame:
    return (
        model.transform(points)
        .select(*points.columns, vector_to_array("probability").alias("probabilities"))
        .withColumn("prediction", argmax("probabilities"))
    )


def _report_test_metrics(
    model_name: str, scored_df: DataFrame, label_col: str
) -> DataFrame:
    scored_df, metrics = materialize_with_metrics(
        scored_df.drop(VECTOR_COLUMN),
        test_accuracy=accuracy(label_col, "prediction", is_test()),
    )
    report(model_name, **metrics)
    return scored_df


def train_logistic_classifier(
    points: DataFrame,
    label_col: str,
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
    fit_intercept: bool = True,
    tolerance: float = 1e-6,
    classes: Sequence | None = None,
) -> Trained:
    """Train a binary logistic regression; ``classes`` defaults to the two labels, ascending.

    Adds ``intercept``, ``margin`` (the log-odds of the second class) and ``prediction`` (the index
    of the more likely class).
    """
    classes = list(classes or distinct_labels(points, label_col, max_classes=2))
    with cached(
        points.withColumn("_class", class_index(label_col, classes))
    ) as indexed_df:
        train_df = training_rows(indexed_df)
        model, _ = fit_linear_classifier(
            train_df, "_class", "logistic", penalty, fit_intercept, tolerance
        )
        margins_df = with_margin(
            indexed_df.withColumn("intercept", F.lit(model.intercept)), model
        )
        scored_df, metrics = materialize_with_metrics(
            margins_df.withColumn("prediction", (F.col("margin") > 0).cast("int")).drop(
                VECTOR_COLUMN
            ),
            training_accuracy=accuracy("_class", "prediction", ~is_test()),
            test_accuracy=accuracy("_class", "prediction", is_test()),
            **split_sizes(),
        )
    model_params = {
        "weights": model.coefficients.toArray().tolist(),
        "intercept": model.intercept,
    }
    report(
        "logistic classifier",
        classes=classes,
        columns=model.numFeatures,
        **metrics,
        **model_params,
    )
    return Trained(model, scored_df.drop("_class"))


def train_multinomial(
    points: DataFrame,
    label_col: str,
    classes: int,
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
    fit_intercept: bool = False,
    tolerance: float = 1e-5,
) -> Trained:
    """Train a multinomial logistic regression on zero-based labels and evaluate it on the test set.

    Adds ``probabilities`` and ``prediction``.
    """
    # Without this metadata, Spark would omit the last class if it had no training rows.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    estimator = SummaryFreeLogisticRegression(
        family="multinomial", fitIntercept=fit_intercept, **penalty.params()
    )
    estimator.setParams(featuresCol=VECTOR_COLUMN, labelCol=label_col, tol=tolerance)
    model = estimator.fit(training_rows(points).withMetadata(label_col, label_metadata))
    scored_df = _report_test_metrics(
        "multinomial model", _with_probabilities(points, model), label_col
    )
    confusion_df = pin(
        compute_confusion_matrix(scored_df.where(is_test()), label_col, "prediction")
    )
    class_metrics = (
        compute_class_metrics(confusion_df).orderBy(F.asc_nulls_last("label")).collect()
    )
    report(
        "multinomial classes",
        confusion=sorted(map(tuple, confusion_df.collect())),
        per_class=[row.asDict() for row in class_metrics[:-1]],
        weighted=class_metrics[-1].asDict(),
    )
    return Trained(model, scored_df)


def train_naive_bayes(
    points: DataFrame,
    label_col: str,
    path: str,
    smoothing: float = 1.0,
    max_classes: int = MAX_CLASSES,
) -> Trained:
    """Train a multinomial naive Bayes model on non-negative counts and save it to ``path``.

    Labels may be any numbers; the saved model predicts the original labels, not their indices.
    Training data with more than ``max_classes`` distinct labels is rejected.
    """
    train_df = training_rows(points)
    classes = distinct_labels(train_df, label_col, max_classes)
    estimator = NaiveBayes(
        featuresCol=VECTOR_COLUMN,
        labelCol="_class",
        predictionCol="_place",
        smoothing=smoothing,
    )
    label_literals = ", ".join(f"{float(value)!r}D" for value in classes)
    index_to_label = SQLTransformer(
        statement=f"SELECT *, array({label_literals})[int(_place)] AS prediction FROM __THIS__"
    )
    with cached(points):
        indexed_df = train_df.withColumn("_class", class_index(label_col, classes))
        model = saved_and_reloaded(
            PipelineModel([estimator.fit(indexed_df), index_to_label]), path
        )
        scored_df = model.transform(points).select(*points.columns, "prediction")
        return Trained(model, _report_test_metrics("naive Bayes", scored_df, label_col))


def train_perceptron(
    points: DataFrame,
    label_col: str,
    layers: Sequence[int],
    max_iterations: int = 100,
    seed: int = SEED,
) -> Trained:
    """Train an MLP with sigmoid hidden layers; adds ``probabilities`` and ``prediction``."""
    model = MultilayerPerceptronClassifier(
        featuresCol=VECTOR_COLUMN,
        labelCol=label_col,
        layers=list(layers),
        maxIter=max_iterations,
        seed=seed,
    ).fit(training_rows(points))
    return Trained(
        model,
        _report_test_metrics(
            "perceptron", _with_probabilities(points, model), label_col
        ),
    )
