"""Multiclass classification metrics computed from a confusion matrix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.numbers import safe_divide
from signalyard.reporting import report

_METRIC_NAMES = ("precision", "recall", "false_positive_rate", "f_one")


def accuracy(label: str, prediction: str, among: Column) -> Column:
    """Return an aggregate expression for accuracy over the rows matching ``among``."""
    return F.avg(F.when(among, (F.col(label) == F.col(prediction)).cast("double")))


def compute_confusion_matrix(
    predictions: DataFrame, label: str, prediction: str
) -> DataFrame:
    """Compute ``row_count`` for each observed (``label``, ``prediction``) pair."""
    group_keys = F.col(label).alias("label"), F.col(prediction).alias("prediction")
    return predictions.groupBy(*group_keys).agg(F.count("*").alias("row_count"))


def compute_class_metrics(confusion_matrix: DataFrame) -> DataFrame:
    """Compute one-vs-rest metrics per ``label``, plus their support-weighted average (null label).

    The matrix is scanned several times, so materialize it first. Division by zero yields 0.
    """
    total_count = F.lit(confusion_matrix.select(F.sum("row_count")).first()[0])
    label_counts = confusion_matrix.groupBy("label").agg(
        F.sum("row_count").alias("support"),
        F.expr("sum(if(label = prediction, row_count, 0))").alias("hits"),
    )
    prediction_counts = confusion_matrix.groupBy("prediction").agg(
        F.sum("row_count").alias("claims")
    )
    support = F.col("support")
    tp = F.col("hits")
    predicted_pos = F.coalesce("claims", F.lit(0))
    per_class = label_counts.join(
        prediction_counts, F.col("label") == F.col("prediction"), "left"
    ).select(
        "label",
        "support",
        safe_divide(tp, predicted_pos).alias("precision"),
        safe_divide(tp, support).alias("recall"),
        safe_divide(predicted_pos - tp, total_count - support).alias(
            "false_positive_rate"
        ),
        safe_divide(2 * tp, predicted_pos + support).alias("f_one"),
    )
    weighted_avg = per_class.select(
        F.coalesce(F.sum(support), F.lit(0)).alias("support"),
        *(
            safe_divide(F.sum(F.col(name) * support), F.sum(support)).alias(name)
            for name in _METRIC_NAMES
        ),
    )
    return per_class.unionByName(weighted_avg, allowMissingColumns=True)


def evaluate_classifier(
    predictions: DataFrame, label: str, prediction: str, path: str
) -> DataFrame:
    """Write the confusion matrix to a new directory and return the metrics derived from it."""
    compute_confusion_matrix(predictions, label, prediction).write.parquet(path)
    report("confusion matrix", path=path)
    confusion_matrix = predictions.sparkSession.read.parquet(path)
    return compute_class_metrics(confusion_matrix).withColumnRenamed("label", label)
