"""Multilabel classification metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.numbers import safe_divide
from signalyard.workspace import materialize_with_metrics


def _build_overlap_metrics(
    tp: Column, num_predicted: Column, num_actual: Column
) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, num_predicted),
        "recall": safe_divide(tp, num_actual),
        "f1": safe_divide(2 * tp, num_predicted + num_actual),
    }


def _unpivot_metrics(
    df: DataFrame, label: Column, metrics: Mapping[str, Column]
) -> DataFrame:
    wide = df.select(
        label.alias("label"), *(expr.alias(name) for name, expr in metrics.items())
    )
    return wide.unpivot("label", list(metrics), "metric", "score").select(
        "metric", "label", "score"
    )


def compute_multilabel_metrics(
    predictions: DataFrame, actual: str, predicted: str
) -> DataFrame:
    """Compute ``score`` per ``metric`` and ``label`` from two array columns.

    Sample-averaged and micro-averaged metrics have a null label. Precision, recall and F1 are also
    reported for each label present in the ground truth. Division by zero yields 0.
    """
    label_sets = predictions.select(
        F.array_distinct(actual).alias("actual"),
        F.array_distinct(predicted).alias("predicted"),
    ).withColumn("hits", F.array_intersect("actual", "predicted"))
    columns = ("hits", "predicted", "actual")
    tp, num_predicted, num_actual = map(F.col, columns)

    label_counts, stats = materialize_with_metrics(
        label_sets.withColumn("label", F.explode(F.array_union("actual", "predicted")))
        .groupBy("label")
        .agg(
            *(
                F.count_if(F.array_contains(name, F.col("label"))).alias(name)
                for name in columns
            )
        )
        .where(num_actual > 0),
        labels=F.count("*"),
    )
    num_errors = num_predicted + num_actual - 2 * tp
    sample_metrics = _build_overlap_metrics(tp, num_predicted, num_actual) | {
        "accuracy": safe_divide(tp, num_predicted + num_actual - tp),
        "subset_accuracy": (num_errors == 0).cast("double"),
        "hamming_loss": safe_divide(num_errors, F.lit(stats["labels"])),
    }
    micro_metrics = _build_overlap_metrics(
        F.sum(tp), F.sum(num_predicted), F.sum(num_actual)
    )
    overall = {
        name: safe_divide(F.sum(score), F.count("*"))
        for name, score in sample_metrics.items()
    }
    overall |= {f"micro_{name}": score for name, score in micro_metrics.items()}
    set_sizes = label_sets.select(*(F.size(name).alias(name) for name in columns))
    return _unpivot_metrics(
        label_counts,
        F.col("label"),
        _build_overlap_metrics(tp, num_predicted, num_actual),
    ).unionByName(_unpivot_metrics(set_sizes, F.lit(None), overall))
