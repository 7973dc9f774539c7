"""Commands that evaluate predictions stored in Parquet tables."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from signalyard.evaluation import binary, multiclass, multilabel, ranking, regression
from signalyard.workspace import pin


def judge(
    spark: SparkSession,
    kind: Literal["binary", "multiclass", "confusion", "multilabel", "regression"],
    table: str,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Evaluate predictions against labels; binary evaluation expects scores as predictions."""
    df = spark.read.parquet(table).dropna(subset=[label, prediction])
    match kind:
        case "binary":
            return binary.compute_threshold_curves(df, prediction, label).with_summary()
        case "multilabel":
            return multilabel.compute_multilabel_metrics(df, label, prediction)
        case "regression":
            return regression.compute_regression_metrics(df, label, prediction)
    confusion_df = multiclass.compute_confusion_matrix(df, label, prediction)
    return (
        confusion_df
        if kind == "confusion"
        else multiclass.compute_class_metrics(pin(confusion_df))
    )


def judge_lists(
    spark: SparkSession, lists: str, liked: str, length: int = 10
) -> DataFrame:
    """Evaluate each user's ranked items against a table of user_id and relevant item pairs."""
    return ranking.compute_ranking_metrics(
        spark.read.parquet(lists), spark.read.parquet(liked), length
    )
