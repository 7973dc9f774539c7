"""Regression metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rmse(label: str, prediction: str, among: Column) -> Column:
    """Return an aggregate expression for RMSE over rows matching ``among``, ignoring nulls."""
    error = F.col(label) - F.col(prediction)
    return F.sqrt(F.avg(F.when(among, error * error)))


def compute_regression_metrics(
    predictions: DataFrame, label: str, prediction: str
) -> DataFrame:
    """Compute one row of metrics in a single pass; ``r2`` is null if the label is constant."""
    error = F.col(label) - F.col(prediction)
    mse = F.avg(error * error)
    bias = F.avg(error)
    return predictions.select(
        F.count("*").alias("row_count"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(F.max(label) > F.min(label), 1 - mse / F.var_pop(label)).alias("r2"),
        (F.var_pop(prediction) + bias * bias).alias("explained_variance"),
    )
