"""Logistic regression by batch gradient descent, as a Spark ML pipeline estimator."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.vectors import dot
from signalyard.workspace import cached


def run_gradient_descent(
    points: DataFrame,
    initial_weights: Sequence[float],
    iterations: int,
    step_size: float = 1.0,
) -> np.ndarray:
    """Fit weights for ``features`` by batch gradient descent on the summed logistic loss.

    A positive ``label`` maps to +1 and any other to -1. Each iteration runs one aggregation.
    """
    weights, sign = np.array(initial_weights, dtype=float), F.col("sign")
    gradient_exprs = [
        f"coalesce(sum(features[{i}] * pull), 0D)" for i in range(len(weights))
    ]
    with cached(
        points.selectExpr("features", "if(label > 0, 1D, -1D) AS sign")
    ) as signed_df:
        for _ in range(iterations):
            loss_derivative = sign * (
                1 / (1 + F.exp(-sign * dot("features", weights))) - 1
            )
            gradient = (
                signed_df.withColumn("pull", loss_derivative)
                .selectExpr(*gradient_exprs)
                .first()
            )
            weights = weights - step_size * np.array(gradient)
    return weights


class _GradientParams(
    HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    weights = Param(
        Params._dummy(), "weights", "one weight per feature", TypeConverters.toListFloat
    )


class GradientLogisticModel(Model, _GradientParams):
    """Computes ``margin`` from a feature array and predicts 1 where it is positive."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = dot(self.getFeaturesCol(), self.getOrDefault(self.weights))
        return dataset.withColumns(
            {"margin": margin, self.getPredictionCol(): (margin > 0).cast("int")}
        )


class GradientLogistic(
    Estimator, _GradientParams, HasLabelCol, HasMaxIter, HasStepSize
):
    """Calls ``run_gradient_descent`` with the initial ``weights``, ``maxIter`` and ``stepSize``."""

    def __init__(self, **params):
        super().__init__()
        self._setDefault(maxIter=5, stepSize=1.0)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> GradientLogisticModel:
        points = dataset.select(self.getFeaturesCol(), self.getLabelCol()).toDF(
            "features", "label"
        )
        initial_weights = self.getOrDefault(self.weights)
        return GradientLogisticModel(
            weights=run_gradient_descent(
                points, initial_weights, self.getMaxIter(), self.getStepSize()
            ).tolist(),
            featuresCol=self.getFeaturesCol(),
            predictionCol=self.getPredictionCol(),
        )
