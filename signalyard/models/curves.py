"""Weibull accelerated failure time (AFT) survival regression and isotonic regression."""

from collections.abc import Mapping

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame

from signalyard.evaluation.regression import rmse
from signalyard.features.numeric import VECTOR_COLUMN
from signalyard.models.isotonic import IsotonicCurve
from signalyard.models.training import (
    Trained,
    is_test,
    require_non_empty,
    training_rows,
)
from signalyard.reporting import report
from signalyard.workspace import materialize_with_metrics


def train_survival(
    points: DataFrame, duration_col: str, event_col: str, quantiles: Mapping[str, float]
) -> Trained:
    """Fit an AFT model to positive durations; rows where ``event_col`` is 0 are right-censored.

    Adds ``prediction`` (the Weibull scale) and one column per named quantile.
    """
    model = AFTSurvivalRegression(
        featuresCol=VECTOR_COLUMN,
        labelCol=duration_col,
        censorCol=event_col,
        quantileProbabilities=list(quantiles.values()),
        quantilesCol="_quantiles",
        tol=1e-7,
    ).fit(require_non_empty(points))
    weights = model.coefficients.toArray().tolist()
    report(
        "survival model", weights=weights, intercept=model.intercept, sigma=model.scale
    )
    quantile_cols = {
        name: vector_to_array("_quantiles")[i] for i, name in enumerate(quantiles)
    }
    return Trained(
        model,
        model.transform(points)
        .withColumns(quantile_cols)
        .drop(VECTOR_COLUMN, "_quantiles"),
    )


def train_isotonic(
    points: DataFrame, feature_col: str, label_col: str, path: str
) -> Trained:
    """Fit a least-squares isotonic (non-decreasing) regression and save it to ``path``."""
    IsotonicCurve.fit(training_rows(points), feature_col, label_col).save(path)
    model = IsotonicCurve.load(points.sparkSession, path)
    scored_df, metrics = materialize_with_metrics(
        model.predict(points, feature_col),
        test_mse=rmse(label_col, "prediction", is_test()) ** 2,
    )
    report("isotonic regression", **metrics)
    return Trained(model, scored_df)
