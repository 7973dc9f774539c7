"""Choosing among linear regression settings on a validation set.

Squared error depends on the rows only through their sums of products. One pass gathers those for
the training, validation and test rows; every fit and every error then follows from them, however
many settings there are.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.vectors import dot
from signalyard.models.quadratic import minimise_quadratic
from signalyard.operators.moments import Moments, moments_per_group
from signalyard.operators.sampling import SEED, weighted_split
from signalyard.reporting import report

SPLITS = ["train", "validation", "test"]


class Hyperparameters(NamedTuple):
    """Elastic net parameters for standardised weights: ``mix`` is 0 for L2 and 1 for L1."""

    penalty: float
    intercept: bool
    mix: float


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model."""

    weights: np.ndarray
    intercept: float

    def prediction(self) -> Column:
        """Return the prediction expression for the ``features`` column."""
        return dot("features", self.weights) + self.intercept

    def rmse(self, moments: Moments) -> float:
        """Compute the RMSE from feature and label moments; return NaN if there are no rows."""
        residual_coefs = np.append(self.weights, -1)
        bias = moments.mean @ residual_coefs + self.intercept
        variance = max(residual_coefs @ moments.covariance() @ residual_coefs, 0)
        return float(np.sqrt(variance + bias**2)) if moments.count else np.nan


def fit_elastic_net(moments: Moments, params: Hyperparameters) -> LinearModel:
    """Fit an elastic net regression from feature and label moments."""
    mean = moments.mean
    std = np.sqrt(moments.covariance(sample=True).diagonal().clip(min=0))
    gram = moments.covariance() + (0 if params.intercept else np.outer(mean, mean))
    l1_penalty = params.penalty * params.mix * std[:-1]
    l2_penalty = params.penalty * (1 - params.mix) * std[:-1] ** 2 / (std[-1] or 1.0)
    weights = minimise_quadratic(
        gram[:-1, :-1] + np.diag(l2_penalty), gram[-1, :-1], l1_penalty
    )
    return LinearModel(
        weights, float(mean[-1] - mean[:-1] @ weights) if params.intercept else 0.0
    )


def validate_regression_grid(
    df: DataFrame,
    label_col: str,
    penalties: Sequence[float] = (0.1, 0.01),
    l1_ratios: Sequence[float] = (0.0, 0.5, 1.0),
    test_fraction: float = 0.1,
    val_fraction: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Grid-search the penalty, intercept option and L1 ratio, then refit and test the best model.

    Adds ``split_name``, ``candidates`` (one prediction per parameter combination), ``chosen`` (the
    best combination's index) and the refitted model's ``prediction``. ``val_fraction`` is the
    fraction of non-test rows used for validation.
    """
    non_test_fraction = 1 - test_fraction
    fractions = (
        non_test_fraction * (1 - val_fraction),
        non_test_fraction * val_fraction,
        test_fraction,
    )
    split_index = weighted_split("point_id", dict(enumerate(fractions)), seed)
    features_and_label = F.array_append("features", F.col(label_col))
    train_moments, val_moments, test_moments = moments_per_group(
        df, features_and_label, split_index, len(SPLITS)
    )
    if not train_moments.count:
        raise ValueError("there are no rows to learn from")

    param_grid = [
        Hyperparameters(*values)
        for values in product(penalties, (True, False), l1_ratios)
    ]
    candidates = [fit_elastic_net(train_moments, params) for params in param_grid]
    val_errors = [model.rmse(val_moments) for model in candidates]
    best_index = int(np.argmin(val_errors))
    best_model = fit_elastic_net(train_moments + val_moments, param_grid[best_index])
    report(
        "regression grid",
        validation_rmse=val_errors,
        chosen=param_grid[best_index]._asdict(),
        weights=best_model.weights.tolist(),
        intercept=best_model.intercept,
        test_rmse=best_model.rmse(test_moments),
    )
    return df.withColumns(
        {
            "split_name": F.lit(SPLITS)[split_index],
            "candidates": F.array(*(model.prediction() for model in candidates)),
            "chosen": F.lit(best_index),
            "prediction": best_model.prediction(),
        }
    )
