"""Linear SVM training for dense or sparse feature vectors of any dimension.

Quasi-Newton methods need a differentiable loss, so the hinge loss is smoothed, with less smoothing
at each stage. This keeps the optimiser from stalling when many identical rows lie on the hinge
point. Each pass reads only the stored entries, and each task returns one gradient.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.models.quasi_newton import iterate_owlqn
from signalyard.operators.blocks import as_numpy, sum_over_batches
from signalyard.workspace import cached

# Half-width of the smoothed region around the hinge point at each stage.
SMOOTHING_WIDTHS = (0.3, 0.03)

# A stage stops once the mean relative improvement over this many iterations is within tolerance.
_EARLY_STOPPING_ROUNDS = 3


def _vector_entries(vector_col: str) -> tuple[Column, Column]:
    """Return the indices and values of a dense or sparse ML vector column."""
    unwrapped = F.unwrap_udt(F.col(vector_col))
    dense_indices = F.sequence(F.lit(0), F.size(unwrapped["values"]) - 1)
    return F.coalesce(unwrapped["indices"], dense_indices).alias("indices"), unwrapped[
        "values"
    ].alias("values")


def _to_coo(
    indices: pa.Array, values: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch of vectors to COO row, column and value arrays."""
    rows = np.repeat(np.arange(len(values)), as_numpy(values.value_lengths()))
    return rows, as_numpy(indices.flatten()), as_numpy(values.flatten())


@dataclass(frozen=True)
class HingeModel:
    """A fitted linear SVM."""

    weights: np.ndarray
    intercept: float

    def margin(self, vector_col: str) -> Column:
        """Return the dot product of the weights and an ML vector column, plus the intercept."""

        @F.arrow_udf("double")
        def compute_margins(indices: pa.Array, values: pa.Array) -> pa.Array:
            rows, columns, entries = _to_coo(indices, values)
            dot_products = np.bincount(
                rows, entries * self.weights[columns], len(values)
            )
            return pa.array(dot_products + self.intercept)

        return compute_margins(*_vector_entries(vector_col))


def _column_means(
    points: DataFrame, sum_batch: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    def sum_and_count(*columns: pa.Array) -> np.ndarray:
        return np.append(sum_batch(*columns), len(columns[0]))

    sums = sum_over_batches(points, sum_and_count, (size + 1,))
    return sums[:-1] / sums[-1]


def _smoothed_hinge_gradient_and_loss(
    weights: np.ndarray,
    corner: float,
    indices: pa.Array,
    values: pa.Array,
    labels: pa.Array,
) -> np.ndarray:
    """Return a batch's gradient with its loss appended.

    The last weight is the intercept, and ``corner`` is the smoothing half-width.
    """
    rows, columns, entries = _to_coo(indices, values)
    signs = 2.0 * as_numpy(labels) - 1
    margins = np.bincount(rows, entries * weights[columns], len(signs)) + weights[-1]
    violations = 1 - signs * margins
    slopes = (0.5 + violations / (2 * corner)).clip(0, 1)
    losses = corner * slopes**2 + (violations - corner).clip(min=0)
    loss_derivatives = -signs * slopes
    gradient = np.bincount(columns, entries * loss_derivatives[rows], len(weights) - 1)
    return np.append(gradient, [loss_derivatives.sum(), losses.sum()])


def fit_hinge(
    points: DataFrame,
    vector_col: str,
    label_col: str,
    l1_penalty: float,
    l2_penalty: float,
    max_iterations: int,
    fit_intercept: bool,
    tolerance: float,
) -> tuple[HingeModel, list[float]]:
    """Minimise regularised hinge loss on 0/1 labels; return the model and its objective history."""
    num_features = len(points.first()[vector_col])
    penalty_mask = np.append(np.ones(num_features), 0)

    def sum_squares(
        indices: pa.Array, values: pa.Array, _labels: pa.Array
    ) -> np.ndarray:
        _, columns, entries = _to_coo(indices, values)
        return np.bincount(columns, entries**2, num_features)

    with cached(points.select(*_vector_entries(vector_col), label_col)) as train_df:
        # Precondition by rescaling so that all features have roughly the same curvature.
        curvatures = _column_means(train_df, sum_squares, num_features) + l2_penalty
        scales = np.append(
            np.where(curvatures > 0, curvatures, 1) ** -0.5, fit_intercept
        )

        def evaluate_objective(
            corner: float, scaled_weights: np.ndarray
        ) -> tuple[float, np.ndarray]:
            weights = scaled_weights * scales
            means = _column_means(
                train_df,
                partial(_smoothed_hinge_gradient_and_loss, weights, corner),
                num_features + 2,
            )
            l2_gradient = l2_penalty * penalty_mask * weights
            return (
                means[-1] + l2_gradient @ weights / 2,
                (means[:-1] + l2_gradient) * scales,
            )

        scaled_weights, history = np.zeros(num_features + 1), []
        for stage, smoothing in enumerate(SMOOTHING_WIDTHS):
            steps = iterate_owlqn(
                partial(evaluate_objective, smoothing),
                scaled_weights,
                l1_penalty * penalty_mask * scales,
                smoothing,
            )
            max_steps, losses = (max_iterations - len(history)) // (
                len(SMOOTHING_WIDTHS) - stage
            ), []
            for scaled_weights, loss in islice(steps, max_steps):
                losses.append(loss)
                earlier_loss = (
                    losses[-1 - _EARLY_STOPPING_ROUNDS]
                    if len(losses) > _EARLY_STOPPING_ROUNDS
                    else np.inf
                )
                if earlier_loss - loss <= _EARLY_STOPPING_ROUNDS * tolerance * loss:
                    break
            history += losses
    weights = scaled_weights * scales
    return HingeModel(weights[:-1], float(weights[-1])), history
