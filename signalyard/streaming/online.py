"""Online models that train incrementally on one stream while scoring another.

Spark aggregates each batch into sums whose size depends only on the model, and the model update
is computed from those sums.
"""

import json
from contextlib import nullcontext
from dataclasses import dataclass, fields, replace
from typing import Protocol, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from signalyard import storage
from signalyard.functions.vectors import dot, nearest_centre
from signalyard.models.lloyd import cluster_sums
from signalyard.operators.blocks import sum_over_blocks
from signalyard.sources.local import create_local_dataframe
from signalyard.sources.points import parse_points
from signalyard.stores.batch_log import BatchLog
from signalyard.streaming.runtime import RunningJob, StreamRun
from signalyard.workspace import cached


class OnlineModel(Protocol):
    """A dataclass of parameter arrays trained on ``features`` and, if supervised, ``label``."""

    supervised: bool

    @property
    def width(self) -> int:
        """The number of features."""

    def learn(self, points: DataFrame) -> Self:
        """Return the model updated with one batch of points."""

    def prediction(self) -> Column:
        """Return a column expression that computes the prediction from ``features``."""


@dataclass(frozen=True)
class OnlineKMeans:
    """Streaming k-means, where each centre is the running mean of its assigned points.

    ``decay`` discounts the existing weights before each batch; 1 weights all batches equally.
    """

    centres: np.ndarray
    weights: np.ndarray
    decay: float = 1.0

    supervised = False

    @classmethod
    def random(
        cls, num_clusters: int, num_features: int, seed: int, decay: float = 1.0
    ) -> Self:
        """Create a model with standard normal centres and zero weights."""
        centres = np.random.default_rng(seed).standard_normal(
            (num_clusters, num_features)
        )
        return cls(centres, np.zeros(num_clusters), decay)

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def learn(self, points: DataFrame) -> Self:
        counts, sums = cluster_sums(points, self.centres)
        decayed = self.weights * self.decay
        weights = decayed + counts
        centres = self.centres.copy()
        nonempty = counts > 0
        centres[nonempty] = (centres * decayed[:, None] + sums)[nonempty] / weights[
            nonempty, None
        ]
        # Reinitialise each dying cluster (negligible weight) by splitting the largest cluster.
        for dying in np.flatnonzero(weights < 1e-8 * weights.max()):
            largest = weights.argmax()
            delta = 1e-9 * (centres[dying] - centres[largest])
            centres[dying], centres[largest] = (
                centres[largest] + delta,
                centres[largest] - delta,
            )
            weights[[dying, largest]] = (weights[dying] + weights[largest]) / 2
        return replace(self, centres=centres, weights=weights)

    def prediction(self) -> Column:
        return nearest_centre("features", self.centres)["cluster"]

    def describe(self, points: DataFrame) -> DataFrame:
        """Return each cluster's centre, weight and number of assigned ``points``."""
        counts, _ = cluster_sums(points, self.centres)
        columns = (np.arange(len(counts)), self.centres, self.weights, counts)
        return create_local_dataframe(
            points.sparkSession,
            zip(*(column.tolist() for column in columns)),
            "cluster int, centre array<double>, weight double, assigned_count bigint",
        )


@dataclass(frozen=True)
class OnlineLinearRegression:
    """Linear regression without an intercept, fitted by Newton steps on each batch's squared error.

    ``curvature`` accumulates the Hessians of all previous batches and damps each step, so there
    is no learning rate to tune and each batch needs only one pass.
    """

    weights: np.ndarray
    curvature: np.ndarray

    supervised = True
    steps_per_batch = 1

    @classmethod
    def zeros(cls, num_features: int) -> Self:
        """Create an untrained model with zero weights and identity curvature."""
        return cls(np.zeros(num_features), np.eye(num_features))

    @property
    def width(self) -> int:
        return len(self.weights)

    @staticmethod
    def response(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected labels and their derivatives at the given margins."""
        return margins, np.ones_like(margins)

    def _derivatives(
        self, points: DataFrame, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        response = self.response

        def compute_block_derivatives(
            features: np.ndarray, labels: np.ndarray
        ) -> np.ndarray:
            expected, slopes = response(features @ weights)
            return np.vstack(
                [(expected - labels) @ features, features.T * slopes @ features]
            )

        sums = sum_over_blocks(
            points, compute_block_derivatives, (self.width + 1, self.width)
        )
        return sums[0], sums[1:]

    def learn(self, points: DataFrame) -> Self:
        weights = self.weights
        batch = points.select("features", "label")
        with cached(batch) if self.steps_per_batch > 1 else nullcontext():
            for _ in range(self.steps_per_batch):
                gradient, hessian = self._derivatives(batch, weights)
                prior_grad = self.curvature @ (weights - self.weights)
                weights = weights - np.linalg.solve(
                    self.curvature + hessian, gradient + prior_grad
                )
        return replace(self, weights=weights, curvature=self.curvature + hessian)

    def margin(self) -> Column:
        """Return the dot product of ``features`` and the weights."""
        return dot("features", self.weights)

    def prediction(self) -> Column:
        return self.margin()


class OnlineLogisticRegression(OnlineLinearRegression):
    """Logistic regression for labels 0 and 1, fitted by Newton steps on the logistic loss."""

    steps_per_batch = 2

    @staticmethod
    def response(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probabilities = 0.5 + 0.5 * np.tanh(margins / 2)
        return probabilities, probabilities * (1 - probabilities)

    def prediction(self) -> Column:
        return (self.margin() > 0).cast("int")


class OnlineTrainer:
    """Trains a model and checkpoints it after each batch, so no batch is applied twice."""

    def __init__(self, spark: SparkSession, run: StreamRun, model: OnlineModel):
        self.spark, self.run = spark, run
        self.model, self.last_batch = model, -1
        model_paths = storage.glob_paths(spark, f"{run.checkpoint}/models/*.json")
        if model_paths:
            state = json.loads(storage.read_text_file(spark, model_paths[-1]))
            self.last_batch = state.pop("batch")
            self.model = replace(
                model, **{name: np.array(value) for name, value in state.items()}
            )

    def _learn(self, points: DataFrame, batch_id: int) -> None:
        if batch_id <= self.last_batch:
            return
        model = self.model.learn(points)
        state = {
            f.name: np.asarray(getattr(model, f.name)).tolist() for f in fields(model)
        }
        model_path = f"{self.run.checkpoint}/models/{batch_id:012d}.json"
        storage.write_note(
            self.spark, model_path, json.dumps({"batch": batch_id, **state})
        )
        self.model, self.last_batch = model, batch_id

    def start(self, training_lines: DataFrame, test_lines: DataFrame) -> RunningJob:
        """Train on ``training_lines`` and append ``label`` and ``prediction`` for ``test_lines``.

        If the run has no trigger interval, training finishes before scoring starts.
        """
        num_features, run = self.model.width, self.run
        output = BatchLog(
            self.spark, run.own_output(self.spark), "label double, prediction double"
        )

        def predict(points: DataFrame, batch_id: int) -> None:
            output.append(
                points.withColumn("prediction", self.model.prediction()), batch_id
            )

        training_points = parse_points(
            training_lines, num_features, labelled=self.model.supervised
        )
        training_query = run.start(training_points, self._learn, part="training")
        if run.interval is None:
            training_query.awaitTermination()
        test_query = run.start(
            parse_points(test_lines, num_features), predict, part="test"
        )
        return RunningJob([training_query, test_query], output.read)
