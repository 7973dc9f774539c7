"""Decision trees, random forests and gradient-boosted trees."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel, classification, regression
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import storage
from signalyard.evaluation.multiclass import accuracy
from signalyard.evaluation.regression import rmse
from signalyard.features.numeric import VECTOR_COLUMN, fit_vector_indexer
from signalyard.models.training import (
    Trained,
    is_test,
    require_non_empty,
    saved_and_reloaded,
    training_rows,
)
from signalyard.operators.keyed import top_key_shares
from signalyard.operators.sampling import SEED
from signalyard.reporting import report
from signalyard.session import run_concurrently
from signalyard.workspace import cached, enable_checkpoints, materialize_with_metrics

_LEARNERS = {
    "tree": (classification.DecisionTreeClassifier, regression.DecisionTreeRegressor),
    "forest": (classification.RandomForestClassifier, regression.RandomForestRegressor),
    "boosted": (classification.GBTClassifier, regression.GBTRegressor),
}


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for 'tree', 'forest' or 'boosted' models; GBT classifiers are binary only."""

    kind: str = "tree"
    trees: int = 10
    max_depth: int = 5
    max_bins: int = 32
    min_leaf_rows: int = 1
    min_gain: float = 0.0
    impurity: str = "gini"
    feature_subset: str = "auto"
    max_categories: int = 10
    seed: int = SEED

    def __post_init__(self):
        if self.kind not in _LEARNERS:
            raise ValueError(
                f"unknown kind {self.kind!r}; choose one of {', '.join(_LEARNERS)}"
            )

    def _learner(
        self, estimator_cls: type[Estimator], label_col: str, output_name: str
    ) -> Estimator:
        params_by_kind = {
            "tree": {"leafCol": f"{output_name}_leaf"},
            "forest": {
                "numTrees": self.trees,
                "featureSubsetStrategy": self.feature_subset,
            },
            "boosted": {"maxIter": self.trees},
        }
        return estimator_cls(
            featuresCol="indexed",
            labelCol=label_col,
            predictionCol=f"predicted_{output_name}",
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf_rows,
            minInfoGain=self.min_gain,
            seed=self.seed,
            **params_by_kind[self.kind],
        )

    def classifier(self, label_col: str) -> Estimator:
        """Build a classifier that outputs ``predicted_class``; labels are zero-based indices."""
        learner = self._learner(_LEARNERS[self.kind][0], label_col, "class")
        return learner if self.kind == "boosted" else learner.setImpurity(self.impurity)

    def regressor(self, label_col: str) -> Estimator:
        """Build a regressor that outputs ``predicted_value``."""
        return self._learner(_LEARNERS[self.kind][1], label_col, "value")


def train_trees(
    df: DataFrame,
    settings: TreeSettings,
    path: str,
    class_label: str | None = None,
    value_label: str | None = None,
) -> Trained:
    """Train a classifier, a regressor or both concurrently, save to ``path`` and evaluate.

    Low-cardinality features are treated as categorical. Single decision trees also output each
    row's leaf index as ``class_leaf`` or ``value_leaf``.
    """
    spark = df.sparkSession
    enable_checkpoints(spark)
    with cached(df):
        indexer = fit_vector_indexer(require_non_empty(df), settings.max_categories)
        train_df = indexer.transform(training_rows(df))
        stage_builders = [partial(saved_and_reloaded, indexer, f"{path}/categories")]
        metric_exprs = {}
        if class_label:
            report("class shares", shares=top_key_shares(df, class_label, F.lit(1)))
            learner = settings.classifier(class_label)
            stage_builders.append(
                partial(_grow, learner, train_df, f"{path}/classifier")
            )
            metric_exprs |= _train_test_metrics(
                accuracy, class_label, "predicted_class"
            )
        if value_label:
            learner = settings.regressor(value_label)
            stage_builders.append(
                partial(_grow, learner, train_df, f"{path}/regressor")
            )
            metric_exprs |= _train_test_metrics(rmse, value_label, "predicted_value")
        model = PipelineModel(run_concurrently(spark, *stage_builders))
        scored_df, metrics = materialize_with_metrics(
            _simplify_output_columns(model.transform(df)), **metric_exprs
        )
    report("tree quality", **metrics)
    return Trained(model, scored_df)


def load_trees(spark: SparkSession, path: str) -> PipelineModel:
    """Load the pipeline model saved by ``train_trees``."""
    stage_paths = (
        f"{path}/{name}" for name in ("categories", "classifier", "regressor")
    )
    existing_paths = (p for p in stage_paths if storage.exists(spark, p))
    return PipelineModel(
        [DefaultParamsReader.loadParamsInstance(p, spark) for p in existing_paths]
    )


def _grow(learner: Estimator, training: DataFrame, path: str) -> Model:
    model = saved_and_reloaded(learner.fit(training), path)
    report("fitted trees", label=learner.getLabelCol(), text=model.toDebugString)
    return model


def _train_test_metrics(
    metric_fn: Callable[..., Column], label_col: str, prediction_col: str
) -> dict[str, Column]:
    return {
        f"training_{metric_fn.__name__}": metric_fn(
            label_col, prediction_col, ~is_test()
        ),
        f"test_{metric_fn.__name__}": metric_fn(label_col, prediction_col, is_test()),
    }


def _simplify_output_columns(scored_df: DataFrame) -> DataFrame:
    int_cols = {"predicted_class", "class_leaf", "value_leaf"} & set(scored_df.columns)
    output_df = scored_df.drop(VECTOR_COLUMN, "indexed", "rawPrediction", "probability")
    return output_df.withColumns({name: F.col(name).cast("int") for name in int_cols})
