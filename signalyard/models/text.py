"""Text classification using hashed term frequencies."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.models.linear import SummaryFreeLogisticRegression
from signalyard.models.training import coalesce_small_table
from signalyard.operators.sampling import SEED, weighted_split
from signalyard.session import MAX_CONCURRENT_ACTIONS
from signalyard.workspace import cached, materialize_with_metrics

MAX_ITERATIONS = 10


def _counts_column(buckets: int) -> str:
    return f"counts_{buckets}"


def _featurizers(*bucket_counts: int) -> list[Transformer]:
    return [
        SQLTransformer(
            statement="SELECT *, coalesce(text, '') AS content FROM __THIS__"
        ),
        RegexTokenizer(inputCol="content", outputCol="words"),
        *(
            HashingTF(
                inputCol="words", outputCol=_counts_column(buckets), numFeatures=buckets
            )
            for buckets in bucket_counts
        ),
    ]


def _learner(label_col: str, **params) -> SummaryFreeLogisticRegression:
    return SummaryFreeLogisticRegression(
        labelCol=label_col, family="binomial", maxIter=MAX_ITERATIONS, **params
    )


def fit_text_classifier(
    labelled_df: DataFrame, label_col: str, buckets: int = 1000, penalty: float = 0.001
) -> PipelineModel:
    """Fit a pipeline that predicts a 0/1 label from the raw ``text`` column."""
    stages = _featurizers(buckets)
    counts_col = _counts_column(buckets)
    with cached(
        PipelineModel(stages).transform(labelled_df).select(counts_col, label_col)
    ) as features_df:
        estimator = _learner(label_col, featuresCol=counts_col, regParam=penalty)
        classifier = estimator.fit(
            coalesce_small_table(features_df, features_df.count())
        )
    return PipelineModel([*stages, classifier])


def score_texts(model: PipelineModel, documents: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``probability`` of label 1 and the ``prediction``."""
    passthrough_cols = [name for name in documents.columns if name != "text"]
    probability = vector_to_array("probability")[1].alias("probability")
    scored_df = model.transform(documents).select(*passthrough_cols, probability)
    return scored_df.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


@dataclass(frozen=True)
class CrossValidationResult:
    """The best model, refitted on all documents, and out-of-fold probabilities per parameter set."""

    best: PipelineModel
    trials: DataFrame


def cross_validate_text_classifier(
    labelled_df: DataFrame,
    key_col: str,
    label_col: str,
    bucket_counts: Sequence[int] = (10, 100, 1000),
    penalties: Sequence[float] = (0.1, 0.01),
    num_folds: int = 2,
    seed: int = SEED,
) -> CrossValidationResult:
    """Grid search the bucket count and penalty, selecting by mean ROC AUC across folds.

    Documents are tokenised once and hashed for every bucket count up front, so the grid search only
    has to select a features column.
    """
    fold = weighted_split(key_col, dict.fromkeys(range(num_folds), 1), seed).alias(
        "fold"
    )
    hashed_df = PipelineModel(_featurizers(*bucket_counts)).transform(labelled_df)
    features_df, metrics = materialize_with_metrics(
        hashed_df.select(key_col, label_col, fold, *map(_counts_column, bucket_counts)),
        rows=F.count("*"),
    )
    features_df = coalesce_small_table(features_df, metrics["rows"])

    estimator = _learner(label_col)
    param_grid = list(product(bucket_counts, penalties))
    cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=[
            {
                estimator.featuresCol: _counts_column(buckets),
                estimator.regParam: penalty,
            }
            for buckets, penalty in param_grid
        ],
        evaluator=BinaryClassificationEvaluator(
            labelCol=label_col, rawPredictionCol="probability", numBins=0
        ),
        numFolds=num_folds,
        foldCol="fold",
        collectSubModels=True,
        parallelism=MAX_CONCURRENT_ACTIONS,
    ).fit(features_df)
    best_index = int(np.argmax(cv_model.avgMetrics))

    def score_fold(fold_index: int, param_index: int) -> DataFrame:
        model, (buckets, penalty) = (
            cv_model.subModels[fold_index][param_index],
            param_grid[param_index],
        )
        return model.transform(features_df.where(F.col("fold") == fold_index)).select(
            key_col,
            F.lit(buckets).alias("buckets"),
            F.lit(penalty).alias("penalty"),
            label_col,
            "fold",
            vector_to_array("probability")[1].alias("probability"),
            F.lit(float(cv_model.avgMetrics[param_index])).alias("mean_auc"),
            F.lit(param_index == best_index).alias("chosen"),
        )

    trial_dfs = (
        score_fold(*pair) for pair in product(range(num_folds), range(len(param_grid)))
    )
    best_model = PipelineModel(
        [*_featurizers(param_grid[best_index][0]), cv_model.bestModel]
    )
    return CrossValidationResult(best_model, reduce(DataFrame.unionByName, trial_dfs))
