"""Matrix factorisation movie recommenders trained on ``user_id``, ``movie_id`` and ``rating``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.evaluation.ranking import compute_ranking_metrics
from signalyard.evaluation.regression import compute_regression_metrics, rmse
from signalyard.models.factors import (
    RatingMatrixSize,
    FactorisationSettings,
    FactorModel,
)
from signalyard.models.ridge import fit_als
from signalyard.models.top_scores import top_movies
from signalyard.models.training import (
    IS_TEST,
    Trained,
    is_test,
    split_sizes,
    training_rows,
)
from signalyard.operators.sampling import held_out
from signalyard.reporting import report
from signalyard.session import run_concurrently
from signalyard.sources.ratings import with_titles
from signalyard.workspace import pin, materialize_with_metrics

# Ratings above this mean that the user liked the movie.
NEUTRAL_RATING = 2.5

# A false positive has rating <= DISLIKED and prediction >= RECOMMENDED.
DISLIKED, RECOMMENDED = 1.0, 4.0
REPORTED_FALSE_POSITIVES = 100


def fit_factors(
    ratings: DataFrame,
    matrix_size: RatingMatrixSize,
    settings: FactorisationSettings,
    path: str,
    implicit: bool = False,
) -> FactorModel:
    """Fit an ALS model, save it to ``path`` and return the reloaded model."""
    fit_als(ratings, matrix_size, settings, implicit).save(path)
    return FactorModel.load(ratings.sparkSession, path)


def _split_ratings(
    ratings: DataFrame, test_fraction: float, seed: int
) -> tuple[DataFrame, RatingMatrixSize]:
    split_df = ratings.withColumn(IS_TEST, held_out("line_no", test_fraction, seed))
    split_df, split_counts = materialize_with_metrics(split_df, **split_sizes())
    matrix_size = RatingMatrixSize.take(split_df)
    report("ratings", **matrix_size._asdict(), **split_counts)
    return split_df, matrix_size


def _centre_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("rating", F.col("rating") - NEUTRAL_RATING)


def train_rating_predictor(
    ratings: DataFrame,
    movie_lines: DataFrame,
    path: str,
    settings: FactorisationSettings = FactorisationSettings(),
    test_fraction: float = 0.2,
) -> Trained:
    """Train an explicit-feedback model to predict ratings and evaluate it on the test split.

    Only test rows with a known title can be flagged as ``false_positive``. The model (the user and
    movie factors) is saved to ``path``.
    """
    ratings, matrix_size = _split_ratings(ratings, test_fraction, settings.seed)
    model, with_titles_df = run_concurrently(
        ratings.sparkSession,
        lambda: fit_factors(training_rows(ratings), matrix_size, settings, path),
        lambda: with_titles(ratings, movie_lines).drop("genres"),
    )
    is_overpredicted = (F.col("rating") <= DISLIKED) & (
        F.col("prediction") >= RECOMMENDED
    )
    is_false_positive = F.coalesce(
        is_test() & F.col("title").isNotNull() & is_overpredicted, F.lit(False)
    )
    scored_df, metrics = materialize_with_metrics(
        model.predict(with_titles_df).withColumn("false_positive", is_false_positive),
        test_rmse=rmse("rating", "prediction", is_test()),
        false_positives=F.count_if("false_positive"),
    )
    false_positives_df = scored_df.where("false_positive").select(
        "user_id", "title", "rating", "prediction"
    )
    examples = (
        false_positives_df.take(REPORTED_FALSE_POSITIVES)
        if metrics["false_positives"]
        else []
    )
    report("rating predictor", **metrics, examples=[row.asDict() for row in examples])
    return Trained(model, scored_df)


def train_preference_predictor(
    ratings: DataFrame,
    path: str,
    settings: FactorisationSettings = FactorisationSettings(iterations=20, penalty=1.0),
    test_fraction: float = 0.2,
) -> Trained:
    """Train an implicit-feedback model to predict ``liked``, clipping predictions to [0, 1].

    A rating's distance from neutral determines its confidence.
    """
    liked = (F.col("rating") > NEUTRAL_RATING).cast("int")
    ratings, matrix_size = _split_ratings(
        ratings.withColumn("liked", liked), test_fraction, settings.seed
    )
    model = fit_factors(
        _centre_ratings(training_rows(ratings)),
        matrix_size,
        settings,
        path,
        implicit=True,
    )
    prediction = F.col("prediction")
    clipped = (
        F.when(prediction < 0, 0.0).when(prediction > 1, 1.0).otherwise(prediction)
    )
    scored_df, metrics = materialize_with_metrics(
        model.predict(ratings).withColumn("prediction", clipped),
        test_rmse=rmse("liked", "prediction", is_test()),
    )
    report("preference predictor", **metrics)
    return Trained(model, scored_df)


def liked_movies(ratings: DataFrame) -> DataFrame:
    """Return the ``user_id`` and ``item`` of every rating above neutral."""
    liked_df = ratings.where(F.col("rating") > NEUTRAL_RATING)
    return liked_df.select("user_id", F.col("movie_id").alias("item"))


def recommend_movies(
    ratings: DataFrame,
    path: str,
    settings: FactorisationSettings = FactorisationSettings(penalty=0.01),
    length: int = 10,
) -> DataFrame:
    """Return each user's top ``length`` movies and report ranking and regression metrics.

    Recommendations may include movies the user has already rated.
    """
    spark = ratings.sparkSession
    ratings = pin(ratings.select("line_no", "user_id", "movie_id", "rating"))
    model = fit_factors(
        _centre_ratings(ratings), RatingMatrixSize.take(ratings), settings, path
    )
    top_k_df = pin(top_movies(model, length))
    ranked_movie_ids = F.sort_array(F.collect_list(F.struct("movie_rank", "movie_id")))[
        "movie_id"
    ]
    rankings_df = top_k_df.groupBy("user_id").agg(ranked_movie_ids.alias("items"))
    ranking_rows, regression_metrics = run_concurrently(
        spark,
        compute_ranking_metrics(rankings_df, liked_movies(ratings), length).collect,
        compute_regression_metrics(
            model.predict(_centre_ratings(ratings)), "rating", "prediction"
        ).first,
    )
    ranking_metrics = {
        f"{metric}_at_{cutoff}": score for metric, cutoff, score in ranking_rows
    }
    report(
        "recommendations",
        **ranking_metrics,
        rmse=regression_metrics["rmse"],
        r2=regression_metrics["r2"],
    )
    return top_k_df
