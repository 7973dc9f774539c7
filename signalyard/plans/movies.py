"""Queries over the movie ratings."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.models import recommend, ridge
from signalyard.models.factors import FactorisationSettings
from signalyard.plans.inputs import RATINGS_CTE, ratings
from signalyard.sources.ratings import report_rating_stats, with_titles
from signalyard.sources.tables import load, load_repartitioned
from signalyard.workspace import new_work_path


def ratings_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed ratings joined with movie titles and genres."""
    report_rating_stats(load_repartitioned(spark, folder, "rating_lines"))
    return with_titles(ratings(spark, folder), load(spark, folder, "movie_lines"))


RATINGS_LOAD_SQL = f"""WITH {RATINGS_CTE},
movies AS (
    SELECT field[1]::INT AS movie_id, field[2] AS title, string_split(field[3], '|') AS genres
    FROM (SELECT line_no, string_split(raw_line, '::') AS field FROM movie_lines)
    WHERE len(field) = 3 AND regexp_full_match(field[1], '[0-9]{{1,9}}') AND field[3] != ''
    QUALIFY line_no = min(line_no) OVER (PARTITION BY movie_id))
SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (movie_id)"""


def movie_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Train a recommender on an 80/20 split and return every rating with its prediction."""
    ratings_df = ratings(spark, folder).drop("rated_at")
    movies = load(spark, folder, "movie_lines")
    scored = recommend.train_rating_predictor(
        ratings_df, movies, new_work_path(spark, "model")
    ).scored
    return scored.select(
        *ratings_df.columns, "title", "held_out", "prediction", "false_positive"
    )


def movie_recommender_implicit(spark: SparkSession, folder: str) -> DataFrame:
    """Treat ratings as implicit feedback and return binary preferences with their predictions."""
    ratings_df = ratings(spark, folder).drop("rated_at")
    path = new_work_path(spark, "model")
    return recommend.train_preference_predictor(ratings_df, path).scored.drop("rating")


def top_movie_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten movie recommendations for each user."""
    return recommend.recommend_movies(
        ratings(spark, folder), new_work_path(spark, "model")
    )


def alternating_ridge_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten latent factors per user and movie after five L2-regularised ALS iterations."""
    return ridge.factor_table(
        ratings(spark, folder), FactorisationSettings(iterations=5, penalty=0.01)
    )
