"""Tests for rating file parsing and recommenders. All ratings and movies are synthetic."""

import numpy as np
import pytest

from signalyard import session
from signalyard.models import recommend, ridge
from signalyard.models.factors import (
    RatingMatrixSize,
    FactorisationSettings,
    FactorModel,
)
from signalyard.models.top_scores import top_movies
from signalyard.operators import joins
from signalyard.plans import movies as plans
from signalyard.plans.inputs import ratings
from signalyard.sources.local import create_local_dataframe
from tests.points import collect_sorted_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    executed_plan,
    finished_tasks,
    number_lines,
    collect_rows,
    parametrize_sql_queries,
    write_table,
)

MALFORMED_RATINGS = [
    "user::movie::rating::time",
    "1::2::NaN::3",
    "1::2::3",
    " 1::2::3::4",
    "1,2,3,4",
    "",
]
MOVIES = [
    "1::First::A|B|",
    "01::Second::C",
    "2::No genre::",
    "3::a::b::C",
    "x::y::z",
    "",
    "4::::D",
]


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    """Write skewed ratings (a third are for movie 1) with many duplicate user-movie pairs."""
    data_dir = tmp_path_factory.mktemp("ratings")
    rng = np.random.default_rng(3)
    lines = [
        f"{rng.integers(30)}::{rng.integers(12) if n % 3 else 1}::{rng.integers(1, 11) / 2}::{n}"
        for n in range(300)
    ]
    lines += [f"{100 + n}::{100 + n}::5::9999999999" for n in range(20)]
    write_table(
        data_dir, "rating_lines", number_lines(lines + lines[:5] + MALFORMED_RATINGS)
    )
    return write_table(data_dir, "movie_lines", number_lines(MOVIES))


def root_mean_square(values):
    return np.sqrt(np.mean(values**2))


def collect_factors_by_id(factors_df):
    rows = collect_rows(factors_df.select(factors_df.columns[0], "factors"))
    return {key: np.array(vector) for key, vector in rows}


@parametrize_sql_queries(plans)
def test_query_matches_sql(spark, tables, odd_tables, reports, query, sql):
    for data_dir in (tables, odd_tables):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)
    assert reports("rating lines")[-1]["rejected_lines"] == len(MALFORMED_RATINGS)
    assert reports("movie catalogue")[-1] == {"movies": 2, "rejected_lines": 4}


def test_ratings_load_parses_lines_and_joins_titles(spark, tmp_path):
    lines = ["7::01::4.5::1704067200", "7::2::3::1704067201", "8::4::0.5::1704067202"]
    write_table(
        tmp_path,
        "rating_lines",
        number_lines([*lines, *MALFORMED_RATINGS, "7::1::4.::0"]),
    )
    data_dir = write_table(tmp_path, "movie_lines", number_lines(MOVIES))
    assert collect_rows(plans.ratings_load(spark, data_dir)) == [
        (1, 7, 1, 4.5, at(0), "First", ("A", "B", "")),
        (2, 7, 2, 3.0, at(1), None, None),
        (3, 8, 4, 0.5, at(2), "", ("D",)),
    ]


def test_rating_predictor_fits_and_flags_false_positives(spark, tables, reports):
    result = plans.movie_recommender(spark, tables).toPandas()
    training = result[~result.held_out]
    test = result[result.held_out]
    has_known_ids = result.user_id.isin(training.user_id) & result.movie_id.isin(
        training.movie_id
    )
    assert (
        result.prediction.notna() == has_known_ids
    ).all() and not has_known_ids.all()
    assert (
        root_mean_square(training.prediction - training.rating)
        < 0.7 * result.rating.std()
    )
    is_false_positive = (
        result.held_out
        & result.title.notna()
        & (result.rating <= 1)
        & (result.prediction >= 4)
    )
    assert (result.false_positive == is_false_positive).all()
    (metrics,), (counts,) = reports("rating predictor"), reports("ratings")
    assert metrics["test_rmse"] == pytest.approx(
        root_mean_square(test.prediction - test.rating)
    )
    assert (
        metrics["false_positives"]
        == len(metrics["examples"])
        == is_false_positive.sum()
    )
    assert (counts["users"], counts["test_rows"]) == (
        result.user_id.nunique(),
        len(test),
    )


def test_holdout_rmse_is_low_on_large_dataset(spark, large_tables):
    result = plans.movie_recommender(spark, large_tables).toPandas()
    test = result[result.held_out]
    assert root_mean_square(test.prediction - test.rating) < 0.8 * result.rating.std()


@pytest.mark.parametrize(
    "query", [plans.movie_recommender, plans.movie_recommender_implicit]
)
def test_keeps_duplicate_pairs_and_predicts_null_for_cold_start(
    spark, odd_tables, query
):
    result = query(spark, odd_tables).toPandas()
    assert sorted(result.line_no) == list(range(1, 326))
    is_cold_start = result.held_out & (result.user_id >= 100)
    assert is_cold_start.any() and (result.prediction.isna() == is_cold_start).all()
    assert result.groupby(["user_id", "movie_id"]).prediction.nunique().max() == 1


def test_preferences_are_higher_for_liked_movies(spark, tables):
    training = (
        plans.movie_recommender_implicit(spark, tables).where("NOT held_out").toPandas()
    )
    assert training.prediction.between(0, 1).all()
    disliked_mean, liked_mean = training.groupby("liked").prediction.mean()
    assert liked_mean > disliked_mean


def test_recommended_movies_have_high_observed_ratings(spark, tables, reports):
    ratings_pdf = ratings(spark, tables).toPandas()
    recs_pdf = plans.top_movie_recommendations(spark, tables).toPandas()
    assert (
        len(recs_pdf.drop_duplicates(["user_id", "movie_id"]))
        == 10 * ratings_pdf.user_id.nunique()
    )
    assert recs_pdf.merge(ratings_pdf).rating.mean() >= 4
    assert reports("recommendations")[0]["r2"] > 0.5


@pytest.mark.parametrize("block_size", [1000, 7])
def test_top_movies_matches_brute_force_ranking(spark, block_size):
    rng = np.random.default_rng(4)
    user_factors = rng.normal(size=(20, 3))
    movie_factors = rng.normal(size=(50, 3)) * rng.random((50, 1))
    model = FactorModel(
        create_local_dataframe(
            spark,
            enumerate(user_factors.tolist()),
            "user_id int, factors array<double>",
        ),
        create_local_dataframe(
            spark,
            enumerate(movie_factors.tolist()),
            "movie_id int, factors array<double>",
        ),
    )
    recs_df = top_movies(model, 5, block_size)
    expected = [
        (user_id, rank, movie_id, scores[movie_id])
        for user_id, scores in enumerate(user_factors @ movie_factors.T)
        for rank, movie_id in enumerate(np.argsort(-scores)[:5], start=1)
    ]
    assert_same_rows(collect_rows(recs_df), expected)
    assert ("Exchange" in executed_plan(recs_df)) == (block_size < len(movie_factors))


def test_als_rmse_decreases_each_iteration(spark, tables, reports):
    factors_df = plans.alternating_ridge_factors(spark, tables)
    observed = collect_sorted_columns(ratings(spark, tables))
    user_factors, movie_factors = (
        collect_factors_by_id(factors_df.where(f"side = '{s}'").drop("side"))
        for s in ("user", "movie")
    )
    predicted = [
        user_factors[u] @ movie_factors[m]
        for u, m in zip(observed["user_id"], observed["movie_id"])
    ]
    rmse_history = [metrics["rmse"] for metrics in reports("ridge iteration")]
    assert len(rmse_history) == 5 and rmse_history == sorted(rmse_history, reverse=True)
    assert rmse_history[-1] == pytest.approx(
        root_mean_square(predicted - observed["rating"])
    )
    assert rmse_history[-1] < 0.7 * observed["rating"].std()


@pytest.mark.parametrize("implicit", [False, True])
def test_user_factors_are_exact_when_skewed_movie_key_is_split(
    spark, odd_tables, tmp_path, monkeypatch, reports, implicit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    ratings_df = ratings(spark, odd_tables).selectExpr(
        "* EXCEPT (rating)", "rating - 2.5 AS rating"
    )
    settings = FactorisationSettings(rank=3, iterations=2)
    path = str(tmp_path / "model")
    recommend.fit_factors(
        ratings_df, RatingMatrixSize.take(ratings_df), settings, path, implicit
    )
    assert len(reports("ridge iteration")) == 2

    model = FactorModel.load(spark, path)
    user_factors = collect_factors_by_id(model.users)
    movie_factors = collect_factors_by_id(model.movies)
    movie_matrix = np.array(list(movie_factors.values()))
    for user_id, user_ratings in (
        ratings_df.drop("rated_at").toPandas().groupby("user_id")
    ):
        rated_factors = np.array([movie_factors[m] for m in user_ratings.movie_id])
        values = user_ratings.rating.to_numpy()
        gram = rated_factors.T @ rated_factors
        rhs = values @ rated_factors
        if implicit:
            gram = (
                movie_matrix.T @ movie_matrix
                + rated_factors.T * abs(values) @ rated_factors
            )
            rhs = (1 + values) * (values > 0) @ rated_factors
        expected = np.linalg.solve(gram + 0.1 * len(user_ratings) * np.eye(3), rhs)
        assert user_factors[user_id] == pytest.approx(expected)


def test_factors_are_independent_of_batch_size(spark, odd_tables, monkeypatch):
    ratings_df = ratings(spark, odd_tables)
    settings = FactorisationSettings(rank=40, iterations=1)
    matrix_size = RatingMatrixSize.take(ratings_df)
    baseline_model = ridge.fit_als(ratings_df, matrix_size, settings)
    monkeypatch.setattr(ridge, "_SUMS_AT_ONCE", 3000)
    with session.scoped_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        small_batch_model = ridge.fit_als(ratings_df, matrix_size, settings)
    assert small_batch_model.users.count() == matrix_size.users
    expected = collect_factors_by_id(baseline_model.users)
    for user_id, factors in collect_factors_by_id(small_batch_model.users).items():
        assert factors == pytest.approx(expected[user_id])
    counts_df = ratings_df.groupBy("movie_id").count()
    assert collect_rows(
        small_batch_model.movies.select("movie_id", "rating_count")
    ) == collect_rows(counts_df)


def test_implicit_als_task_result_size_is_small(spark):
    ratings_df = spark.range(60).selectExpr(
        "id AS line_no",
        "id % 7 AS user_id",
        "id % 11 AS movie_id",
        "id % 5 - 1.5D AS rating",
    )
    with finished_tasks(spark) as tasks:
        ridge.fit_als(
            ratings_df,
            RatingMatrixSize(60, 7, 11),
            FactorisationSettings(iterations=1),
            True,
        )
    assert max(task.resultSize() for task in tasks) < 30_000


def test_reloaded_model_gives_same_predictions(spark, odd_tables, tmp_path):
    ratings_df = ratings(spark, odd_tables)
    model = ridge.fit_als(
        ratings_df,
        RatingMatrixSize.take(ratings_df),
        FactorisationSettings(rank=2, iterations=1),
    )
    model.save(str(tmp_path))
    reloaded = FactorModel.load(spark, str(tmp_path))
    assert collect_rows(reloaded.predict(ratings_df)) == collect_rows(
        model.predict(ratings_df)
    )


def test_raises_when_no_ratings_are_valid(spark, tmp_path):
    data_dir = write_table(tmp_path, "rating_lines", number_lines(MALFORMED_RATINGS))
    with pytest.raises(ValueError, match="no ratings"):
        plans.top_movie_recommendations(spark, data_dir)
