"""Matrix factorisation by alternating least squares (ALS), using joins and partial aggregation.

Each user's or movie's normal equations are sums over its ratings, so they are pre-aggregated
map-side. This limits skew: even a movie with a third of all ratings shuffles only a few small rows
per task. The sums are stored as arrays, so the query plan does not grow with the number of factors.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.numbers import deterministic_uniform
from signalyard.models.factors import (
    RatingMatrixSize,
    FactorisationSettings,
    FactorModel,
)
from signalyard.operators.blocks import matrix_to_list_array, as_numpy
from signalyard.operators.joins import PrepartitionedTable, fits_broadcast, resident
from signalyard.reporting import report
from signalyard.session import scoped_settings
from signalyard.workspace import pin, materialize_with_metrics, drop_materialized

_SUMS_AT_ONCE = 2**21


class _KeyedSums(NamedTuple):
    """Keys in ascending order, with one row of sums per key."""

    keys: np.ndarray
    sums: np.ndarray


def _merge_sums(
    acc: _KeyedSums | None, keys: np.ndarray, sums: np.ndarray
) -> _KeyedSums:
    if acc:
        keys = np.concatenate([acc.keys, keys])
        sums = np.concatenate([acc.sums, sums])
    order = np.argsort(keys, kind="stable")
    keys, group_starts = np.unique(keys[order], return_index=True)
    return _KeyedSums(keys, np.add.reduceat(sums[order], group_starts))


def _with_target_and_weight(ratings: DataFrame, implicit: bool) -> DataFrame:
    """Replace ``rating`` with the ``target`` and ``weight`` for weighted least squares.

    An implicit rating r has preference 1 if positive and 0 otherwise, with confidence 1 + |r|. Every
    pair, rated or not, already has a baseline term with target 0 and weight 1 (Hu, Koren and
    Volinsky, 2008), so these columns encode only the difference from that baseline.
    """
    weight = "abs(rating)" if implicit else "1D"
    target = "if(rating > 0, (1 + rating) / rating, 0)" if implicit else "rating"
    keys = ("line_no", "user_id", "movie_id")
    return ratings.selectExpr(*keys, f"{weight} AS weight", f"{target} AS target")


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the weighted outer products of (factors, target) and count the ratings for each key.

    Only the upper triangle is stored. Sums accumulate across batches and are flushed whenever the
    buffer fills.
    """
    buffer = None
    for batch in filter(len, batches):
        keys, weights, targets, factors = map(as_numpy, batch.columns)
        augmented = np.column_stack([factors, targets])
        triu_rows, triu_cols = np.triu_indices(augmented.shape[1])
        max_rows = max(_SUMS_AT_ONCE // len(triu_rows), 1)
        for start in range(0, len(keys), max_rows):
            chunk = slice(start, start + max_rows)
            products = (augmented[chunk] * weights[chunk, None])[
                :, triu_rows
            ] * augmented[chunk][:, triu_cols]
            buffer = _merge_sums(
                buffer, keys[chunk], np.column_stack([products, np.ones(len(products))])
            )
            if len(buffer.keys) >= max_rows:
                yield pa.record_batch(
                    {"key": buffer.keys, "sums": matrix_to_list_array(buffer.sums)}
                )
                buffer = None
    if buffer:
        yield pa.record_batch(
            {"key": buffer.keys, "sums": matrix_to_list_array(buffer.sums)}
        )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[_KeyedSums]:
    """Merge partial sums sorted by key, carrying each batch's last key over to the next batch."""
    carry = None
    for batch in filter(len, batches):
        keys, sums = _merge_sums(carry, *map(as_numpy, batch.columns))
        yield _KeyedSums(keys[:-1], sums[:-1])
        carry = _KeyedSums(keys[-1:], sums[-1:])
    if carry:
        yield carry


def _solve_factors(
    joined_df: DataFrame, id_col: str, gram_matrix: np.ndarray, penalty: float
) -> DataFrame:
    """Solve for the ``factors`` of each id in ``id_col``, given ratings joined to the fixed factors."""
    rank = len(gram_matrix)
    triu_rows, triu_cols = np.triu_indices(rank + 1)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, packed_sums in _merge_partial_sums(batches):
            sums = np.empty((len(keys), rank + 1, rank + 1))
            counts = packed_sums[:, -1]
            sums[:, triu_rows, triu_cols] = sums[:, triu_cols, triu_rows] = packed_sums[
                :, :-1
            ]
            regularised_gram = gram_matrix + penalty * counts[:, None, None] * np.eye(
                rank
            )
            factors = np.linalg.solve(
                sums[:, :rank, :rank] + regularised_gram, sums[:, :rank, rank:]
            )[:, :, 0]
            residual_coeffs = np.column_stack([factors, -np.ones(len(factors))])
            squared_errors = np.einsum(
                "ni,nij,nj->n", residual_coeffs, sums, residual_coeffs
            ).clip(min=0)
            columns = [
                keys,
                counts.astype(np.int64),
                matrix_to_list_array(factors),
                squared_errors,
            ]
            yield pa.record_batch(
                columns, [id_col, "rating_count", "factors", "squared_error"]
            )

    key_type = joined_df.schema[id_col].dataType.simpleString()
    output_schema = f"{id_col} {key_type}, rating_count bigint, factors array<double>, squared_error double"
    return (
        joined_df.select(id_col, "weight", "target", "factors")
        .mapInArrow(_partial_sums, f"key {key_type}, sums array<double>")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(solve_partition, output_schema)
    )


@contextmanager
def _movie_factor_joiner(
    by_user: PrepartitionedTable,
    ratings: DataFrame,
    census: RatingMatrixSize,
    rank: int,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins movie factors to the ratings.

    The factors are broadcast if they are small enough, which keeps the ratings partitioned by user.
    The broadcast waits for a full pass over the ratings, so its timeout is disabled.
    """
    if fits_broadcast(census.movies, numbers_per_row=rank + 1):
        with scoped_settings(ratings.sparkSession, {"spark.sql.broadcastTimeout": -1}):
            yield lambda movies: by_user.rows.join(F.broadcast(movies), "movie_id")
    else:
        with resident(ratings, "movie_id", census.ratings) as by_movie:
            yield by_movie.join


def _materialise_factors(
    factors_df: DataFrame, rank: int, implicit: bool
) -> tuple[DataFrame, np.ndarray, float | None]:
    """Materialise the factors and return them with their Gram matrix and the training RMSE.

    The Gram matrix accounts for unrated pairs in the next solve and is zero for explicit feedback.
    The RMSE is None for implicit feedback.
    """
    if not implicit:
        rmse_expr = F.expr("sqrt(sum(squared_error) / sum(rating_count))")
        materialised_df, metrics = materialize_with_metrics(factors_df, rmse=rmse_expr)
        return materialised_df, np.zeros((rank, rank)), metrics["rmse"]
    triu_rows, triu_cols = np.triu_indices(rank)
    sums = ", ".join(
        f"sum(factors[{i}] * factors[{j}])" for i, j in zip(triu_rows, triu_cols)
    )
    # Compute the sums in a separate pass. As observed metrics on the write, each would be returned
    # by every task along with its full expression, about 2 KB per value.
    materialised_df = pin(factors_df)
    gram_matrix = np.empty((rank, rank))
    (products,) = materialised_df.selectExpr(f"array({sums})").first()
    gram_matrix[triu_rows, triu_cols] = gram_matrix[triu_cols, triu_rows] = products
    return materialised_df, gram_matrix, None


def fit_als(
    ratings: DataFrame,
    census: RatingMatrixSize,
    settings: FactorisationSettings,
    implicit: bool = False,
) -> FactorModel:
    """Alternately solve for movie and user factors; both output tables include ``rating_count``.

    User factors are materialised every iteration to truncate the lineage. Movie factors are only
    materialised when they are read twice: for the final result or the implicit-feedback Gram matrix.
    """
    rank = settings.rank
    weighted_df = _with_target_and_weight(ratings, implicit)
    initial_factors = F.array(
        *(deterministic_uniform(settings.seed + i, "user_id") for i in range(rank))
    )
    users = movies = (
        ratings.select("user_id").distinct().withColumn("factors", initial_factors)
    )
    gram_matrix = np.zeros((rank, rank))
    if implicit:
        users, gram_matrix, _ = _materialise_factors(users, rank, implicit)
    with (
        resident(weighted_df, "user_id", census.ratings) as by_user,
        _movie_factor_joiner(by_user, weighted_df, census, rank) as join_movie_factors,
    ):
        for iteration in range(1, settings.iterations + 1):
            previous_factors = users, movies
            movies = _solve_factors(
                by_user.join(users), "movie_id", gram_matrix, settings.penalty
            )
            if implicit or iteration == settings.iterations:
                movies, gram_matrix, _ = _materialise_factors(movies, rank, implicit)
            users = _solve_factors(
                join_movie_factors(movies), "user_id", gram_matrix, settings.penalty
            )
            users, gram_matrix, train_rmse = _materialise_factors(users, rank, implicit)
            drop_materialized(*previous_factors)
            report("ridge iteration", iteration=iteration, rmse=train_rmse)
    return FactorModel(users.drop("squared_error"), movies.drop("squared_error"))


def factor_table(ratings: DataFrame, settings: FactorisationSettings) -> DataFrame:
    """Fit an ALS model and return the user and movie factors in one DataFrame.

    Each row has ``side`` ('user' or 'movie'), ``entity_id``, ``rating_count`` and ``factors``.
    """
    ratings = pin(ratings.select("line_no", "user_id", "movie_id", "rating"))
    model = fit_als(ratings, RatingMatrixSize.take(ratings), settings)
    user_factors_df, movie_factors_df = (
        df.selectExpr(
            f"'{side}' AS side", f"{side}_id AS entity_id", "rating_count", "factors"
        )
        for side, df in (("user", model.users), ("movie", model.movies))
    )
    return user_factors_df.unionByName(movie_factors_df)
