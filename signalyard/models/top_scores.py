"""Exact top-k movies per user by factor dot product, pruned by norm to avoid scoring all pairs.

A score is at most the product of the two vectors' norms (Teflioudi, Gemulla and Mykytiuk, 2015).
Users are first scored against a broadcast block of the movies with the largest norms, which covers
a typical catalogue without a shuffle. For larger catalogues, each user is then scored only against
the remaining blocks whose upper bound exceeds that user's current k-th best score.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.models.factors import FactorModel
from signalyard.operators.blocks import as_numpy
from signalyard.operators.keyed import top_per_group
from signalyard.operators.ordering import with_row_index
from signalyard.workspace import pin, materialize_with_metrics

ROWS_PER_BLOCK = 50_000
SCORES_PER_BATCH = 2**20

_TILE_KEYS = ("user_block", "movie_block")
_TOP_K_SCHEMA = "user_id int, movie_rank int, movie_id int, score double"
_TOP_K_ARROW_SCHEMA = pa.schema(
    {
        "user_id": pa.int32(),
        "movie_rank": pa.int32(),
        "movie_id": pa.int32(),
        "score": pa.float64(),
    }
)


def _factor_norm() -> Column:
    return F.sqrt(F.aggregate("factors", F.lit(0.0), lambda acc, x: acc + x * x))


def _score_top_k(
    users: pa.Table, movies: pa.Table, limit: int
) -> Iterator[pa.RecordBatch]:
    """Score users against the given movies and yield the top ``limit`` for each user."""
    movie_ids = as_numpy(movies["movie_id"])
    movie_factors = as_numpy(movies["factors"])
    k = min(limit, len(movie_ids))
    for batch in users.to_batches(max(1, SCORES_PER_BATCH // len(movie_ids))):
        scores = as_numpy(batch["factors"]) @ movie_factors.T
        rows, ranks = np.indices((len(scores), k))
        top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
        top_indices = top_indices[rows, np.argsort(-scores[rows, top_indices], axis=1)]
        columns = (
            as_numpy(batch["user_id"])[rows],
            ranks + 1,
            movie_ids[top_indices],
            scores[rows, top_indices],
        )
        yield pa.record_batch(
            [column.ravel() for column in columns], schema=_TOP_K_ARROW_SCHEMA
        )


def _score_remaining_blocks(
    users: DataFrame,
    movies: DataFrame,
    top_k_df: DataFrame,
    limit: int,
    block_size: int,
) -> DataFrame:
    """Return each user's top movies in every block after the first that could improve ``top_k_df``."""
    indexed_df = with_row_index(movies, [F.desc("length"), "movie_id"], "place")
    movies = pin(
        indexed_df.withColumn("movie_block", F.expr(f"int(place DIV {block_size})"))
    )
    max_norms = sorted(movies.groupBy("movie_block").max("length").collect())
    norm_bounds = F.lit([norm * (1 + 1e-12) for _, norm in max_norms])
    thresholds_df = top_k_df.where(F.col("movie_rank") == limit).select(
        "user_id", "score"
    )
    candidate_bounds = F.filter(
        norm_bounds, lambda bound: bound * F.col("length") > F.col("score")
    )
    pending_users_df, metrics = materialize_with_metrics(
        users.join(thresholds_df, "user_id")
        .withColumn("length", _factor_norm())
        .withColumn("last_block", F.size(candidate_bounds) - 1)
        .where("last_block > 0"),
        users=F.count("*"),
        last_block=F.max("last_block"),
    )
    num_user_blocks = max(1, math.ceil(metrics["users"] / block_size))
    user_blocks_df = pending_users_df.selectExpr(
        f"pmod(hash(user_id), {num_user_blocks}) AS user_block",
        "explode(sequence(1, last_block)) AS movie_block",
        "user_id",
        "factors",
    )
    movie_blocks_df = movies.where(
        F.col("movie_block").between(1, F.lit(metrics["last_block"]))
    ).selectExpr(
        f"explode(sequence(0, {num_user_blocks - 1})) AS user_block",
        "movie_block",
        "movie_id",
        "factors",
    )

    def score_tile(tile_users: pa.Table, tile_movies: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _score_top_k(tile_users, tile_movies, limit), _TOP_K_ARROW_SCHEMA
        )

    tiles = user_blocks_df.groupBy(*_TILE_KEYS).cogroup(
        movie_blocks_df.groupBy(*_TILE_KEYS)
    )
    return tiles.applyInArrow(score_tile, _TOP_K_SCHEMA)


def top_movies(
    model: FactorModel, limit: int, block_size: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return the top ``limit`` movies per ``user_id`` as ``movie_id``, ``movie_rank`` and ``score``."""
    if not 0 < limit <= block_size:
        raise ValueError(f"a list must have between 1 and {block_size} entries")
    users = model.users.select("user_id", "factors")
    movies = model.movies.select("movie_id", "factors", _factor_norm().alias("length"))
    top_norm_movies = (
        movies.orderBy(F.desc("length"), "movie_id").limit(block_size + 1).toArrow()
    )
    first_block = users.sparkSession.sparkContext.broadcast(
        top_norm_movies[:block_size]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_top_k(pa.table(batch), first_block.value, limit)

    top_k_df = users.mapInArrow(score_partition, _TOP_K_SCHEMA)
    if top_norm_movies.num_rows <= block_size:
        return top_k_df
    top_k_df = pin(top_k_df)
    candidates_df = top_k_df.unionByName(
        _score_remaining_blocks(users, movies, top_k_df, limit, block_size)
    )
    sort_order = [F.desc("score"), "movie_id"]
    return top_per_group(candidates_df, ["user_id"], sort_order, limit, "movie_rank")
