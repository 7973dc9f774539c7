"""Matrix factorisation of ratings into user and movie latent factors."""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.sampling import SEED
from signalyard.session import run_concurrently


@dataclass(frozen=True)
class FactorisationSettings:
    """Hyperparameters: the rank, the number of iterations and the L2 penalty per rating."""

    rank: int = 10
    iterations: int = 10
    penalty: float = 0.1
    seed: int = SEED

    def __post_init__(self):
        if min(self.rank, self.iterations, self.penalty) <= 0:
            raise ValueError(
                "the rank, the iterations and the penalty must be positive"
            )


class RatingMatrixSize(NamedTuple):
    """The size of a rating matrix."""

    ratings: int
    users: int
    movies: int

    @classmethod
    def take(cls, ratings: DataFrame) -> Self:
        """Count ratings, users and movies in one pass; raise if there are no ratings."""
        counts_df = ratings.groupingSets(
            [["user_id"], ["movie_id"]], "user_id", "movie_id"
        ).count()
        count_exprs = ("sum(count) DIV 2", "count(user_id)", "count(movie_id)")
        size = cls(*counts_df.selectExpr(*count_exprs).first())
        if not size.ratings:
            raise ValueError("there are no ratings to learn from")
        return size


@dataclass(frozen=True)
class FactorModel:
    """A fitted model holding the latent ``factors`` for each ``user_id`` and ``movie_id``."""

    users: DataFrame
    movies: DataFrame

    def save(self, path: str) -> None:
        """Write both factor tables as Parquet to a new directory."""
        run_concurrently(
            self.users.sparkSession,
            lambda: self.users.write.parquet(f"{path}/users"),
            lambda: self.movies.write.parquet(f"{path}/movies"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        return cls(
            spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/movies")
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null for users or movies unseen in training (cold start)."""
        rank = len(self.movies.first()["factors"])
        dot_product = " + ".join(f"_user[{i}] * _movie[{i}]" for i in range(rank))
        return (
            pairs.join(
                self.users.selectExpr("user_id", "factors AS _user"), "user_id", "left"
            )
            .join(
                self.movies.selectExpr("movie_id", "factors AS _movie"),
                "movie_id",
                "left",
            )
            .select(*pairs.columns, F.expr(dot_product).alias("prediction"))
        )
