"""Exact top-k search by inner product over an impact-ordered index.

The index is a table with one row per shard. Vectors are hash-partitioned by id, so shards stay
balanced even if a third of the vectors are identical. Each task searches one shard for one block of
queries, both of bounded size, and emits at most ``k`` rows per query.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.numbers import is_finite
from signalyard.llm import impact_shard
from signalyard.llm.impact_shard import Shard, to_padded_matrix
from signalyard.operators.blocks import as_numpy
from signalyard.workspace import pin, materialize_with_metrics, drop_materialized

COMPONENTS_PER_PART = 2**19

_MIN_DIMENSION = 32
_SCORES_PER_BATCH = 2**20


def quantise_vector(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    quantised = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(vector, is_finite), quantised)


def _partition_vectors(
    vectors: DataFrame, components: int
) -> tuple[DataFrame, Column, int]:
    """Return distinct valid vectors, a bounded-size partition assignment and a partition count."""
    valid = (
        vectors.selectExpr("CAST(vec_id AS bigint)", "CAST(vector AS array<bigint>)")
        .where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .distinct()
    )
    df, metrics = materialize_with_metrics(
        valid, rows=F.count("*"), width=F.max(F.size("vector"))
    )
    rows_per_partition = max(
        components // max(metrics["width"] or 0, _MIN_DIMENSION), 1
    )
    n_partitions = max(math.ceil(metrics["rows"] / rows_per_partition), 1)
    return df, F.pmod(F.hash("vec_id"), F.lit(n_partitions)), n_partitions


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _index_shard(rows: pa.Table) -> pa.Table:
    shard = Shard.build(as_numpy(rows["vec_id"]), to_padded_matrix(rows["vector"]))
    return pa.table({"shard": rows["shard"][:1], **shard.to_row()})


@dataclass(frozen=True)
class ImpactIndex:
    """An index of integer vectors; ``shards`` can be saved as Parquet and read back."""

    shards: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, components: int = COMPONENTS_PER_PART
    ) -> "ImpactIndex":
        """Index ``vec_id, vector`` rows, with about ``components`` vector components per shard.

        Rows with a null id, vector or component are dropped, as are duplicate rows. Shorter
        vectors, including empty ones, are zero-padded. Other columns are ignored. The same rules
        apply to queries. Different vectors with the same id are separate candidates, but share one
        result list when used as queries.
        """
        df, shard_id, _ = _partition_vectors(vectors, components)
        grouped = df.withColumn("shard", shard_id).groupBy("shard")
        shards = pin(
            grouped.applyInArrow(_index_shard, f"shard int, {impact_shard.SCHEMA}")
        )
        drop_materialized(df)
        return cls(shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = True,
        components: int = COMPONENTS_PER_PART,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` inner products.

        Ranks start at 1 and ties are broken by ascending id. A query with fewer than ``k``
        candidates returns all of them, or no rows if there are none. ``exclude_self`` excludes
        candidates with the query's own id. Scores saturate at the 64-bit integer limits.
        """
        if k < 1:
            raise ValueError("k must be positive")

        def search_tile(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
            results = [pa.table({name: pa.array([], pa.int64()) for name in columns})]
            if index_table.num_rows and query_table.num_rows:
                shard = Shard.from_row(index_table)
                for batch in query_table.to_batches(
                    max(_SCORES_PER_BATCH // len(shard.ids), 1)
                ):
                    query_ids = as_numpy(batch["vec_id"])
                    eligible = (shard.ids[:, None] != query_ids) | (not exclude_self)
                    matrix = to_padded_matrix(batch["vector"], shard.vectors.shape[1])
                    query_indices, *hits = shard.search(matrix, eligible, k)
                    results.append(pa.table([query_ids[query_indices], *hits], columns))
            return pa.concat_tables(results)

        columns = ["query_id", "vec_id", "score"]
        df, block_id, n_blocks = _partition_vectors(queries, components)
        n_shards = (self.shards.agg(F.max("shard")).first()[0] or 0) + 1
        query_df = df.withColumn("block", block_id).withColumn(
            "shard", _explode_range(n_shards)
        )
        index_df = self.shards.withColumn("block", _explode_range(n_blocks))
        tiles = index_df.groupBy("shard", "block").cogroup(
            query_df.groupBy("shard", "block")
        )
        hits = tiles.applyInArrow(
            search_tile, ", ".join(f"{name} bigint" for name in columns)
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        ranked = hits.select("query_id", rank, "vec_id", "score")
        return ranked.where(F.col("rank") <= k)
