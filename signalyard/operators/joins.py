"""Join utilities that handle inputs of any size and skewed join keys."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from signalyard.session import min_task_count, scoped_settings
from signalyard.workspace import cached, materialize_with_metrics

MAX_BROADCAST_BYTES = 32 * 2**20

_FIELD_BYTES = 16
_SLICES_PER_SHARE = 8


def _estimate_row_bytes(rows: DataFrame) -> Column:
    variable_field_sizes = [
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return sum(
        variable_field_sizes,
        F.lit(_FIELD_BYTES * (len(rows.columns) + 1)).cast("bigint"),
    )


def fits_broadcast(row_count: int, numbers_per_row: int) -> bool:
    """Return whether a numeric table is small enough to broadcast."""
    return row_count * (numbers_per_row + 1) * _FIELD_BYTES <= MAX_BROADCAST_BYTES


def materialise_lookup(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, bool, dict]:
    """Materialise ``rows`` and return the table, whether it can be broadcast, and its metrics."""
    lookup_df, metric_values = materialize_with_metrics(
        rows, _bytes=F.sum(_estimate_row_bytes(rows)), **metrics
    )
    return (
        lookup_df,
        (metric_values.pop("_bytes") or 0) <= MAX_BROADCAST_BYTES,
        metric_values,
    )


def lookup_side_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``lookup_side``, but also return metrics collected in the same pass."""
    lookup_df, can_broadcast, metric_values = materialise_lookup(rows, **metrics)
    return (F.broadcast(lookup_df) if can_broadcast else lookup_df), metric_values


def lookup_side(rows: DataFrame) -> DataFrame:
    """Prepare a lookup table for a join with a larger table.

    The table is materialised once, measured and broadcast if it is small enough. Otherwise, both
    sides are shuffled and adaptive query execution (AQE) splits the skewed partitions, which it
    could not do if this side came directly from an aggregation.
    """
    return lookup_side_with_metrics(rows)[0]


def reshuffle_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate for a single join on its keys when it is not worth materialising.

    AQE splits a skewed join only if both sides come directly from a shuffle. Discarding the
    aggregate's partitioning meets that requirement at the cost of one small shuffle.
    """
    return aggregated_df.hint("rebalance")


def anti_join_rows(rows: DataFrame, exclude_df: DataFrame) -> DataFrame:
    """Return the rows not in ``exclude_df`` using a null-safe anti join, preserving duplicates.

    Columns are matched by name. Unlike ``exceptAll``, a single match removes every copy of a row.
    """
    lookup_df = lookup_side(exclude_df.select(*rows.columns).distinct())
    join_conditions = [rows[name].eqNullSafe(lookup_df[name]) for name in rows.columns]
    return rows.join(lookup_df, join_conditions, "left_anti")


@dataclass(frozen=True)
class PrepartitionedTable:
    """A table that is partitioned once for iterative joins on the same key.

    Keys with more than half the average partition's row count are salted. There are at most twice
    as many such keys as partitions, so the map of their hashes stays small for any input.
    """

    rows: DataFrame
    key: str
    slices: dict[int, int]

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join with a table that has one row per key; only ``other`` is shuffled."""
        if not self.slices:
            return self.rows.join(other.hint("merge"), self.key)
        salts = F.sequence(F.lit(0), _salt_count(self.key, self.slices) - 1)
        salted_df = other.withColumn("_salt", F.explode(salts))
        return self.rows.join(salted_df.hint("merge"), [self.key, "_salt"]).drop(
            "_salt"
        )


def _salt_count(key: str, salt_counts: dict[int, int]) -> Column:
    entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    hot_key_hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
    return F.expr(
        f"if(xxhash64({key}) IN ({hot_key_hashes}), map({entries})[xxhash64({key})], 1)"
    )


def _hot_key_salt_counts(
    rows: DataFrame, key: str, row_count: int, num_partitions: int
) -> dict[int, int]:
    if num_partitions == 1:
        return {}
    rows_per_partition = row_count / num_partitions
    hot_keys = (
        rows.groupBy(F.xxhash64(key))
        .count()
        .where(F.col("count") > rows_per_partition / 2)
        .collect()
    )
    return {
        key_hash: math.ceil(_SLICES_PER_SHARE * count / rows_per_partition)
        for key_hash, count in hot_keys
    }


@contextmanager
def resident(
    rows: DataFrame, key: str, row_count: int
) -> Iterator[PrepartitionedTable]:
    """Partition, sort and cache distinct rows for repeated joins within the context.

    The join key must have the same type on both sides. Inside the context, every shuffle uses the
    table's partition count and AQE is disabled: re-planning would discard the partitioning, and
    salting already handles skew.
    """
    num_partitions = min_task_count(rows.sparkSession, row_count)
    salt_counts = _hot_key_salt_counts(rows, key, row_count, num_partitions)
    partition_cols = [key]
    if salt_counts:
        salt = F.pmod(F.xxhash64(*rows.columns), _salt_count(key, salt_counts)).cast(
            "int"
        )
        rows = rows.withColumn("_salt", salt)
        partition_cols = [key, "_salt"]
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.enabled": False,
        # Without stage IDs, generated code is identical across iterations and compiles only once.
        "spark.sql.codegen.useIdInClassName": False,
    }
    with (
        scoped_settings(rows.sparkSession, settings),
        cached(
            rows.repartition(num_partitions, *partition_cols).sortWithinPartitions(
                *partition_cols
            )
        ) as cached_df,
    ):
        yield PrepartitionedTable(cached_df, key, salt_counts)
