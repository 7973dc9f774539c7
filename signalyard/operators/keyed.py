"""Per-key aggregations that reduce data before the shuffle to limit the cost of hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``; null keys are equal."""
    # Numeric columns, unlike structs, let Spark use hash aggregation instead of sort aggregation.
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    latest_exprs = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_exprs).select(*df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a one-based row number in ``rank_col``.

    Spark applies the per-group limit in each map task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def key_statistics(df: DataFrame, key: str, value_col: str, time_col: str) -> DataFrame:
    """Compute the row count, distinct value count, total bytes and time range per key.

    The first aggregation also groups by value to spread hot keys across tasks. The second merges
    one partial aggregate per task and key.
    """
    value_stats = df.groupBy(key, value_col).agg(
        F.count("*").alias("copies"),
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
    )
    value_bytes = F.coalesce(F.octet_length(value_col), F.lit(0))
    return value_stats.groupBy(key).agg(
        F.sum("copies").alias("row_count"),
        F.count(value_col).alias("distinct_values"),
        F.sum(value_bytes * F.col("copies")).alias("total_bytes"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def count_elements(
    df: DataFrame,
    array_expr: Column,
    element_col: str,
    count_col: str,
    *group_by: Column
) -> DataFrame:
    """Count occurrences of each array element, optionally grouped by additional columns."""
    exploded_df = df.select(*group_by, F.explode(array_expr).alias(element_col))
    return exploded_df.groupBy(*exploded_df.columns).agg(F.count("*").alias(count_col))


def top_key_shares(df: DataFrame, key: str, weight: Column, limit: int = 100) -> dict:
    """Return the fraction of the total weight for each of the top ``limit`` keys by weight."""
    totals = df.rollup(key).agg(
        F.sum(weight).alias("weight"), F.grouping(key).alias("overall")
    )
    top_rows = totals.orderBy(F.desc("overall"), F.desc("weight"), key).take(limit + 1)
    return {row[key]: row["weight"] / top_rows[0]["weight"] for row in top_rows[1:]}
