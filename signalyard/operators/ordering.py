"""Global running aggregates and row numbering without a single-partition window."""

import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from signalyard.session import task_count
from signalyard.workspace import materialize_with_metrics

MergeFunction = Callable[[str], Column]
Aggregates = dict[str, tuple[MergeFunction, str]]

NUMBERS_PER_CHUNK = 50_000


def running_aggregates(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    /,
    **aggregates: tuple[MergeFunction, str],
) -> DataFrame:
    """Add cumulative aggregates up to and including each row; ``order_by`` must have no ties.

    Each aggregate is a merge function and its input column, such as ``(F.sum, "n")``. The function
    must be able to merge its own partial results, as sum, min, max and sketch unions can.
    """
    return _compute_running_aggregates(rows, order_by, aggregates, {})[0]


def running_sums(
    rows: DataFrame, order_by: Sequence[Column | str], /, **sources: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Add running sums of the source columns, and also return their grand totals."""
    totals = {
        name: F.coalesce(F.sum(source), F.lit(0)) for name, source in sources.items()
    }
    sums = {name: (F.sum, source) for name, source in sources.items()}
    return _compute_running_aggregates(rows, order_by, sums, totals)


def _apply_window_aggregates(
    rows: DataFrame, prefix_df: DataFrame, window: WindowSpec, aggregates: Aggregates
) -> DataFrame:
    """Compute window aggregates over ``rows``, seeded with the prefix totals in ``prefix_df``."""
    return (
        rows.withColumn("_own", F.lit(True))
        .unionByName(
            prefix_df.withColumn("_own", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {name: merge(name).over(window) for name, (merge, _) in aggregates.items()}
        )
        .where("_own")
        .drop("_own")
    )


def _block_prefix_totals(
    df: DataFrame, last_block: int, aggregates: Aggregates
) -> DataFrame:
    """Return one row per block, except the first, that aggregates all preceding blocks.

    The n blocks form groups of about sqrt(n). Each group's total is replicated to every later
    group, which produces fewer than n rows.
    """
    group_size = math.isqrt(last_block) + 1
    group = F.col("_group")
    last_group = F.lit(last_block // group_size)
    agg_exprs = [merge(name).alias(name) for name, (merge, _) in aggregates.items()]
    block_totals = (
        df.groupBy("_block")
        .agg(*agg_exprs)
        .withColumn("_group", F.expr(f"_block DIV {group_size}"))
    )
    later_groups = F.explode(
        F.when(group < last_group, F.sequence(group + 1, last_group))
    )
    prefix_df = (
        block_totals.groupBy("_group")
        .agg(*agg_exprs)
        .withColumn("_group", later_groups)
    )
    group_window = Window.partitionBy("_group").orderBy("_own", "_block")
    prefix_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _apply_window_aggregates(block_totals, prefix_df, prefix_window, aggregates)
        .where("_block > 0")
        .drop("_group")
    )


def _compute_running_aggregates(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    aggregates: Aggregates,
    metrics: dict[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    """Compute running aggregates over range-partitioned blocks.

    Materialising the blocks fixes the sampled partition boundaries. Each block is then prefixed
    with a row that aggregates all preceding blocks, so a per-block window gives the global result.
    """
    partitioned_df, metric_values = materialize_with_metrics(
        rows.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id()),
        _last=F.max("_block"),
        **metrics,
    )
    last_block = metric_values.pop("_last")
    input_df = partitioned_df.withColumns(
        {name: F.col(source) for name, (_, source) in aggregates.items()}
    )
    prefix_df = (
        _block_prefix_totals(input_df, last_block, aggregates)
        if last_block
        else input_df.limit(0)
    )
    block_window = Window.partitionBy("_block").orderBy("_own", *order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _apply_window_aggregates(input_df, prefix_df, running_window, aggregates).drop(
            "_block"
        ),
        metric_values,
    )


def with_row_index(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based row index; ``order_by`` must have no ties."""
    numbered_df = running_aggregates(
        rows.withColumn(name, F.lit(1)), order_by, **{name: (F.sum, name)}
    )
    return numbered_df.withColumn(name, F.col(name) - 1)


def explode_ranges(
    ranges: DataFrame, first: Column, last: Column, name: str
) -> DataFrame:
    """Explode each inclusive ``first`` to ``last`` range into one row per integer, as ``name``.

    Long ranges are split into chunks and repartitioned across all tasks before being exploded.
    """
    chunk_size = F.lit(NUMBERS_PER_CHUNK).cast("bigint")
    chunks = ranges.withColumn(
        name, F.explode(F.sequence(first.cast("bigint"), last, chunk_size))
    )
    values = F.sequence(name, F.least(F.col(name) + chunk_size - 1, last))
    return chunks.repartition(task_count(ranges.sparkSession)).withColumn(
        name, F.explode(values)
    )


def sorted_positions(rows: DataFrame, value_col: str, name: str) -> DataFrame:
    """Assign each value a zero-based index in ascending order; duplicates get consecutive indices.

    Only distinct values are sorted and duplicates are restored afterwards, so a very frequent
    value does not create a skewed partition.
    """
    counts = rows.groupBy(value_col).agg(F.count("*").alias("_copies"))
    ranges = running_aggregates(counts, [value_col], _end=(F.sum, "_copies"))
    end = F.col("_end")
    return explode_ranges(ranges, end - F.col("_copies"), end - 1, name).select(
        name, value_col
    )
