"""Iterative sparse matrix-vector multiplication over weighted edges and vertex values."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.joins import (
    PrepartitionedTable,
    reshuffle_for_skew_join,
    resident,
)
from signalyard.workspace import materialize_with_metrics, drop_materialized

# Limits the iterations recomputed after an executor failure and keeps query plans short.
CHECKPOINT_INTERVAL = 10

Step = Callable[[DataFrame], DataFrame]


def normalize_edge_weights(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Compute each edge's ``share``: its ``weight`` divided by the total per ``endpoint_col``."""
    totals = edges.groupBy(endpoint_col).agg(F.sum("weight").alias("total"))
    return edges.join(reshuffle_for_skew_join(totals), endpoint_col).selectExpr(
        "src", "dst", "weight / total AS share"
    )


@contextmanager
def resident_edges(shares: DataFrame) -> Iterator[PrepartitionedTable]:
    """Yield the edges prepartitioned by source. Pin derived results before the context exits."""
    materialized, metrics = materialize_with_metrics(shares, edges=F.count("*"))
    with resident(materialized, "src", metrics["edges"]) as edges:
        yield edges
    drop_materialized(materialized)


def deliveries(edges: PrepartitionedTable, values: DataFrame) -> DataFrame:
    """Return one message per edge: destination ``vertex``, source ``value`` and edge ``share``."""
    messages = edges.join(values.select(F.col("vertex").alias("src"), "value"))
    return messages.select(F.col("dst").alias("vertex"), "value", "share")


def _run_steps_and_checkpoint(
    values: DataFrame, step: Step, num_steps: int, metric_exprs: dict
) -> tuple[DataFrame, dict]:
    """Run ``num_steps`` steps in one job, checkpoint the result and release the previous values."""
    updated = values
    for _ in range(num_steps):
        updated = step(updated)
    result = materialize_with_metrics(updated, **metric_exprs)
    drop_materialized(values)
    return result


def iterate(
    values: DataFrame, step: Step, num_steps: int, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Apply ``step`` repeatedly and return the materialized result with its metrics.

    If the initial values were materialized, they are released.
    """
    if num_steps < 1:
        raise ValueError("the number of iterations must be positive")
    for completed in range(0, num_steps, CHECKPOINT_INTERVAL):
        values, metrics = _run_steps_and_checkpoint(
            values, step, min(CHECKPOINT_INTERVAL, num_steps - completed), metric_exprs
        )
    return values, metrics
