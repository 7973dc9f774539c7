"""Incremental multi-stage aggregations that accept arbitrarily late data.

Spark can chain streaming aggregations only with a watermark, which drops late rows. A rollup
appends each batch's partial aggregates to a log partitioned by hour, recomputes only the affected
results, and upserts those that changed. No state is kept in memory between batches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.clock import (
    SECONDS_PER_HOUR,
    TimeRange,
    floor_epoch,
    in_time_range,
)
from signalyard.stores.batch_log import BatchLog
from signalyard.stores.keyed_table import KeyedTable
from signalyard.stores.schemas import column_definitions, conform_to_schema
from signalyard.streaming.runtime import RunningJob, StreamRun


def _null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on all columns of ``right`` using null-safe equality."""
    join_cond = [
        F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in right.columns
    ]
    return left.join(
        right.toDF(*(f"other_{name}" for name in right.columns)), join_cond, how
    )


@dataclass(frozen=True)
class Rollup:
    """Maintains ``output`` by applying ``finish`` to the partial aggregates of all batches.

    ``time`` is the partials' time column. A result row for time t may depend only on partials from
    t - ``reach`` seconds up to t that have the same values in the ``scope`` columns.
    """

    run: StreamRun
    time: str
    finish: Callable[[DataFrame], DataFrame]
    output: KeyedTable
    reach: int = 0
    scope: Sequence[str] = ()

    def add(
        self, partials: DataFrame, batch_id: int, /, **metrics: Column
    ) -> dict[str, Any]:
        """Apply a batch's partial aggregates idempotently and return metrics computed over them."""
        entries = partials.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        path = f"{self.run.checkpoint}/ledger"
        log = BatchLog(self.output.spark, path, column_definitions(entries), self.time)
        epoch = F.unix_seconds(self.time)
        time_stats = F.struct(
            F.min(epoch),
            F.max(epoch),
            F.collect_set(floor_epoch(self.time, SECONDS_PER_HOUR)),
        )
        observed_metrics = log.append(entries, batch_id, _touched=time_stats, **metrics)
        min_epoch, max_epoch, hours = observed_metrics.pop("_touched")
        if hours:
            self._refresh(log, batch_id, (min_epoch, max_epoch + self.reach + 1), hours)
        return observed_metrics

    def _refresh(
        self, log: BatchLog, batch_id: int, bounds: TimeRange, hours: list[int]
    ) -> None:
        """Recompute and upsert results within ``bounds`` that depend on a batch's hours and scopes.

        Filtering by hour prevents one very late row from forcing a recompute of all later results.
        """
        offsets = range(0, self.reach + SECONDS_PER_HOUR, SECONDS_PER_HOUR)
        output_hours = {hour + offset for hour in hours for offset in offsets}
        input_hours = {hour - offset for hour in output_hours for offset in offsets}
        partials = log.read_hours(input_hours).where(
            in_time_range(self.time, bounds[0] - self.reach, bounds[1])
        )
        time_col = self.output.time_key
        existing = self.output.read_hours(output_hours).where(
            in_time_range(time_col, *bounds)
        )
        if self.scope and batch_id:
            scopes = (
                partials.where(F.col("batch_id") == batch_id)
                .select(*self.scope)
                .distinct()
            )
            partials, existing = (
                _null_safe_join(df, scopes, "left_semi") for df in (partials, existing)
            )
        is_affected = in_time_range(time_col, *bounds) & floor_epoch(
            time_col, SECONDS_PER_HOUR
        ).isin(output_hours)
        recomputed = conform_to_schema(
            self.finish(partials).where(is_affected), self.output.schema
        )
        self.output.upsert(_null_safe_join(recomputed, existing, "left_anti"))

    def start(
        self, stream: DataFrame, summarize: Callable[[DataFrame], DataFrame]
    ) -> RunningJob:
        """Start the rollup on a stream; ``summarize`` computes each batch's partial aggregates."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.add(summarize(batch), batch_id)

        return RunningJob([self.run.start(stream, process_batch)], self.output.read)
