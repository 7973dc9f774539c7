"""A merge-on-read Parquet table that supports upserts by key."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import zip_longest
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard import storage
from signalyard.functions.clock import (
    SECONDS_PER_HOUR,
    TimeRange,
    floor_epoch,
    in_time_range,
)
from signalyard.operators.keyed import latest_per_key
from signalyard.stores.journal import Journal
from signalyard.stores.schemas import conform_to_schema
from signalyard.workspace import run_with_metrics

# Target amount of stored data per merge task.
MERGE_BYTES_PER_TASK = 2**17

_RECENCY_RANK = "_age_rank"
_SLICE = "_slice"


@dataclass(frozen=True)
class KeyedTable:
    """A table with primary key ``keys``, supporting a single writer and concurrent readers.

    An upsert only appends a folder, so its cost is proportional to the size of the change. Reads
    deduplicate by key, keeping the row with the highest ``precedence`` and breaking ties by latest
    write. Upserts are idempotent, even when retried after a partial failure.

    The table is partitioned by the hour of ``time_key``, which must be one of the keys. Partitions
    written only once are read without a shuffle. Set ``by_series`` if the other keys are time
    series tags, so that the remaining partitions are merged with a smaller shuffle.
    """

    spark: SparkSession
    path: str
    columns: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    time_key: str | None = None
    by_series: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The table schema, parsed from the ``columns`` DDL string."""
        return StructType.fromDDL(self.columns)

    def upsert(self, df: DataFrame, /, **metrics: Column) -> dict[str, Any]:
        """Upsert rows and return their metrics. Keys must be unique if ``precedence`` is empty."""
        df = conform_to_schema(df, self.schema)
        if self.precedence:
            df = latest_per_key(df, self.keys, self.precedence)
        return run_with_metrics(df, self._append, **metrics)

    def read(self, time_range: TimeRange | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to a time range on ``time_key``."""
        hours = self._journal.hours()
        if time_range is None:
            return self._current(
                *(self._journal.latest(hour).folders for hour in hours)
            )
        pruned_df = self.read_hours(
            hour
            for hour in hours
            if time_range[0] - SECONDS_PER_HOUR < hour < time_range[1]
        )
        return pruned_df.where(in_time_range(self.time_key, *time_range))

    def read_hours(self, hours: Iterable[int]) -> DataFrame:
        """Read the current rows of the hourly partitions that start at the given epoch seconds."""
        if not self.time_key:
            raise ValueError("only a table with a time key can be read by time")
        return self._current(*(self._journal.latest(hour).folders for hour in hours))

    def compact_into(self, path: str) -> "KeyedTable":
        """Copy the current rows to a new table, dropping superseded versions."""
        if storage.exists(self.spark, path):
            raise FileExistsError(path)
        compacted_table = replace(self, path=path)
        compacted_table._append(self.gathered(self.read()))
        return compacted_table

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows, by hour if partitioned, to avoid writing many small files."""
        return self._journal.gathered(df)

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, self.path, self.columns, self.time_key)

    def _append(self, df: DataFrame) -> None:
        self._journal.add(df, merge=self._current)

    def _current(self, *partitions: Sequence[str]) -> DataFrame:
        """Return the current row per key, given each partition's folders from oldest to newest."""
        single_folder_df = self._journal.scan(
            folders[0] for folders in partitions if len(folders) == 1
        )
        partitions_to_merge = [folders for folders in partitions if len(folders) > 1]
        version_dfs = [
            self._journal.scan(filter(None, folders)).withColumn(
                _RECENCY_RANK, F.lit(rank)
            )
            for rank, folders in enumerate(zip_longest(*partitions_to_merge))
        ]
        if not version_dfs:
            return single_folder_df
        combined_df = reduce(DataFrame.union, version_dfs)
        keys = self.keys
        if self.by_series:
            size_bytes = sum(
                self._journal.size(folder)
                for folders in partitions_to_merge
                for folder in folders
            )
            combined_df, keys = self._shuffled_by_series(combined_df, size_bytes)
        latest_df = latest_per_key(combined_df, keys, [*self.precedence, _RECENCY_RANK])
        return single_folder_df.union(latest_df.drop(_RECENCY_RANK, _SLICE))

    def _shuffled_by_series(
        self, df: DataFrame, size_bytes: int
    ) -> tuple[DataFrame, list[str]]:
        """Repartition by series and return the rows with grouping keys that need no extra shuffle.

        Sorting keeps the rows of a series adjacent, so their repeated tags compress well in the
        shuffle. Each series is salted into slices whose timestamps differ only in minute and
        second. A slice has at most 3,600 keys, and keys are unique within a folder, so neither a
        hot key nor a hot series causes skew.

        The partition count is derived from the stored ``size_bytes``. Adaptive query execution
        sizes partitions by shuffle bytes, so better compression would mean more rows per task.
        """
        time_col = self.time_key
        tag_cols = [key for key in self.keys if key != self.time_key]
        max_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        shuffled_df = (
            df.sortWithinPartitions(*tag_cols, time_col)
            .withColumn(
                _SLICE,
                F.hash(
                    floor_epoch(time_col, SECONDS_PER_HOUR),
                    F.unix_micros(time_col) % 10**6,
                ),
            )
            .repartition(
                min(max_partitions, math.ceil(size_bytes / MERGE_BYTES_PER_TASK)),
                *tag_cols,
                _SLICE,
            )
        )
        return shuffled_df, [*tag_cols, time_col, _SLICE]
