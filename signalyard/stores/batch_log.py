"""An append-only streaming sink that stores each micro-batch exactly once."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from signalyard.stores.journal import Journal
from signalyard.stores.schemas import conform_to_schema
from signalyard.workspace import run_with_metrics


@dataclass(frozen=True)
class BatchLog:
    """An append-only log of micro-batches, partitioned by the hour of ``time_key`` if given.

    Batch IDs must arrive in increasing order. A replayed batch is not committed again, and
    failed writes are never visible to readers.
    """

    spark: SparkSession
    path: str
    columns: str
    time_key: str | None = None

    def holds(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed to any partition."""
        entries = map(self._journal.latest, self._journal.hours())
        return any(entry.batch_id >= batch_id for entry in entries)

    def append(
        self, rows: DataFrame, batch_id: int, /, **metrics: Column
    ) -> dict[str, Any]:
        """Append a batch idempotently and return the metrics observed on its rows."""

        def write_batch(observed_df: DataFrame) -> None:
            self._journal.add(observed_df, merge=self._journal.scan, batch_id=batch_id)

        return run_with_metrics(
            conform_to_schema(rows, StructType.fromDDL(self.columns)),
            write_batch,
            **metrics,
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_hours(self._journal.hours())

    def read_hours(self, hours: Iterable[int]) -> DataFrame:
        """Read the hourly partitions that start at the given epoch seconds."""
        entries = map(self._journal.latest, hours)
        return self._journal.scan(
            folder for entry in entries for folder in entry.folders
        )

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, self.path, self.columns, self.time_key)
