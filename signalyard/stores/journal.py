"""A commit log that tracks a store's Parquet folders in the order they were added."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import storage
from signalyard.functions.clock import SECONDS_PER_HOUR, floor_epoch
from signalyard.sources.local import create_local_dataframe

MAX_FOLDERS = 12

_HOUR = "epoch_hour"

# Default partition for rows without a timestamp.
_TIMELESS = 0

# Compaction skips leading folders that exceed this multiple of the total size of all newer ones.
_MERGE_RATIO = 4


class JournalEntry(NamedTuple):
    """A manifest of one hourly partition: its folders, oldest first, and its last batch ID."""

    number: int = 0
    folders: tuple[str, ...] = ()
    batch_id: int = -1


@dataclass(frozen=True)
class Journal:
    """A single-writer commit log, partitioned by the hour of ``time_key`` if given.

    Each partition has a sequence of versioned manifests, and the latest lists its current folders.
    A folder is committed only once fully written, so readers never see a partial write, and commit
    order does not depend on wall-clock time. Above ``MAX_FOLDERS``, small folders are compacted to
    bound read overhead however long a job runs. Files are never modified or deleted, so existing
    readers keep a valid snapshot.
    """

    spark: SparkSession
    path: str
    columns: str
    time_key: str | None = None

    def hours(self) -> list[int]:
        """Return the start of each existing hourly partition, in epoch seconds."""
        partition_paths = storage.glob_paths(self.spark, f"{self.path}/journal/*")
        return [int(folder.rpartition("/")[2]) for folder in partition_paths]

    def latest(self, hour: int = _TIMELESS) -> JournalEntry:
        """Return a partition's latest entry, using binary search to avoid listing all manifests."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._note(hour, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not version:
            return JournalEntry()
        return JournalEntry(
            *json.loads(storage.read_text_file(self.spark, self._note(hour, version)))
        )

    def scan(self, folders: Iterable[str]) -> DataFrame:
        """Read the given folders, returning an empty DataFrame if there are none."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_local_dataframe(self.spark, [], self.columns)
        return self.spark.read.schema(self.columns).parquet(*paths)

    def size(self, folder: str) -> int:
        """Return the size of a folder in bytes."""
        return storage.get_path_summary(self.spark, f"{self.path}/{folder}").size

    def add(
        self,
        rows: DataFrame,
        merge: Callable[[list[str]], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Write rows and commit them to each partition that does not already contain the batch.

        During compaction, ``merge`` takes consecutive folders and returns the rows to replace them.
        """
        for hour, folder in self._write(rows).items():
            previous = self.latest(hour)
            if batch_id is None or batch_id > previous.batch_id:
                folders = self._bounded([*previous.folders, folder], merge)
                entry = JournalEntry(
                    previous.number + 1, folders, -1 if batch_id is None else batch_id
                )
                storage.write_note(
                    self.spark, self._note(hour, entry.number), json.dumps(entry)
                )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows, by hour if partitioned, to avoid writing many small files."""
        if not self.time_key:
            return rows.hint("rebalance")
        return self._with_hour(rows).hint("rebalance", _HOUR).drop(_HOUR)

    def _note(self, hour: int, version: int) -> str:
        return f"{self.path}/journal/{hour}/{version}.json"

    def _with_hour(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            _HOUR, F.nvl(floor_epoch(self.time_key, SECONDS_PER_HOUR), F.lit(_TIMELESS))
        )

    def _write(self, rows: DataFrame) -> dict[int, str]:
        """Write rows to a new, uncommitted location and return the folder for each hour."""
        data_folder = f"rows/{uuid.uuid4().hex}"
        if not self.time_key:
            rows.write.parquet(f"{self.path}/{data_folder}")
            return {_TIMELESS: data_folder}
        self._with_hour(rows).write.partitionBy(_HOUR).parquet(
            f"{self.path}/{data_folder}"
        )
        partition_paths = storage.glob_paths(
            self.spark, f"{self.path}/{data_folder}/{_HOUR}=*"
        )
        hours = (int(folder.rpartition("=")[2]) for folder in partition_paths)
        return {hour: f"{data_folder}/{_HOUR}={hour}" for hour in hours}

    def _bounded(
        self, folders: list[str], merge: Callable[[list[str]], DataFrame]
    ) -> list[str]:
        if len(folders) <= MAX_FOLDERS:
            return folders
        sizes = [self.size(folder) for folder in folders]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > _MERGE_RATIO * sum(
            sizes[start + 1 :]
        ):
            start += 1
        return [
            *folders[:start],
            *self._write(self.gathered(merge(folders[start:]))).values(),
        ]
