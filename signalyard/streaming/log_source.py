"""Custom streaming data source for a log stored as Parquet segment files.

Unlike Spark's file source, it can end a batch inside a segment, so batch size is bounded regardless
of file size. Its offset is a single (segment, byte) pair rather than a list of all processed files.
Segments may be in subdirectories. They must be immutable, and newer paths must sort after older
ones. The driver only plans offsets; tasks read the records.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalyard import storage
from signalyard.streaming.runtime import StreamRun, run_with_restarts
from signalyard.streaming.windows import start_event_counts

BYTES_PER_TASK = 32 * 2**20
ROWS_PER_RECORD_BATCH = 10_000


@dataclass
class SegmentPartition(InputPartition):
    """A byte range [start, end) of a segment, mapped proportionally to a range of rows."""

    path: str
    size: int
    start: int
    end: int


class SegmentLogReader(DataSourceStreamReader):
    """Reads the log in batches of at most ``batchBytes``."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self.layout = to_arrow_schema(schema)
        self.log = options["path"]
        self.cursor = options["cursor"]
        self.batch_bytes = int(options["batchBytes"])

    def _segments(self, offset: dict) -> Iterator[SegmentPartition]:
        """Yield one partition per segment for the data from ``offset`` onwards."""
        fs, root = FileSystem.from_uri(self.log)
        file_infos = [fs.get_file_info(root)]
        if file_infos[0].type != FileType.File:
            file_infos = fs.get_file_info(FileSelector(root, recursive=True))
        for info in sorted(file_infos, key=lambda info: info.path):
            hidden = re.search(r"/[._]", info.path.removeprefix(root.rstrip("/")))
            if info.is_file and not hidden and info.path >= offset["segment"]:
                start = offset["byte"] if info.path == offset["segment"] else 0
                if start < info.size:
                    yield SegmentPartition(info.path, info.size, start, info.size)

    def initialOffset(self) -> dict:
        return {"segment": "", "byte": 0}

    def latestOffset(self) -> dict:
        """Advance the offset by at most one batch and return it.

        Spark does not pass the previous offset to a restarted reader, so the last reported offset
        is persisted in the cursor file. Consumed offsets are tracked only in Spark's checkpoint.
        """
        fs, cursor_path = FileSystem.from_uri(self.cursor)
        offset = prev_offset = self.initialOffset()
        if fs.get_file_info(cursor_path).is_file:
            with fs.open_input_stream(cursor_path) as cursor_file:
                offset = prev_offset = json.loads(cursor_file.read())
        remaining_bytes = self.batch_bytes
        for segment in self._segments(prev_offset):
            bytes_to_read = min(remaining_bytes, segment.end - segment.start)
            offset = {"segment": segment.path, "byte": segment.start + bytes_to_read}
            remaining_bytes -= bytes_to_read
            if not remaining_bytes:
                break
        if offset != prev_offset:
            with fs.open_output_stream(f"{cursor_path}.next") as temp_file:
                temp_file.write(json.dumps(offset).encode())
            fs.move(f"{cursor_path}.next", cursor_path)
        return offset

    def partitions(self, start: dict, end: dict) -> list[SegmentPartition]:
        splits = []
        for segment in self._segments(start):
            if segment.path > end["segment"]:
                break
            end_byte = end["byte"] if segment.path == end["segment"] else segment.end
            bounds = [*range(segment.start, end_byte, BYTES_PER_TASK), end_byte]
            splits += [
                SegmentPartition(segment.path, segment.size, *span)
                for span in pairwise(bounds)
            ]
        return splits

    def read(self, partition: SegmentPartition) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(self.log)
        with pq.ParquetFile(partition.path, filesystem=fs) as segment:
            num_rows = segment.metadata.num_rows
            start_row = num_rows * partition.start // partition.size
            end_row = num_rows * partition.end // partition.size
            group_start = 0
            for group in range(segment.num_row_groups):
                group_end = group_start + segment.metadata.row_group(group).num_rows
                low, high = max(start_row, group_start), min(end_row, group_end)
                if low < high:
                    rows = segment.read_row_group(group, columns=self.layout.names)
                    selected_rows = rows.slice(low - group_start, high - low).cast(
                        self.layout
                    )
                    yield from selected_rows.to_batches(ROWS_PER_RECORD_BATCH)
                group_start = group_end


class SegmentLogDataSource(DataSource):
    """Spark data source for the ``segment_log`` format."""

    @classmethod
    def name(cls) -> str:
        return "segment_log"

    def streamReader(self, schema: StructType) -> SegmentLogReader:
        return SegmentLogReader(schema, self.options)


def read_segment_log(
    spark: SparkSession,
    path: str,
    schema: str,
    run: StreamRun,
    batch_bytes: int,
    source_cls: type[SegmentLogDataSource] = SegmentLogDataSource,
) -> DataFrame:
    """Stream a log with the given schema; ``path`` is a segment file or a directory of segments."""
    spark.dataSource.register(source_cls)
    cursor_path = storage.qualify_path(
        spark, f"{run.checkpoint}/{run.generation(spark)}.cursor"
    )
    reader = spark.readStream.format(source_cls.name()).schema(schema)
    return reader.load(
        storage.qualify_path(spark, path), cursor=cursor_path, batchBytes=batch_bytes
    )


def count_logged_events(
    spark: SparkSession,
    path: str,
    time_col: str,
    run: StreamRun,
    batch_bytes: int,
    source_cls: type[SegmentLogDataSource] = SegmentLogDataSource,
) -> DataFrame:
    """Count log records per two-second window of ``time_col``, restarting the source on failure."""

    def run_query() -> DataFrame:
        events = read_segment_log(
            spark, path, f"{time_col} timestamp", run, batch_bytes, source_cls
        )
        if run.interval:
            return start_event_counts(events, run, time_col).finish()
        # Spark would drain a Python source in one batch, so trigger repeatedly until caught up.
        return start_event_counts(
            events, replace(run, interval="0 seconds"), time_col
        ).catch_up()

    return run_with_restarts(run_query)
