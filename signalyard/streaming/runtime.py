"""Lifecycle management for streaming jobs: start, await termination and restart."""

import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalyard import storage
from signalyard.reporting import report
from signalyard.session import scoped_settings, task_count
from signalyard.stores.keyed_table import KeyedTable
from signalyard.stores.schemas import column_definitions
from signalyard.workspace import new_work_path

BatchHandler = Callable[[DataFrame, int], None]

# RocksDB stores state on disk, so state size is not limited by executor memory.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On the local file system Hadoop already checksums files, and its FileContext API spawns a
# process for every rename.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location, output path, trigger and watermark for a streaming job.

    ``interval`` is the processing-time trigger interval, such as '60 seconds'; if unset, the job
    processes the available data and stops. ``late_by`` is the watermark delay for jobs with
    windowed state: later rows are dropped and expired windows are evicted. If unset, no rows are
    dropped.
    """

    checkpoint: str
    output: str
    interval: str | None = None
    late_by: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "StreamRun":
        """Create a run whose checkpoint and output are in a new work directory."""
        work_dir = new_work_path(spark, "stream")
        return cls(f"{work_dir}/checkpoint", f"{work_dir}/output")

    def generation(self, spark: SparkSession) -> str:
        """Get or create the generation ID, which is stable for the lifetime of the checkpoint."""
        marker_path = f"{self.checkpoint}/generation"
        if not storage.exists(spark, marker_path):
            storage.write_note(spark, marker_path, f"generation-{uuid.uuid4().hex}")
        return storage.read_text_file(spark, marker_path)

    def own_output(self, spark: SparkSession) -> str:
        """Return the output subdirectory for the current generation.

        A job with no existing checkpoint gets an empty directory, leaving earlier output intact.
        """
        return f"{self.output}/{self.generation(spark)}"

    def watermarked(self, stream_df: DataFrame, time_col: str) -> DataFrame:
        """Apply this run's watermark to the stream, if one is configured."""
        return (
            stream_df.withWatermark(time_col, self.late_by)
            if self.late_by
            else stream_df
        )

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, part: str = "main"
    ) -> StreamingQuery:
        """Start an update-mode ``foreachBatch`` query; ``handler`` must be idempotent."""
        spark = stream_df.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.checkpoint}/{part}")
            .trigger(**trigger)
            .foreachBatch(handler)
        )
        with scoped_settings(spark, self._settings(spark)):
            return writer.start()

    def _settings(self, spark: SparkSession) -> dict[str, str | int]:
        """Return the streaming defaults with session overrides, plus the state partition count."""
        on_local_disk = storage.qualify_path(spark, self.checkpoint).startswith("file:")
        defaults = STATE_STORE_DEFAULTS | (LOCAL_DISK_DEFAULTS if on_local_disk else {})
        settings = {
            name: spark.conf.get(name, default) for name, default in defaults.items()
        }
        return settings | {"spark.sql.shuffle.partitions": task_count(spark)}

    def start_until(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], bool]
    ) -> StreamingQuery:
        """Like ``start``, but stop the query after the batch for which ``handler`` returns true."""
        query_future: Future[StreamingQuery] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if handler(batch_df, batch_id):
                # stop() blocks on the running batch, so it must be called from another thread.
                threading.Thread(target=query_future.result().stop).start()

        query_future.set_result(self.start(stream_df, process_batch))
        return query_future.result()

    def start_upserts(
        self, stream_df: DataFrame, table: KeyedTable, part: str = "main"
    ) -> "RunningJob":
        """Upsert each micro-batch's new or updated rows into a table."""

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            table.upsert(batch_df)

        return RunningJob([self.start(stream_df, upsert_batch, part)], table.read)

    def maintain(
        self, aggregate_df: DataFrame, keys: Sequence[str], part: str = "main"
    ) -> "RunningJob":
        """Upsert a streaming aggregate into a keyed table; the first key is the time column."""
        table = KeyedTable(
            aggregate_df.sparkSession,
            f"{self.output}/{part}",
            column_definitions(aggregate_df),
            keys,
            time_key=keys[0],
        )
        return self.start_upserts(aggregate_df, table, part)


@dataclass(frozen=True)
class RunningJob:
    """A job's started streaming queries and a function that reads its current result."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    @classmethod
    def combining(
        cls, combine: Callable[..., DataFrame], *jobs: "RunningJob"
    ) -> "RunningJob":
        """Merge several jobs into one whose result is ``combine`` applied to their results."""
        queries = [query for job in jobs for query in job.queries]
        return cls(queries, lambda: combine(*(job.result() for job in jobs)))

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the result; stop them all if one fails."""
        running = list(self.queries)
        try:
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.result()

    def catch_up(self) -> DataFrame:
        """Let an interval-triggered job process available data, stop it and return the result."""
        try:
            for query in self.queries:
                query.processAllAvailable()
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop all queries; restarting with the same run resumes from the checkpoint."""
        for query in self.queries:
            query.stop()


def run_with_restarts(
    run_job: Callable[[], DataFrame], max_restarts: int = 3
) -> DataFrame:
    """Run a streaming job, restarting from its checkpoint on up to ``max_restarts`` failures."""
    for attempt in range(1, max_restarts + 1):
        try:
            return run_job()
        except StreamingQueryException as exc:
            report("stream restart", restart=attempt, cause=str(exc).splitlines()[0])
    return run_job()
