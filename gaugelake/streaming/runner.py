"""Helpers for starting streaming queries and writing micro-batches idempotently."""

import posixpath
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugelake.sinks.files import FileSystem, TempPath
from gaugelake.sinks.scratch import scratch_path
from gaugelake.sinks.table import ParquetTable
from gaugelake.sources.tables import InputTables

# Input size per micro-batch when processing a backlog. Limits reprocessing after a failure.
BATCH_BYTES = 64 * 2**30
# Partition count for tables not partitioned by date. Existing tables depend on this value.
NUM_STATION_BUCKETS = 16
# Moves are copies on an object store, so run them in parallel.
MAX_PARALLEL_MOVES = 32

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class StreamState:
    """The state directory and trigger interval of a streaming query.

    Without ``poll_seconds``, the query stops once it has caught up, which suits scheduled jobs.
    """

    path: str
    poll_seconds: int | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer``, resuming from the checkpoint if there is one."""
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        if self.poll_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.poll_seconds} seconds").start()

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch in update mode; a restart may replay one."""
        aqe_enabled = df.sparkSession.conf.get(_AQE_ENABLED_KEY)

        def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful streams disable adaptive query execution (AQE). Restore the session's
            # setting, since batch writes need AQE to size output files and split skewed joins.
            conf = batch_df.sparkSession.conf
            stream_aqe_enabled = conf.get(_AQE_ENABLED_KEY)
            conf.set(_AQE_ENABLED_KEY, aqe_enabled)
            try:
                process_batch(batch_df, batch_id)
            finally:
                conf.set(_AQE_ENABLED_KEY, stream_aqe_enabled)

        return self.start(
            df.writeStream.outputMode("update").foreachBatch(process_batch_with_aqe)
        )

    def has_started(self, spark: SparkSession) -> bool:
        """Return whether the stream has ever started a micro-batch."""
        return bool(
            FileSystem(spark, self.path).glob(f"{self.path}/checkpoint/offsets/[0-9]*")
        )

    def identity(self, spark: SparkSession) -> str:
        """Return a stream ID that is stable for the lifetime of the state directory."""
        fs = FileSystem(spark, self.path)
        id_path = f"{self.path}/stream_id"
        if not (fs.exists(id_path) and fs.read_text(id_path)):
            fs.write_text(id_path, uuid.uuid4().hex)
        return fs.read_text(id_path)


class ExactlyOnceAppender:
    """Appends each micro-batch to a table exactly once, even if it is replayed after a restart.

    Each batch is staged, marked with ``_SEALED``, and moved into the table file by file; a replay
    moves only the remaining files. Spark's built-in file sink would instead add a metadata log to
    the table, hiding any files written by batch jobs from readers.
    """

    def __init__(self, table: ParquetTable, state: StreamState) -> None:
        self._table = table
        self._stream_id = state.identity(table.spark)
        self._last_staged: TempPath | None = None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        table, fs = self._table, self._table.files
        table.recover()
        batch_label = f"stream-{self._stream_id}-batch-{batch_id}"
        marker_paths = fs.glob(f"{table.journal.path}/{batch_label}-*/_SEALED")
        staging_dir = (
            posixpath.dirname(marker_paths[0])
            if marker_paths
            else self._stage(batch_df, batch_label)
        )

        def commit_file(staged_path: str) -> None:
            target_path = table.path + staged_path.removeprefix(staging_dir)
            if not fs.exists(target_path):
                fs.move(staged_path, target_path)

        staged_files = fs.glob(staging_dir + "/*" * len(table.partition_by) + "/part-*")
        with ThreadPoolExecutor(MAX_PARALLEL_MOVES) as pool:
            list(pool.map(commit_file, staged_files))

    def _stage(self, batch_df: DataFrame, batch_label: str) -> str:
        table = self._table
        # The previous batch is committed by now, so its completion marker is no longer needed.
        if self._last_staged:
            self._last_staged.remove()
        self._last_staged = table.journal.work_path(batch_label)
        staging_dir = self._last_staged.path
        table.writer(table.balanced(batch_df)).parquet(staging_dir)
        table.files.write_text(f"{staging_dir}/_SEALED", "")
        return staging_dir


def run_incremental_stream(
    spark: SparkSession,
    tables_dir: str,
    start_query: Callable[[DataFrame, str, StreamState], StreamingQuery],
    work_path: str | None,
) -> str:
    """Process the landing rows added since the last call with the same ``work_path``.

    Returns the stream's output path, which is next to its state directory under ``work_path``.
    """
    work_path = work_path or scratch_path(spark, "stream")
    output_path = f"{work_path}/output"
    lines = InputTables(spark, tables_dir).landing_stream(BATCH_BYTES)
    start_query(
        lines, output_path, StreamState(f"{work_path}/state")
    ).awaitTermination()
    return output_path


def station_bucket() -> Column:
    """Return the hash bucket column for tables partitioned by station."""
    return F.pmod(F.hash("station_id"), F.lit(NUM_STATION_BUCKETS)).alias("bucket")
