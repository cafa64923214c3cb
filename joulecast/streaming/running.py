"""Streaming query execution and shared sinks."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from joulecast.session import materialize, scratch_folder
from joulecast.sources.files import as_uri
from joulecast.sources.streams import MAX_BATCH_BYTES

_POLL_INTERVAL_S = 1
_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = threading.Lock()


@contextmanager
def _stream_defaults(spark: SparkSession, checkpoints: str) -> Iterator[None]:
    """Temporarily apply streaming defaults for any config keys that the session has not set."""
    # AQE cannot coalesce state store partitions, and each one costs a commit per micro-batch.
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    defaults |= _ROCKSDB_STATE_SETTINGS
    if as_uri(spark, checkpoints).startswith("file:"):
        # On a local or mounted filesystem, the default manager spawns several processes per rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_MANAGER
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location, trigger and batch size limit for a streaming job.

    Without ``every``, the job processes all available data and stops, which suits scheduled runs.
    With a trigger interval such as ``"1 minute"``, it runs indefinitely. In both modes, a
    micro-batch reads at most ``max_batch_bytes``, or a single file if that file is larger.
    """

    checkpoints: str
    every: str | None = None
    max_batch_bytes: int = MAX_BATCH_BYTES

    def execute(self, spark: SparkSession, **writers: DataStreamWriter) -> None:
        """Run the named streaming queries concurrently until all terminate or one fails."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        queries = []
        try:
            with _stream_start_lock, _stream_defaults(spark, self.checkpoints):
                for name, writer in writers.items():
                    checkpointed_writer = writer.option(
                        "checkpointLocation", f"{self.checkpoints}/{name}"
                    )
                    queries.append(checkpointed_writer.trigger(**trigger).start())
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_INTERVAL_S)
                ]
        finally:
            for query in queries:
                query.stop()


def parquet_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends each row to a Parquet table exactly once."""
    return df.writeStream.format("parquet").option("path", path)


def for_each_batch(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that materializes each micro-batch and passes it to ``process_batch``.

    Materializing lets the callback read the batch several times without recomputing it.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(batch_df.sparkSession) as scratch_dir:
            process_batch(materialize(batch_df, scratch_dir), batch_id)

    return df.writeStream.foreachBatch(materialize_and_process)
