"""Streaming reads from a landing directory, and replay of historical data into one."""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from joulecast.session import scratch_folder
from joulecast.sources.files import (
    exists,
    resolve_hadoop_path,
    make_dirs,
    move,
    list_dir,
)
from joulecast.sources.json_files import scan_json_lines
from joulecast.sources.lines import write_files

MAX_BATCH_BYTES = 1 << 27
# Kafka limits micro-batches by record count, so the byte limit is converted using this estimate.
_ESTIMATED_RECORD_BYTES = 256
_MIN_ROWS_PER_FILE = 8000


def rate_limited_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Return a reader that processes a backlog in size-limited micro-batches, oldest files first.

    Watermarks only advance between batches, so this also keeps state from growing with the backlog.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes,
        maxOffsetsPerTrigger=max(1, max_batch_bytes // _ESTIMATED_RECORD_BYTES),
    )


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream rows from the Parquet or JSON Lines files that land under ``path``.

    If the schema includes ``arrived_at``, nulls in it default to the file's modification time.
    """
    reader = rate_limited_reader(spark, max_batch_bytes)
    file_mtime = F.col("_metadata.file_modification_time").alias("_landed")
    if file_format == "json":
        stream_df = scan_json_lines(reader, path, schema, file_mtime)
    else:
        stream_df = reader.load(
            path, file_format, schema, recursiveFileLookup=True
        ).select("*", file_mtime)
    if "arrived_at" in schema.names:
        stream_df = stream_df.withColumn(
            "arrived_at", F.coalesce("arrived_at", "_landed")
        )
    return stream_df.drop("_landed")


def read_table_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a Parquet table written by another stream, keeping its committed batches intact.

    A byte limit could split an upstream batch and emit a link's windows out of order.
    """
    return spark.readStream.schema(schema).parquet(path)


def _set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set increasing modification times, ending now, so streams read the files in name order."""
    names = list_dir(spark, folder)
    for mtime_ms, name in enumerate(
        names, start=time.time_ns() // 1_000_000 - len(names)
    ):
        fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{name}")
        fs.setTimes(hadoop_path, mtime_ms, -1)


def replay_table(
    history_df: DataFrame,
    landing_dir: str,
    order_by: str,
    deliveries: int = 2,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> Iterator[DataFrame]:
    """Replay a stored table into ``landing_dir`` as ordered files, in similarly sized deliveries.

    Yields a stream over the directory after each delivery. Running a streaming job on each one
    backfills that job exactly as scheduled runs would have, stopping and resuming in between.
    """
    spark = history_df.sparkSession
    sort_key = F.col(order_by).cast("long")
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds, n_rows = history_df.agg(
        F.percentile_approx(sort_key, quantiles, 100), F.count("*")
    ).first()
    delivery_id = sum(
        ((sort_key > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        F.lit(0),
    )
    bucketed_df = history_df.withColumn("delivery", F.coalesce(delivery_id, F.lit(0)))
    # Break ties by source partition ID so that rows with the same timestamp can span several tasks.
    sorted_df = bucketed_df.withColumn("_origin", F.spark_partition_id())
    sorted_df = sorted_df.orderBy("delivery", order_by, "_origin").drop("_origin")
    rows_per_core = n_rows // (deliveries * spark.sparkContext.defaultParallelism)
    writer = sorted_df.write.option(
        "maxRecordsPerFile", max(rows_per_core, _MIN_ROWS_PER_FILE)
    )

    make_dirs(spark, landing_dir)
    with scratch_folder(spark, beside=landing_dir) as staging_dir:
        writer.partitionBy("delivery").parquet(f"{staging_dir}/pending")
        for i in range(deliveries):
            staged_path = f"{staging_dir}/pending/delivery={i}"
            if exists(spark, staged_path):
                _set_mtimes_in_name_order(spark, staged_path)
                move(spark, staged_path, f"{landing_dir}/delivery-{i}")
            yield read_file_stream(
                spark, landing_dir, history_df.schema, max_batch_bytes=max_batch_bytes
            )


def replay_files(
    lines_df: DataFrame, landing_dir: str, deliveries: int = 2
) -> Iterator[str]:
    """Replay ``lines_df`` as complete files, yielding ``landing_dir`` after each delivery."""
    delivery_id = F.pmod(F.xxhash64("source_file"), deliveries)
    for i in range(deliveries):
        write_files(lines_df.filter(delivery_id == i), landing_dir)
        yield landing_dir
