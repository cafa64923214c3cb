"""Streaming jobs that maintain the fleet's current-state tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from joulecast.functions.times import HOUR_S, period_index, period_start, utc_date
from joulecast.operators.inbound import select_clean_messages, route_messages
from joulecast.operators.rows import isin_with_pushdown
from joulecast.operators.windows import WINDOW_S
from joulecast.schemas import (
    COUNT,
    DEVICE_CHANGE_SCHEMA,
    INSTANT,
    METRIC_SERIES_KEY,
    NUMBER,
    TEXT,
    WINDOW_START,
    record,
)
from joulecast.session import run_concurrently
from joulecast.sources.change_log import ChangeLog
from joulecast.sources.tables import PartitionedTable
from joulecast.streaming.running import StreamRun, for_each_batch

_SERIES_KEY_FIELDS = dict.fromkeys(METRIC_SERIES_KEY, TEXT)
_WINDOW_KEY = [*METRIC_SERIES_KEY, WINDOW_START]
_HOURS_PER_WEEK = 168

LATEST_VALUE_SCHEMA = record(
    **_SERIES_KEY_FIELDS, message_id=COUNT, site=TEXT, ts=INSTANT, value=NUMBER
)
METRIC_WINDOW_SCHEMA = record(
    **_SERIES_KEY_FIELDS,
    window_start_ts=INSTANT,
    n_values=COUNT,
    **dict.fromkeys(("avg_value", "min_value", "max_value"), NUMBER),
)


def device_log(spark: SparkSession, path: str) -> ChangeLog:
    """Return the change log that holds the latest change for each device.

    Deletes are retained as tombstones, so an older change cannot restore a deleted device.
    """
    return ChangeLog(
        spark, path, DEVICE_CHANGE_SCHEMA, ["device_key"], ["change_offset"]
    )


def read_device_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the devices written by ``maintain_device_table``, excluding tombstones."""
    return device_log(spark, path).read().filter(F.isnotnull("body"))


def latest_values(spark: SparkSession, path: str) -> ChangeLog:
    """Return the change log of each node metric's latest value by event time, not arrival time."""
    return ChangeLog(
        spark, path, LATEST_VALUE_SCHEMA, METRIC_SERIES_KEY, ["ts", "message_id"]
    )


def metric_windows(spark: SparkSession, path: str) -> ChangeLog:
    """Return the change log of five-minute window aggregates.

    Readings are only ever added to a window, so the version with the highest count is the latest.
    """
    return ChangeLog(spark, path, METRIC_WINDOW_SCHEMA, _WINDOW_KEY, ["n_values"])


def _upsert_writer(
    df: DataFrame, table_factory: Callable[[SparkSession, str], ChangeLog], path: str
) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table_factory(batch_df.sparkSession, path).upsert(batch_df)

    return df.writeStream.foreachBatch(upsert_batch)


def maintain_device_table(changes: DataFrame, path: str, run: StreamRun) -> None:
    """Apply a stream of device upserts and deletes to a ``device_log``."""
    changes_df = changes.select(DEVICE_CHANGE_SCHEMA.names)
    run.execute(
        changes.sparkSession, devices=_upsert_writer(changes_df, device_log, path)
    )


def maintain_latest_values(messages: DataFrame, path: str, run: StreamRun) -> None:
    """Upsert the metrics from valid device messages into ``latest_values``."""
    metrics = select_clean_messages(route_messages(messages)).select(
        LATEST_VALUE_SCHEMA.names
    )
    run.execute(
        messages.sparkSession, latest=_upsert_writer(metrics, latest_values, path)
    )


def maintain_metric_windows(
    messages: DataFrame, windows_path: str, readings_path: str, run: StreamRun
) -> None:
    """Update ``metric_windows``, deduplicating readings regardless of how late they arrive.

    Without a watermark, streaming state would have to hold every reading ever seen. Instead, the
    readings are stored in a table partitioned by date and sorted by hour. The windows affected by
    a batch are recomputed from only those hours, which also makes batch replays idempotent.
    """
    readings = select_clean_messages(route_messages(messages)).select(
        *METRIC_SERIES_KEY,
        period_start("ts", WINDOW_S).alias(WINDOW_START),
        utc_date("ts").alias("date"),
        F.pmod(period_index("ts", HOUR_S), _HOURS_PER_WEEK).alias("hour_of_week"),
        "ts",
        "value",
    )

    def update_windows(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        readings_table = PartitionedTable(
            spark, readings_path, readings.schema, sort_by=["hour_of_week"]
        )
        dates, hours = batch_df.agg(
            F.collect_set(F.col("date").cast("string")), F.collect_set("hour_of_week")
        ).first()
        pruned_df = readings_table.read(dates).filter(
            isin_with_pushdown("hour_of_week", hours)
        )
        existing_df = pruned_df.join(
            batch_df.select(_WINDOW_KEY).distinct(), _WINDOW_KEY, "left_semi"
        )
        deduplicated_df = existing_df.unionByName(batch_df).distinct()
        aggregates_df = deduplicated_df.groupBy(_WINDOW_KEY).agg(
            F.count("*").alias("n_values"),
            F.avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        windows_table = metric_windows(spark, windows_path)
        run_concurrently(
            spark,
            [
                partial(windows_table.upsert, aggregates_df),
                partial(readings_table.append, batch_df),
            ],
        )

    run.execute(
        messages.sparkSession, metric_windows=for_each_batch(readings, update_windows)
    )
