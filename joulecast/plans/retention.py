"""Archive messages in stores partitioned by arrival date, and enforce their retention periods."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from joulecast.functions.times import utc_date
from joulecast.functions.topics import CLEAN_TOPIC, DEAD_LETTER_TOPIC, RAW_STREAM_TOPIC
from joulecast.operators.inbound import (
    select_clean_messages,
    select_dead_letters,
    route_messages,
    strip_clean_payloads,
)
from joulecast.schemas import (
    CLEAN_MESSAGE_SCHEMA,
    DEAD_LETTER_SCHEMA,
    DEVICE_MESSAGE_SCHEMA,
    extend_schema,
)
from joulecast.session import run_concurrently, materialize, scratch_folder
from joulecast.sources.tables import PartitionedTable

# Retention period per store, in days since the message arrived.
RETENTION_DAYS = {RAW_STREAM_TOPIC: 7, CLEAN_TOPIC: 45, DEAD_LETTER_TOPIC: 30}

_SCHEMAS = {
    RAW_STREAM_TOPIC: DEVICE_MESSAGE_SCHEMA,
    CLEAN_TOPIC: CLEAN_MESSAGE_SCHEMA,
    DEAD_LETTER_TOPIC: DEAD_LETTER_SCHEMA,
}


def get_message_store(
    spark: SparkSession, root: str, store_name: str
) -> PartitionedTable:
    """Return the raw, clean or dead-letter store under ``root``."""
    schema = extend_schema(_SCHEMAS[store_name], arrival_date=DateType())
    return PartitionedTable(spark, f"{root}/{store_name}", schema, "arrival_date")


def archive_messages(messages_df: DataFrame, root: str) -> None:
    """Append every message to the raw store, and to either the clean or the dead-letter store."""
    spark = messages_df.sparkSession

    def append_to_store(store_name: str, df: DataFrame) -> None:
        dated_df = df.withColumn("arrival_date", utc_date("arrived_at"))
        get_message_store(spark, root, store_name).append(dated_df)

    with scratch_folder(spark) as scratch_dir:
        routed_df = materialize(
            strip_clean_payloads(route_messages(messages_df)), scratch_dir
        )
        messages_by_store = {
            RAW_STREAM_TOPIC: messages_df,
            CLEAN_TOPIC: select_clean_messages(routed_df),
            DEAD_LETTER_TOPIC: select_dead_letters(routed_df),
        }
        run_concurrently(
            spark,
            [
                partial(append_to_store, name, df)
                for name, df in messages_by_store.items()
            ],
        )


def _expire_table(table: PartitionedTable, cutoff: datetime) -> DataFrame:
    """Delete rows that arrived before ``cutoff`` and return kept and expired counts per date.

    Older partitions are emptied; only the partition for the cutoff date is rewritten.
    """
    stored_df = table.read()
    is_expired = F.col("arrived_at") < cutoff
    before_counts_df = materialize(
        stored_df.groupBy("arrival_date").agg(
            F.count("*").alias("n_before"), F.bool_or(is_expired).alias("has_expired")
        )
    )
    affected_dates = table.partitions_of(before_counts_df.filter("has_expired"))
    if affected_dates:
        in_cutoff_partition = table.within(affected_dates & {cutoff.date().isoformat()})
        table.overwrite_partitions(
            stored_df.filter(in_cutoff_partition & ~is_expired),
            may_empty=affected_dates,
        )
    after_counts_df = (
        table.read().groupBy("arrival_date").agg(F.count("*").alias("n_kept"))
    )
    counts_df = before_counts_df.join(after_counts_df, "arrival_date", "left").fillna(
        0, ["n_kept"]
    )
    n_expired = F.col("n_before") - F.col("n_kept")
    return counts_df.select("arrival_date", "n_kept", n_expired.alias("n_expired"))


def expire_messages(
    spark: SparkSession,
    root: str,
    as_of: datetime,
    retention_days: Mapping[str, int] = RETENTION_DAYS,
) -> DataFrame:
    """Apply each store's retention period and return kept and expired counts per store and date."""

    def expire_store(store_name: str) -> DataFrame:
        cutoff = as_of.astimezone(UTC) - timedelta(days=retention_days[store_name])
        counts_df = _expire_table(get_message_store(spark, root, store_name), cutoff)
        return counts_df.select(F.lit(store_name).alias("store"), "*")

    reports = run_concurrently(
        spark, [partial(expire_store, name) for name in retention_days]
    )
    return reduce(DataFrame.unionByName, reports)
