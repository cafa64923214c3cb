"""Stateless message streams: bridging, routing and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from joulecast.functions.topics import METRIC_ROOT, METRIC_SUBSCRIPTION
from joulecast.operators.devices import DEVICE_FIELDS, enrich_with_sender_metadata
from joulecast.operators.inbound import (
    bridge_messages,
    select_clean_messages,
    select_dead_letters,
    route_messages,
    strip_clean_payloads,
)
from joulecast.schemas import COUNT, INSTANT, NUMBER, TEXT, record
from joulecast.sources.broker import Topic, header
from joulecast.sources.tables import write_batch
from joulecast.streaming.running import StreamRun, parquet_append_writer, for_each_batch

ENRICHED_METRIC_SCHEMA = record(
    message_id=COUNT,
    node_id=TEXT,
    metric=TEXT,
    ts=INSTANT,
    value=NUMBER,
    region=TEXT,
    renewable_share=NUMBER,
    is_registered=BooleanType(),
    **dict.fromkeys(DEVICE_FIELDS, TEXT),
)


def bridge_stream(
    messages: DataFrame,
    topic: Topic,
    run: StreamRun,
    subscription: str = METRIC_SUBSCRIPTION,
) -> None:
    """Decode, enrich and key the device messages matching a subscription, and publish to a topic.

    Delivery is exactly-once for a file sink and at-least-once for Kafka, where a failure can
    produce duplicates. Consumers can deduplicate on the ``message_id`` header.
    """
    records = topic.records(
        bridge_messages(messages, subscription), headers=["message_id"]
    )
    run.execute(messages.sparkSession, bridge=topic.sink(records.writeStream))


def parse_bridged_messages(records: DataFrame) -> DataFrame:
    """Convert bridged records back into device messages with their original topics."""
    return records.select(
        header("message_id").try_cast("long").alias("message_id"),
        F.get_json_object(F.col("value").cast("string"), "$.provenance.topic").alias(
            "topic"
        ),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("arrived_at"),
    )


def route_stream(
    messages: DataFrame,
    clean_path: str,
    dead_letter_path: str,
    run: StreamRun,
    root: str = METRIC_ROOT,
) -> None:
    """Write valid messages as typed metrics and the rest as dead letters with a reason."""

    def write_routed_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(select_clean_messages(batch_df), clean_path, batch_id)
        write_batch(select_dead_letters(batch_df), dead_letter_path, batch_id)

    routed_df = strip_clean_payloads(route_messages(messages, root))
    run.execute(
        messages.sparkSession, route=for_each_batch(routed_df, write_routed_batch)
    )


def enrich_stream(
    messages: DataFrame, nodes: DataFrame, devices: DataFrame, path: str, run: StreamRun
) -> None:
    """Append valid metrics enriched with their sender's catalog metadata and device state.

    Spark re-reads ``nodes`` and ``devices`` for each micro-batch, so they should be materialized
    tables.
    """
    enriched_df = enrich_with_sender_metadata(
        select_clean_messages(route_messages(messages)), nodes, devices
    )
    writer = parquet_append_writer(
        enriched_df.select(ENRICHED_METRIC_SCHEMA.names), path
    )
    run.execute(messages.sparkSession, enrich=writer)
