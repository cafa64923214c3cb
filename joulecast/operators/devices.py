"""Derive current device state from changelogs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulecast.functions.json_values import parse_json_string
from joulecast.operators.nodes import enrich_with_nodes
from joulecast.operators.rows import join_dimension, with_json_object
from joulecast.schemas import DEVICE_CHANGE_SCHEMA

DEVICE_FIELDS = ("state", "firmware")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, as in log compaction.

    This is a plain aggregation, so it combines hot keys before the shuffle and works on streams.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(df.columns)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each device's latest change by log offset, regardless of the sender's timestamp."""
    return get_latest_per_key(
        changes.select(DEVICE_CHANGE_SCHEMA.names), ["device_key"], ["change_offset"]
    )


def get_current_devices(changes: DataFrame) -> DataFrame:
    """Return devices whose latest change is not a tombstone, with their state and firmware."""
    current_df = get_latest_changes(changes).filter(F.isnotnull("body"))
    parsed_fields = [
        parse_json_string(F.col("fields")[name]).alias(name) for name in DEVICE_FIELDS
    ]
    return with_json_object(current_df, F.col("body"), DEVICE_FIELDS).select(
        *current_df.columns, *parsed_fields
    )


def enrich_with_sender_metadata(
    metrics: DataFrame, nodes: DataFrame, devices: DataFrame
) -> DataFrame:
    """Add the sender's region, renewable share and device state to each metric."""
    registered_devices = devices.select(
        F.col("device_key").alias("node_id"),
        F.lit(True).alias("is_registered"),
        *DEVICE_FIELDS,
    )
    enriched_df = enrich_with_nodes(metrics, nodes, ["region", "renewable_share"])
    return join_dimension(enriched_df, registered_devices, ["node_id"]).fillna(
        False, ["is_registered"]
    )
