"""Clean raw transfer events and report on the dropped rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joulecast.functions.numbers import finite, sum_or_zero
from joulecast.functions.times import parse_iso_time, utc_date
from joulecast.operators.rows import asc_nulls_last, evaluate_once, get_first_per_key
from joulecast.schemas import (
    CLEAN_EVENT_SCHEMA,
    ENERGY_FIELDS,
    LINK_KEY,
    TRANSFER_MEASURES,
)

EVENT_ID = "exec_unit_id"
OUTCOME_KEPT = "kept"
_FINAL_ROUND_ID = -1

# Deduplication keeps the row with the earliest start per id; the other columns break ties.
DEDUP_ORDER_COLUMNS = (
    "start_ts",
    *LINK_KEY,
    "end_ts",
    *TRANSFER_MEASURES,
    *ENERGY_FIELDS.values(),
)


def parse_event_times(events: DataFrame) -> DataFrame:
    """Add ``start_ts``, ``end_ts`` and the start's UTC ``date``; unparseable times become null."""
    with_start_ts = evaluate_once(events, start_ts=parse_iso_time(F.col("start_time")))
    return with_start_ts.withColumns(
        {"end_ts": parse_iso_time(F.col("end_time")), "date": utc_date("start_ts")}
    )


def flatten_energy(events: DataFrame) -> DataFrame:
    """Replace the ``energy_results`` object with one column per field."""
    results = F.col("energy_results")
    columns = {name: finite(results[field]) for field, name in ENERGY_FIELDS.items()}
    return events.withColumns(columns).drop("energy_results")


def normalize_events(events: DataFrame) -> DataFrame:
    """Parse timestamps, flatten the energy fields and replace non-finite measures with null."""
    sanitized_df = events.withColumns(
        {name: finite(name) for name in TRANSFER_MEASURES}
    )
    return parse_event_times(flatten_energy(sanitized_df))


def drop_incomplete(events: DataFrame) -> DataFrame:
    """Drop events with a null source node, destination node or start time."""
    return events.filter(
        "src_node IS NOT NULL AND dst_node IS NOT NULL AND start_ts IS NOT NULL"
    )


def dedup_events(events: DataFrame, keys: Sequence[str] = (EVENT_ID,)) -> DataFrame:
    """Deduplicate events by key, independently of input order. Null ids count as one id."""
    order_cols = [name for name in DEDUP_ORDER_COLUMNS if name not in keys]
    return get_first_per_key(events, keys, asc_nulls_last(*order_cols))


def drop_self_links(events: DataFrame) -> DataFrame:
    """Drop transfers from a node to itself."""
    return events.filter(F.col("src_node") != F.col("dst_node"))


def filter_positive_duration(events: DataFrame) -> DataFrame:
    """Drop transfers whose duration is missing, zero or negative."""
    return events.filter(F.col("duration_s") > 0)


def filter_valid_transfers(events: DataFrame) -> DataFrame:
    """Keep transfers between two different nodes that have a positive duration."""
    return filter_positive_duration(drop_self_links(events))


def normalize_and_dedup_events(
    events: DataFrame, keys: Sequence[str] = (EVENT_ID,)
) -> DataFrame:
    """Return one normalized, complete row per key, whether or not it is a valid transfer."""
    return dedup_events(
        drop_incomplete(normalize_events(events)).select(CLEAN_EVENT_SCHEMA.names), keys
    )


def clean_events(events: DataFrame, keys: Sequence[str] = (EVENT_ID,)) -> DataFrame:
    """Normalize, deduplicate and filter raw events for use in all link analytics.

    Deduplication runs before validation, so an id is dropped entirely if its retained row is
    invalid. If senders reuse ids across links, include the link columns in ``keys``.
    """
    return filter_valid_transfers(normalize_and_dedup_events(events, keys))


def classify_event_outcomes(events: DataFrame) -> DataFrame:
    """Normalize every raw row and add its cleaning ``outcome``: 'kept' or the drop reason.

    Rows are ranked in two stages to avoid skew: first per id within each input partition, then
    globally among only the top-ranked rows. A hot id's duplicates are never gathered in one task.
    """
    is_missing_node = F.isnull("src_node") | F.isnull("dst_node")
    incomplete_reason = F.when(is_missing_node, "missing_node").when(
        F.isnull("start_ts"), "bad_start_time"
    )
    dedup_window = Window.partitionBy(EVENT_ID, "fault", "heat").orderBy(
        *asc_nulls_last(*DEDUP_ORDER_COLUMNS)
    )
    is_first = F.row_number().over(dedup_window) == 1
    outcome = (
        F.when(~is_first | (F.col("heat") != _FINAL_ROUND_ID), "duplicate_id")
        .when(F.col("src_node") == F.col("dst_node"), "self_link")
        .when(F.col("duration_s") > 0, OUTCOME_KEPT)
        .otherwise("bad_duration")
    )
    local_stage_df = normalize_events(events).withColumns(
        {"fault": incomplete_reason, "heat": F.spark_partition_id()}
    )
    global_stage_df = local_stage_df.withColumn(
        "heat", F.when(is_first, _FINAL_ROUND_ID).otherwise(F.col("heat"))
    )
    return global_stage_df.withColumn("outcome", F.coalesce("fault", outcome)).drop(
        "fault", "heat"
    )


def summarize_outcomes_by_sender(outcomes: DataFrame) -> DataFrame:
    """Count rows and sum energy per source node and cleaning outcome."""
    return outcomes.groupBy("src_node", "outcome").agg(
        F.count("*").alias("n_rows"), F.sum("energy_Wh").alias("sum_energy_Wh")
    )


def count_id_collision_losses(events: DataFrame) -> DataFrame:
    """Count, per link, the transfers dropped only because another link used the same id."""
    deduped_per_link = normalize_and_dedup_events(events, keys=(EVENT_ID, *LINK_KEY))
    join_key = F.struct(EVENT_ID, *LINK_KEY).alias("claim")
    retained_keys = dedup_events(deduped_per_link).select(
        join_key, F.lit(True).alias("owns_id")
    )
    # Use conditional aggregation instead of a filter so both sides of the join share one scan.
    is_valid = (F.col("src_node") != F.col("dst_node")) & (F.col("duration_s") > 0)
    is_lost = is_valid & F.isnull("owns_id")
    return (
        deduped_per_link.select("*", join_key)
        .join(retained_keys, "claim", "left")
        .groupBy(*LINK_KEY)
        .agg(
            F.count_if(is_valid & F.col("owns_id")).alias("n_by_id"),
            F.count_if(is_valid).alias("n_by_id_and_link"),
            F.count_if(is_lost).alias("n_lost"),
            sum_or_zero(F.when(is_lost, F.col("energy_Wh"))).alias("lost_energy_Wh"),
        )
        .filter(F.col("n_by_id_and_link") > 0)
    )
