"""Compute incremental changes from late-arriving data without reprocessing the full history.

The ledger is an append-only log of which row is active for each event id. A row is appended when
deduplication selects it, and appended again as ``displaced`` when a higher-ranked row supersedes
it. Both entries fall in the row's own window, so a window can be rebuilt from its entries alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from joulecast.operators.events import (
    EVENT_ID,
    DEDUP_ORDER_COLUMNS,
    filter_valid_transfers,
)
from joulecast.operators.rows import asc_nulls_last
from joulecast.operators.windows import build_link_window_features
from joulecast.schemas import (
    CLEAN_EVENT_SCHEMA,
    LINK_WINDOW_KEY,
    WINDOW_START,
    extend_schema,
)

LEDGER_SCHEMA = extend_schema(CLEAN_EVENT_SCHEMA, displaced=BooleanType())
GOLD_KEY = (*LINK_WINDOW_KEY, "date")


def get_active_events(entries: DataFrame) -> DataFrame:
    """Return the events that have not been displaced. Duplicate entries have no effect."""
    events = entries.groupBy(CLEAN_EVENT_SCHEMA.names).agg(
        F.bool_or("displaced").alias("displaced")
    )
    return events.filter("NOT displaced")


def filter_by_event_ids(df: DataFrame, events: DataFrame) -> DataFrame:
    """Return the rows whose event id appears in ``events``, using a null-safe semi join."""
    event_ids = events.select(F.col(EVENT_ID).alias("wanted_id"))
    return df.join(
        event_ids, F.col(EVENT_ID).eqNullSafe(F.col("wanted_id")), "left_semi"
    )


def compute_new_entries(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ledger entries to append for a batch from ``normalize_and_dedup_events``.

    The result is empty if the batch has already been merged.
    """
    existing = get_active_events(filter_by_event_ids(ledger, incoming))
    is_existing = F.col("held")
    candidates = existing.select(
        *CLEAN_EVENT_SCHEMA.names, F.lit(True).alias("held")
    ).unionByName(incoming.withColumn("held", F.lit(False)))
    # Both sides are already deduplicated by id, so each window partition has at most two rows.
    dedup_window = Window.partitionBy(EVENT_ID).orderBy(
        *asc_nulls_last(*DEDUP_ORDER_COLUMNS), is_existing.desc()
    )
    ranked = candidates.withColumn("wins", F.row_number().over(dedup_window) == 1)
    return ranked.filter(F.col("wins") != is_existing).select(
        *CLEAN_EVENT_SCHEMA.names, is_existing.alias("displaced")
    )


def compute_window_changes(
    entries: DataFrame, ledger: DataFrame, window_duration: str
) -> DataFrame:
    """Compute the gold table upserts and deletes caused by new ledger entries.

    Every affected window is rebuilt. A window with a displaced event also gets a ``deleted``
    tombstone, so that it is removed if no rebuilt row replaces it.
    """
    key_cols = list(GOLD_KEY)

    def assign_windows(df: DataFrame) -> DataFrame:
        start = F.window("start_ts", window_duration)["start"]
        return filter_valid_transfers(df).withColumn(WINDOW_START, start)

    new_entries = assign_windows(entries)
    displaced = new_entries.filter("displaced")
    inserted = new_entries.filter("NOT displaced")
    existing = assign_windows(ledger).join(
        new_entries.select(key_cols).distinct(), key_cols, "left_semi"
    )
    events = get_active_events(existing.unionByName(displaced)).unionByName(
        inserted.drop(WINDOW_START)
    )
    rebuilt = build_link_window_features(events, window_duration).withColumn(
        "deleted", F.lit(False)
    )
    tombstones = displaced.select(*key_cols, F.lit(True).alias("deleted")).distinct()
    return rebuilt.unionByName(tombstones, allowMissingColumns=True)


def diff_rows(
    existing: DataFrame, desired: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the new or changed rows of ``desired``, plus removed keys marked ``deleted``."""
    values = F.struct(*[name for name in desired.columns if name not in keys])
    old, new = F.col("old"), F.col("new")
    return (
        existing.select(*keys, values.alias("old"))
        .join(desired.select(*keys, values.alias("new")), list(keys), "full")
        .filter(~old.eqNullSafe(new))
        .select(*keys, "new.*", new.isNull().alias("deleted"))
    )
