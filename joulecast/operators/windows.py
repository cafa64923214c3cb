"""Aggregate clean events into per-link time windows for the gold table and its daily rollup."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulecast.functions.numbers import safe_divide
from joulecast.schemas import (
    AVERAGED_MEASURES,
    GOLD_SCHEMA,
    LINK_KEY,
    LINK_WINDOW_KEY,
    SUMMED_MEASURES,
    TARGETS,
)

WINDOW_S = 300
DEFAULT_WINDOW = f"{WINDOW_S} seconds"

# Maps each efficiency ratio to its (numerator, denominator) columns.
EFFICIENCY_RATIOS = {
    "energy_Wh_per_effective_mb": ("sum_energy_Wh", "sum_effective_mb"),
    "energy_Wh_per_s": ("sum_energy_Wh", "sum_duration_s"),
    "throughput_efficiency_ratio": ("avg_throughput_mbps", "avg_bandwidth_req_mbps"),
}


def window_sums(measures: Sequence[str] = SUMMED_MEASURES) -> list[Column]:
    """Return one ``sum_`` aggregate per measure."""
    return [F.sum(name).alias(f"sum_{name}") for name in measures]


def window_means(measures: Sequence[str] = AVERAGED_MEASURES) -> list[Column]:
    """Return one unweighted ``avg_`` aggregate per measure."""
    return [F.avg(name).alias(f"avg_{name}") for name in measures]


def window_percentiles() -> list[Column]:
    """Return aggregates for median throughput and 95th-percentile packet loss.

    Each result is an observed value from a bounded-size sketch, and is exact below 5,000 values.
    """
    return [
        F.percentile_approx(name, percentile / 100).alias(f"p{percentile}_{name}")
        for name, percentile in (("throughput_mbps", 50), ("packet_loss_percent", 95))
    ]


def flatten_window_bounds(df: DataFrame) -> DataFrame:
    """Replace Spark's ``window`` struct with ``window_start_ts`` and ``window_end_ts``."""
    bounds = {
        f"window_{bound}_ts": F.col("window")[bound] for bound in ("start", "end")
    }
    return df.withColumns(bounds).drop("window")


def aggregate_link_windows(
    events_df: DataFrame,
    aggregates: Sequence[Column] = (),
    window_duration: str = DEFAULT_WINDOW,
) -> DataFrame:
    """Count and aggregate events by link, date and epoch-aligned tumbling window.

    Each event is assigned entirely to the window it starts in, and empty windows produce no rows.
    A window that spans midnight produces one row per date.
    """
    grouped = events_df.groupBy(
        *LINK_KEY, "date", F.window("start_ts", window_duration)
    )
    return flatten_window_bounds(
        grouped.agg(F.count("*").alias("n_events"), *aggregates)
    )


def add_efficiency_ratios(windows_df: DataFrame) -> DataFrame:
    """Add each efficiency ratio whose input columns exist; null unless the denominator is positive."""
    columns = set(windows_df.columns)
    return windows_df.withColumns(
        {
            name: safe_divide(*inputs)
            for name, inputs in EFFICIENCY_RATIOS.items()
            if columns >= {*inputs}
        }
    )


def add_ingestion_timestamp(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add ``ingested_at_ts``, set to the current time, or to ``at`` for reproducible runs."""
    return df.withColumn("ingested_at_ts", F.lit(at) if at else F.current_timestamp())


def build_link_window_features(
    events_df: DataFrame,
    window_duration: str = DEFAULT_WINDOW,
    at: datetime | None = None,
) -> DataFrame:
    """Build gold rows from clean events: energy, volume, quality and efficiency per link window."""
    windows_df = aggregate_link_windows(
        events_df,
        [*window_sums(), *window_means(), *window_percentiles()],
        window_duration,
    )
    return add_ingestion_timestamp(add_efficiency_ratios(windows_df), at).select(
        GOLD_SCHEMA.names
    )


def build_link_series(events_df: DataFrame) -> DataFrame:
    """Compute only the event count and forecast targets for each five-minute link window."""
    windows_df = aggregate_link_windows(
        events_df, window_sums(["energy_Wh", "duration_s"])
    )
    return windows_df.select(*LINK_WINDOW_KEY, "n_events", *TARGETS)


def compute_daily_rollup(gold_df: DataFrame) -> DataFrame:
    """Compute daily totals per link. Efficiency uses the totals, not the per-window ratios."""
    sum_columns = ("n_events", "sum_energy_Wh", "sum_duration_s", "sum_effective_mb")
    daily_df = gold_df.groupBy(*LINK_KEY, "date").agg(
        F.count("*").alias("n_windows"),
        *[F.sum(name).alias(name) for name in sum_columns],
        F.max("sum_energy_Wh").alias("peak"),
    )
    return (
        add_efficiency_ratios(daily_df)
        .withColumn("peak_window_energy_Wh", F.col("peak"))
        .drop("peak")
    )


def compare_gold_windows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Full outer join two gold table versions, keeping both event counts and the newer targets."""
    old_df = before_df.select(
        *LINK_WINDOW_KEY, F.col("n_events").alias("n_events_before")
    )
    new_df = after_df.select(*LINK_WINDOW_KEY, "n_events", *TARGETS)
    return old_df.join(new_df, list(LINK_WINDOW_KEY), "full").fillna(
        0, ["n_events_before", "n_events"]
    )
