"""Efficiency, quality and energy reports over clean transfer events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joulecast.functions.numbers import sum_or_zero
from joulecast.functions.physics import congestion
from joulecast.functions.quantiles import approx_percentiles
from joulecast.functions.times import utc_hour
from joulecast.operators.nodes import enrich_with_nodes
from joulecast.operators.windows import add_efficiency_ratios, window_means, window_sums
from joulecast.schemas import LINK_KEY

QUALITY_MEASURES = ("throughput_mbps", "jitter_ms", "packet_loss_percent", "energy_Wh")


def rank_least_efficient_links(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` links per day by energy used per delivered megabyte.

    Ratios are compared at nine decimals, so floating-point summation order cannot affect the rank.
    """
    measures = ["energy_Wh", "effective_mb"]
    daily_totals = (
        events.dropna(subset=measures)
        .groupBy("date", *LINK_KEY)
        .agg(F.count("*").alias("n_events"), *window_sums(measures))
    )
    with_ratios = add_efficiency_ratios(
        daily_totals.filter(F.col("sum_effective_mb") > 0)
    )
    rank_window = Window.partitionBy("date").orderBy(
        F.round("energy_Wh_per_effective_mb", 9).desc(), *LINK_KEY
    )
    rank = F.row_number().over(rank_window).alias("place")
    return with_ratios.select("date", rank, *with_ratios.columns[1:]).filter(
        F.col("place") <= top_n
    )


def compute_diurnal_profile(events: DataFrame) -> DataFrame:
    """Compute mean quality measures and modeled congestion per link and UTC hour of day."""
    hourly_stats = events.groupBy(*LINK_KEY, utc_hour("start_ts").alias("hour")).agg(
        F.count("*").alias("n_events"), *window_means(QUALITY_MEASURES)
    )
    modeled_congestion = congestion(F.col("hour")).alias("congestion")
    avg_cols = [f"avg_{name}" for name in QUALITY_MEASURES]
    return hourly_stats.select(
        *LINK_KEY, "hour", modeled_congestion, "n_events", *avg_cols
    )


def compute_quality_quantiles(events: DataFrame) -> DataFrame:
    """Compute min, max and approximate p50/p95/p99 per link and measure over the full history."""
    unpivoted = events.unpivot(
        list(LINK_KEY), list(QUALITY_MEASURES), "measure", "value"
    )
    return (
        unpivoted.filter(F.isnotnull("value"))
        .groupBy(*LINK_KEY, "measure")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            *approx_percentiles("value", p50=0.5, p95=0.95, p99=0.99),
            F.max("value").alias("max_value"),
        )
    )


def compute_energy_balance(events: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute daily energy per node, attributing TX energy to senders and RX to receivers."""
    endpoints = F.array(
        *[
            F.struct(
                F.col(node_col).alias("node_id"),
                F.lit(is_sender).alias("sent"),
                F.col(energy_col).alias("Wh"),
            )
            for node_col, is_sender, energy_col in (
                ("src_node", True, "tx_Wh"),
                ("dst_node", False, "rx_Wh"),
            )
        ]
    )
    is_sender, energy = F.col("sent"), F.col("Wh")
    daily_totals = (
        events.select("date", F.inline(endpoints))
        .groupBy("node_id", "date")
        .agg(
            F.count_if(is_sender).alias("n_sent"),
            F.count_if(~is_sender).alias("n_received"),
            sum_or_zero(F.when(is_sender, energy)).alias("tx_Wh"),
            sum_or_zero(F.when(~is_sender, energy)).alias("rx_Wh"),
        )
    )
    renewable_energy = (F.col("tx_Wh") + F.col("rx_Wh")) * F.col("renewable_share")
    return enrich_with_nodes(daily_totals, nodes, ["region", "renewable_share"]).select(
        "node_id",
        "date",
        "region",
        *daily_totals.columns[2:],
        renewable_energy.alias("renewable_Wh"),
    )
