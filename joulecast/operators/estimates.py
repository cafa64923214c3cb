"""Compute expected telemetry values from the physical models, and their residuals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulecast.functions import physics
from joulecast.functions.numbers import clamp, finite, snap_to_zero
from joulecast.functions.physics import CpuPowerModel, RadioPowerModel
from joulecast.functions.times import utc_hour, utc_minute
from joulecast.operators.rows import join_dimension
from joulecast.schemas import LINK_KEY

POWER_BIASES = ["tx_power_bias", "rx_power_bias"]
_TRANSFER_KEY_COLUMNS = ("exec_unit_id", *LINK_KEY, "start_ts")


def clamped_utilisation() -> Column:
    """Return utilisation clamped to 0-100 percent, or null if it is missing or non-finite."""
    return clamp(finite("utilisation"), 0.0, 100.0)


def add_diurnal_factors(df: DataFrame, ts_col: str) -> DataFrame:
    """Add the assumed link ``congestion`` and the ``cpu_factor`` at each row's time of day."""
    hour = utc_hour(ts_col)
    return df.withColumns(
        {
            "congestion": physics.congestion(hour),
            "cpu_factor": physics.cpu_load_factor(hour + utc_minute(ts_col) / 60),
        }
    )


def estimate_cpu_power(
    readings: DataFrame, model: CpuPowerModel = CpuPowerModel()
) -> DataFrame:
    """Estimate power from utilisation and compute the residual (measured minus estimated)."""
    enriched_df = add_diurnal_factors(readings.dropna(subset=["node_id", "ts"]), "ts")
    estimate = model.watts(F.col("utilisation_clamped"))
    return enriched_df.withColumn("utilisation_clamped", clamped_utilisation()).select(
        "node_id",
        "ts",
        "utilisation_clamped",
        estimate.alias("est_power_w"),
        (finite("power") - estimate).alias("residual_w"),
        "cpu_factor",
    )


def estimate_network_energy(
    metrics: DataFrame, divisor: float = physics.BITS_PER_BYTE
) -> DataFrame:
    """Estimate radio throughput and energy per node and timestamp from clean wifi metrics."""

    def pivot_metric(metric: str, column: str = "value") -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col(column)))

    observed_throughput = pivot_metric("throughput_observed")
    interval_s = pivot_metric("throughput_observed", "interval_ms") / 1000
    est_throughput = pivot_metric("channel_capacity") * pivot_metric("link_load")
    energy_per_bit = pivot_metric("energy_per_bit_tx_adjusted")
    est_energy_j = physics.radio_joules(
        energy_per_bit, observed_throughput, interval_s, divisor
    )
    return (
        metrics.filter(F.col("subsystem") == "wifi")
        .groupBy("node_id", "ts")
        .agg(
            est_throughput.alias("est_throughput_mbps"),
            (observed_throughput - est_throughput).alias("throughput_residual_mbps"),
            est_energy_j.alias("est_energy_j"),
            (pivot_metric("network_energy") - est_energy_j).alias("energy_residual_j"),
        )
    )


def estimate_transfer(events: DataFrame) -> DataFrame:
    """Estimate each transfer's duration and delivered megabytes, and compute the residuals."""
    est_duration_s = physics.transfer_seconds(
        F.col("data_amount_mb"), F.col("throughput_mbps")
    )
    est_effective_mb = physics.delivered_megabytes(
        F.col("data_amount_mb"), F.col("packet_loss_percent")
    )
    return events.select(
        *_TRANSFER_KEY_COLUMNS,
        est_duration_s.alias("est_duration_s"),
        snap_to_zero(F.col("duration_s") - est_duration_s).alias("duration_residual_s"),
        est_effective_mb.alias("est_effective_mb"),
        snap_to_zero(F.col("effective_mb") - est_effective_mb).alias(
            "effective_residual_mb"
        ),
    )


def with_power_biases(df: DataFrame, profiles: DataFrame | None) -> DataFrame:
    """Add ``has_profile`` and each link's configured power biases, which default to 1."""
    defaults = {**dict.fromkeys(POWER_BIASES, 1.0), "has_profile": False}
    if profiles is None:
        return df.withColumns({name: F.lit(value) for name, value in defaults.items()})
    biases_df = profiles.select(
        *LINK_KEY, *POWER_BIASES, F.lit(True).alias("has_profile")
    )
    return join_dimension(df, biases_df, LINK_KEY).fillna(defaults)


def with_link_energy(
    events: DataFrame,
    profiles: DataFrame | None = None,
    sender_model: RadioPowerModel = physics.SENDER_POWER_MODEL,
    receiver_model: RadioPowerModel = physics.RECEIVER_POWER_MODEL,
) -> DataFrame:
    """Add ``est_tx_Wh`` and ``est_rx_Wh`` to clean events."""
    congestion = F.col("congestion")
    return add_diurnal_factors(
        with_power_biases(events, profiles), "start_ts"
    ).withColumns(
        {
            "est_tx_Wh": sender_model.transfer_wh(F.col("tx_power_bias"), congestion),
            "est_rx_Wh": receiver_model.transfer_wh(F.col("rx_power_bias"), congestion),
        }
    )


def estimate_link_energy(
    events: DataFrame,
    profiles: DataFrame | None = None,
    sender_model: RadioPowerModel = physics.SENDER_POWER_MODEL,
    receiver_model: RadioPowerModel = physics.RECEIVER_POWER_MODEL,
) -> DataFrame:
    """Estimate each transfer's send and receive energy, and the residual of the metered total."""
    est_total = F.col("est_tx_Wh") + F.col("est_rx_Wh")
    return with_link_energy(events, profiles, sender_model, receiver_model).select(
        *_TRANSFER_KEY_COLUMNS,
        "has_profile",
        "congestion",
        "est_tx_Wh",
        "est_rx_Wh",
        est_total.alias("est_energy_Wh"),
        (F.col("energy_Wh") - est_total).alias("residual_Wh"),
    )
