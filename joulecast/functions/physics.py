"""Heuristic models of power, transfer time and daily load.

The default constants are uncalibrated estimates; use ``operators.calibration`` to fit them to data.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from joulecast.functions.numbers import clamp_min, clamp_max, clamp
from joulecast.functions.times import HOUR_S

BITS_PER_BYTE = 8
MIN_THROUGHPUT_MBPS = 0.08


@dataclass(frozen=True)
class CpuPowerModel:
    """Linear CPU power model: ``watts = a * utilisation + b``, with utilisation in percent."""

    a: float = 0.021
    b: float = 0.45

    def watts(self, utilisation: Column) -> Column:
        """Return the power draw in watts at the given utilisation."""
        return self.a * utilisation + self.b


@dataclass(frozen=True)
class RadioPowerModel:
    """Power model for one link endpoint, including retry overhead from packet loss and jitter."""

    idle_w: float
    w_per_mbps: float
    congestion_gain: float
    overhead_per_loss_percent: float = 0.003
    overhead_per_jitter_ms: float = 0.0015
    jitter_limit_ms: float = 100.0

    def transfer_wh(self, bias: Column, congestion: Column) -> Column:
        """Estimate this endpoint's energy use in watt-hours for each cleaned transfer event."""
        watts = (
            (self.idle_w + self.w_per_mbps * F.col("throughput_mbps"))
            * bias
            * (1 + self.congestion_gain * congestion)
        )
        overhead = (
            1
            + self.overhead_per_loss_percent * F.col("packet_loss_percent")
            + self.overhead_per_jitter_ms
            * clamp_max(F.col("jitter_ms"), self.jitter_limit_ms)
        )
        return clamp_min(watts * F.col("duration_s") / HOUR_S * overhead, 0.0)


SENDER_POWER_MODEL = RadioPowerModel(idle_w=0.70, w_per_mbps=0.10, congestion_gain=0.10)
RECEIVER_POWER_MODEL = RadioPowerModel(
    idle_w=0.12, w_per_mbps=0.05, congestion_gain=0.08
)


def _daily_sine(hour: Column) -> Column:
    return F.sin(2 * math.pi * hour / 24)


def congestion(hour: Column, rising_hour: int = 15) -> Column:
    """Return the assumed link congestion (0.15 to 1), peaking six hours after ``rising_hour``."""
    return 0.15 + 0.85 * (_daily_sine(hour - rising_hour) + 1) / 2


def cpu_load_factor(hour: Column, amplitude: float = 0.15) -> Column:
    """Return the daily CPU load multiplier, centred on 1, for a fractional UTC hour."""
    return 1 + amplitude * _daily_sine(hour)


def transfer_seconds(megabytes: Column, throughput_mbps: Column) -> Column:
    """Return the transfer duration, clamping throughput so stalled links give a finite result."""
    return BITS_PER_BYTE * megabytes / clamp_min(throughput_mbps, MIN_THROUGHPUT_MBPS)


def delivered_megabytes(megabytes: Column, loss_percent: Column) -> Column:
    """Return the megabytes delivered after packet loss."""
    return clamp(megabytes * (1 - loss_percent / 100), 0.0, megabytes)


def radio_joules(
    joules_per_bit: Column, throughput_mbps: Column, seconds: Column, divisor: float
) -> Column:
    """Return the radio energy in joules over an interval.

    The fleet's meters apply the per-bit rate to bytes. Use a ``divisor`` of 8 to match them, or 1
    for the physically correct value.
    """
    return joules_per_bit * throughput_mbps * 1_000_000 / divisor * seconds
