"""Calibrate the parameters of the physical models against metered values.

Both least-squares fits are computed from sums, so a high-volume node or link is partially
aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulecast.functions.errors import rmse
from joulecast.functions.numbers import clamp_min, safe_divide
from joulecast.functions.physics import CpuPowerModel
from joulecast.operators.estimates import (
    clamped_utilisation,
    with_link_energy,
    with_power_biases,
)
from joulecast.operators.rows import nullify_non_finite
from joulecast.schemas import LINK_KEY

MIN_UTILISATION_LEVELS = 3


def calibrate_cpu_power(
    readings: DataFrame, default_model: CpuPowerModel = CpuPowerModel()
) -> DataFrame:
    """Fit ``power = a * utilisation + b`` per node and report the fitted and default models' RMSE.

    Readings are deduplicated. Nodes with too few distinct utilisation levels get a null fit.
    """
    samples_df = (
        nullify_non_finite(readings.select("node_id", "ts", "utilisation", "power"))
        .dropna()
        .distinct()
        .select("node_id", F.col("power").alias("y"), clamped_utilisation().alias("x"))
        .withColumn("y_hat", default_model.watts(F.col("x")))
    )
    slope = F.regr_slope("y", "x")
    default_rmse = rmse()
    residual_ss = clamp_min(F.regr_syy("y", "x") - slope * F.regr_sxy("y", "x"), 0.0)
    # Least squares is never worse than the default, but a perfect fit leaves floating-point error.
    fitted_rmse = F.least(F.sqrt(residual_ss / F.count("*")), default_rmse)
    has_enough_levels = F.count_distinct("x") >= MIN_UTILISATION_LEVELS
    return samples_df.groupBy("node_id").agg(
        F.count("*").alias("n_readings"),
        F.when(has_enough_levels, slope).alias("a"),
        F.when(has_enough_levels, F.regr_intercept("y", "x")).alias("b"),
        F.when(has_enough_levels, fitted_rmse).alias("rmse"),
        default_rmse.alias("default_rmse"),
    )


def calibrate_link_biases(
    events: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Fit per-link factors that scale estimated to metered energy, and add the configured ones."""
    directions = ("tx", "rx")
    count_exprs, bias_exprs = [], []
    for direction in directions:
        metered = F.col(f"{direction}_Wh")
        base_estimate = F.col(f"est_{direction}_Wh")
        estimate = F.when(metered.isNotNull() & (base_estimate > 0), base_estimate)
        bias = safe_divide(F.sum(metered * estimate), F.sum(estimate * estimate))
        count_exprs.append(F.count(estimate).alias(f"n_{direction}"))
        bias_exprs.append(bias.alias(f"fitted_{direction}_bias"))
    fitted_df = (
        with_link_energy(events).groupBy(*LINK_KEY).agg(*count_exprs, *bias_exprs)
    )
    configured_biases = [
        F.col(f"{direction}_power_bias").alias(f"configured_{direction}_bias")
        for direction in directions
    ]
    return with_power_biases(fitted_df, profiles).select(
        *fitted_df.columns, *configured_biases
    )
