"""Mergeable sketches that are partially aggregated before the shuffle and stay small per group."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PERCENTILE_ACCURACY = 4000
_HLL_PRECISION = 14


def approx_percentiles(value: Column | str, **quantiles: float) -> list[Column]:
    """Return one approximate percentile aggregate per keyword argument, aliased to its name.

    Each result is an observed value within 0.025% of the exact rank.
    """
    percentiles = F.percentile_approx(
        value, list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return [percentiles[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_distinct_count(value: Column | str) -> Column:
    """Estimate the number of distinct strings using HyperLogLog, with a standard error below 1%."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, _HLL_PRECISION))
