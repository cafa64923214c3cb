"""Arithmetic helpers that propagate nulls."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-9


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < math.inf, value)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    divisor = F.col(divisor) if isinstance(divisor, str) else divisor
    return F.when(divisor > 0, F.try_divide(dividend, divisor))


def clamp_min(value: Column, low: float) -> Column:
    """Clamp a value to a minimum of ``low``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < low, low).otherwise(value)


def clamp_max(value: Column, high: float) -> Column:
    """Clamp a value to a maximum of ``high``. Unlike ``least``, this preserves nulls."""
    return F.when(value > high, high).otherwise(value)


def clamp(value: Column, low: float, high: Column | float) -> Column:
    """Clamp a value to a range, checking the lower bound first and preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with 0 to remove floating-point noise."""
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of a group's non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
