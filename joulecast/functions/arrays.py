"""Statistics over short arrays of recent time series values. Null elements are ignored."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from joulecast.functions.numbers import safe_divide


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_sum(values: Column) -> Column:
    """Return the sum of an array's non-null values, or 0 if there are none."""
    return F.aggregate(F.array_compact(values), F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null values, or null if there are none."""
    return safe_divide(array_sum(values), F.array_size(F.array_compact(values)))


def array_std(values: Column) -> Column:
    """Return an array's sample standard deviation, computed with Welford's algorithm.

    The result is null if there are fewer than two non-null values.
    """

    def build_state(count: Column, mean: Column, m2: Column) -> Column:
        return F.struct(count.alias("n"), mean.alias("mean"), m2.alias("squares"))

    def update_state(acc: Column, value: Column) -> Column:
        count, delta = acc["n"] + 1, value - acc["mean"]
        delta_n = delta / count
        return build_state(
            count, acc["mean"] + delta_n, acc["squares"] + delta * (delta - delta_n)
        )

    zero = F.lit(0.0)
    return F.aggregate(
        F.array_compact(values),
        build_state(zero, zero, zero),
        update_state,
        lambda acc: F.sqrt(safe_divide(acc["squares"], acc["n"] - 1)),
    )


def array_rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Return the root mean squared error between two arrays, pairing elements by position."""
    return F.sqrt(
        array_mean(F.zip_with(actual, predicted, lambda y, p: (y - p) * (y - p)))
    )
