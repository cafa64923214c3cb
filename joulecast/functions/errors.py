"""Aggregate forecast error metrics. Rows with a null actual or predicted value are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_METRICS = ("mae", "rmse", "smape")


def mae(actual: str = "y", predicted: str = "y_hat") -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(F.col(actual) - F.col(predicted)))


def rmse(actual: str = "y", predicted: str = "y_hat") -> Column:
    """Return the root mean squared error."""
    error = F.col(actual) - F.col(predicted)
    return F.sqrt(F.avg(error * error))


def smape(actual: str = "y", predicted: str = "y_hat") -> Column:
    """Return the symmetric mean absolute percentage error as a ratio from 0 to 2.

    Rows where both values are 0 count as zero error.
    """
    scale = (F.abs(actual) + F.abs(predicted)) / 2
    return F.avg(
        F.abs(F.col(actual) - F.col(predicted))
        / F.when(scale == 0, 1.0).otherwise(scale)
    )


def build_error_metrics(actual: str = "y", predicted: str = "y_hat") -> list[Column]:
    """Build the ``mae``, ``rmse`` and ``smape`` aggregate columns."""
    return [
        mae(actual, predicted).alias("mae"),
        rmse(actual, predicted).alias("rmse"),
        smape(actual, predicted).alias("smape"),
    ]
