"""Day-ahead link energy forecasts from a seasonal ARIMA model of hourly totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulecast.functions.arrays import array_rmse
from joulecast.functions.numbers import clamp_min
from joulecast.functions.times import HOUR_S, period_index
from joulecast.models.arima import by_step, fitted, forecasts, order_terms
from joulecast.operators.rows import repeat_rows, repartition_across_cores
from joulecast.operators.series import (
    series_window,
    collect_ordered_values,
    unbounded_window,
)
from joulecast.schemas import ENERGY_TARGET, LINK_KEY, WINDOW_START
from joulecast.session import materialize
from joulecast.settings import ArimaOrder

HOURS_PER_DAY = 24
DAILY_ARIMA_ORDER = ArimaOrder(
    1, 0, 1, seasonal_p=1, seasonal_q=1, period=HOURS_PER_DAY
)
_HOURS_PER_YEAR = 366 * HOURS_PER_DAY
_OUTLIER_FRACTION = 0.1


def _aggregate_active_hours(windows: DataFrame) -> DataFrame:
    """Sum each link's energy as ``y`` for every hour with at least one window."""
    return (
        windows.filter(F.isnotnull(ENERGY_TARGET))
        .groupBy(*LINK_KEY, period_index(WINDOW_START, HOUR_S).alias("hour_no"))
        .agg(F.sum(ENERGY_TARGET).alias("y"))
    )


def _find_main_time_range(hourly_df: DataFrame) -> tuple[int, int]:
    """Return the first and last hour of the table, excluding outlier dates.

    The table is split into segments wherever no link has data for over a year. The range spans
    all segments with at least a tenth of the largest one's active hours, and everything between.
    """
    by_year = hourly_df.filter(F.isnotnull("hour_no")).groupBy(
        F.floor(F.col("hour_no") / _HOURS_PER_YEAR)
    )
    year_stats = by_year.agg(F.min("hour_no"), F.max("hour_no"), F.count("*")).collect()
    segments = []
    for _, first, last, size in sorted(year_stats):
        if segments and first - segments[-1][1] <= _HOURS_PER_YEAR:
            first, _, previous_size = segments.pop()
            size += previous_size
        segments.append((first, last, size))
    min_size = _OUTLIER_FRACTION * max((size for _, _, size in segments), default=0)
    main_segments = [
        (first, last) for first, last, size in segments if size >= min_size
    ]
    return (main_segments[0][0], main_segments[-1][1]) if main_segments else (0, 0)


def _flag_outlier_hours(hourly_df: DataFrame) -> DataFrame:
    """Flag hours outside the main time range as ``is_stray``, e.g. after a clock reset to 1970.

    A link with no hours in that range keeps its latest segment, so that it still gets a forecast.
    """
    hour = F.col("hour_no")
    link_window = series_window(LINK_KEY, ["hour_no"])
    in_range = hour.between(*_find_main_time_range(hourly_df))
    segment_start = F.when(hour - F.lag(hour).over(link_window) > _HOURS_PER_YEAR, hour)
    is_outlier = F.when(
        F.bool_or(in_range).over(unbounded_window(link_window)), ~in_range
    ).otherwise(hour < F.max("restart").over(unbounded_window(link_window)))
    partitioned_df = repartition_across_cores(hourly_df, LINK_KEY).withColumn(
        "restart", segment_start
    )
    return partitioned_df.withColumn("is_stray", is_outlier.eqNullSafe(True)).drop(
        "restart"
    )


def _build_hourly_series(hourly_df: DataFrame) -> DataFrame:
    """Build each link's hourly energy series from its first to last hour, filling gaps with 0.

    Outlier hours are counted but excluded, because a single one could extend a series by decades.
    """
    link_window = series_window(LINK_KEY, ["hour_no"])
    valid_df = (
        _flag_outlier_hours(hourly_df)
        .withColumn(
            "n_stray_hours", F.count_if("is_stray").over(unbounded_window(link_window))
        )
        .filter(~F.col("is_stray"))
        .withColumn("span", F.lead("hour_no").over(link_window) - F.col("hour_no"))
    )
    is_active = F.col("offset") == 0
    grid_df = repeat_rows(valid_df, F.col("span"), "offset").withColumns(
        {
            "hour_no": F.col("hour_no") + F.col("offset"),
            "y": F.when(is_active, F.col("y")).otherwise(0.0),
        }
    )
    return grid_df.groupBy(*LINK_KEY).agg(
        collect_ordered_values(ts="hour_no").alias("values"),
        F.count_if(is_active).alias("n_active_hours"),
        F.max("n_stray_hours").alias("n_stray_hours"),
        F.max("hour_no").alias("last_hour_no"),
    )


def estimate_fleet_prior(series_df: DataFrame, order: ArimaOrder) -> list[float]:
    """Return the mean partial autocorrelations across links, weighted by active hours."""
    zero_prior = [0.0] * (order.p + order.seasonal_p + order.q + order.seasonal_q)
    partials = fitted("values", order_terms(order), zero_prior)["partials"]
    terms_df = series_df.select(
        "n_active_hours", F.posexplode_outer(partials).alias("term", "value")
    )
    weighted_mean = F.sum(F.col("value") * F.col("n_active_hours")) / F.sum(
        "n_active_hours"
    )
    mean_by_term = dict(terms_df.groupBy("term").agg(weighted_mean).collect())
    return [mean_by_term.get(term, value) for term, value in enumerate(zero_prior)]


def forecast_next_day(
    windows: DataFrame,
    order: ArimaOrder = DAILY_ARIMA_ORDER,
    scratch: str | None = None,
) -> DataFrame:
    """Forecast each link's energy for the 24 hours after its last observation, clamped at 0.

    All links use the same seasonal model, with the prior from ``estimate_fleet_prior``: long
    series are driven by their own data, while short ones shrink toward the prior. A failed fit
    sets ``status`` and yields null forecasts. Links with at least two days of data are also fitted
    with the last day held out, giving ``holdout_rmse`` and the baseline ``naive_rmse`` from
    repeating the previous day.

    ``n_hours`` is the length of the fitted series, including all zero-filled gaps.
    ``n_stray_hours`` counts the link's active hours that were excluded as rare outliers more than
    a year outside the table's main time range.
    """
    hourly_df = materialize(_aggregate_active_hours(windows), scratch)
    series_df = repartition_across_cores(
        materialize(_build_hourly_series(hourly_df), scratch), LINK_KEY
    )
    prior = estimate_fleet_prior(series_df, order)
    horizon = HOURS_PER_DAY
    values = F.col("values")
    has_holdout = F.size(values) >= 2 * horizon

    def fit_and_forecast(history: Column) -> Column:
        predictions = forecasts(fitted(history, order_terms(order), prior), horizon)
        return F.transform(predictions, lambda value: clamp_min(value, 0.0))

    train_values = F.when(
        has_holdout, F.slice(values, 1, F.size(values) - horizon)
    ).otherwise(F.array())
    forecast_df = series_df.withColumns(
        {"ahead": fit_and_forecast(values), "held_out": fit_and_forecast(train_values)}
    )
    last_day = F.slice(values, -horizon, horizon)
    previous_day = F.slice(values, -2 * horizon, horizon)
    results_df = forecast_df.select(
        *LINK_KEY,
        "last_hour_no",
        F.when(F.isnull("ahead"), "failed").otherwise("ok").alias("status"),
        "n_active_hours",
        F.size(values).alias("n_hours"),
        "n_stray_hours",
        array_rmse(last_day, "held_out").alias("holdout_rmse"),
        F.when(has_holdout, array_rmse(last_day, previous_day)).alias("naive_rmse"),
        F.coalesce("ahead", F.array_repeat(F.lit(None), horizon)).alias("path"),
    )
    return by_step(results_df).select(
        *LINK_KEY,
        "step",
        F.timestamp_seconds((F.col("last_hour_no") + F.col("step")) * HOUR_S).alias(
            "hour_ts"
        ),
        F.col("y_hat").alias("energy_Wh_hat"),
        "status",
        "n_active_hours",
        "holdout_rmse",
        "naive_rmse",
        "n_hours",
        "n_stray_hours",
    )
