"""Test ARIMA against the exact Gaussian likelihood, known processes and holdout data."""

import tracemalloc
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from joulecast.functions.errors import rmse
from joulecast.models.evaluation import PREDICTION_KEY
from joulecast.models.seasonal import forecast_next_day
from joulecast.queries import forecasts, forecasts_sql
from joulecast.queries.features import link_series_splits
from joulecast.settings import ArimaOrder
from joulecast.sources.tables import small_table
from tests.building import LINK_SERIES_SCHEMA, simulate_arma, ts_at
from tests.comparing import assert_matches_sql, records, run_sql, to_sorted_tuples

ENERGY_TARGETS = ["sum_energy_Wh"]


def arma_covariance(length: int, ar: float, ma: float) -> np.ndarray:
    """Return the covariance matrix of an ARMA(1, 1) process with unit innovation variance."""
    lag1_cov = (1 + ar * ma) * (ar + ma) / (1 - ar**2)
    autocov = [
        (1 + 2 * ar * ma + ma**2) / (1 - ar**2),
        *lag1_cov * ar ** np.arange(length - 1),
    ]
    return np.array(autocov)[np.abs(np.subtract.outer(range(length), range(length)))]


def deviance(values: np.ndarray, ar: float, ma: float) -> float:
    """Return -2 * log-likelihood, up to a constant, with the mean and variance profiled out."""
    cov = arma_covariance(len(values), ar, ma)
    weights = np.linalg.solve(cov, np.ones(len(values)))
    centred = values - weights @ values / weights.sum()
    sum_squares = centred @ np.linalg.solve(cov, centred)
    return len(values) * np.log(sum_squares) + np.linalg.slogdet(cov)[1]


def test_seasonal_model_forecasts_daily_cycle_and_handles_short_series(spark):
    cycle = 10 + 8 * np.sin(2 * np.pi * np.arange(24 * 15) / 24) ** 3
    noisy = cycle[:-24] + simulate_arma(24 * 14, 0, 0, level=0) / 2
    rows = [
        ("a", "b", ts_at(60 * hour), 1, energy, 1.0)
        for hour, energy in enumerate(noisy)
    ]
    rows += [("c", "d", ts_at(0), 1, 6.0, 1.0), ("c", "d", ts_at(125), 1, 3.0, 1.0)]
    rows += [("e", "f", ts_at(0), 1, None, 1.0)]
    rows += [("g", "h", ts_at(60 * hour), 1, 2.0, 1.0) for hour in range(12)]
    rows += [("i", "j", ts_at(60 * hour), 1, cycle[hour], 1.0) for hour in range(26)]
    rows += [("k", "l", ts_at(0), 1, 5.0, 1.0)]
    result = records(
        forecast_next_day(small_table(spark, rows, LINK_SERIES_SCHEMA)).orderBy("step")
    )
    seasonal = [row for row in result if row["src_node"] == "a"]
    assert [row["energy_Wh_hat"] for row in seasonal] == pytest.approx(
        cycle[-24:], abs=1
    )
    assert seasonal[0]["hour_ts"] == ts_at(60 * 24 * 14)
    assert seasonal[0]["holdout_rmse"] < seasonal[0]["naive_rmse"]
    predictions = {
        node: [row["energy_Wh_hat"] for row in result if row["src_node"] == node]
        for node in "cegi"
    }
    assert {row["status"] for row in result} == {"ok"}
    assert (
        len(predictions["c"]) == 24
        and not predictions["e"]
        and predictions["g"] == [2.0] * 24
    )
    assert np.corrcoef(predictions["i"], cycle[26:50])[0, 1] > 0.9


def test_outlier_timestamp_does_not_extend_seasonal_series(spark):
    starts = [datetime(1970, 1, 1), *[ts_at(60 * hour) for hour in range(30)]]
    rows = [("a", "b", start, 1, 1.0 + start.hour, 1.0) for start in starts]
    result = forecast_next_day(small_table(spark, rows, LINK_SERIES_SCHEMA))
    assert to_sorted_tuples(result.where("step = 1"), "hour_ts", "status") == [
        (ts_at(60 * 30), "ok")
    ]


def test_week_long_gaps_count_towards_length_mean_and_naive_rmse(spark):
    hours = [24 * day + hour for day in (0, 8, 16) for hour in range(24)]
    rows = [("a", "b", ts_at(60 * hour), 1, 4.0, 1.0) for hour in hours]
    mean_only_order = ArimaOrder(0, 0, 0)
    result = forecast_next_day(
        small_table(spark, rows, LINK_SERIES_SCHEMA), mean_only_order
    )
    [row] = records(result.where("step = 1"))
    assert row["energy_Wh_hat"] == pytest.approx(4.0 * 3 / 17)
    assert row["naive_rmse"] == pytest.approx(4.0)
    assert (row["n_hours"], row["n_active_hours"], row["n_stray_hours"]) == (
        17 * 24,
        72,
        0,
    )


def test_outlier_timestamps_are_reported_and_do_not_affect_forecast(spark):
    # Synthetic outlier timestamps simulate misconfigured clocks.
    outliers = [datetime(1970, 1, 1), datetime(2099, 1, 1)]
    normal = [ts_at(60 * n) for n in range(60)]
    starts = {"ab": normal, "cd": normal + outliers, "ef": outliers}
    rows = [
        (*link, ts, 1, 1.0 + ts.hour, 1.0) for link in starts for ts in starts[link]
    ]
    result = forecast_next_day(small_table(spark, rows, LINK_SERIES_SCHEMA))
    clean, mixed, outliers_only = records(result.where("step = 1").orderBy("src_node"))
    assert mixed == clean | {"src_node": "c", "dst_node": "d", "n_stray_hours": 2}
    assert (clean["n_hours"], clean["n_stray_hours"]) == (60, 0)
    assert (
        outliers_only["status"],
        outliers_only["n_hours"],
        outliers_only["n_stray_hours"],
    ) == ("ok", 1, 1)


def test_gap_over_one_year_between_active_periods_is_preserved(spark):
    hours = [24 * day + hour for day in (0, 400, 401) for hour in range(24)]
    rows = [("a", "b", ts_at(60 * hour), 1, 4.0, 1.0) for hour in hours]
    result = forecast_next_day(small_table(spark, rows, LINK_SERIES_SCHEMA)).where(
        "step = 1"
    )
    assert to_sorted_tuples(result, "status", "n_hours", "n_stray_hours") == [
        ("ok", 402 * 24, 0)
    ]


def test_arima_fits_same_sample_links_as_ar1_reference(spark, data_dir):
    report = forecasts.arima_training_job(spark, data_dir)
    columns = [*PREDICTION_KEY[:3], "n_fit"]
    expected = to_sorted_tuples(run_sql(forecasts_sql.AR1_FITS, data_dir), *columns)
    assert (
        to_sorted_tuples(
            report.where("status = 'ok' AND abs(ar) < 1 AND mae <= rmse"), *columns
        )
        == expected
    )


def test_sample_backtest_beats_naive_baseline(spark, data_dir):
    result = forecasts.arima_rolling_backtest(spark, data_dir)
    assert_matches_sql(result, forecasts_sql.BACKTEST_FOLDS, data_dir, ["rmse"])
    assert result.agg(F.avg("rmse") < F.avg("naive_rmse")).first()[0]
