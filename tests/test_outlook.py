"""Tests for link inactivity, transfer cost and carbon forecasts, and default models on sample data."""

import math
from inspect import signature

import pytest
from pyspark.sql import functions as F

from joulecast.models.transfer_costs import with_window_splits
from joulecast.operators.coverage import fill_gaps
from joulecast.operators.events import clean_events
from joulecast.operators.series import assign_splits, select_split, series_window
from joulecast.queries import features, forecasts, power
from tests.building import ts_at, make_event, events, make_split_series_df, make_df
from tests.comparing import assert_rows_equal, to_sorted_tuples


@pytest.fixture(scope="module")
def start(spark, data_dir):
    return lambda query: query(spark, data_dir)


def normalized_rmse(predictions_df, *group_cols, actual_col="y", predicted_col="y_hat"):
    """Return each group's RMSE relative to predicting the test mean, the best possible constant."""
    y = F.col(actual_col).cast("double")
    rmse_ratio = F.sqrt(F.avg((y - F.col(predicted_col)) ** 2)) / F.stddev_pop(y)
    return [
        row[-1]
        for row in to_sorted_tuples(predictions_df.groupBy(*group_cols).agg(rmse_ratio))
    ]


@pytest.mark.result(of=power.power_baseline_forecast)
def test_power_baseline_outperforms_constant_prediction(result):
    assert normalized_rmse(result)[0] < 0.7


@pytest.mark.result(of=forecasts.steady_link_day_forecast)
def test_seasonal_model_outperforms_seasonal_naive_forecast(result):
    assert result.filter("status != 'ok'").isEmpty()
    assert result.agg(F.avg("holdout_rmse") < F.avg("naive_rmse")).first()[0]


@pytest.mark.result(of=forecasts.link_carbon_forecast)
def test_carbon_forecast_uses_next_hour_energy_forecast(spark, data_dir, result):
    steps_df = forecasts.arima_next_hour_forecast(spark, data_dir).filter(
        "target = 'sum_energy_Wh'"
    )
    hourly_df = steps_df.groupBy("src_node", "dst_node").agg(
        F.sum(F.greatest("y_hat", F.lit(0.0)))
    )
    assert_rows_equal(
        to_sorted_tuples(result, "src_node", "dst_node", "energy_Wh_hat"),
        to_sorted_tuples(hourly_df),
    )


def test_transfers_inherit_window_splits_from_one_row_per_link(spark, tmp_path):
    series = {"ab": range(40), "cd": range(10), "ef": range(2), "gh": range(1)}
    rows = [
        make_event(
            f"{link}{n}-{offset_minutes}", 5 * n + offset_minutes, link, energy=float(n)
        )
        for link, window_indices in series.items()
        for n in window_indices
        for offset_minutes in (0, 4)
    ]
    transfers_df = with_window_splits(clean_events(events(spark, *rows)), str(tmp_path))
    expected = to_sorted_tuples(
        make_split_series_df(spark, series), "src_node", "sum_energy_Wh", "split"
    )
    assert sorted(
        to_sorted_tuples(transfers_df, "src_node", "energy_Wh", "split")
    ) == sorted(2 * expected)
    assert spark.read.parquet(f"{tmp_path}/*").count() == len(series)
