"""Per-link baseline, ARIMA and LSTM forecasts, and the workflow that runs all model families."""

from pyspark.sql import DataFrame, SparkSession

from joulecast.models.arima import forecast_ahead, rolling_backtest, search_orders
from joulecast.models.baselines import baseline_predictions, fit_ar1, with_baselines
from joulecast.models.evaluation import PREDICTION_KEY, compute_forecast_errors
from joulecast.models.seasonal import forecast_next_day
from joulecast.operators.events import clean_events
from joulecast.operators.features import link_features
from joulecast.operators.kpis import carbon_forecast, key_kpis
from joulecast.operators.series import stack_non_null_targets
from joulecast.operators.windows import build_link_series, build_link_window_features
from joulecast.plans.forecasts import (
    arima_forecasts,
    lstm_forecasts,
    select_link_champion,
)
from joulecast.plans.outlook import forecast_with_champions
from joulecast.plans.training import train_arima, train_lstm
from joulecast.plans.workflow import run_workflow
from joulecast.queries.events import clean_link_events
from joulecast.queries.features import causal_feature_table, link_series_splits
from joulecast.queries.gold import exported_events
from joulecast.schemas import ENERGY_TARGET, LINK_KEY
from joulecast.session import materialize, new_run_dir, scratch_folder
from joulecast.settings import LstmSettings, WorkflowSettings
from joulecast.sources.json_files import store_report
from joulecast.sources.tables import load, overwrite_and_reload, write_table

WINDOWS_PER_HOUR = 12


def prepare_training_paths(
    spark: SparkSession, data_dir: str, kpis: DataFrame | None = None
) -> list[str]:
    """Write a feature table and return its path, followed by new paths for the models and report."""
    root = new_run_dir(spark, "training")
    gold = build_link_window_features(clean_link_events(spark, data_dir))
    with scratch_folder(spark) as scratch:
        write_table(link_features(gold, kpis, scratch=scratch), f"{root}/features")
    return [f"{root}/{subdir}" for subdir in ("features", "models", "report")]


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors for the last-value, rolling-mean and in-sample-mean baselines."""
    baselines = with_baselines(
        stack_non_null_targets(link_series_splits(spark, data_dir))
    )
    errors = compute_forecast_errors(
        baseline_predictions(baselines), ["model", "target", *LINK_KEY]
    )
    return store_report(errors, new_run_dir(spark, "baseline-errors"))


def ar1_link_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares AR(1) model per link and target, and save it with its test errors."""
    fits = fit_ar1(stack_non_null_targets(link_series_splits(spark, data_dir)))
    return overwrite_and_reload(fits, new_run_dir(spark, "ar1"))


def arima_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an ARIMA(1, 0, 1) model per link and target, and return the error report."""
    return train_arima(spark, *prepare_training_paths(spark, data_dir))


def arima_test_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved ARIMA models' multi-step forecasts alongside the actual test values."""
    root = new_run_dir(spark, "arima")
    output_columns = [
        *PREDICTION_KEY,
        "step",
        "y",
        "y_hat",
        "level",
        "ar",
        "first_forecast",
    ]
    with scratch_folder(spark) as scratch:
        windows = materialize(link_series_splits(spark, data_dir), scratch)
        forecasts = arima_forecasts(windows, f"{root}/models")
        return overwrite_and_reload(
            forecasts.select(output_columns), f"{root}/predictions"
        )


def arima_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each link's energy and transfer duration for the hour after its last window."""
    series = stack_non_null_targets(link_series_splits(spark, data_dir))
    return overwrite_and_reload(
        forecast_ahead(series, WINDOWS_PER_HOUR), new_run_dir(spark, "next-hour")
    )


def link_carbon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each link's emissions for the hour after its last window.

    Uses the latest known carbon intensity of the link's site.
    """
    series = stack_non_null_targets(
        link_series_splits(spark, data_dir), [ENERGY_TARGET]
    )
    with scratch_folder(spark) as scratch:
        energy_forecasts = materialize(
            forecast_ahead(series, WINDOWS_PER_HOUR), scratch
        )
        forecasts = carbon_forecast(
            energy_forecasts, key_kpis(load(spark, data_dir, "site_kpis"))
        )
        return overwrite_and_reload(forecasts, new_run_dir(spark, "carbon-forecast"))


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score twelve ARIMA orders per link on validation-split energy and save the selected orders."""
    series = stack_non_null_targets(
        link_series_splits(spark, data_dir), [ENERGY_TARGET]
    )
    trials = materialize(search_orders(series).drop("target"))
    write_table(
        trials.filter("is_chosen").select(*LINK_KEY, *"pdq"),
        new_run_dir(spark, "orders"),
    )
    return trials


def arima_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each link's hour-ahead energy forecast, refitting at four rolling origins."""
    series = stack_non_null_targets(
        link_series_splits(spark, data_dir), [ENERGY_TARGET]
    )
    return rolling_backtest(series, steps=WINDOWS_PER_HOUR).drop("target")


def _run_next_day_forecast(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    windows = build_link_series(clean_events(load(spark, data_dir, table)))
    with scratch_folder(spark) as scratch:
        return overwrite_and_reload(
            forecast_next_day(windows, scratch=scratch), new_run_dir(spark, "next-day")
        )


def seasonal_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each link's hourly energy for the next day using a model with daily seasonality."""
    return _run_next_day_forecast(spark, data_dir, "link_events")


def steady_link_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day hourly energy for links with scheduled traffic and strong daily seasonality."""
    return _run_next_day_forecast(spark, data_dir, "steady_link_events")


def lstm_training_job(
    spark: SparkSession, data_dir: str, settings: LstmSettings = LstmSettings()
) -> DataFrame:
    """Train and save an LSTM per link and target, and return the losses and test errors."""
    return train_lstm(spark, *prepare_training_paths(spark, data_dir), settings)


def scaled_lstm_forecast(
    spark: SparkSession, data_dir: str, settings: LstmSettings = LstmSettings()
) -> DataFrame:
    """Return one-step test forecasts from LSTMs fit on standardized values and reloaded with their scalers."""
    root = new_run_dir(spark, "lstm")
    with scratch_folder(spark) as scratch:
        windows = materialize(link_series_splits(spark, data_dir), scratch)
        return overwrite_and_reload(
            lstm_forecasts(windows, f"{root}/models", settings), f"{root}/predictions"
        )


def link_model_champion(
    spark: SparkSession, data_dir: str, settings: WorkflowSettings = WorkflowSettings()
) -> DataFrame:
    """Compare ARIMA, tree and LSTM models on their common windows and select a champion per target."""
    features = causal_feature_table(spark, data_dir)
    return select_link_champion(features, new_run_dir(spark, "link-champion"), settings)


def link_champion_forecast_job(
    spark: SparkSession, data_dir: str, settings: WorkflowSettings = WorkflowSettings()
) -> DataFrame:
    """Forecast each link's next window using the saved champion model for each target."""
    features = causal_feature_table(spark, data_dir)
    root = new_run_dir(spark, "link-champion")
    select_link_champion(features, root, settings)
    return forecast_with_champions(features, f"{root}/champions", f"{root}/forecasts")


def forecast_workflow_job(
    spark: SparkSession, data_dir: str, settings: WorkflowSettings = WorkflowSettings()
) -> DataFrame:
    """Run the full pipeline (events, gold, features, three model families) and summarize the errors."""
    events = exported_events(spark, data_dir)
    root = new_run_dir(spark, "workflow")
    return run_workflow(spark, events, root, settings).select(
        "model", "target", *LINK_KEY, "n_test", "mae", "rmse", "smape"
    )
