"""Tabular models of hourly host power."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulecast.models.trees import TabularModel
from joulecast.operators.power import (
    HOST_HOUR_KEY,
    HOURLY_LAGS,
    LOAD_COLUMNS,
    POWER_COLUMNS,
)
from joulecast.operators.series import select_split
from joulecast.settings import TreeSettings

BASELINE_TREE_SETTINGS = TreeSettings(n_trees=24, max_depth=4, learning_rate=0.15)
HOURLY_PREDICTION_SCHEMA = (
    "source_file string, hour_ts timestamp, n_imputed int, y double, y_hat double"
)

_REQUEST_NAME_BY_COLUMN = {
    column: POWER_COLUMNS[column].name for column in LOAD_COLUMNS
}

# Model features in input order, using the names from scoring requests.
REQUEST_FEATURES = (*_REQUEST_NAME_BY_COLUMN.values(), *HOURLY_LAGS)


def _fit(features_df: DataFrame, settings: TreeSettings, impute: bool) -> TabularModel:
    train_df = select_split(features_df, "train").withColumnsRenamed(
        _REQUEST_NAME_BY_COLUMN
    )
    if train_df.isEmpty():
        raise ValueError("There is no hourly power row to train on.")
    return TabularModel.fit(
        train_df, "target", REQUEST_FEATURES, HOST_HOUR_KEY, settings, impute
    )


def fit_baseline(
    features_df: DataFrame, settings: TreeSettings = BASELINE_TREE_SETTINGS
) -> TabularModel:
    """Fit a small ensemble with median imputation as the baseline for other models."""
    return _fit(features_df, settings, impute=True)


def fit_power_trees(
    features_df: DataFrame, settings: TreeSettings = TreeSettings()
) -> TabularModel:
    """Fit the full-size ensemble, filling missing features with 0."""
    return _fit(features_df, settings, impute=False)


def predict_hours(model: TabularModel, features_df: DataFrame) -> DataFrame:
    """Return actual and predicted power per host and hour, with the split and imputation count."""
    hourly_df = features_df.withColumnsRenamed(
        {**_REQUEST_NAME_BY_COLUMN, "target": "y"}
    )
    n_missing = sum(F.isnull(name).cast("int") for name in REQUEST_FEATURES)
    predictions = model.predict(hourly_df.withColumn("n_imputed", n_missing))
    return predictions.select(*HOST_HOUR_KEY, "split", "n_imputed", "y", "y_hat")


def predict_test_hours(model: TabularModel, features_df: DataFrame) -> DataFrame:
    """Run ``predict_hours`` on the test split."""
    return predict_hours(model, select_split(features_df, "test")).drop("split")
