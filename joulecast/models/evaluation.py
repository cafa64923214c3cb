"""Model evaluation: series eligibility, forecast error metrics and champion selection.

Every model family outputs ``y`` and ``y_hat`` columns, so these operators are model-agnostic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joulecast.functions.errors import ERROR_METRICS, build_error_metrics
from joulecast.functions.numbers import finite
from joulecast.operators.series import in_split, split_counts, series_window
from joulecast.schemas import (
    COUNT,
    LINK_KEY,
    LINK_TARGET_KEY,
    NUMBER,
    TEXT,
    WINDOW_START,
    record,
)
from joulecast.session import materialize
from joulecast.settings import LstmSettings

MIN_ARIMA_VALUES = 3
MIN_TREE_ROWS = 10

PREDICTION_KEY = (*LINK_TARGET_KEY, WINDOW_START)
PREDICTION_COLUMNS = (*PREDICTION_KEY, "y", "y_hat")

# Error report columns used in the summary. The link key is null for models fitted on all links.
REPORT_ENTRY_SCHEMA = record(
    **dict.fromkeys(("target", *LINK_KEY), TEXT),
    **dict.fromkeys(ERROR_METRICS, NUMBER),
    n_train=COUNT,
    n_test=COUNT,
)


def is_arima_eligible(n_fit: Column, n_test: Column) -> Column:
    """Check whether a series has enough values to fit and test an ARIMA model."""
    return (n_fit >= MIN_ARIMA_VALUES) & (n_test >= 1)


def is_lstm_eligible(
    n_train_windows: Column, n_test_windows: Column, seq_len: int
) -> Column:
    """Check whether a series is long enough for one training sample and has a test period."""
    return (n_train_windows > seq_len) & (n_test_windows >= 1)


def compute_series_eligibility(
    stacked_df: DataFrame, seq_len: int = LstmSettings.seq_len
) -> DataFrame:
    """Return split counts and model family eligibility flags for each link and target.

    Tree models train on all links at once, so ``trees_ok`` is computed per target.
    """
    n_train = F.col("n_train")
    n_test = F.col("n_test")
    window_counts = [F.count_if(in_split(split)) for split in ("train", "test")]
    counts_df = materialize(
        stacked_df.groupBy(*LINK_TARGET_KEY).agg(
            *split_counts(),
            F.count_if(F.isnull("y")).alias("n_null"),
            is_lstm_eligible(*window_counts, seq_len).alias("lstm_ok"),
        )
    )
    tree_eligibility_df = counts_df.groupBy("target").agg(
        ((F.sum(n_train) >= MIN_TREE_ROWS) & (F.sum(n_test) >= 1)).alias("trees_ok")
    )
    return counts_df.join(F.broadcast(tree_eligibility_df), "target").select(
        *counts_df.drop("lstm_ok").columns,
        is_arima_eligible(n_train + F.col("n_val"), n_test).alias("arima_ok"),
        "lstm_ok",
        "trees_ok",
    )


def align_forecasts(test_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Join each series' k-th test value to its forecast for ``step`` k, ignoring time gaps."""
    numbered_df = test_df.withColumn(
        "step", F.row_number().over(series_window(LINK_TARGET_KEY)).cast("long")
    )
    return numbered_df.join(forecasts_df, [*LINK_TARGET_KEY, "step"])


def compute_forecast_errors(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n_test``, ``mae``, ``rmse`` and ``smape`` per group over the scored rows."""
    scored_df = predictions.dropna(subset=["y", "y_hat"])
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_test"), *build_error_metrics()
    )


def union_model_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables that share a schema, adding each one's name as a leading ``model`` column."""
    tagged_dfs = [
        df.select(F.lit(name).alias("model"), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def summarize_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all error reports, tagged by model name, without ranking or aggregating them."""
    return union_model_tables(
        {name: df.select(REPORT_ENTRY_SCHEMA.names) for name, df in reports.items()}
    )


def filter_common_predictions(
    predictions: DataFrame, keys: Sequence[str], n_models: int
) -> DataFrame:
    """Keep the predictions for keys that all ``n_models`` models have scored.

    Models skip different rows, so their errors are only comparable on this intersection.
    """
    # Catalyst would push a filter placed before the window into the models and run them twice.
    is_scored = (
        F.isnotnull("y") & F.isnotnull("y_hat") & ~F.isnan("y") & ~F.isnan("y_hat")
    )
    model_count = F.count_if(is_scored).over(Window.partitionBy(*keys))
    counted_df = predictions.withColumn("_models", model_count)
    return counted_df.filter(is_scored & (F.col("_models") == n_models)).drop("_models")


def mark_champion(metrics_df: DataFrame, metric: str = "rmse") -> DataFrame:
    """Add ``is_champion`` for the lowest error per target, breaking ties by model name.

    A model with a null or non-finite error is never the champion.
    """
    error = finite(metric)
    rank_window = Window.partitionBy("target").orderBy(error.asc_nulls_last(), "model")
    is_best = (F.row_number().over(rank_window) == 1) & error.isNotNull()
    return metrics_df.withColumn("is_champion", is_best)


def compare_models(
    predictions: DataFrame,
    n_models: int,
    keys: Sequence[str] = PREDICTION_KEY,
    extra_metrics: Sequence[Column] = (),
) -> DataFrame:
    """Compute each model's pooled errors on the common rows and flag each target's champion.

    ``extra_metrics`` are additional aggregates over the same rows, such as a naive forecast's error.
    """
    grouped = filter_common_predictions(predictions, keys, n_models).groupBy(
        "target", "model"
    )
    return mark_champion(
        grouped.agg(
            F.count("*").alias("n_shared"), *extra_metrics, *build_error_metrics()
        )
    )
