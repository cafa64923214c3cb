"""Train models on raw power exports, register the champion and use it to score requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joulecast.functions.errors import build_error_metrics, rmse
from joulecast.models.evaluation import compare_models, union_model_tables
from joulecast.models.link_trees import target_summary
from joulecast.models.power_lstm import SequenceModel, fit_sequence_model
from joulecast.models.power_trees import (
    BASELINE_TREE_SETTINGS,
    fit_baseline,
    fit_power_trees,
    predict_hours,
)
from joulecast.models.registry import read_champion, register_champions
from joulecast.models.scoring import (
    SEQUENCE_MODEL_TYPE,
    TABULAR_MODEL_TYPES,
    resolve_aliases,
    score_with_champion,
)
from joulecast.models.trees import TabularModel
from joulecast.operators.power import (
    HOST_HOUR_KEY,
    HOURLY_LAGS,
    POWER_COLUMNS,
    build_hourly_features,
    build_hourly_windows,
    build_power_series,
)
from joulecast.operators.series import SPLITS, select_split
from joulecast.operators.validation import Aliases, ColumnRule, build_validation_report
from joulecast.plans.ingest import read_csv_lines
from joulecast.session import run_concurrently, materialize, scratch_folder
from joulecast.settings import LstmSettings, TreeSettings
from joulecast.sources.files import exists
from joulecast.sources.json_files import store_report, write_ndjson
from joulecast.sources.tables import empty_table, read_table, overwrite_and_reload

POWER_TARGET = "host_power_w"

FEATURE_RULES = (
    *(replace(rule, name=column) for column, rule in POWER_COLUMNS.items()),
    *map(ColumnRule, HOURLY_LAGS),
)
MODEL_COMPARISON_SCHEMA = (
    "model string, n_shared bigint, mean_rmse double, mae double, rmse double, smape double, "
    "is_champion boolean"
)
SPLIT_ERRORS_SCHEMA = (
    "model string, split string, n_rows bigint, mean_rmse double, mae double, rmse double, "
    "smape double"
)


def champion_path(output: str) -> str:
    """Return the path where ``select_power_model`` registers the champion model."""
    return f"{output}/models/champion"


def _mean_baseline_rmse() -> Column:
    return rmse(predicted="flat").alias("mean_rmse")


def _predict_with_stored_models(
    spark: SparkSession, output: str, *splits: str
) -> DataFrame:
    """Score the hours that have a full input window with each saved model.

    The ``flat`` column holds the training mean as a constant baseline prediction.
    """
    features_df = read_table(spark, f"{output}/features")
    windows_df = select_split(read_table(spark, f"{output}/windows"), *splits)
    hours_df = select_split(features_df, *splits).join(
        windows_df, list(HOST_HOUR_KEY), "left_semi"
    )
    predictions = {
        name: predict_hours(
            TabularModel.load(f"{output}/models/{name}"), hours_df
        ).drop("n_imputed")
        for name in TABULAR_MODEL_TYPES
    }
    lstm_model = SequenceModel.load(spark, f"{output}/models/{SEQUENCE_MODEL_TYPE}")
    y = F.col("label").alias("y")
    y_hat = lstm_model.predict(F.col("window_values")).alias("y_hat")
    predictions[SEQUENCE_MODEL_TYPE] = windows_df.select(
        *HOST_HOUR_KEY, "split", y, y_hat
    )
    mean_baseline = F.lit(target_summary(features_df, "target").train_mean)
    return union_model_tables(predictions).withColumn("flat", mean_baseline)


def select_power_model(
    spark: SparkSession,
    raw_root: str,
    output: str,
    trees: TreeSettings = TreeSettings(),
    lstm: LstmSettings = LstmSettings(),
    baseline: TreeSettings = BASELINE_TREE_SETTINGS,
) -> DataFrame:
    """Train a baseline, boosted trees and an LSTM on CSV exports and register the best model.

    Returns the model comparison on the test hours that have a full input window. It is empty if
    the train or test split has no such hours. Writes ``features``, ``windows``, ``models`` and
    ``reports`` under ``output``.
    """
    with scratch_folder(spark) as scratch_dir:
        series_df = build_power_series(read_csv_lines(spark, raw_root, scratch_dir))
        features_df = overwrite_and_reload(
            build_hourly_features(series_df), f"{output}/features"
        )
    write_ndjson(
        build_validation_report(features_df, FEATURE_RULES),
        f"{output}/reports/validation",
    )
    windows_df = overwrite_and_reload(
        build_hourly_windows(features_df, lstm.seq_len), f"{output}/windows"
    )
    label_summary = target_summary(windows_df, "label")
    if not (label_summary.n_train and label_summary.n_test):
        return empty_table(spark, MODEL_COMPARISON_SCHEMA)
    models_dir = f"{output}/models"
    train_df = select_split(windows_df, "train")
    trainers = [
        lambda: fit_baseline(features_df, baseline).save(f"{models_dir}/baseline"),
        lambda: fit_power_trees(features_df, trees).save(f"{models_dir}/trees"),
        lambda: fit_sequence_model(train_df, lstm).save(spark, f"{models_dir}/lstm"),
    ]
    run_concurrently(spark, trainers)

    predictions_df = _predict_with_stored_models(spark, output, "test").withColumn(
        "target", F.lit(POWER_TARGET)
    )
    comparison_df = materialize(
        compare_models(
            predictions_df, len(trainers), HOST_HOUR_KEY, [_mean_baseline_rmse()]
        )
    )
    for name in (*TABULAR_MODEL_TYPES, SEQUENCE_MODEL_TYPE):
        write_ndjson(
            comparison_df.filter(F.col("model") == name), f"{output}/reports/{name}"
        )
    register_champions(
        comparison_df, champion_path(output), F.concat(F.lit(f"{models_dir}/"), "model")
    )
    return comparison_df.drop("target")


def report_split_errors(spark: SparkSession, output: str) -> DataFrame:
    """Compute train, val and test error metrics for the models saved by ``select_power_model``.

    A much lower error on train than on the other splits indicates overfitting. The report is also
    written to ``reports/split_errors``; it is empty if no models were trained.
    """
    errors_df = empty_table(spark, SPLIT_ERRORS_SCHEMA)
    if exists(spark, champion_path(output)):
        grouped = _predict_with_stored_models(spark, output, *SPLITS).groupBy(
            "model", "split"
        )
        errors_df = grouped.agg(
            F.count("*").alias("n_rows"), _mean_baseline_rmse(), *build_error_metrics()
        )
    return store_report(errors_df, f"{output}/reports/split_errors")


def answer_requests(
    requests_df: DataFrame,
    champion_record_path: str,
    responses_path: str,
    aliases: Aliases | None = None,
) -> DataFrame:
    """Score requests using only the saved champion record and model; write and return the results.

    Without ``aliases``, feature names must match the model's exactly.
    """
    champion = read_champion(
        requests_df.sparkSession, champion_record_path, POWER_TARGET
    )
    responses_df = score_with_champion(
        resolve_aliases(requests_df, aliases or {}), champion
    ).select(
        "request_id",
        F.isnotnull("features").alias("has_features"),
        F.isnotnull("window_values").alias("has_window"),
        "model_type",
        "power_forecast",
        "error",
    )
    return overwrite_and_reload(responses_df, responses_path)
