"""Host power queries: CSV ingestion, hourly features, model training and request scoring."""

from pyspark.sql import DataFrame, SparkSession

from joulecast.models.power_lstm import SequenceModel, fit_sequence_model
from joulecast.models.power_trees import (
    BASELINE_TREE_SETTINGS,
    HOURLY_PREDICTION_SCHEMA,
    REQUEST_FEATURES,
    fit_baseline,
    fit_power_trees,
    predict_test_hours,
)
from joulecast.models.scoring import align_features, score_sequences, score_tabular
from joulecast.models.trees import TabularModel
from joulecast.operators.csv_files import (
    parse_csv_headers,
    parse_csv_rows,
    compute_ingest_counts,
    normalize_time_column,
)
from joulecast.operators.power import (
    build_hourly_features,
    build_hourly_windows,
    build_power_file_reports,
    build_power_series,
)
from joulecast.operators.series import select_split
from joulecast.plans.ingest import ingest_csv_tree, read_clean_tree
from joulecast.plans.power import (
    answer_requests,
    champion_path,
    report_split_errors,
    select_power_model,
)
from joulecast.queries.events import restore_archived_files
from joulecast.session import materialize, new_run_dir, scratch_folder
from joulecast.settings import LstmSettings, TreeSettings
from joulecast.sources.json_files import store_report
from joulecast.sources.tables import empty_table, load, overwrite_and_reload


def csv_tree_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV files and return one row per file and timestamp, with its remaining cells."""
    clean_root = new_run_dir(spark, "clean-csv")
    ingest_csv_tree(
        spark, restore_archived_files(spark, data_dir, "csv_lines"), clean_root
    )
    return read_clean_tree(spark, clean_root).select(
        "source_file", "ts", "time_column", "cells"
    )


def csv_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows read, dropped and kept per CSV file, plus a total row with a null file name."""
    lines_df = load(spark, data_dir, "csv_lines")
    headers_df = parse_csv_headers(lines_df)
    return compute_ingest_counts(
        normalize_time_column(parse_csv_rows(lines_df, headers_df)), headers_df
    )


def canonical_power_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize power files with differing headers into a single typed table."""
    return build_power_series(load(spark, data_dir, "csv_lines"))


def validate_power_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a per-file report of missing columns, type and range issues, and aliases."""
    reports_df = build_power_file_reports(load(spark, data_dir, "csv_lines"))
    return store_report(reports_df, new_run_dir(spark, "power-validation"))


def power_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return hourly power and load per file, with the lags used in scoring requests."""
    features_df = build_hourly_features(canonical_power_series(spark, data_dir))
    return overwrite_and_reload(features_df, new_run_dir(spark, "power-features"))


def power_sequence_windows(
    spark: SparkSession, data_dir: str, seq_len: int = LstmSettings.seq_len
) -> DataFrame:
    """Pair each hour's power with the lookback window used as input to the sequence model."""
    return build_hourly_windows(
        build_hourly_features(canonical_power_series(spark, data_dir)), seq_len
    )


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each request's feature map to the feature order of the tabular power models."""
    aligned_df = align_features(
        load(spark, data_dir, "scoring_requests"), REQUEST_FEATURES
    )
    return aligned_df.select("request_id", "aligned", "n_padded", "n_dropped")


def save_and_reload_model(spark: SparkSession, model: TabularModel) -> TabularModel:
    """Save a model and reload it the way a separate process would."""
    path = new_run_dir(spark, "power-model")
    model.save(path)
    return TabularModel.load(path)


def power_baseline_forecast(
    spark: SparkSession, data_dir: str, settings: TreeSettings = BASELINE_TREE_SETTINGS
) -> DataFrame:
    """Train and save the baseline, then predict each test hour as a benchmark for other models."""
    features_df = power_lag_features(spark, data_dir)
    if features_df.isEmpty():
        return empty_table(spark, HOURLY_PREDICTION_SCHEMA)
    return predict_test_hours(
        save_and_reload_model(spark, fit_baseline(features_df, settings)), features_df
    )


def score_tabular_requests(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train and save the boosted tree model, then score each request's feature map."""
    model = save_and_reload_model(
        spark, fit_power_trees(power_lag_features(spark, data_dir), settings)
    )
    scored_df = score_tabular(load(spark, data_dir, "scoring_requests"), model)
    return scored_df.select("request_id", "power_forecast", "error")


def score_sequence_requests(
    spark: SparkSession, data_dir: str, settings: LstmSettings = LstmSettings()
) -> DataFrame:
    """Train and save the LSTM, then score each request's input window."""
    windows_df = power_sequence_windows(spark, data_dir, settings.seq_len)
    path = new_run_dir(spark, "power-model")
    with scratch_folder(spark) as scratch_dir:
        train_df = materialize(select_split(windows_df, "train"), scratch_dir)
        fit_sequence_model(train_df, settings).save(spark, path)
    requests_df = load(spark, data_dir, "scoring_requests")
    scored_df = score_sequences(requests_df, SequenceModel.load(spark, path))
    return scored_df.select("request_id", "power_forecast", "error")


def power_model_selection_job(
    spark: SparkSession, data_dir: str, **settings: TreeSettings | LstmSettings
) -> DataFrame:
    """Train baseline, tree and LSTM models from the raw CSVs and compare them on the same hours."""
    raw_root = restore_archived_files(spark, data_dir, "csv_lines")
    return select_power_model(
        spark, raw_root, new_run_dir(spark, "power-selection"), **settings
    )


def power_model_split_errors(
    spark: SparkSession, data_dir: str, **settings: TreeSettings | LstmSettings
) -> DataFrame:
    """Report train, val and test errors for the three saved power models to detect overfitting."""
    output_dir = new_run_dir(spark, "power-selection")
    select_power_model(
        spark,
        restore_archived_files(spark, data_dir, "csv_lines"),
        output_dir,
        **settings,
    )
    return report_split_errors(spark, output_dir)


def champion_scoring_job(
    spark: SparkSession, data_dir: str, **settings: TreeSettings | LstmSettings
) -> DataFrame:
    """Run model selection and score every request with the registered champion model."""
    output_dir = new_run_dir(spark, "power-selection")
    select_power_model(
        spark,
        restore_archived_files(spark, data_dir, "csv_lines"),
        output_dir,
        **settings,
    )
    requests_df = load(spark, data_dir, "scoring_requests")
    return answer_requests(
        requests_df, champion_path(output_dir), f"{output_dir}/answers"
    )
