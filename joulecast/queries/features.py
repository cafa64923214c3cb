"""Per-link time series and feature tables for model training."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joulecast.models.evaluation import compute_series_eligibility
from joulecast.models.node_encoding import design_matrix, node_vocabulary
from joulecast.operators import coverage, series
from joulecast.operators.features import causal_features, input_names
from joulecast.operators.kpis import key_kpis, kpi_match_report
from joulecast.operators.nodes import get_current_nodes
from joulecast.operators.windows import build_link_series
from joulecast.plans.features import build_features, refresh_causal_features
from joulecast.plans.gold import merge_delivery
from joulecast.queries.events import clean_link_events
from joulecast.queries.gold import deliveries, stored_gold
from joulecast.queries.period import END_DAY, FIRST_DAY, MONTH_CLOSE_TS
from joulecast.schemas import ENERGY_TARGET, LINK_TARGET_KEY, LINK_WINDOW_KEY
from joulecast.session import materialize, new_run_dir, scratch_folder
from joulecast.settings import LstmSettings
from joulecast.sources.files import write_json_document
from joulecast.sources.tables import load, overwrite_and_reload, table_path, write_table


def link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy and transfer duration per link and five-minute window."""
    return build_link_series(clean_link_events(spark, data_dir))


def link_series_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each link's five-minute series chronologically into train, val and test."""
    return series.assign_splits(link_targets(spark, data_dir), series.series_window())


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table: gold plus lags, rolling stats, calendar fields, site KPIs and split."""
    gold = stored_gold(spark, data_dir)
    kpis_path = table_path(data_dir, "site_kpis")
    return build_features(spark, gold, new_run_dir(spark, "features"), kpis_path)


def causal_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return features computed only from earlier windows, to avoid target leakage."""
    return overwrite_and_reload(
        causal_features(link_targets(spark, data_dir)), new_run_dir(spark, "features")
    )


def feature_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = MONTH_CLOSE_TS
) -> DataFrame:
    """Refresh the causal features with a second delivery and show each row's split before and after."""
    root = new_run_dir(spark, "refresh")

    def merge_and_refresh(delivery: DataFrame) -> DataFrame:
        changed_links = merge_delivery(delivery, f"{root}/gold", f"{root}/ledger")
        return refresh_causal_features(
            spark, f"{root}/gold", f"{root}/features", links=changed_links
        )

    first_delivery, second_delivery = deliveries(spark, data_dir, cutoff)
    previous_splits = materialize(
        merge_and_refresh(first_delivery).select(
            *LINK_WINDOW_KEY, F.col("split").alias("split_before")
        )
    )
    feature_columns = [
        f"{ENERGY_TARGET}_{suffix}"
        for suffix in ("lag_1", "lag_12", "roll_mean", "roll_std")
    ]
    comparison = merge_and_refresh(second_delivery).join(
        previous_splits, list(LINK_WINDOW_KEY), "left"
    )
    return comparison.select(
        *LINK_WINDOW_KEY,
        ENERGY_TARGET,
        *feature_columns,
        "sum_duration_s_lag_1",
        "split_before",
        "split",
    )


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each link and target has enough data for ARIMA, LSTM and tree models."""
    return compute_series_eligibility(
        series.stack_targets(link_series_splits(spark, data_dir))
    )


def tree_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the causal features as a design matrix and save the feature names and vocabularies."""
    features = causal_feature_table(spark, data_dir)
    root = new_run_dir(spark, "design")
    train = series.select_split(features, "train")
    with scratch_folder(spark) as scratch:
        vocabulary = overwrite_and_reload(
            node_vocabulary(train, scratch), f"{root}/vocabulary"
        )
    input_columns = input_names()
    write_json_document(
        spark,
        f"{root}/features.json",
        {"target": ENERGY_TARGET, "inputs": input_columns},
    )
    return design_matrix(features, ENERGY_TARGET, input_columns, vocabulary)


def sequence_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-link samples of 24 past values and the next value, never crossing a split boundary."""
    stacked = series.stack_targets(link_series_splits(spark, data_dir))
    return series.build_sequence_samples(stacked, LstmSettings.seq_len)


def scale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each link series with a scaler fitted only on its train split, and save the scalers."""
    stacked = series.stack_targets(link_series_splits(spark, data_dir))
    scaled = materialize(series.scale_series(stacked))
    scalers = scaled.select(*LINK_TARGET_KEY, "train_mean", "train_std").distinct()
    write_table(scalers, new_run_dir(spark, "scalers"))
    return scaled


def kpi_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched windows and row fan-out in the site KPI join, per source node."""
    kpis = key_kpis(load(spark, data_dir, "site_kpis"))
    return kpi_match_report(link_targets(spark, data_dir), kpis)


def gap_filled_link_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill each link to a regular five-minute grid and add five-minute, one-hour and one-day lags."""
    return coverage.fill_gaps(link_targets(spark, data_dir))


def link_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between consecutive observed windows of each link."""
    return coverage.find_outage_gaps(link_targets(spark, data_dir))


def link_coverage(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = END_DAY
) -> DataFrame:
    """Return one row per directed intra-site link and day, flagging days with no observations."""
    nodes = materialize(get_current_nodes(load(spark, data_dir, "node_catalog")))
    return coverage.link_coverage(link_targets(spark, data_dir), nodes, start, end)


def site_link_coverage(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = END_DAY
) -> DataFrame:
    """Count active and inactive intra-site links per site and day."""
    nodes = materialize(get_current_nodes(load(spark, data_dir, "node_catalog")))
    return coverage.site_coverage(link_targets(spark, data_dir), nodes, start, end)
