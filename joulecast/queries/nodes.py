"""Queries over the node catalog and node metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joulecast.functions.numbers import finite
from joulecast.operators import metrics, nodes
from joulecast.schemas import METRIC_SERIES_KEY, NODE_METRIC_SCHEMA
from joulecast.session import new_run_dir
from joulecast.sources.json_files import (
    read_ndjson,
    read_node_catalog,
    write_ndjson,
    write_node_catalog,
)
from joulecast.sources.tables import load


def load_current_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest catalog entry for each node."""
    return nodes.get_current_nodes(load(spark, data_dir, "node_catalog"))


def node_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the catalog through indented JSON and return the latest flattened row per node."""
    path = new_run_dir(spark, "catalog")
    write_node_catalog(load(spark, data_dir, "node_catalog"), path)
    return nodes.get_current_nodes(read_node_catalog(spark, path))


def site_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the topic-safe region slug and country, region and site codes per catalog entry."""
    return nodes.add_site_codes(load(spark, data_dir, "node_catalog")).select(
        "entry_no", "node_id", "region_slug", "country_code", "region_code", "site_code"
    )


def assign_node_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each catalog entry a standard ID from its site, type and per-type sequence number."""
    return nodes.assign_node_ids(load(spark, data_dir, "node_catalog"))


def clean_node_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid records and deduplicate to one value per node, metric and timestamp."""
    return metrics.clean_metrics(load(spark, data_dir, "node_metrics"))


def enrich_metrics_with_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw metrics with the node's location, type, grid and bandwidth from the catalog."""
    raw_df = load(spark, data_dir, "node_metrics")
    metrics_df = raw_df.select(*METRIC_SERIES_KEY, "ts", finite("value").alias("value"))
    return nodes.enrich_with_nodes(metrics_df, load_current_nodes(spark, data_dir))


def readings_to_long_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each wide node reading into nine long-format records with units and labels."""
    readings_df = load(spark, data_dir, "node_readings")
    long_df = metrics.to_long_metrics(readings_df, load_current_nodes(spark, data_dir))
    return long_df.withColumn("n_labels", F.size("labels"))


def aligned_node_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample metrics to five-minute windows, with one wide row per node and window."""
    return metrics.align_metrics(clean_node_metrics(spark, data_dir))


def tick_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and gap since the previous tick per source type and timestamp."""
    return metrics.summarize_ticks(load(spark, data_dir, "node_metrics"))


def export_metrics_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all metrics as NDJSON, read them back and compute record counts and checksums."""
    path = new_run_dir(spark, "metrics")
    write_ndjson(load(spark, data_dir, "node_metrics"), path)
    return metrics.compute_record_checksums(
        read_ndjson(spark, path, NODE_METRIC_SCHEMA)
    )


def metric_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide quantiles per metric and day, plus an overall row with a null date."""
    return metrics.compute_value_quantiles(clean_node_metrics(spark, data_dir))
