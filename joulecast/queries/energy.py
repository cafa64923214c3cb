"""Energy, carbon and efficiency queries: estimates, calibration and reports."""

from pyspark.sql import DataFrame, SparkSession

from joulecast.operators import calibration, estimates, link_reports
from joulecast.operators.kpis import carbon_footprint, key_kpis
from joulecast.operators.metrics import compute_site_energy
from joulecast.queries.events import clean_link_events
from joulecast.queries.features import link_targets
from joulecast.queries.nodes import clean_node_metrics, load_current_nodes
from joulecast.session import new_run_dir
from joulecast.sources.tables import load, overwrite_and_reload


def estimate_cpu_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CPU power from utilisation for each reading and compare it with measured power."""
    return estimates.estimate_cpu_power(load(spark, data_dir, "node_readings"))


def estimate_network_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each node's radio throughput and energy and compare them with reported values."""
    return estimates.estimate_network_energy(clean_node_metrics(spark, data_dir))


def estimate_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each transfer's duration and delivered MB and compare them with measured values."""
    return estimates.estimate_transfer(clean_link_events(spark, data_dir))


def estimate_link_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transfer energy from link conditions and profile and compare with measured energy."""
    profiles_df = load(spark, data_dir, "link_profiles")
    return estimates.estimate_link_energy(
        clean_link_events(spark, data_dir), profiles_df
    )


def calibrate_cpu_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear CPU power model per node, to replace the default coefficients."""
    coefficients_df = calibration.calibrate_cpu_power(
        load(spark, data_dir, "node_readings")
    )
    return overwrite_and_reload(coefficients_df, new_run_dir(spark, "cpu-calibration"))


def calibrate_link_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each link's send and receive power biases and return them with the configured values."""
    profiles_df = load(spark, data_dir, "link_profiles")
    return calibration.calibrate_link_biases(
        clean_link_events(spark, data_dir), profiles_df
    )


def diurnal_link_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's quality metrics by hour of day, with the assumed congestion curve."""
    return link_reports.compute_diurnal_profile(clean_link_events(spark, data_dir))


def link_quality_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail quantiles of throughput, jitter, packet loss and energy per link."""
    return link_reports.compute_quality_quantiles(clean_link_events(spark, data_dir))


def least_efficient_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten links with the highest energy per delivered megabyte for each day."""
    return link_reports.rank_least_efficient_links(clean_link_events(spark, data_dir))


def node_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily send and receive energy per node, including the renewable portion."""
    return link_reports.compute_energy_balance(
        clean_link_events(spark, data_dir), load_current_nodes(spark, data_dir)
    )


def link_carbon_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily emissions per link from the source site's PUE and grid carbon intensity."""
    kpis_df = key_kpis(load(spark, data_dir, "site_kpis"))
    return carbon_footprint(link_targets(spark, data_dir), kpis_df)


def site_energy_renewable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily CPU and network energy per site, including the renewable portion."""
    return compute_site_energy(
        clean_node_metrics(spark, data_dir), load_current_nodes(spark, data_dir)
    )
