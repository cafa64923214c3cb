"""Queries over raw and cleaned transfer events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joulecast.operators.events import clean_events, count_id_collision_losses
from joulecast.operators.validation import LINK_EVENT_RULES, build_validation_report
from joulecast.plans.gold import quarantine_rejects
from joulecast.session import new_run_dir
from joulecast.sources.json_files import read_link_events, store_report
from joulecast.sources.lines import write_files
from joulecast.sources.tables import load


def restore_archived_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Restore the text files archived in a table of lines to a new directory and return its path."""
    root = new_run_dir(spark, table)
    write_files(load(spark, data_dir, table), root)
    return root


def _flatten_energy_results(events: DataFrame) -> DataFrame:
    return events.select("*", "energy_results.*").drop("energy_results")


def read_link_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collector files as flat rows, with nulls for malformed lines and mistyped fields."""
    root = restore_archived_files(spark, data_dir, "event_lines")
    return _flatten_energy_results(read_link_events(spark, root, root))


def clean_link_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed events deduplicated by ID, excluding self-links and zero-duration transfers."""
    return clean_events(load(spark, data_dir, "link_events"))


def event_rejection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cleaning outcomes by source node and write rejected rows to a quarantine table."""
    return quarantine_rejects(
        load(spark, data_dir, "link_events"), new_run_dir(spark, "quarantine")
    )


def shared_id_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events lost per link by deduplicating on ID alone instead of on ID and link."""
    return count_id_collision_losses(load(spark, data_dir, "link_events"))


def validate_link_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON validation report and return per-column missing, mistyped and out-of-range counts."""
    report = build_validation_report(
        _flatten_energy_results(load(spark, data_dir, "link_events")), LINK_EVENT_RULES
    )
    return store_report(report, new_run_dir(spark, "event-validation")).select(
        F.inline("columns")
    )
