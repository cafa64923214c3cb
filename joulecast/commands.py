"""CLI jobs. Streaming jobs process the available data and stop unless --every is set."""

from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path
from pkgutil import resolve_name
from typing import Literal

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from joulecast.functions.topics import (
    METRIC_ROOT,
    METRIC_SUBSCRIPTION,
    RAW_BATCH_TOPIC,
    RAW_STREAM_TOPIC,
)
from joulecast.models.trees import TabularModel
from joulecast.operators.devices import get_current_devices
from joulecast.operators.events import clean_events
from joulecast.operators.inbound import ALLOWED_LATENESS_S
from joulecast.operators.nodes import NODE_DEFAULTS, get_current_nodes
from joulecast.operators.validation import Aliases
from joulecast.plans import (
    features,
    forecasts,
    gold,
    ingest,
    outlook,
    power,
    publish,
    retention,
    training,
)
from joulecast.plans.workflow import TRAINERS, run_workflow
from joulecast.schemas import (
    DEVICE_CHANGE_SCHEMA,
    DEVICE_MESSAGE_SCHEMA,
    LANDED_LINK_EVENT_SCHEMA,
    SCORING_REQUEST_SCHEMA,
)
from joulecast.session import materialize, scratch_folder
from joulecast.settings import (
    ArimaOrder,
    FeatureSettings,
    GoldSettings,
    LstmSettings,
    SplitSettings,
    TreeSettings,
    WorkflowSettings,
    apply_overrides,
)
from joulecast.sources.broker import Topic
from joulecast.sources.json_files import (
    CAMEL_CASE_CATALOG,
    read_link_events,
    read_node_catalog,
)
from joulecast.sources.streams import (
    rate_limited_reader,
    read_table_stream,
    read_file_stream,
)
from joulecast.sources.tables import read_table, write_table
from joulecast.streaming import fleet, links, messages
from joulecast.streaming.power import score_request_stream, ingest_power_files
from joulecast.streaming.retraining import RetrainSettings, retrain_and_forecast
from joulecast.streaming.running import StreamRun

COMMANDS: dict[str, Callable[..., None]] = {}

FileFormat = Literal["json", "parquet"]


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI job under its name, with underscores replaced by dashes."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _load_yaml(path: str | None) -> dict:
    return (
        yaml.safe_load(Path(path).read_text(encoding="utf-8")) if path else None
    ) or {}


def _load_workflow_settings(params: str | None) -> WorkflowSettings:
    return apply_overrides(WorkflowSettings(), _load_yaml(params))


def _load_aliases(path: str | None) -> Aliases:
    """Load alias lists by canonical name from a YAML file's top level or its ``aliases`` key."""
    config = _load_yaml(path)
    return config.get("aliases", config)


def _read_input_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    run: StreamRun,
    file_format: str = "parquet",
) -> DataFrame:
    return read_file_stream(spark, path, schema, file_format, run.max_batch_bytes)


@command
def analyse(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> None:
    """Run a built-in query, such as energy.link_carbon_footprint, on a data directory.

    Writes the result to --output as Parquet, or shows the first rows if --output is omitted.
    """
    result_df = resolve_name(f"joulecast.queries.{name}")(spark, data)
    if output:
        write_table(result_df, output)
    else:
        result_df.show()


@command
def build_gold(
    spark: SparkSession,
    events: str,
    output: str,
    settings: GoldSettings,
    mode: Literal["overwrite", "append"] = "overwrite",
) -> None:
    """Build the gold table of link windows from a directory or glob of NDJSON transfer events."""
    gold.build_gold(read_link_events(spark, events), output, settings, mode)


@command
def merge_gold(
    spark: SparkSession,
    events: str,
    output: str,
    ledger: str,
    window: str = GoldSettings.window,
    changed_links: str | None = None,
) -> None:
    """Merge a batch that may contain late or duplicate events into a gold table.

    The affected links are written to --changed-links for use by refresh-features.
    """
    changed_links_df = gold.merge_delivery(
        read_link_events(spark, events), output, ledger, window
    )
    if changed_links:
        write_table(changed_links_df, changed_links)


@command
def compact_ledger(spark: SparkSession, ledger: str, output: str) -> None:
    """Compact a gold table's ledger into fewer files at a new path, dropping superseded rows."""
    gold.compact_ledger(spark, ledger, output)


@command
def roll_up_days(spark: SparkSession, gold_table: str, output: str) -> None:
    """Roll a gold table up to daily energy, volume and efficiency per link."""
    gold.build_daily(spark, gold_table, output)


@command
def build_features(
    spark: SparkSession,
    gold_table: str,
    output: str,
    settings: FeatureSettings,
    shares: SplitSettings,
    kpis: str | None = None,
) -> None:
    """Build the feature table from the gold table and optional site KPIs."""
    features.build_features(spark, gold_table, output, kpis, settings, shares)


@command
def refresh_features(
    spark: SparkSession,
    gold_table: str,
    output: str,
    settings: FeatureSettings,
    shares: SplitSettings,
    changed_links: str | None = None,
) -> None:
    """Create the causal feature table, or refresh it after the gold table changes.

    If the --changed-links output of merge-gold is provided, only those links are read.
    """
    changed_links_df = read_table(spark, changed_links) if changed_links else None
    features.refresh_causal_features(
        spark, gold_table, output, settings, shares, changed_links_df
    )


@command
def train_arima(
    spark: SparkSession, feature_table: str, models: str, report: str, order: ArimaOrder
) -> None:
    """Fit and evaluate one ARIMA model per link and target."""
    training.train_arima(spark, feature_table, models, report, order)


@command
def train_trees(
    spark: SparkSession,
    feature_table: str,
    models: str,
    report: str,
    settings: TreeSettings,
) -> None:
    """Train and evaluate one boosted tree ensemble per target."""
    training.train_trees(spark, feature_table, models, report, settings)


@command
def train_lstm(
    spark: SparkSession,
    feature_table: str,
    models: str,
    report: str,
    settings: LstmSettings,
    scaled: bool = False,
) -> None:
    """Train and evaluate one LSTM per link and target."""
    training.train_lstm(spark, feature_table, models, report, settings, scaled)


@command
def summarize(spark: SparkSession, reports: str, output: str) -> None:
    """Merge the arima, trees and lstm reports in a directory, skipping any that are missing."""
    training.summarize(
        spark, {family: f"{reports}/{family}" for family in TRAINERS}, output
    )


@command
def workflow(
    spark: SparkSession,
    events: str,
    output: str,
    kpis: str | None = None,
    params: str | None = None,
) -> None:
    """Run the full pipeline from events to the error summary, skipping up-to-date stages."""
    run_workflow(spark, events, output, _load_workflow_settings(params), kpis)


@command
def select_link_champion(
    spark: SparkSession, feature_table: str, output: str, params: str | None = None
) -> None:
    """Compare ARIMA, trees and LSTM on a causal feature table and register the champion models."""
    features_df = features.read_features(spark, feature_table)
    forecasts.select_link_champion(
        features_df, output, _load_workflow_settings(params)
    ).show()


@command
def forecast_links(
    spark: SparkSession, feature_table: str, champions: str, output: str
) -> None:
    """Forecast each link's next window using the registered champion model for each target."""
    outlook.forecast_with_champions(
        features.read_features(spark, feature_table), champions, output
    )


@command
def forecast_silence(spark: SparkSession, gold_table: str, output: str) -> None:
    """Train and evaluate a model that predicts link inactivity in the next five minutes."""
    outlook.forecast_silence(gold.read_gold(spark, gold_table), output)


@command
def train_transfer_costs(spark: SparkSession, events: str, output: str) -> None:
    """Train and evaluate models that predict per-transfer energy and duration."""
    outlook.train_transfer_costs(clean_events(read_link_events(spark, events)), output)


@command
def ingest_csv(
    spark: SparkSession, raw: str, clean: str, time_formats: tuple[str, ...] = ()
) -> None:
    """Convert a directory tree of CSV files to time-indexed Parquet and report retained row counts.

    Parses ISO timestamps, epoch milliseconds and any --time-formats, such as 'yyyy/MM/dd HH:mm'.
    """
    counts_df = ingest.ingest_csv_tree(spark, raw, clean, time_formats)
    counts_df.orderBy("source_file").show(truncate=False)
    print(f"The counts of all files are in {clean}/counts.")


@command
def publish_ndjson(
    spark: SparkSession,
    source: str,
    broker: str,
    report: str,
    topic: str = RAW_BATCH_TOPIC,
) -> None:
    """Publish NDJSON records to kafka://host:port or to a directory.

    The report lists the files where publishing stopped at an invalid line.
    """
    publish.publish_ndjson(spark, source, Topic(broker, topic), report)


@command
def publish_csv(
    spark: SparkSession, source: str, broker: str, topic: str = RAW_BATCH_TOPIC
) -> None:
    """Publish the rows of CSV files to kafka://host:port or to a directory."""
    publish.publish_csv(spark, source, Topic(broker, topic))


@command
def publish_metrics(
    spark: SparkSession,
    source: str,
    inbox: str,
    rejected: str,
    topic_root: str = METRIC_ROOT,
    source_type: str = NODE_DEFAULTS["source_type"],
    send_time: datetime | None = None,
) -> None:
    """Write NDJSON node metrics to the inbox as device messages.

    An empty --source-type disables filtering by source type.
    """
    publish.publish_metrics(
        spark, source, inbox, rejected, topic_root, source_type, send_time
    )


@command
def select_power_model(
    spark: SparkSession, raw: str, output: str, params: str | None = None
) -> None:
    """Train three host power models on a directory tree of CSV files and register the best."""
    settings = _load_workflow_settings(params)
    power.select_power_model(spark, raw, output, settings.trees, settings.lstm).show()


@command
def report_power_errors(spark: SparkSession, selection: str) -> None:
    """Report train, validation and test errors for the models produced by select-power-model."""
    power.report_split_errors(spark, selection).orderBy("model", "split").show()


@command
def score_requests(
    spark: SparkSession,
    requests: str,
    champion: str,
    output: str,
    aliases: str | None = None,
) -> None:
    """Score a Parquet table of forecast requests with the registered champion model.

    The --aliases YAML file lists alternative names for the model's features.
    """
    requests_df = read_table(spark, requests, SCORING_REQUEST_SCHEMA)
    power.answer_requests(requests_df, champion, output, _load_aliases(aliases))


@command
def archive_messages(spark: SparkSession, source: str, stores: str) -> None:
    """Append device messages to the raw, clean and dead-letter stores."""
    retention.archive_messages(read_table(spark, source, DEVICE_MESSAGE_SCHEMA), stores)


@command
def expire_messages(
    spark: SparkSession, stores: str, as_of: datetime | None = None
) -> None:
    """Apply each message store's retention policy at the --as-of time, which defaults to now."""
    report_df = retention.expire_messages(spark, stores, as_of or datetime.now(UTC))
    report_df.groupBy("store").sum("n_kept", "n_expired").show()


@command
def stream_bridge(
    spark: SparkSession,
    inbox: str,
    broker: str,
    run: StreamRun,
    subscription: str = METRIC_SUBSCRIPTION,
    topic: str = RAW_STREAM_TOPIC,
) -> None:
    """Forward device messages from a landing directory to a topic as enriched, keyed records."""
    messages_df = _read_input_stream(spark, inbox, DEVICE_MESSAGE_SCHEMA, run)
    messages.bridge_stream(messages_df, Topic(broker, topic), run, subscription)


@command
def stream_routes(
    spark: SparkSession,
    broker: str,
    clean: str,
    dead_letters: str,
    run: StreamRun,
    topic: str = RAW_STREAM_TOPIC,
    topic_root: str = METRIC_ROOT,
) -> None:
    """Route records from stream-bridge to a typed metrics table or a dead-letter table."""
    records_df = Topic(broker, topic).read(
        rate_limited_reader(spark, run.max_batch_bytes)
    )
    messages.route_stream(
        messages.parse_bridged_messages(records_df),
        clean,
        dead_letters,
        run,
        topic_root,
    )


@command
def stream_enriched(
    spark: SparkSession,
    inbox: str,
    catalog: str,
    devices: str,
    output: str,
    run: StreamRun,
    camel_case_catalog: bool = False,
) -> None:
    """Append clean metrics enriched from a JSON node catalog and the stream-devices table."""
    catalog_df = read_node_catalog(
        spark, catalog, CAMEL_CASE_CATALOG if camel_case_catalog else None
    )
    with scratch_folder(spark) as scratch_dir:
        nodes_df = materialize(get_current_nodes(catalog_df), scratch_dir)
        devices_df = materialize(
            get_current_devices(fleet.read_device_table(spark, devices)), scratch_dir
        )
        messages_df = _read_input_stream(spark, inbox, DEVICE_MESSAGE_SCHEMA, run)
        messages.enrich_stream(messages_df, nodes_df, devices_df, output, run)


@command
def stream_metric_windows(
    spark: SparkSession, inbox: str, output: str, readings: str, run: StreamRun
) -> None:
    """Maintain five-minute window statistics per node metric from device messages."""
    messages_df = _read_input_stream(spark, inbox, DEVICE_MESSAGE_SCHEMA, run)
    fleet.maintain_metric_windows(messages_df, output, readings, run)


@command
def stream_latest_values(
    spark: SparkSession, inbox: str, output: str, run: StreamRun
) -> None:
    """Maintain the latest value of each node metric from device messages."""
    fleet.maintain_latest_values(
        _read_input_stream(spark, inbox, DEVICE_MESSAGE_SCHEMA, run), output, run
    )


@command
def stream_devices(
    spark: SparkSession, changes: str, output: str, run: StreamRun
) -> None:
    """Apply upserts and deletes from the device changelog to a table."""
    fleet.maintain_device_table(
        _read_input_stream(spark, changes, DEVICE_CHANGE_SCHEMA, run), output, run
    )


@command
def export_state(
    spark: SparkSession,
    kind: Literal["devices", "latest-values", "metric-windows"],
    table: str,
    output: str,
) -> None:
    """Export the current snapshot of a streaming job's changelog table to plain Parquet."""
    if kind == "devices":
        snapshot_df = fleet.read_device_table(spark, table)
    else:
        open_changelog = (
            fleet.latest_values if kind == "latest-values" else fleet.metric_windows
        )
        snapshot_df = open_changelog(spark, table).read()
    write_table(snapshot_df, output)


@command
def stream_gold(
    spark: SparkSession,
    events: str,
    output: str,
    ledger: str,
    run: StreamRun,
    file_format: FileFormat = "json",
    window: str = GoldSettings.window,
) -> None:
    """Incrementally update a gold table from an event stream, accepting arbitrarily late events."""
    events_df = _read_input_stream(
        spark, events, LANDED_LINK_EVENT_SCHEMA, run, file_format
    )
    links.maintain_gold(events_df, output, ledger, run, window)


@command
def stream_link_windows(
    spark: SparkSession,
    events: str,
    output: str,
    late: str,
    run: StreamRun,
    file_format: FileFormat = "json",
    window: str = GoldSettings.window,
    lateness_s: int = ALLOWED_LATENESS_S,
) -> None:
    """Append each link window once it closes, routing events that are not on time to --late."""
    events_df = _read_input_stream(
        spark, events, LANDED_LINK_EVENT_SCHEMA, run, file_format
    )
    links.append_closed_link_windows(events_df, output, late, run, window, lateness_s)


@command
def stream_link_features(
    spark: SparkSession,
    windows: str,
    output: str,
    run: StreamRun,
    settings: FeatureSettings,
) -> None:
    """Append lag and rolling features for the closed windows emitted by stream-link-windows."""
    closed_windows_df = read_table_stream(spark, windows, links.CLOSED_WINDOW_SCHEMA)
    links.append_live_features(closed_windows_df, output, run, settings)


@command
def stream_retraining(
    spark: SparkSession,
    windows: str,
    output: str,
    run: StreamRun,
    settings: RetrainSettings,
) -> None:
    """Forecast from closed link windows, retraining and replacing the champion as data arrives."""
    retrain_and_forecast(spark, windows, output, run, settings)


@command
def stream_power_files(
    spark: SparkSession, landing: str, output: str, run: StreamRun
) -> None:
    """Ingest new power CSV files from a landing directory tree into the canonical power table."""
    ingest_power_files(spark, landing, output, run)


@command
def stream_requests(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    run: StreamRun,
    file_format: FileFormat = "json",
    aliases: str | None = None,
) -> None:
    """Score forecast requests from a landing directory with a saved tabular power model."""
    requests_df = _read_input_stream(
        spark, requests, SCORING_REQUEST_SCHEMA, run, file_format
    )
    score_request_stream(
        requests_df, TabularModel.load(model), output, run, _load_aliases(aliases)
    )
