"""Backfills of the streaming jobs from historical data.

Each query replays its input table in several batches and runs the job after each one, so the job
stops and resumes from its checkpoint. The query then returns the job's final output.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joulecast.functions.times import utc_date
from joulecast.functions.topics import CLEAN_TOPIC, DEAD_LETTER_TOPIC, RAW_STREAM_TOPIC
from joulecast.models.power_trees import BASELINE_TREE_SETTINGS, fit_baseline
from joulecast.operators.inbound import reconcile_topics
from joulecast.operators.power import POWER_SERIES_SCHEMA
from joulecast.queries.gold import GOLD_TOTALS
from joulecast.queries.messages import (
    read_parsed_topic,
    device_table_compaction,
    publish_metrics_to_inbox,
)
from joulecast.queries.nodes import load_current_nodes
from joulecast.queries.power import power_lag_features, save_and_reload_model
from joulecast.schemas import (
    CLEAN_MESSAGE_SCHEMA,
    DEAD_LETTER_SCHEMA,
    DEVICE_MESSAGE_SCHEMA,
    GOLD_SCHEMA,
    LINK_EVENT_SCHEMA,
    LINK_WINDOW_KEY,
    TOPIC_LEVELS,
)
from joulecast.session import materialize, new_run_dir
from joulecast.settings import TreeSettings
from joulecast.sources.broker import Topic, header
from joulecast.sources.streams import (
    rate_limited_reader,
    read_table_stream,
    replay_table,
    replay_files,
    read_file_stream,
)
from joulecast.sources.tables import load, read_or_empty, read_table
from joulecast.streaming.fleet import (
    latest_values,
    maintain_device_table,
    maintain_latest_values,
    maintain_metric_windows,
    metric_windows,
    read_device_table,
)
from joulecast.streaming.links import (
    CLOSED_WINDOW_SCHEMA,
    LIVE_FEATURES_SCHEMA,
    append_live_features,
    append_closed_link_windows,
    maintain_gold,
)
from joulecast.streaming.messages import (
    ENRICHED_METRIC_SCHEMA,
    bridge_stream,
    parse_bridged_messages,
    enrich_stream,
    route_stream,
)
from joulecast.streaming.power import (
    SCORING_RESPONSE_SCHEMA,
    score_request_stream,
    ingest_power_files,
)
from joulecast.streaming.retraining import LIVE_FORECAST_SCHEMA, retrain_and_forecast
from joulecast.streaming.running import StreamRun

# The column that defines arrival order for each table.
_ARRIVAL_ORDER_COLUMNS = {
    "link_events": "arrived_at",
    "broker_messages": "arrived_at",
    "device_changes": "change_offset",
    "scoring_requests": "received_at",
}


def _create_stream_run(spark: SparkSession) -> tuple[str, StreamRun]:
    root = new_run_dir(spark, "stream")
    return root, StreamRun(f"{root}/checkpoints")


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, deliveries: int = 2
) -> Iterator[DataFrame]:
    landing_dir = new_run_dir(spark, "landing")
    return replay_table(
        load(spark, data_dir, table),
        landing_dir,
        _ARRIVAL_ORDER_COLUMNS[table],
        deliveries,
    )


def _read_routed_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    clean_df = read_or_empty(spark, f"{root}/clean", CLEAN_MESSAGE_SCHEMA)
    return clean_df, read_or_empty(spark, f"{root}/dead", DEAD_LETTER_SCHEMA)


def bridge_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge subscribed messages to the raw stream topic and return them with envelope fields."""
    root, run = _create_stream_run(spark)
    topic = Topic(f"{root}/broker", RAW_STREAM_TOPIC)
    for messages_df in _replay_table(spark, data_dir, "broker_messages"):
        bridge_stream(messages_df, topic, run)
    envelope_cols = [
        F.variant_get("body", f"$.{path}", "string").alias(path.replace(".", "_"))
        for path in ("provenance.topic", "raw_payload", "ts", "ingest_version")
    ]
    return read_parsed_topic(spark, topic).select(
        header("message_id").cast("long").alias("message_id"),
        "message_key",
        "message_value",
        *envelope_cols,
        "n_fields",
    )


def route_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to the clean or dead-letter table, returning routes and rejection reasons."""
    root, run = _create_stream_run(spark)
    for messages_df in _replay_table(spark, data_dir, "broker_messages"):
        route_stream(messages_df, f"{root}/clean", f"{root}/dead", run)
    clean_df, dead_letter_df = _read_routed_tables(spark, root)
    routed_df = clean_df.withColumn("route", F.lit(CLEAN_TOPIC)).unionByName(
        dead_letter_df.withColumn("route", F.lit(DEAD_LETTER_TOPIC)),
        allowMissingColumns=True,
    )
    return routed_df.select(
        "message_id", "route", "reason", *TOPIC_LEVELS, "ts", "value"
    )


def metrics_publish_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, bridge and route metrics, then reconcile published and routed records per topic."""
    root, run = _create_stream_run(spark)
    inbox = publish_metrics_to_inbox(spark, data_dir)
    topic = Topic(f"{root}/broker", RAW_STREAM_TOPIC)
    bridge_stream(read_file_stream(spark, inbox, DEVICE_MESSAGE_SCHEMA), topic, run)
    bridged_df = parse_bridged_messages(topic.read(rate_limited_reader(spark)))
    route_stream(bridged_df, f"{root}/clean", f"{root}/dead", run)
    return reconcile_topics(
        read_table(spark, inbox, DEVICE_MESSAGE_SCHEMA),
        *_read_routed_tables(spark, root),
    )


def stream_enrich_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean metrics with node region, renewable share and device state."""
    root, run = _create_stream_run(spark)
    nodes_df = materialize(load_current_nodes(spark, data_dir))
    devices_df = device_table_compaction(spark, data_dir)
    for messages_df in _replay_table(spark, data_dir, "broker_messages"):
        enrich_stream(messages_df, nodes_df, devices_df, f"{root}/metrics", run)
    return read_or_empty(spark, f"{root}/metrics", ENRICHED_METRIC_SCHEMA)


def stream_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute statistics per node metric, keeping late data and dropping duplicates."""
    root, run = _create_stream_run(spark)
    for messages_df in _replay_table(spark, data_dir, "broker_messages"):
        maintain_metric_windows(messages_df, f"{root}/windows", f"{root}/readings", run)
    return metric_windows(spark, f"{root}/windows").read()


def stream_latest_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each node metric as a snapshot of the current fleet state."""
    root, run = _create_stream_run(spark)
    for messages_df in _replay_table(spark, data_dir, "broker_messages"):
        maintain_latest_values(messages_df, f"{root}/latest", run)
    return latest_values(spark, f"{root}/latest").read()


def stream_device_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the changelog batch by batch and return the resulting device table."""
    root, run = _create_stream_run(spark)
    for changes_df in _replay_table(spark, data_dir, "device_changes", deliveries=3):
        maintain_device_table(changes_df, f"{root}/devices", run)
    return read_device_table(spark, f"{root}/devices")


def stream_link_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute link windows that have closed after two hours of allowed lateness."""
    root, run = _create_stream_run(spark)
    for events_df in _replay_table(spark, data_dir, "link_events"):
        append_closed_link_windows(events_df, f"{root}/windows", f"{root}/late", run)
    return read_or_empty(spark, f"{root}/windows", CLOSED_WINDOW_SCHEMA).drop("date")


def stream_link_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag features and rolling statistics for each closed link window."""
    root, run = _create_stream_run(spark)
    for events_df in _replay_table(spark, data_dir, "link_events"):
        append_closed_link_windows(events_df, f"{root}/windows", f"{root}/late", run)
        closed_windows_df = read_table_stream(
            spark, f"{root}/windows", CLOSED_WINDOW_SCHEMA
        )
        append_live_features(closed_windows_df, f"{root}/features", run)
    return read_or_empty(spark, f"{root}/features", LIVE_FEATURES_SCHEMA)


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every batch into the gold table, regardless of event lateness, and return it."""
    root, run = _create_stream_run(spark)
    for events_df in _replay_table(spark, data_dir, "link_events", deliveries=3):
        maintain_gold(events_df, f"{root}/gold", f"{root}/ledger", run)
    return read_or_empty(spark, f"{root}/gold", GOLD_SCHEMA).select(
        *GOLD_TOTALS, "avg_throughput_mbps"
    )


def stream_collector_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update five-minute link windows as raw collector files arrive."""
    root, run = _create_stream_run(spark)
    for landing_dir in replay_files(
        load(spark, data_dir, "event_lines"), f"{root}/landing", 3
    ):
        events_df = read_file_stream(spark, landing_dir, LINK_EVENT_SCHEMA, "json")
        maintain_gold(events_df, f"{root}/gold", f"{root}/ledger", run)
    measure_cols = [
        name for name in GOLD_SCHEMA.names if name.startswith(("sum_", "avg_"))
    ]
    gold_df = read_or_empty(spark, f"{root}/gold", GOLD_SCHEMA)
    return gold_df.select(*LINK_WINDOW_KEY, "date", "n_events", *measure_cols)


def stream_retrain_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each closed window with the current champion model, which retraining may replace.

    ``version`` is the batch in which that champion was trained, or -1 before the first promotion.
    """
    root, run = _create_stream_run(spark)
    for events_df in _replay_table(spark, data_dir, "link_events", deliveries=3):
        append_closed_link_windows(events_df, f"{root}/windows", f"{root}/late", run)
        retrain_and_forecast(spark, f"{root}/windows", root, run)
    return read_or_empty(spark, f"{root}/forecasts", LIVE_FORECAST_SCHEMA)


def stream_power_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive and return row counts and power stats per file and day."""
    root, run = _create_stream_run(spark)
    for landing_dir in replay_files(
        load(spark, data_dir, "csv_lines"), f"{root}/landing", 3
    ):
        ingest_power_files(spark, landing_dir, f"{root}/power", run)
    return (
        read_or_empty(spark, f"{root}/power", POWER_SERIES_SCHEMA)
        .groupBy("source_file", utc_date("ts").alias("date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count("target").alias("n_targets"),
            F.avg("target").alias("avg_target"),
            F.max("target").alias("max_target"),
        )
    )


def stream_score_requests(
    spark: SparkSession, data_dir: str, settings: TreeSettings = BASELINE_TREE_SETTINGS
) -> DataFrame:
    """Train and save the baseline host power model, then score each streamed request."""
    root, run = _create_stream_run(spark)
    model = save_and_reload_model(
        spark, fit_baseline(power_lag_features(spark, data_dir), settings)
    )
    for requests_df in _replay_table(spark, data_dir, "scoring_requests"):
        score_request_stream(requests_df, model, f"{root}/answers", run)
    return read_or_empty(spark, f"{root}/answers", SCORING_RESPONSE_SCHEMA)
