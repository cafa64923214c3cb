"""Message publishing jobs and batch queries over the message log and device changelog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joulecast.functions.json_values import parse_json_object, is_number
from joulecast.functions.topics import RAW_BATCH_TOPIC
from joulecast.operators import inbound
from joulecast.operators.devices import get_current_devices
from joulecast.operators.rows import allow_duplicate_json_keys
from joulecast.plans.publish import publish_csv, publish_metrics, publish_ndjson
from joulecast.plans.retention import archive_messages, expire_messages
from joulecast.queries.events import restore_archived_files
from joulecast.queries.period import RETENTION_RUN_TS
from joulecast.schemas import DEVICE_MESSAGE_SCHEMA, NODE_METRIC_SCHEMA
from joulecast.session import new_run_dir
from joulecast.sources.broker import Topic, header
from joulecast.sources.json_files import write_ndjson
from joulecast.sources.tables import load, read_table, overwrite_and_reload

SUBSCRIPTIONS = (
    "ecc/metrics/#",
    "ecc/metrics/IoT/+/+/cpu/+",
    "+/metrics/+/+/+/wifi/#",
    "ecc/status/+",
    "ecc/+",
)


def read_parsed_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read a topic's records, decoding the key and value as strings and parsing the JSON ``body``."""
    allow_duplicate_json_keys(spark)
    string_columns = {
        f"message_{field}": F.col(field).cast("string") for field in ("key", "value")
    }
    records = topic.read(spark.read).withColumns(string_columns)
    return records.withColumns(
        {
            "body": F.parse_json("message_value"),
            "n_fields": F.size(F.array_distinct(F.json_object_keys("message_value"))),
        }
    )


def _read_published_lines(spark: SparkSession, topic: Topic) -> DataFrame:
    return read_parsed_topic(spark, topic).select(
        header("source_file").alias("source_file"),
        header("line_no").cast("long").alias("line_no"),
        "topic",
        "message_key",
        "message_value",
        "n_fields",
        "body",
    )


def ndjson_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each gateway file up to its first malformed line and read back the raw batch topic."""
    root = new_run_dir(spark, "publish")
    topic = Topic(f"{root}/broker", RAW_BATCH_TOPIC)
    publish_ndjson(
        spark,
        restore_archived_files(spark, data_dir, "record_lines"),
        topic,
        f"{root}/stopped",
    )
    return _read_published_lines(spark, topic).drop("body")


def csv_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each CSV row as a keyed JSON message and read back the raw batch topic."""
    topic = Topic(new_run_dir(spark, "broker"), RAW_BATCH_TOPIC)
    publish_csv(spark, restore_archived_files(spark, data_dir, "csv_lines"), topic)
    n_numeric_fields = F.size(
        F.filter(F.map_values(parse_json_object(F.col("body"))), is_number)
    )
    return (
        _read_published_lines(spark, topic)
        .withColumn("n_numbers", n_numeric_fields)
        .drop("body")
    )


def publish_metrics_to_inbox(spark: SparkSession, data_dir: str) -> str:
    """Publish the IoT metrics as device messages to a new inbox directory and return its path."""
    root = new_run_dir(spark, "publish")
    write_ndjson(load(spark, data_dir, "node_metrics"), f"{root}/records")
    publish_metrics(spark, f"{root}/records", f"{root}/inbox", f"{root}/rejected")
    return f"{root}/inbox"


def metric_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the IoT metrics and return the messages with their parsed payload fields."""
    messages = read_table(
        spark, publish_metrics_to_inbox(spark, data_dir), DEVICE_MESSAGE_SCHEMA
    )
    payload = F.col("payload").cast("string")
    return messages.withColumn("body", F.from_json(payload, NODE_METRIC_SCHEMA)).select(
        "topic",
        payload.alias("payload"),
        "body.ts",
        "body.value",
        "body.unit",
        F.size("body.labels").alias("n_labels"),
        "body.interval_ms",
        "body.quality",
    )


def normalize_message_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the mixed time formats in device payloads to a timestamp and canonical UTC strings."""
    return inbound.parse_message_times(load(spark, data_dir, "broker_messages"))


def topic_subscription_match(
    spark: SparkSession, data_dir: str, subscriptions: tuple[str, ...] = SUBSCRIPTIONS
) -> DataFrame:
    """Summarize the topics and traffic matched by each wildcard subscription."""
    return inbound.summarize_subscription_traffic(
        load(spark, data_dir, "broker_messages"), subscriptions
    )


def message_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily node and topic counts and delivery delays, for sizing streams and allowed lateness."""
    routed = inbound.route_messages(load(spark, data_dir, "broker_messages"))
    return inbound.summarize_delivery_health(inbound.select_clean_messages(routed))


def device_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog, applying tombstones, and write the current device table."""
    devices = get_current_devices(load(spark, data_dir, "device_changes"))
    return overwrite_and_reload(devices, new_run_dir(spark, "devices"))


def apply_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = RETENTION_RUN_TS
) -> DataFrame:
    """Apply retention to the raw, clean and dead-letter stores and return daily kept and expired counts."""
    root = new_run_dir(spark, "stores")
    archive_messages(load(spark, data_dir, "broker_messages"), root)
    return expire_messages(spark, root, as_of)
