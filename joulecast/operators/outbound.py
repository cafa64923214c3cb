"""Serialize stored records into broker messages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulecast.functions.json_values import (
    member,
    build_json_object,
    quote_json_string,
    truthy_text_or_null,
)
from joulecast.functions.numbers import finite
from joulecast.functions.text import decimal_as_json, is_non_blank
from joulecast.functions.times import format_timestamp
from joulecast.functions.topics import METRIC_ROOT, build_metric_topic
from joulecast.operators.csv_files import get_value_by_header, join_file_metadata
from joulecast.operators.metrics import RECORD_DEFAULTS
from joulecast.operators.rows import with_json_object


@dataclass(frozen=True)
class MessageKeyConfig:
    """Device and metric fields of a message key, in priority order, and their fallback values."""

    device_fields: tuple[str, ...] = ("device_id", "NodeID")
    unnamed_device: str = "unknown-device"
    metric_fields: tuple[str, ...] = ("metric_type",)
    unnamed_metric: str = "power_w"

    @property
    def fields(self) -> tuple[str, ...]:
        """All fields that a key can be derived from."""
        return (*self.device_fields, *self.metric_fields)

    def key(self, get_field: Callable[[str], Column]) -> Column:
        """Build the ``device:metric`` key; ``get_field`` must yield null for unusable values."""
        device = F.coalesce(
            *map(get_field, self.device_fields), F.lit(self.unnamed_device)
        )
        metric = F.coalesce(
            *map(get_field, self.metric_fields), F.lit(self.unnamed_metric)
        )
        return F.concat_ws(":", device, metric)

    def key_of_object(self, fields: Column) -> Column:
        """Build the message key from a parsed JSON object."""
        return self.key(lambda name: truthy_text_or_null(fields[name]))


BATCH_KEY_CONFIG = MessageKeyConfig()
BRIDGE_KEY_CONFIG = MessageKeyConfig(
    metric_fields=("metric_type", "metric"), unnamed_metric="unknown-metric"
)


def build_ndjson_messages(
    lines: DataFrame, key_config: MessageKeyConfig = BATCH_KEY_CONFIG
) -> DataFrame:
    """Build one message per non-blank line; ``message_value`` is null if not a JSON object."""
    line, fields = F.col("line"), F.col("fields")
    return with_json_object(
        lines.filter(is_non_blank(line)), line, key_config.fields
    ).select(
        "source_file",
        "line_no",
        key_config.key_of_object(fields).alias("message_key"),
        F.when(fields.isNotNull(), F.btrim(line, F.lit(" \t\r"))).alias(
            "message_value"
        ),
    )


def find_first_bad_lines(messages: DataFrame) -> DataFrame:
    """Find each file's first malformed line in ``build_ndjson_messages`` output; null if none."""
    return messages.groupBy("source_file").agg(
        F.min(F.when(F.isnull("message_value"), F.col("line_no"))).alias(
            "first_bad_line_no"
        ),
        F.max("line_no").alias("last_line_no"),
    )


def truncate_at_first_bad_line(messages: DataFrame, bad_lines: DataFrame) -> DataFrame:
    """Truncate each file at its first bad line, since data after a torn write is unreliable."""
    first_bad_line_no = F.col("first_bad_line_no")
    is_before_cutoff = first_bad_line_no.isNull() | (
        F.col("line_no") < first_bad_line_no
    )
    return (
        join_file_metadata(messages, bad_lines)
        .filter(is_before_cutoff)
        .select(messages.columns)
    )


def build_csv_messages(
    rows: DataFrame,
    column_types: DataFrame,
    key_config: MessageKeyConfig = BATCH_KEY_CONFIG,
) -> DataFrame:
    """Build one JSON message per CSV row, writing a file's numeric columns as JSON numbers."""

    def serialize_cell(cell: Column, column_type: Column) -> Column:
        value = F.when(column_type == "string", quote_json_string(cell)).otherwise(
            decimal_as_json(cell)
        )
        return F.coalesce(value, F.lit("null"))

    def get_key_field(name: str) -> Column:
        cell = get_value_by_header(name)
        is_string = get_value_by_header(name, "types") == "string"
        return F.when(is_string | (cell.try_cast("double") != 0), cell)

    members = F.zip_with("header", F.zip_with("cells", "types", serialize_cell), member)
    return join_file_metadata(rows, column_types).select(
        "source_file",
        "line_no",
        key_config.key(get_key_field).alias("message_key"),
        build_json_object(members).alias("message_value"),
    )


def filter_source_type(records: DataFrame, source_type: str | None) -> DataFrame:
    """Filter records by source type, or return all records if none is given."""
    return (
        records.filter(F.col("source_type") == source_type) if source_type else records
    )


def is_publishable() -> Column:
    """Return whether a metric record has a timestamp and all of its topic levels."""
    return build_metric_topic().isNotNull() & F.isnotnull("ts")


def add_metric_topics(records: DataFrame, topic_root: str = METRIC_ROOT) -> DataFrame:
    """Add the ``topic`` that a device would publish each metric record to."""
    return records.withColumn("topic", build_metric_topic(topic_root))


def add_metric_payloads(
    records: DataFrame, send_time: datetime | None = None
) -> DataFrame:
    """Add a compact JSON ``payload`` to each record; ``send_time`` overrides its timestamp."""
    ts = format_timestamp(F.lit(send_time)) if send_time else F.col("ts")
    body = F.struct(
        ts.alias("ts"),
        finite("value").alias("value"),
        F.coalesce("unit", F.lit(RECORD_DEFAULTS["unit"])).alias("unit"),
        F.coalesce("labels", F.create_map().cast("map<string,string>")).alias("labels"),
        "interval_ms",
        F.coalesce("quality", F.lit(RECORD_DEFAULTS["quality"])).alias("quality"),
    )
    return records.withColumn("payload", F.to_json(body, {"ignoreNullFields": "false"}))
