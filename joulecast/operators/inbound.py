"""Decode, enrich and route device messages. Row-wise operators also support streaming input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulecast.functions.json_values import (
    extract_object_body,
    parse_json_object,
    json_to_text,
    extract_integer_digits,
    member,
    get_members_except,
    parse_json_number,
    build_json_object,
    quote_json_string,
    extract_raw_value,
)
from joulecast.functions.quantiles import estimate_distinct_count, approx_percentiles
from joulecast.functions.text import strip_invalid_utf8
from joulecast.functions.times import (
    HOUR_S,
    format_timestamp,
    parse_epoch_millis,
    parse_iso_time,
    seconds_between,
    utc_date,
)
from joulecast.functions.topics import (
    CLEAN_TOPIC,
    DEAD_LETTER_TOPIC,
    METRIC_ROOT,
    METRIC_SUBSCRIPTION,
    matches_subscription,
    parse_metric_topic,
    build_metric_topic,
)
from joulecast.operators.outbound import BRIDGE_KEY_CONFIG, MessageKeyConfig
from joulecast.operators.rows import (
    evaluate_once,
    aggregate_with_total,
    with_json_object,
)
from joulecast.schemas import CLEAN_MESSAGE_SCHEMA, DEAD_LETTER_SCHEMA, TOPIC_LEVELS

INGEST_VERSION = 1
ENVELOPE_FIELDS = ("provenance", "ts", "ingest_version")
ALLOWED_LATENESS_S = 2 * HOUR_S


def filter_topics(
    messages: DataFrame, subscription: str = METRIC_SUBSCRIPTION
) -> DataFrame:
    """Return the messages whose topic matches a wildcard subscription."""
    return messages.filter(matches_subscription(F.col("topic"), subscription))


def decode_payloads(
    messages: DataFrame, field_names: Sequence[str] = ENVELOPE_FIELDS
) -> DataFrame:
    """Parse the requested payload fields into ``fields``; null if not a UTF-8 JSON object."""
    return with_json_object(
        messages, F.try_validate_utf8(F.col("payload").cast("string")), field_names
    )


def enrich_envelope(decoded: DataFrame) -> DataFrame:
    """Add ``message_value``: the payload enriched with provenance, timestamp and ingest version.

    A payload that is not a JSON object is wrapped as ``raw_payload``. The topic is always recorded;
    the timestamp and version are added only if their keys are absent. Values sent by the device
    keep their original JSON text.
    """
    payload_text = F.col("payload").cast("string")
    fields = F.col("fields")
    provenance = fields["provenance"]
    payload_members = (
        F.when(
            fields.isNull(),
            F.array(
                member(
                    "raw_payload", quote_json_string(strip_invalid_utf8(payload_text))
                )
            ),
        )
        .when(provenance.isNull(), F.array(extract_object_body(payload_text)))
        .otherwise(get_members_except(payload_text, "provenance"))
    )
    provenance_members = F.when(
        parse_json_object(provenance).isNotNull(),
        get_members_except(extract_raw_value(payload_text, "provenance"), "topic"),
    )

    def member_if_absent(name: str, value: Column) -> Column:
        return F.when(fields[name].isNull(), member(name, value.cast("string")))

    envelope = build_json_object(
        payload_members,
        member(
            "provenance",
            build_json_object(
                provenance_members, member("topic", quote_json_string(F.col("topic")))
            ),
        ),
        member_if_absent("ts", F.unix_millis("arrived_at")),
        member_if_absent("ingest_version", F.lit(INGEST_VERSION)),
    )
    return decoded.withColumn("message_value", envelope)


def bridge_messages(
    messages: DataFrame,
    subscription: str = METRIC_SUBSCRIPTION,
    key_config: MessageKeyConfig = BRIDGE_KEY_CONFIG,
) -> DataFrame:
    """Decode, enrich and key the subscribed messages. Malformed payloads never raise an error."""
    subscribed = filter_topics(messages, subscription)
    enriched = enrich_envelope(
        decode_payloads(subscribed, [*ENVELOPE_FIELDS, *key_config.fields])
    )
    key = key_config.key_of_object(F.col("fields"))
    return enriched.select("message_id", key.alias("message_key"), "message_value")


def _with_payload_time(decoded: DataFrame) -> DataFrame:
    """Add ``time_kind`` and ``ts``, using the arrival time if the payload has no ``ts`` key."""
    raw_ts = F.col("fields")["ts"]
    parsed = evaluate_once(
        decoded.withColumns(
            {"_text": json_to_text(raw_ts), "_digits": extract_integer_digits(raw_ts)}
        ),
        _iso=parse_iso_time(F.col("_text")),
        _epoch=parse_epoch_millis(F.col("_digits")),
    )
    time_kind = (
        F.when(raw_ts.isNull(), "absent")
        .when(F.isnotnull("_iso"), "iso")
        .when(F.isnotnull("_epoch"), "epoch_ms")
        .otherwise("unreadable")
    )
    ts = F.when(raw_ts.isNull(), F.col("arrived_at")).otherwise(
        F.coalesce("_iso", "_epoch")
    )
    return parsed.select(*decoded.columns, time_kind.alias("time_kind"), ts.alias("ts"))


def parse_message_times(messages: DataFrame) -> DataFrame:
    """Return each JSON payload's time format, parsed timestamp and canonical UTC strings."""
    decoded = decode_payloads(messages, ["ts"]).filter(F.isnotnull("fields"))
    return _with_payload_time(decoded).select(
        "message_id",
        "time_kind",
        "ts",
        format_timestamp("ts").alias("ts_seconds"),
        format_timestamp("ts", micros=True).alias("ts_micros"),
    )


def route_messages(messages: DataFrame, topic_root: str = METRIC_ROOT) -> DataFrame:
    """Add ``route``, plus a ``reason`` for dead letters or typed metric columns for clean rows."""
    parsed = evaluate_once(
        _with_payload_time(decode_payloads(messages, ["ts", "value"])),
        levels=parse_metric_topic(F.col("topic"), topic_root),
        value=parse_json_number(F.col("fields")["value"]),
    )
    reason = (
        F.when(F.isnull("levels"), "bad_topic")
        .when(F.isnull("fields"), "bad_payload")
        .when(F.isnull("value"), "bad_value")
        .when(F.isnull("ts"), "bad_time")
    )
    is_clean = F.isnull("reason")
    metric_cols = {
        name: F.col("levels")[index] for index, name in enumerate(TOPIC_LEVELS)
    }
    metric_cols |= {"ts": F.col("ts"), "value": F.col("value")}
    return parsed.withColumn("reason", reason).select(
        *messages.columns,
        F.when(is_clean, CLEAN_TOPIC).otherwise(DEAD_LETTER_TOPIC).alias("route"),
        "reason",
        *[F.when(is_clean, column).alias(name) for name, column in metric_cols.items()],
    )


def strip_clean_payloads(routed: DataFrame) -> DataFrame:
    """Null out the topic and payload of clean messages to save storage; dead letters keep both."""
    is_dead_letter = F.isnotnull("reason")
    return routed.withColumns(
        {name: F.when(is_dead_letter, F.col(name)) for name in ("topic", "payload")}
    )


def select_clean_messages(routed: DataFrame) -> DataFrame:
    """Return the routed messages that passed validation, as typed metrics."""
    return routed.filter(F.isnull("reason")).select(CLEAN_MESSAGE_SCHEMA.names)


def select_dead_letters(routed: DataFrame) -> DataFrame:
    """Return the rejected messages with their original topic and payload bytes."""
    return routed.filter(F.isnotnull("reason")).select(DEAD_LETTER_SCHEMA.names)


def summarize_subscription_traffic(
    messages: DataFrame, subscriptions: Sequence[str]
) -> DataFrame:
    """Count messages and bytes per subscription and topic, matching each distinct topic once."""
    topic_stats = messages.groupBy("topic").agg(
        F.count("*").alias("n_messages"),
        F.sum(F.length("payload")).alias("payload_bytes"),
    )
    matched = [
        F.when(matches_subscription(F.col("topic"), pattern), pattern)
        for pattern in subscriptions
    ]
    return topic_stats.select(
        F.explode(F.array_compact(F.array(*matched))).alias("subscription"), "*"
    )


def summarize_delivery_health(
    clean_messages: DataFrame, lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Summarize nodes, topics and delays per arrival date; the grand total has a null date."""
    arrivals = clean_messages.withColumns(
        {
            "arrival_date": utc_date("arrived_at"),
            "delay_s": seconds_between("ts", "arrived_at"),
        }
    )
    return aggregate_with_total(
        arrivals,
        "arrival_date",
        F.count("node_id").alias("n_messages"),
        F.count_if(F.col("delay_s") > lateness_s).alias("n_late"),
        estimate_distinct_count("node_id").alias("approx_nodes"),
        estimate_distinct_count(build_metric_topic()).alias("approx_topics"),
        *approx_percentiles("delay_s", p50_delay_s=0.5, p99_delay_s=0.99),
    )


def reconcile_topics(
    published: DataFrame,
    clean_messages: DataFrame,
    dead_letters: DataFrame,
    topic_root: str = METRIC_ROOT,
) -> DataFrame:
    """Reconcile published message counts with the clean and dead-letter tables, per topic."""
    published_counts = published.groupBy("topic").agg(F.count("*").alias("n_published"))
    ingested = clean_messages.select(
        build_metric_topic(topic_root).alias("topic"), "ts", "value"
    ).unionByName(dead_letters.select("topic", "reason"), allowMissingColumns=True)
    ingested_stats = ingested.groupBy("topic").agg(
        F.count("value").alias("n_clean"),
        F.count("reason").alias("n_dead"),
        F.sum("value").alias("sum_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return published_counts.join(ingested_stats, "topic", "full").fillna(
        0, ["n_published", "n_clean", "n_dead"]
    )
