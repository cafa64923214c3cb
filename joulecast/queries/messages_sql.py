"""DuckDB SQL equivalents of the message and device queries.

Serialized JSON columns whose formatting can vary are omitted.
"""

from joulecast.queries.period import RETENTION_RUN_TS
from joulecast.queries.power_sql import CSV_ROWS, is_decimal
from joulecast.queries.sql_fragments import (
    finite_or_null,
    parse_iso_timestamp,
    parse_json_object,
    truthy_json_field,
    to_utc,
)
from joulecast.schemas import TOPIC_LEVELS

DEVICE_NAME = f"""coalesce({truthy_json_field("body", "device_id")}, {truthy_json_field("body", "NodeID")},
    'unknown-device')"""

PUBLISHED_RECORDS = rf"""
SELECT source_file, line_no, 'metrics.raw.batch' AS topic,
    {DEVICE_NAME} || ':' || coalesce({truthy_json_field("body", "metric_type")}, 'power_w')
        AS message_key,
    len(json_keys(body))::INT AS n_fields
FROM (SELECT *, {parse_json_object("line")} AS body FROM record_lines WHERE regexp_matches(line, '\S'))
QUALIFY bool_and(body IS NOT NULL) OVER (PARTITION BY source_file ORDER BY line_no)"""

PUBLISHED_CSV_ROWS = f"""
WITH fields AS (
    SELECT *, bool_and({is_decimal("text")}) OVER (PARTITION BY source_file, name) AS is_number,
        CASE WHEN NOT is_number OR try_cast(text AS DOUBLE) <> 0 THEN text END AS usable
    FROM (
        SELECT source_file, line_no, unnest(header) AS name, unnest(cells) AS text
        FROM ({CSV_ROWS})))
SELECT source_file, line_no, 'metrics.raw.batch' AS topic,
    coalesce(max(usable) FILTER (name = 'device_id'), max(usable) FILTER (name = 'NodeID'),
        'unknown-device')
        || ':' || coalesce(max(usable) FILTER (name = 'metric_type'), 'power_w') AS message_key,
    count(*)::INT AS n_fields, (count(text) FILTER (is_number))::INT AS n_numbers
FROM fields GROUP BY source_file, line_no"""

PUBLISHED_METRICS = f"""
SELECT 'ecc/metrics/' || {" || '/' || ".join(TOPIC_LEVELS)} AS topic, ts,
    {finite_or_null("value")} AS value, coalesce(unit, '') AS unit,
    coalesce(cardinality(labels), 0)::INT AS n_labels, interval_ms,
    coalesce(quality, 'measured') AS quality
FROM node_metrics WHERE source_type = 'IoT' AND topic IS NOT NULL AND ts IS NOT NULL"""

DECODED_MESSAGES = rf"""
SELECT *, CASE
        WHEN time_type IS NULL THEN 'absent'
        WHEN time_type = 'VARCHAR' AND {parse_iso_timestamp("time_text")} IS NOT NULL THEN 'iso'
        WHEN time_type = 'UBIGINT' AND length(time_text) = 13 THEN 'epoch_ms'
        ELSE 'unreadable' END AS time_kind,
    CASE time_kind WHEN 'absent' THEN arrived_at WHEN 'iso' THEN {parse_iso_timestamp("time_text")}
        WHEN 'epoch_ms' THEN epoch_ms(time_text::BIGINT) END AS ts
FROM (
    SELECT message_id, topic, {to_utc("arrived_at")} AS arrived_at,
        {parse_json_object("try(decode(payload))")} AS body,
        json_type(body, '$.ts') AS time_type, body ->> '$.ts' AS time_text
    FROM broker_messages)"""

MESSAGE_TIMES = f"""
SELECT message_id, time_kind, ts, strftime(ts, '%Y-%m-%dT%H:%M:%SZ') AS ts_seconds,
    strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ') AS ts_micros
FROM ({DECODED_MESSAGES}) WHERE body IS NOT NULL"""

CHECKED_MESSAGES = f"""
SELECT *, string_split(topic, '/') AS levels,
    CASE WHEN json_type(body, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN {finite_or_null("(body ->> '$.value')::DOUBLE")} END AS value,
    CASE WHEN NOT regexp_full_match(topic, 'ecc/metrics(/[^/]+){{5}}') THEN 'bad_topic'
        WHEN body IS NULL THEN 'bad_payload' WHEN value IS NULL THEN 'bad_value'
        WHEN ts IS NULL THEN 'bad_time' END AS reason,
    if(reason IS NULL, 'metrics.clean', 'errors.dlq') AS route
FROM ({DECODED_MESSAGES})"""

CLEAN_MESSAGES = f"""
SELECT message_id, topic, arrived_at, ts, value,
    {", ".join(f"levels[{index}] AS {name}" for index, name in enumerate(TOPIC_LEVELS, start=3))}
FROM ({CHECKED_MESSAGES}) WHERE reason IS NULL"""

DELIVERY_DELAYS = f"""
SELECT arrived_at::DATE AS arrival_date, count(*) AS n_messages,
    count(*) FILTER (delay > 7200) AS n_late, count(DISTINCT node_id) AS n_nodes,
    count(DISTINCT topic) AS n_topics, list_sort(list(delay)) AS sorted_values
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS delay FROM ({CLEAN_MESSAGES}))
GROUP BY ROLLUP (arrival_date)"""

SUBSCRIPTION_TRAFFIC = """
WITH candidates AS (
    SELECT topic, payload, unnest(['ecc/metrics/#', 'ecc/metrics/IoT/+/+/cpu/+',
        '+/metrics/+/+/+/wifi/#', 'ecc/status/+', 'ecc/+']) AS subscription
    FROM broker_messages),
levels AS (
    SELECT *, string_split(topic, '/') AS given,
        [level FOR level IN string_split(subscription, '/') IF level <> '#'] AS wanted
    FROM candidates)
SELECT subscription, topic, count(*) AS n_messages,
    sum(octet_length(payload))::BIGINT AS payload_bytes
FROM levels
WHERE if(subscription LIKE '%#', len(given) >= len(wanted), len(given) = len(wanted))
    AND list_bool_and([wanted[i] IN ('+', given[i]) FOR i IN generate_series(1, len(wanted))])
GROUP BY ALL"""

CURRENT_DEVICES = f"""
SELECT device_key, change_offset, {to_utc("changed_at")} AS changed_at, body,
    CASE WHEN json_type(fields, '$.state') = 'VARCHAR' THEN fields ->> '$.state' END AS state,
    CASE WHEN json_type(fields, '$.firmware') = 'VARCHAR' THEN fields ->> '$.firmware' END
        AS firmware
FROM (SELECT *, {parse_json_object("body")} AS fields FROM device_changes)
WHERE body IS NOT NULL
    AND change_offset IN (SELECT max(change_offset) FROM device_changes GROUP BY device_key)"""

RETAINED_MESSAGES = f"""
WITH stored AS (
    SELECT arrived_at, unnest(['metrics.raw.stream', route]) AS store,
        unnest([7, if(reason IS NULL, 45, 30)]) AS kept_days
    FROM ({CHECKED_MESSAGES}))
SELECT store, arrived_at::DATE AS arrival_date,
    count(*) FILTER (arrived_at + to_days(kept_days) >= TIMESTAMP '{RETENTION_RUN_TS:%F %T}')
        AS n_kept,
    count(*) - n_kept AS n_expired
FROM stored GROUP BY store, arrival_date"""
