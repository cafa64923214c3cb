"""Expected final output of the streaming jobs, as DuckDB SQL over their full input."""

from joulecast.queries.events_sql import TYPED_EVENTS
from joulecast.queries.gold_sql import GOLD_FROM_FILES, GOLD_WINDOWS
from joulecast.queries.messages_sql import (
    CHECKED_MESSAGES,
    CLEAN_MESSAGES,
    CURRENT_DEVICES,
    DECODED_MESSAGES,
    DEVICE_NAME,
    PUBLISHED_METRICS,
)
from joulecast.queries.nodes_sql import CURRENT_NODES
from joulecast.queries.power_sql import POWER_SERIES
from joulecast.queries.sql_fragments import (
    LINK_WINDOW_SPEC,
    parse_iso_timestamp,
    safe_ratio,
    truthy_json_field,
    window_start,
)

BRIDGED_ENVELOPES = f"""
SELECT message_id,
    {DEVICE_NAME} || ':' || coalesce({truthy_json_field("body", "metric_type")},
        {truthy_json_field("body", "metric")}, 'unknown-metric') AS message_key,
    topic AS provenance_topic,
    if(time_kind = 'absent', epoch_ms(arrived_at)::VARCHAR, time_text) AS ts,
    if(json_type(body, '$.ingest_version') IS NULL, '1', body ->> '$.ingest_version')
        AS ingest_version,
    list_unique(coalesce(json_keys(body), ['raw_payload'])
        || ['provenance', 'ts', 'ingest_version'])::INT AS n_fields
FROM ({DECODED_MESSAGES}) WHERE topic = 'ecc/metrics' OR topic LIKE 'ecc/metrics/%'"""

ROUTED_MESSAGES = f"""
SELECT message_id, route, reason, source_type, site, node_id, subsystem, metric,
    clean.ts, clean.value
FROM ({CHECKED_MESSAGES}) LEFT JOIN ({CLEAN_MESSAGES}) clean USING (message_id)"""

RECONCILED_TOPICS = f"""
WITH sent AS (
    SELECT topic, value, {parse_iso_timestamp("ts")} AS instant,
        regexp_full_match(topic, 'ecc/metrics(/[^/]+){{5}}')
            AND value IS NOT NULL AND instant IS NOT NULL AS is_clean
    FROM ({PUBLISHED_METRICS}))
SELECT topic, count(*) AS n_published, count(*) FILTER (is_clean) AS n_clean,
    n_published - n_clean AS n_dead, sum(value) FILTER (is_clean) AS sum_value,
    min(instant) FILTER (is_clean) AS first_ts, max(instant) FILTER (is_clean) AS last_ts
FROM sent GROUP BY topic"""

ENRICHED_METRICS = f"""
SELECT message_id, node_id, metric, ts, value, coalesce(region, 'unknown') AS region,
    coalesce(renewable_share, 0) AS renewable_share, device_key IS NOT NULL AS is_registered,
    state, firmware
FROM ({CLEAN_MESSAGES}) LEFT JOIN ({CURRENT_NODES}) USING (node_id)
LEFT JOIN ({CURRENT_DEVICES}) ON device_key = node_id"""

METRIC_WINDOWS = f"""
SELECT node_id, subsystem, metric, {window_start("ts")} AS window_start_ts, count(*) AS n_values,
    avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT DISTINCT node_id, subsystem, metric, ts, value FROM ({CLEAN_MESSAGES})) GROUP BY ALL"""

LATEST_METRIC_VALUES = f"""
SELECT DISTINCT ON (node_id, subsystem, metric)
    node_id, subsystem, metric, message_id, site, ts, value
FROM ({CLEAN_MESSAGES}) ORDER BY ts DESC, message_id DESC"""

DEVICE_TABLE = f"SELECT * EXCLUDE (state, firmware) FROM ({CURRENT_DEVICES})"

CLOSED_LINK_WINDOWS = f"""
WITH counted AS (
    SELECT * FROM ({TYPED_EVENTS})
    WHERE src_node <> dst_node AND duration_s > 0
        AND arrived_at BETWEEN start_ts AND start_ts + INTERVAL 2 HOURS
    QUALIFY row_number() OVER (PARTITION BY exec_unit_id, src_node, dst_node, start_ts
        ORDER BY arrived_at, duration_s, energy_Wh NULLS LAST, effective_mb NULLS LAST) = 1)
SELECT src_node, dst_node, {window_start("start_ts")} AS window_start_ts,
    window_start_ts + INTERVAL 5 MINUTES AS window_end_ts, count(*) AS n_events,
    sum(energy_Wh) AS sum_energy_Wh, sum(duration_s) AS sum_duration_s,
    sum(effective_mb) AS sum_effective_mb,
    {safe_ratio("sum_energy_Wh", "sum_effective_mb")} AS energy_Wh_per_effective_mb
FROM counted GROUP BY src_node, dst_node, window_start_ts
HAVING window_end_ts + INTERVAL 2 HOURS <= (SELECT max(start_ts) FROM counted)"""


def _lag_array_sql(target: str) -> str:
    return "[" + ", ".join(f"lag({target}, {k}) OVER link" for k in range(1, 13)) + "]"


LIVE_LINK_FEATURES = f"""
SELECT src_node, dst_node, window_start_ts, sum_energy_Wh, sum_duration_s,
    {_lag_array_sql("sum_energy_Wh")} AS energy_lags, {_lag_array_sql("sum_duration_s")} AS duration_lags,
    avg(sum_energy_Wh) OVER (link ROWS 11 PRECEDING) AS energy_roll_mean,
    stddev_samp(sum_energy_Wh) OVER (link ROWS 11 PRECEDING) AS energy_roll_std,
    hour(window_start_ts)::INT AS hour, (isodow(window_start_ts) - 1)::INT AS dow
FROM ({CLOSED_LINK_WINDOWS}) WINDOW link AS ({LINK_WINDOW_SPEC})"""

UPSERTED_GOLD = f"""
SELECT src_node, dst_node, window_start_ts, date, n_events, sum_energy_Wh, sum_duration_s,
    sum_effective_mb, avg_throughput_mbps
FROM ({GOLD_WINDOWS})"""

DAILY_POWER_BY_FILE = f"""
SELECT source_file, ts::DATE AS date, count(*) AS n_rows, count(target) AS n_targets,
    avg(target) AS avg_target, max(target) AS max_target
FROM ({POWER_SERIES}) GROUP BY ALL"""

COLLECTOR_GOLD = f"""
SELECT src_node, dst_node, window_start_ts, date, n_events, COLUMNS('^(sum|avg)_')
FROM ({GOLD_FROM_FILES})"""
