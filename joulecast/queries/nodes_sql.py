"""DuckDB SQL equivalents of the node catalog and node metrics queries."""

from joulecast.queries.sql_fragments import (
    finite_or_null,
    parse_iso_timestamp,
    to_utc,
    window_start,
)
from joulecast.schemas import STANDARD_METRICS

_STANDARD_METRIC_VALUES = "(VALUES {}) standard (metric, subsystem, unit)".format(
    ", ".join(str((metric, *details)) for metric, details in STANDARD_METRICS.items())
)

CURRENT_NODES = f"""
SELECT node_id, entry_no, coalesce(source_type, 'IoT') AS source_type, site,
    coalesce(country, 'unknown') AS country, coalesce(region, 'unknown') AS region,
    {finite_or_null("geo_location.lat")} AS lat, {finite_or_null("geo_location.lon")} AS lon, subsystems,
    network.latency_ms, network.bandwidth_mbps, coalesce(energy_context.gridAPI, '') AS grid_api,
    coalesce({finite_or_null("energy_context.renewableShare")}, 0) AS renewable_share
FROM node_catalog
WHERE entry_no IN (SELECT max(entry_no) FROM node_catalog GROUP BY node_id)"""

SITE_CODES = """
WITH places AS (
    SELECT entry_no, node_id, coalesce(country, 'unknown') AS country,
        coalesce(region, 'unknown') AS region
    FROM node_catalog)
SELECT entry_no, node_id,
    trim(regexp_replace(lower(region), '[^a-z0-9]+', '-', 'g'), '-') AS region_slug,
    CASE country WHEN 'Netherlands' THEN 'NL' WHEN 'Italy' THEN 'IT' WHEN 'Hungary' THEN 'HU'
        WHEN 'Spain' THEN 'ES' WHEN 'France' THEN 'FR' WHEN 'Germany' THEN 'DE'
        ELSE upper(replace(left(country, 2), 'ß', 'ss')) END AS country_code,
    coalesce(nullif(left(
        regexp_replace(upper(replace(region, 'ß', 'ss')), '[^A-Z0-9]', '', 'g'), 4), ''), 'REGN')
        AS region_code,
    country_code || '-' || region_code AS site_code
FROM places"""

ASSIGNED_NODE_IDS = f"""
WITH numbered AS (
    SELECT entry_no, node_id, coalesce(c.source_type, 'IoT') AS kind, site_code,
        row_number() OVER (PARTITION BY kind ORDER BY entry_no) AS type_no
    FROM node_catalog c JOIN ({SITE_CODES}) USING (entry_no, node_id))
SELECT entry_no, node_id, kind AS source_type, type_no,
    site_code || '-'
        || CASE kind WHEN 'Network' THEN 'NET' WHEN 'Cloud' THEN 'CLD' WHEN 'Grid' THEN 'GRID'
            ELSE 'EDGE' END
        || printf('%02d', type_no) AS assigned_id,
    count(*) OVER (PARTITION BY assigned_id) > 1 AS is_clash
FROM numbered"""

CLEAN_NODE_METRICS = f"""
WITH typed AS (
    SELECT node_id, subsystem, metric, {parse_iso_timestamp("ts")} AS ts, value,
        coalesce(source_type, 'IoT') AS source_type, site, coalesce(unit, '') AS unit,
        interval_ms, coalesce(quality, 'measured') AS quality
    FROM node_metrics WHERE isfinite(value))
SELECT *, count(*) OVER (PARTITION BY node_id, subsystem, metric, ts) AS n_records
FROM typed
WHERE node_id IS NOT NULL AND subsystem IS NOT NULL AND metric IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY node_id, subsystem, metric, ts
    ORDER BY value, source_type, site NULLS LAST, unit, interval_ms NULLS LAST, quality) = 1"""

METRICS_WITH_NODES = f"""
SELECT node_id, subsystem, metric, ts, {finite_or_null("value")} AS value,
    n.entry_no IS NOT NULL AS in_catalog, n.site, coalesce(region, 'unknown') AS region,
    coalesce(country, 'unknown') AS country, coalesce(n.source_type, 'IoT') AS source_type,
    coalesce(grid_api, '') AS grid_api, bandwidth_mbps,
    coalesce(renewable_share, 0) AS renewable_share
FROM node_metrics LEFT JOIN ({CURRENT_NODES}) n USING (node_id)"""

LONG_METRICS_WITHOUT_LABELS = f"""
WITH long AS (
    SELECT * FROM node_readings
    UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(STANDARD_METRICS)})))
SELECT coalesce(source_type, 'IoT') AS source_type, node_id, subsystem, metric,
    strftime({to_utc("ts")}, '%Y-%m-%dT%H:%M:%SZ') AS ts, {finite_or_null("value")} AS value, unit,
    interval_ms, coalesce(region, 'unknown') AS region, coalesce(country, 'unknown') AS country,
    coalesce(grid_api, '') AS grid_api,
    CASE metric WHEN 'power' THEN 8 WHEN 'energy_per_bit_tx_adjusted' THEN 6 ELSE 5 END AS n_labels
FROM long JOIN {_STANDARD_METRIC_VALUES} USING (metric) LEFT JOIN ({CURRENT_NODES}) USING (node_id)
WHERE node_id IS NOT NULL AND long.ts IS NOT NULL"""


def _window_aggregate_sql(metric: str) -> str:
    agg_func = "sum" if metric == "network_energy" else "avg"
    return f"{agg_func}(value) FILTER (metric = '{metric}') AS {metric}"


ALIGNED_NODE_METRICS = f"""
SELECT node_id, {window_start("ts")} AS window_start_ts, count(*) AS n_values,
    {", ".join(map(_window_aggregate_sql, STANDARD_METRICS))}
FROM ({CLEAN_NODE_METRICS}) JOIN {_STANDARD_METRIC_VALUES} USING (subsystem, metric) GROUP BY ALL"""

TICKS = f"""
SELECT source_type, tick_ts, count(*) AS n_records,
    epoch(tick_ts - lag(tick_ts) OVER (PARTITION BY source_type ORDER BY tick_ts)) AS gap_s
FROM (SELECT source_type, {parse_iso_timestamp("ts")} AS tick_ts FROM node_metrics)
WHERE tick_ts IS NOT NULL GROUP BY source_type, tick_ts"""

METRIC_INVENTORY = f"""
SELECT node_id, metric, count(*) AS n_records, count({finite_or_null("value")}) AS n_values,
    sum({finite_or_null("value")}) AS sum_value, coalesce(sum(cardinality(labels)), 0)::BIGINT AS n_labels,
    coalesce(sum(list_sum([length(text) FOR text IN map_values(labels)])), 0)::BIGINT AS label_chars
FROM node_metrics GROUP BY ALL"""

METRIC_VALUES_BY_DAY = f"""
SELECT subsystem, metric, ts::DATE AS date, count(*) AS n_values, avg(value) AS avg_value,
    list_sort(list(value)) AS sorted_values
FROM ({CLEAN_NODE_METRICS}) GROUP BY subsystem, metric, ROLLUP (date)"""
