"""DuckDB SQL reference implementations of the energy queries."""

from joulecast.queries.events_sql import CLEAN_LINK_EVENTS
from joulecast.queries.features_sql import KEYED_KPIS, LINK_TARGETS
from joulecast.queries.nodes_sql import CLEAN_NODE_METRICS, CURRENT_NODES
from joulecast.queries.sql_fragments import finite_or_null, snap_to_zero, to_utc

_CONGESTION = "0.15 + 0.85 * (sin(2 * pi() * (hour(start_ts) - 15) / 24) + 1) / 2"
_CLAMPED_UTILISATION = (
    "CASE WHEN isfinite(utilisation) THEN least(greatest(utilisation, 0), 100) END"
)

CPU_POWER_ESTIMATES = f"""
SELECT node_id, ts, {_CLAMPED_UTILISATION} AS utilisation_clamped,
    0.021 * utilisation_clamped + 0.45 AS est_power_w,
    {finite_or_null("power")} - est_power_w AS residual_w,
    1 + 0.15 * sin(2 * pi() * (hour(ts) + minute(ts) / 60) / 24) AS cpu_factor
FROM (SELECT * REPLACE ({to_utc("ts")} AS ts) FROM node_readings)
WHERE node_id IS NOT NULL AND ts IS NOT NULL"""

NETWORK_ENERGY_ESTIMATES = f"""
WITH instants AS (
    SELECT node_id, ts, map(list(metric), list(value)) AS v,
        max(interval_ms) FILTER (metric = 'throughput_observed') / 1000 AS elapsed
    FROM ({CLEAN_NODE_METRICS}) WHERE subsystem = 'wifi' GROUP BY node_id, ts)
SELECT node_id, ts, v['channel_capacity'] * v['link_load'] AS est_throughput_mbps,
    v['throughput_observed'] - est_throughput_mbps AS throughput_residual_mbps,
    v['energy_per_bit_tx_adjusted'] * v['throughput_observed'] * 1e6 / 8 * elapsed AS est_energy_j,
    v['network_energy'] - est_energy_j AS energy_residual_j
FROM instants"""

TRANSFER_ESTIMATES = f"""
SELECT exec_unit_id, src_node, dst_node, start_ts,
    8 * data_amount_mb / if(throughput_mbps < 0.08, 0.08, throughput_mbps) AS est_duration_s,
    {snap_to_zero("duration_s - est_duration_s")} AS duration_residual_s,
    CASE WHEN remaining < 0 THEN 0 WHEN remaining > data_amount_mb THEN data_amount_mb
        ELSE remaining END AS est_effective_mb,
    {snap_to_zero("effective_mb - est_effective_mb")} AS effective_residual_mb
FROM (
    SELECT *, data_amount_mb * (1 - packet_loss_percent / 100) AS remaining
    FROM ({CLEAN_LINK_EVENTS}))"""

_UNBIASED_ENERGY = f"""
SELECT *, {_CONGESTION} AS congestion,
    duration_s / 3600 * (1 + 0.003 * packet_loss_percent
        + 0.0015 * if(jitter_ms > 100, 100, jitter_ms)) AS busy_h,
    (0.70 + 0.10 * throughput_mbps) * (1 + 0.10 * congestion) * busy_h AS tx,
    (0.12 + 0.05 * throughput_mbps) * (1 + 0.08 * congestion) * busy_h AS rx,
    coalesce(tx_power_bias, 1) AS tx_bias, coalesce(rx_power_bias, 1) AS rx_bias
FROM ({CLEAN_LINK_EVENTS}) LEFT JOIN link_profiles USING (src_node, dst_node)"""

LINK_ENERGY_ESTIMATES = f"""
SELECT exec_unit_id, src_node, dst_node, start_ts, tx_power_bias IS NOT NULL AS has_profile,
    congestion, if(tx * tx_bias < 0, 0, tx * tx_bias) AS est_tx_Wh,
    if(rx * rx_bias < 0, 0, rx * rx_bias) AS est_rx_Wh, est_tx_Wh + est_rx_Wh AS est_energy_Wh,
    energy_Wh - est_energy_Wh AS residual_Wh
FROM ({_UNBIASED_ENERGY})"""

LINK_BIASES = f"""
SELECT src_node, dst_node, count(tx_Wh) FILTER (tx > 0) AS n_tx,
    count(rx_Wh) FILTER (rx > 0) AS n_rx,
    sum(tx_Wh * tx) FILTER (tx > 0) / sum(tx * tx) FILTER (tx > 0 AND tx_Wh IS NOT NULL)
        AS fitted_tx_bias,
    sum(rx_Wh * rx) FILTER (rx > 0) / sum(rx * rx) FILTER (rx > 0 AND rx_Wh IS NOT NULL)
        AS fitted_rx_bias,
    tx_bias AS configured_tx_bias, rx_bias AS configured_rx_bias
FROM ({_UNBIASED_ENERGY}) GROUP BY ALL"""

CPU_POWER_FITS = f"""
WITH points AS (
    SELECT node_id, power, {_CLAMPED_UTILISATION} AS u
    FROM (SELECT DISTINCT node_id, ts, utilisation, power FROM node_readings)
    WHERE node_id IS NOT NULL AND ts IS NOT NULL AND isfinite(utilisation) AND isfinite(power)),
lines AS (
    SELECT node_id, regr_slope(power, u) AS a, regr_intercept(power, u) AS b
    FROM points GROUP BY node_id HAVING count(DISTINCT u) >= 3)
SELECT node_id, count(*) AS n_readings, a, b, sqrt(avg((power - a * u - b) ^ 2)) AS rmse,
    sqrt(avg((power - 0.021 * u - 0.45) ^ 2)) AS default_rmse
FROM points LEFT JOIN lines USING (node_id) GROUP BY ALL"""

DIURNAL_PROFILE = f"""
SELECT src_node, dst_node, hour(start_ts)::INT AS hour, {_CONGESTION} AS congestion,
    count(*) AS n_events, avg(throughput_mbps) AS avg_throughput_mbps,
    avg(jitter_ms) AS avg_jitter_ms, avg(packet_loss_percent) AS avg_packet_loss_percent,
    avg(energy_Wh) AS avg_energy_Wh
FROM ({CLEAN_LINK_EVENTS}) GROUP BY ALL"""

LINK_QUALITY_VALUES = f"""
SELECT src_node, dst_node, measure, count(*) AS n_values, min(value) AS min_value,
    max(value) AS max_value, list_sort(list(value)) AS sorted_values
FROM ({CLEAN_LINK_EVENTS})
UNPIVOT (value FOR measure IN (throughput_mbps, jitter_ms, packet_loss_percent, energy_Wh))
GROUP BY ALL"""

LEAST_EFFICIENT_LINKS = f"""
WITH days AS (
    SELECT date, src_node, dst_node, count(*) AS n_events, sum(energy_Wh) AS sum_energy_Wh,
        sum(effective_mb) AS sum_effective_mb,
        sum_energy_Wh / sum_effective_mb AS energy_Wh_per_effective_mb
    FROM ({CLEAN_LINK_EVENTS}) WHERE energy_Wh IS NOT NULL AND effective_mb IS NOT NULL
    GROUP BY date, src_node, dst_node HAVING sum_effective_mb > 0)
SELECT date, (row_number() OVER (PARTITION BY date
    ORDER BY round(energy_Wh_per_effective_mb, 9) DESC, src_node, dst_node))::INT AS place,
    * EXCLUDE (date)
FROM days QUALIFY place <= 10"""

NODE_ENERGY_BALANCE = f"""
WITH events AS ({CLEAN_LINK_EVENTS}),
sent AS (
    SELECT src_node AS node_id, date, count(*) AS n, sum(tx_Wh) AS Wh FROM events GROUP BY ALL),
received AS (
    SELECT dst_node AS node_id, date, count(*) AS n, sum(rx_Wh) AS Wh FROM events GROUP BY ALL)
SELECT node_id, date, coalesce(region, 'unknown') AS region, coalesce(sent.n, 0) AS n_sent,
    coalesce(received.n, 0) AS n_received, coalesce(sent.Wh, 0) AS tx_Wh,
    coalesce(received.Wh, 0) AS rx_Wh,
    (tx_Wh + rx_Wh) * coalesce(renewable_share, 0) AS renewable_Wh
FROM sent FULL JOIN received USING (node_id, date) LEFT JOIN ({CURRENT_NODES}) USING (node_id)"""

CARBON_FOOTPRINT = f"""
WITH factors AS (
    SELECT src_node, window_start_ts, avg(pue * carbon_g_per_kwh) AS factor
    FROM (SELECT DISTINCT src_node, window_start_ts, pue, carbon_g_per_kwh FROM ({KEYED_KPIS}))
    GROUP BY ALL)
SELECT src_node, dst_node, window_start_ts::DATE AS date, count(*) AS n_windows,
    count(factor) AS n_covered, sum(sum_energy_Wh) AS energy_Wh,
    sum(if(factor IS NULL, 0, sum_energy_Wh)) AS covered_Wh,
    sum(sum_energy_Wh / 1000 * factor) AS carbon_g
FROM ({LINK_TARGETS}) LEFT JOIN factors USING (src_node, window_start_ts)
WHERE sum_energy_Wh IS NOT NULL GROUP BY ALL"""

SITE_ENERGY = f"""
WITH metrics AS ({CLEAN_NODE_METRICS}),
used AS (
    SELECT site, node_id, ts, subsystem, CASE
        WHEN subsystem = 'cpu' AND metric = 'power' THEN value * interval_ms / 3600000
        WHEN subsystem = 'wifi' AND metric = 'network_energy' THEN value / 3600 END AS Wh
    FROM metrics),
shares AS (
    SELECT node_id, ts, value AS reported
    FROM metrics WHERE subsystem = 'grid' AND metric = 'renewable_share')
SELECT used.site, ts::DATE AS date, count(DISTINCT node_id) AS n_nodes,
    sum(if(subsystem = 'cpu', Wh, 0)) AS cpu_Wh, sum(if(subsystem = 'wifi', Wh, 0)) AS network_Wh,
    sum(Wh * coalesce(reported, renewable_share, 0)) AS renewable_Wh
FROM used LEFT JOIN shares USING (node_id, ts) LEFT JOIN ({CURRENT_NODES}) USING (node_id)
WHERE Wh IS NOT NULL GROUP BY ALL"""
