"""DuckDB SQL equivalents of the gold-layer queries, excluding the run timestamp."""

from joulecast.queries.events_sql import (
    CLEAN_LINK_EVENTS,
    TYPED_EVENTS,
    TYPED_FILE_EVENTS,
    clean_events_sql,
)
from joulecast.queries.period import MONTH_CLOSE_TS
from joulecast.queries.sql_fragments import safe_ratio, window_start
from joulecast.schemas import AVERAGED_MEASURES, SUMMED_MEASURES


def _gold_sql(events_sql: str, window_duration: str = "5 minutes") -> str:
    return f"""
    SELECT *, window_start_ts + INTERVAL '{window_duration}' AS window_end_ts,
        {safe_ratio("sum_energy_Wh", "sum_effective_mb")} AS energy_Wh_per_effective_mb,
        {safe_ratio("sum_energy_Wh", "sum_duration_s")} AS energy_Wh_per_s,
        {safe_ratio("avg_throughput_mbps", "avg_bandwidth_req_mbps")} AS throughput_efficiency_ratio
    FROM (
        SELECT src_node, dst_node, date, count(*) AS n_events,
            {", ".join(f"sum({name}) AS sum_{name}" for name in SUMMED_MEASURES)},
            {", ".join(f"avg({name}) AS avg_{name}" for name in AVERAGED_MEASURES)},
            quantile_disc(throughput_mbps, 0.5) AS p50_throughput_mbps,
            quantile_disc(packet_loss_percent, 0.95) AS p95_packet_loss_percent,
            {window_start("start_ts", window_duration)} AS window_start_ts
        FROM ({events_sql}) GROUP BY ALL)"""


def _gold_by_arrival_sql(comparison: str) -> str:
    arrival_filter = f"arrived_at {comparison} TIMESTAMP '{MONTH_CLOSE_TS:%F %T}'"
    return _gold_sql(
        clean_events_sql(f"SELECT * FROM ({TYPED_EVENTS}) WHERE {arrival_filter}")
    )


GOLD_WINDOWS = _gold_sql(CLEAN_LINK_EVENTS)
HOURLY_LINK_ENERGY = _gold_sql(CLEAN_LINK_EVENTS, "1 hour")
GOLD_FROM_FILES = _gold_sql(clean_events_sql(TYPED_FILE_EVENTS))
HOURLY_GOLD_FROM_FILES = _gold_sql(clean_events_sql(TYPED_FILE_EVENTS), "1 hour")

_FIRST_DELIVERY = _gold_by_arrival_sql("<")
_SECOND_DELIVERY = _gold_by_arrival_sql(">=")

FIRST_DELIVERY_WINDOWS = f"""
SELECT src_node, dst_node, window_start_ts, n_events FROM ({_FIRST_DELIVERY})"""

APPENDED_GOLD = f"""
SELECT src_node, dst_node, window_start_ts, date, n_events,
    sum_energy_Wh, sum_duration_s, sum_effective_mb
FROM (({_FIRST_DELIVERY}) UNION ALL ({_SECOND_DELIVERY}))"""

MERGED_GOLD = f"""
SELECT src_node, dst_node, window_start_ts, coalesce(earlier.n_events, 0) AS n_events_before,
    coalesce(later.n_events, 0) AS n_events, sum_energy_Wh, sum_duration_s
FROM ({FIRST_DELIVERY_WINDOWS}) earlier
FULL JOIN ({GOLD_WINDOWS}) later USING (src_node, dst_node, window_start_ts)"""

DAILY_ROLLUP = f"""
SELECT src_node, dst_node, date, count(*) AS n_windows, sum(g.n_events)::BIGINT AS n_events,
    sum(g.sum_energy_Wh) AS sum_energy_Wh, sum(g.sum_duration_s) AS sum_duration_s,
    sum(g.sum_effective_mb) AS sum_effective_mb,
    {safe_ratio("sum(g.sum_energy_Wh)", "sum(g.sum_effective_mb)")} AS energy_Wh_per_effective_mb,
    {safe_ratio("sum(g.sum_energy_Wh)", "sum(g.sum_duration_s)")} AS energy_Wh_per_s,
    max(g.sum_energy_Wh) AS peak_window_energy_Wh
FROM ({GOLD_WINDOWS}) g GROUP BY src_node, dst_node, date"""
