"""DuckDB SQL equivalents of the link series and feature queries."""

from joulecast.queries.events_sql import CLEAN_LINK_EVENTS
from joulecast.queries.gold_sql import FIRST_DELIVERY_WINDOWS, GOLD_WINDOWS
from joulecast.queries.nodes_sql import CURRENT_NODES
from joulecast.queries.period import END_DAY, FIRST_DAY
from joulecast.queries.sql_fragments import (
    LINK_WINDOW_SPEC,
    finite_or_null,
    snap_to_zero,
    to_utc,
    window_start,
    with_splits,
)
from joulecast.schemas import TARGETS

_LINK_KEY = "src_node, dst_node"


def _feature_expressions(frame_bounds: str) -> dict[str, str]:
    frame = f"({LINK_WINDOW_SPEC} ROWS BETWEEN {frame_bounds})"
    expressions = {}
    for target in TARGETS:
        for k in range(1, 13):
            expressions[f"{target}_lag_{k}"] = (
                f"lag({target}, {k}) OVER ({LINK_WINDOW_SPEC})"
            )
        expressions[f"{target}_roll_mean"] = f"avg({target}) OVER {frame}"
        expressions[f"{target}_roll_std"] = f"stddev_samp({target}) OVER {frame}"
    return expressions | {
        "hour": "hour(window_start_ts)::INT",
        "dow": "(isodow(window_start_ts) - 1)::INT",
        "month": "month(window_start_ts)::INT",
    }


def _select_list(columns: dict[str, str]) -> str:
    return ", ".join(f"{expression} AS {name}" for name, expression in columns.items())


_CAUSAL_FEATURE_EXPRESSIONS = _feature_expressions("12 PRECEDING AND 1 PRECEDING")

LINK_TARGETS = f"""
SELECT src_node, dst_node, {window_start("start_ts")} AS window_start_ts, count(*) AS n_events,
    sum(energy_Wh) AS sum_energy_Wh, sum(duration_s) AS sum_duration_s
FROM ({CLEAN_LINK_EVENTS}) GROUP BY ALL"""

LINK_SERIES_SPLITS = with_splits(LINK_TARGETS, _LINK_KEY, "window_start_ts")

STACKED_TARGETS = f"""
SELECT src_node, dst_node, target, window_start_ts, split, y
FROM ({LINK_SERIES_SPLITS}) UNPIVOT INCLUDE NULLS (y FOR target IN ({", ".join(TARGETS)}))"""

KEYED_KPIS = f"""
SELECT site AS src_node, {to_utc("ts")} AS window_start_ts, {finite_or_null("pue")} AS pue,
    {finite_or_null("carbon_g_per_kwh")} AS carbon_g_per_kwh, {finite_or_null("temperature_c")} AS temperature_c,
    hour AS hour_kpi
FROM site_kpis"""

_FEATURES_WITH_POSITION = with_splits(
    f"""
    SELECT * FROM (
        SELECT *, {_select_list(_feature_expressions("11 PRECEDING AND CURRENT ROW"))} FROM ({GOLD_WINDOWS}))
    LEFT JOIN ({KEYED_KPIS}) USING (src_node, window_start_ts)""",
    _LINK_KEY,
    """window_start_ts, pue NULLS LAST, carbon_g_per_kwh NULLS LAST, temperature_c NULLS LAST,
    hour_kpi NULLS LAST""",
)

LINK_FEATURES = f"SELECT * EXCLUDE (position) FROM ({_FEATURES_WITH_POSITION})"

CAUSAL_FEATURES = f"""
SELECT src_node, dst_node, window_start_ts, sum_energy_Wh, sum_duration_s,
    {_select_list(_CAUSAL_FEATURE_EXPRESSIONS)}, split
FROM ({LINK_SERIES_SPLITS})"""

REFRESHED_FEATURES = f"""
SELECT src_node, dst_node, window_start_ts, sum_energy_Wh, sum_energy_Wh_lag_1,
    sum_energy_Wh_lag_12, sum_energy_Wh_roll_mean, sum_energy_Wh_roll_std, sum_duration_s_lag_1,
    earlier.split AS split_before, later.split
FROM ({CAUSAL_FEATURES}) later
LEFT JOIN ({with_splits(FIRST_DELIVERY_WINDOWS, _LINK_KEY, "window_start_ts")}) earlier
    USING (src_node, dst_node, window_start_ts)"""

SERIES_ELIGIBILITY = f"""
WITH counts AS (
    SELECT src_node, dst_node, target, count(y) FILTER (split = 'train') AS n_train,
        count(y) FILTER (split = 'val') AS n_val, count(y) FILTER (split = 'test') AS n_test,
        count(*) - count(y) AS n_null, count(*) FILTER (split = 'train') AS train_windows,
        count(*) FILTER (split = 'test') AS test_windows
    FROM ({STACKED_TARGETS}) GROUP BY ALL)
SELECT * EXCLUDE (train_windows, test_windows), n_train + n_val >= 3 AND n_test >= 1 AS arima_ok,
    train_windows > 24 AND test_windows >= 1 AS lstm_ok,
    sum(n_train) OVER (PARTITION BY target) >= 10 AND sum(n_test) OVER (PARTITION BY target) >= 1
        AS trees_ok
FROM counts"""

TREE_DESIGN_MATRIX = f"""
WITH rows AS ({CAUSAL_FEATURES}),
senders AS (
    SELECT src_node, (row_number() OVER (ORDER BY src_node) - 1)::INT AS src_slot
    FROM rows WHERE split = 'train' GROUP BY src_node),
receivers AS (
    SELECT dst_node, (row_number() OVER (ORDER BY dst_node) - 1)::INT AS dst_slot
    FROM rows WHERE split = 'train' GROUP BY dst_node)
SELECT src_node, dst_node, window_start_ts, split, sum_energy_Wh AS label,
    [coalesce(value, 0) FOR value IN [{", ".join(_CAUSAL_FEATURE_EXPRESSIONS)}]] AS features, src_slot, dst_slot,
    ((SELECT count(*) FROM senders) + (SELECT count(*) FROM receivers))::INT AS n_indicators
FROM rows LEFT JOIN senders USING (src_node) LEFT JOIN receivers USING (dst_node)"""

SEQUENCE_SAMPLES = f"""
SELECT src_node, dst_node, target, window_start_ts, split,
    list(y) OVER (PARTITION BY src_node, dst_node, target, split ORDER BY window_start_ts
        ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS history,
    y AS label
FROM ({STACKED_TARGETS}) QUALIFY len(history) = 24"""

SCALED_SERIES = f"""
WITH rows AS ({STACKED_TARGETS}),
scalers AS (
    SELECT src_node, dst_node, target, coalesce(avg(y), 0) AS train_mean,
        CASE WHEN stddev_samp(y) >= 1e-9 THEN stddev_samp(y) ELSE 1 END AS train_std
    FROM rows WHERE split = 'train' GROUP BY ALL)
SELECT *, {snap_to_zero("(y - train_mean) / train_std")} AS z
FROM rows JOIN scalers USING (src_node, dst_node, target)"""

KPI_MATCHES = f"""
WITH windows AS (
    SELECT w.src_node, count(k.src_node) AS matches
    FROM ({LINK_TARGETS}) w LEFT JOIN ({KEYED_KPIS}) k USING (src_node, window_start_ts)
    GROUP BY w.src_node, w.dst_node, w.window_start_ts)
SELECT src_node, count(*) AS n_windows, count(*) FILTER (matches = 0) AS n_unmatched,
    count(*) FILTER (matches >= 2) AS n_multiplied,
    sum(matches)::BIGINT + n_unmatched AS n_joined_rows, n_multiplied = 0 AS is_unique
FROM windows GROUP BY src_node"""

GAP_FILLED_SERIES = f"""
WITH windows AS ({LINK_TARGETS}),
ticks AS (
    SELECT src_node, dst_node, unnest(generate_series(
        min(window_start_ts), max(window_start_ts), INTERVAL 5 MINUTES)) AS window_start_ts
    FROM windows GROUP BY src_node, dst_node),
grid AS (
    SELECT ticks.*, w.n_events IS NOT NULL AS observed, coalesce(w.n_events, 0) AS n_events,
        if(observed, w.sum_energy_Wh, 0) AS sum_energy_Wh,
        if(observed, w.sum_duration_s, 0) AS sum_duration_s
    FROM ticks LEFT JOIN windows w USING (src_node, dst_node, window_start_ts))
SELECT *, lag(sum_energy_Wh, 1) OVER link AS energy_lag_5m,
    lag(sum_energy_Wh, 12) OVER link AS energy_lag_1h,
    lag(sum_energy_Wh, 288) OVER link AS energy_lag_1d
FROM grid WINDOW link AS ({LINK_WINDOW_SPEC})"""

OUTAGE_GAPS = f"""
SELECT src_node, dst_node, window_start_ts + INTERVAL 5 MINUTES AS gap_start_ts,
    lead(window_start_ts) OVER ({LINK_WINDOW_SPEC}) AS gap_end_ts,
    date_diff('minute', gap_start_ts, gap_end_ts) // 5 AS n_missing_windows
FROM ({LINK_TARGETS}) QUALIFY n_missing_windows > 0"""

_UNNEST_DATE_RANGE = (
    f"unnest(range(DATE '{FIRST_DAY}', DATE '{END_DAY}', INTERVAL 1 DAY))::DATE"
)

LINK_COVERAGE = f"""
WITH nodes AS ({CURRENT_NODES}),
expected AS (
    SELECT site, a.node_id AS src_node, b.node_id AS dst_node, {_UNNEST_DATE_RANGE} AS date
    FROM nodes a JOIN nodes b USING (site) WHERE a.node_id <> b.node_id)
SELECT site, src_node, dst_node, date, count(n_events) AS n_windows, n_windows = 0 AS is_missing
FROM expected
LEFT JOIN (SELECT *, window_start_ts::DATE AS date FROM ({LINK_TARGETS}))
    USING (src_node, dst_node, date)
GROUP BY site, src_node, dst_node, date"""

SITE_COVERAGE = f"""
WITH sites AS (
    SELECT site, count(*) AS n_nodes, {_UNNEST_DATE_RANGE} AS date
    FROM ({CURRENT_NODES}) WHERE site IS NOT NULL GROUP BY site)
SELECT site, date, n_nodes, count(*) FILTER (NOT is_missing) AS n_active_links,
    coalesce(sum(n_windows), 0)::BIGINT AS n_windows, count(*) FILTER (is_missing) AS n_silent_links
FROM sites LEFT JOIN ({LINK_COVERAGE}) USING (site, date) GROUP BY site, date, n_nodes"""
