"""DuckDB SQL equivalents of the power export and scoring request queries."""

from joulecast.queries.sql_fragments import (
    finite_or_null,
    parse_iso_timestamp,
    with_splits,
)

_TIME_COLUMNS = [
    "timestamp",
    "time",
    "datetime",
    "date",
    "ts",
    "Timestamp",
    "Date",
    "TIMESTAMP",
]
_POWER_COLUMNS = ["target", "rapl_power_total_watts", "power", "power_w", "pwr"]
_LOAD_COLUMNS = ["cpu_usage_percent", "memory_used_bytes", "network_bw_rx_b/s"]
_FEATURE_COLUMNS = [*_LOAD_COLUMNS, "lag_1h", "lag_2h", "lag_3h", "lag_6h"]


def is_decimal(expr: str) -> str:
    """Return a SQL predicate that checks whether the entire string is a decimal number."""
    return rf"regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


def cell_sql(name_expr: str) -> str:
    """Return SQL that looks up a cell by column name, given as the SQL expression ``name_expr``."""
    return f"cells[list_position(header, {name_expr})]"


def _numeric_cell_sql(name_expr: str) -> str:
    return f"CASE WHEN {is_decimal(cell_sql(name_expr))} THEN {cell_sql(name_expr)}::DOUBLE END"


_SPLIT_LINES = r"""
SELECT source_file, line_no,
    [nullif(if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c), '')
        FOR c IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM csv_lines WHERE source_file LIKE '%.csv' AND regexp_matches(line, '\S')"""

CSV_HEADERS = f"""
SELECT *,
    coalesce([n FOR n IN {_TIME_COLUMNS} IF list_contains(header, n)][1], header[1]) AS time_column,
    [n FOR n IN {_POWER_COLUMNS} IF list_contains(header, n)][1] AS power_column
FROM (SELECT DISTINCT source_file FROM csv_lines WHERE source_file LIKE '%.csv')
LEFT JOIN (
    SELECT source_file, min(line_no) AS header_no, arg_min(cells, line_no) AS header
    FROM ({_SPLIT_LINES}) GROUP BY source_file) USING (source_file)"""

CSV_ROWS = rf"""
SELECT *, coalesce({parse_iso_timestamp("time_text")},
    CASE WHEN regexp_full_match(time_text, '\d{{13}}') THEN epoch_ms(time_text::BIGINT) END) AS ts
FROM (
    SELECT * REPLACE (list_resize(cells, len(header)) AS cells), {cell_sql("time_column")} AS time_text
    FROM ({_SPLIT_LINES}) JOIN ({CSV_HEADERS}) USING (source_file) WHERE line_no > header_no)"""

_DEDUPLICATED_ROWS = f"""
SELECT * FROM ({CSV_ROWS}) WHERE ts IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY source_file, ts)"""

INGESTED_ROWS = f"""
SELECT source_file, ts, time_column,
    [cells[i] FOR i IN generate_series(1, len(header)) IF header[i] <> time_column] AS cells
FROM ({_DEDUPLICATED_ROWS})"""

INGEST_COUNTS = f"""
SELECT source_file, count(line_no) AS n_rows, n_rows - count(ts) AS n_bad_time,
    count(ts) - count(DISTINCT (source_file, ts)) FILTER (ts IS NOT NULL) AS n_repeated_time,
    n_rows - n_bad_time - n_repeated_time AS n_kept, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({CSV_HEADERS}) LEFT JOIN ({CSV_ROWS}) USING (source_file) GROUP BY ROLLUP (source_file)"""

POWER_SERIES = f"""
SELECT source_file, ts, {_numeric_cell_sql("power_column")} AS target,
    {_numeric_cell_sql("'cpu_usage_percent'")} AS cpu_usage_percent,
    {_numeric_cell_sql("'memory_used_bytes'")} AS memory_used_bytes,
    {_numeric_cell_sql("'network_bw_rx_b/s'")} AS network_rx
FROM ({_DEDUPLICATED_ROWS})"""

POWER_FILE_REPORTS = f"""
WITH required AS (
    SELECT source_file, header, power_column, unnest([1, 2, 3, 4]) AS place,
        unnest({[*_LOAD_COLUMNS, "target"]}) AS name,
        unnest({_LOAD_COLUMNS} || [coalesce(power_column, 'target')]) AS own_name
    FROM ({CSV_HEADERS})),
checked AS (
    SELECT source_file, power_column, place, name,
        list_contains(header, own_name) IS NOT TRUE AS is_absent,
        bool_or(NOT {is_decimal(cell_sql("own_name"))}) AS is_mistyped,
        min({_numeric_cell_sql("own_name")}) < 0
            OR (name = 'cpu_usage_percent' AND max({_numeric_cell_sql("own_name")}) > 100) AS is_outside
    FROM required LEFT JOIN (SELECT source_file, cells FROM ({_DEDUPLICATED_ROWS})) USING (source_file)
    GROUP BY source_file, power_column, place, name, is_absent)
SELECT source_file, count(*) FILTER (is_absent OR is_mistyped OR is_outside) = 0 AS ok,
    coalesce(list(name ORDER BY place) FILTER (is_absent), []) AS missing,
    coalesce(list(name ORDER BY place) FILTER (is_mistyped), []) AS dtype_issues,
    coalesce(list(name ORDER BY place) FILTER (is_outside), []) AS range_issues,
    nullif(power_column, 'target') AS applied_alias, 'unknown' AS schema_version
FROM checked GROUP BY source_file, power_column"""


def _hourly_lag_sql(hours: int) -> str:
    return f"""(SELECT target FROM hours earlier WHERE earlier.source_file = hours.source_file
        AND earlier.hour_ts = hours.hour_ts - INTERVAL {hours} HOURS) AS lag_{hours}h"""


HOURLY_FEATURES = with_splits(
    f"""
    WITH hours AS (
        SELECT source_file, date_trunc('hour', ts) AS hour_ts,
            avg(COLUMNS(* EXCLUDE (source_file, ts)))
        FROM ({POWER_SERIES}) GROUP BY source_file, hour_ts)
    SELECT *, {", ".join(map(_hourly_lag_sql, (1, 2, 3, 6)))} FROM hours WHERE target IS NOT NULL""",
    "source_file",
    "hour_ts",
)

POWER_LAG_FEATURES = f"SELECT * EXCLUDE (position) FROM ({HOURLY_FEATURES})"

POWER_WINDOWS = f"""
SELECT source_file, hour_ts, split,
    list([coalesce(v, 0) FOR v IN [cpu_usage_percent, memory_used_bytes, network_rx, target]])
        OVER (PARTITION BY source_file ORDER BY hour_ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
        AS window_values,
    target AS label
FROM ({HOURLY_FEATURES}) QUALIFY len(window_values) = 24"""

ALIGNED_REQUESTS = f"""
SELECT request_id,
    CASE WHEN features IS NOT NULL THEN
        [if(map_contains(features, n), {finite_or_null("features[n]")}, 0) FOR n IN {_FEATURE_COLUMNS}]
    END AS aligned,
    ({len(_FEATURE_COLUMNS)} - n_known)::INT AS n_padded,
    (len(map_keys(features)) - n_known)::INT AS n_dropped
FROM (
    SELECT *, len([n FOR n IN map_keys(features) IF list_contains({_FEATURE_COLUMNS}, n)]) AS n_known
    FROM scoring_requests)"""
