"""DuckDB SQL equivalents of the raw and cleaned event queries."""

from joulecast.queries.sql_fragments import finite_or_null, parse_iso_timestamp, to_utc
from joulecast.schemas import ENERGY_FIELDS, TRANSFER_MEASURES

_STRING_COLUMNS = ("exec_unit_id", "src_node", "dst_node", "start_time", "end_time")
_DEDUP_ORDER_BY = ", ".join(
    f"{name} NULLS LAST"
    for name in ("start_ts", "src_node", "dst_node", "end_ts", *TRANSFER_MEASURES)
    + tuple(ENERGY_FIELDS.values())
)

TYPED_EVENTS = f"""
SELECT exec_unit_id, src_node, dst_node,
    {parse_iso_timestamp("start_time")} AS start_ts, {parse_iso_timestamp("end_time")} AS end_ts, start_ts::DATE AS date,
    {", ".join(f"{finite_or_null(name)} AS {name}" for name in TRANSFER_MEASURES)},
    {", ".join(f"{finite_or_null(field)} AS {alias}" for field, alias in ENERGY_FIELDS.items())},
    {to_utc("arrived_at")} AS arrived_at
FROM (SELECT *, energy_results.* FROM link_events)"""


def clean_events_sql(
    typed_events_sql: str = TYPED_EVENTS, key: str = "exec_unit_id"
) -> str:
    """Build SQL that deduplicates typed events on ``key`` and filters out invalid rows."""
    return f"""
    SELECT * EXCLUDE (arrived_at) FROM (
        SELECT * FROM ({typed_events_sql})
        WHERE src_node IS NOT NULL AND dst_node IS NOT NULL AND start_ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {_DEDUP_ORDER_BY}) = 1)
    WHERE src_node <> dst_node AND duration_s > 0"""


CLEAN_LINK_EVENTS = clean_events_sql()


def _json_number(path: str) -> str:
    return f"""CASE WHEN json_type(event, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (event ->> '$.{path}')::DOUBLE END"""


LINK_EVENT_FILE_ROWS = rf"""
WITH lines AS (
    SELECT source_file, try_cast(line AS JSON) AS parsed
    FROM event_lines WHERE regexp_matches(line, '\S')),
events AS (
    SELECT source_file,
        unnest(CASE WHEN json_type(parsed) = 'ARRAY' THEN parsed -> '$[*]' ELSE [parsed] END)
            AS event
    FROM lines)
SELECT source_file,
    {", ".join(f"event ->> '$.{name}' AS {name}" for name in _STRING_COLUMNS)},
    {", ".join(f"{_json_number(name)} AS {name}" for name in TRANSFER_MEASURES)},
    {", ".join(f"{_json_number('energy_results.' + name)} AS {name}" for name in ENERGY_FIELDS)}
FROM events"""

TYPED_FILE_EVENTS = f"""
SELECT *, {parse_iso_timestamp("start_time")} AS start_ts, {parse_iso_timestamp("end_time")} AS end_ts,
    start_ts::DATE AS date, NULL AS arrived_at,
    {", ".join(f"{field} AS {alias}" for field, alias in ENERGY_FIELDS.items())}
FROM ({LINK_EVENT_FILE_ROWS})"""

OUTCOMES_BY_SENDER = f"""
WITH rows AS (
    SELECT *, src_node IS NOT NULL AND dst_node IS NOT NULL AND start_ts IS NOT NULL AS is_placed
    FROM ({TYPED_EVENTS})),
outcomes AS (
    SELECT src_node, energy_Wh, CASE
        WHEN src_node IS NULL OR dst_node IS NULL THEN 'missing_node'
        WHEN start_ts IS NULL THEN 'bad_start_time'
        WHEN row_number() OVER (PARTITION BY is_placed, exec_unit_id ORDER BY {_DEDUP_ORDER_BY}) > 1
            THEN 'duplicate_id'
        WHEN src_node = dst_node THEN 'self_link'
        WHEN duration_s IS NULL OR duration_s <= 0 THEN 'bad_duration'
        ELSE 'kept' END AS outcome
    FROM rows)
SELECT src_node, outcome, count(*) AS n_rows, sum(energy_Wh) AS sum_energy_Wh
FROM outcomes GROUP BY ALL"""

ID_COLLISION_LOSSES = f"""
SELECT own.src_node, own.dst_node, count(shared.src_node) AS n_by_id,
    count(*) AS n_by_id_and_link, n_by_id_and_link - n_by_id AS n_lost,
    coalesce(sum(own.energy_Wh) FILTER (shared.src_node IS NULL), 0) AS lost_energy_Wh
FROM ({clean_events_sql(key="exec_unit_id, src_node, dst_node")}) own
LEFT JOIN ({CLEAN_LINK_EVENTS}) shared ON own.exec_unit_id IS NOT DISTINCT FROM shared.exec_unit_id
    AND own.src_node = shared.src_node AND own.dst_node = shared.dst_node
GROUP BY own.src_node, own.dst_node"""

_RANGES = {
    "duration_s": "BETWEEN 1 AND 3600",
    "bandwidth_req_mbps": "BETWEEN 0.5 AND 15",
    "throughput_mbps": "BETWEEN 0.05 AND 15",
    "jitter_ms": "BETWEEN 0.1 AND 250",
    "packet_loss_percent": "BETWEEN 0 AND 80",
}


def _column_violations_sql(name: str) -> str:
    value = name if name in _STRING_COLUMNS else finite_or_null(name)
    is_bad_type = (
        f"{parse_iso_timestamp(name)} IS NULL" if name.endswith("_time") else "false"
    )
    is_out_of_range = (
        "false"
        if name in _STRING_COLUMNS
        else f"NOT {value} {_RANGES.get(name, '>= 0')}"
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, n_rows - count({value}) AS n_missing,
        count({value}) FILTER ({is_bad_type}) AS n_bad_type,
        count(*) FILTER ({is_out_of_range}) AS n_out_of_range
    FROM flat"""


LINK_EVENT_VIOLATIONS = f"""
WITH flat AS (SELECT *, energy_results.* FROM link_events)
SELECT *, n_missing + n_bad_type + n_out_of_range = 0 AS ok
FROM ({" UNION ALL ".join(map(_column_violations_sql, (*_STRING_COLUMNS, *TRANSFER_MEASURES, *ENERGY_FIELDS)))})"""
