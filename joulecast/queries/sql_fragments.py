"""Shared DuckDB SQL fragments. Timestamps are timezone-naive and in UTC."""

LINK_WINDOW_SPEC = "PARTITION BY src_node, dst_node ORDER BY window_start_ts"

ERROR_METRICS_SQL = """avg(abs(y - p)) AS mae, sqrt(avg((y - p) ^ 2)) AS rmse,
    avg(abs(y - p) / coalesce(nullif((abs(y) + abs(p)) / 2, 0), 1)) AS smape"""


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def safe_ratio(dividend: str, divisor: str) -> str:
    """Return SQL for a division that yields null unless the divisor is positive."""
    return f"(CASE WHEN {divisor} > 0 THEN {dividend} / {divisor} END)"


def snap_to_zero(expr: str) -> str:
    """Return SQL that replaces values within 1e-9 of zero with 0."""
    return f"(CASE WHEN abs({expr}) <= 1e-9 THEN 0 ELSE {expr} END)"


def to_utc(ts: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({ts}))"


def parse_iso_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string to a timestamp, or null if it is invalid."""
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""(CASE
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d|{datetime_pattern}')
            THEN try_cast({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{datetime_pattern}(Z|[+-]\d\d:\d\d)')
            THEN {to_utc(f"try_cast({expr} AS TIMESTAMPTZ)")} END)"""


def window_start(ts: str, length: str = "5 minutes") -> str:
    """Return SQL for the start of the epoch-aligned tumbling window containing ``ts``."""
    return f"time_bucket(INTERVAL '{length}', {ts}, TIMESTAMP '1970-01-01')"


def with_splits(query: str, partition_keys: str, order: str) -> str:
    """Wrap ``query`` to add each row's series ``position`` and train/val/test ``split``."""
    return f"""
    SELECT * EXCLUDE (n, a, b0, b),
        CASE WHEN position >= b THEN 'test' WHEN position < a THEN 'train' ELSE 'val' END AS split
    FROM (
        SELECT *, greatest(1, floor(n * 0.7::DOUBLE)) AS a,
            greatest(a, floor(n * (0.7::DOUBLE + 0.1::DOUBLE))) AS b0,
            CASE WHEN b0 < n THEN b0 WHEN n > 1 THEN n - 1 ELSE n END AS b
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {partition_keys} ORDER BY {order}) - 1 AS position,
                count(*) OVER (PARTITION BY {partition_keys}) AS n
            FROM ({query})))"""


def parse_json_object(expr: str) -> str:
    """Return SQL that yields the input if it is a valid JSON object, otherwise null."""
    return f"(CASE WHEN json_type(try_cast({expr} AS JSON)) = 'OBJECT' THEN {expr} END)"


def truthy_json_field(json_expr: str, field_name: str) -> str:
    """Return SQL for a top-level field as a string, or null if missing, null, 0, false or empty."""
    return f"""(CASE WHEN ({json_expr} -> '$.{field_name}')::VARCHAR
        NOT IN ('null', '""', '0', '0.0', 'false', '[]', '{{}}')
        THEN {json_expr} ->> '$.{field_name}' END)"""
