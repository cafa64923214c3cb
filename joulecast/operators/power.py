"""Normalize and validate host power exports (one series per file) and build hourly features."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulecast.functions.text import is_decimal, parse_decimal
from joulecast.functions.times import HOUR_S, period_index
from joulecast.operators.csv_files import (
    parse_csv_headers,
    parse_csv_rows,
    dedup_by_time,
    first_matching_column,
    get_value_by_header,
    normalize_time_column,
)
from joulecast.operators.series import (
    assign_splits,
    collect_preceding_values,
    series_window,
)
from joulecast.operators.validation import UNKNOWN_SCHEMA_VERSION, ColumnRule
from joulecast.schemas import INSTANT, NUMBER, TEXT, record
from joulecast.settings import SplitSettings

# Alternative names for the 'target' power column in exports, in order of preference.
POWER_ALIASES = ("rapl_power_total_watts", "power", "power_w", "pwr")

# Maps each canonical column to its source name and valid range in exports and requests.
POWER_COLUMNS = {
    "cpu_usage_percent": ColumnRule("cpu_usage_percent", high=100),
    "memory_used_bytes": ColumnRule("memory_used_bytes"),
    "network_rx": ColumnRule("network_bw_rx_b/s"),
    "target": ColumnRule("target"),
}
LOAD_COLUMNS = tuple(name for name in POWER_COLUMNS if name != "target")
HOURLY_LAGS = {f"lag_{hours}h": hours for hours in (1, 2, 3, 6)}
HOST_HOUR_KEY = ("source_file", "hour_ts")

POWER_SERIES_SCHEMA = record(
    source_file=TEXT, ts=INSTANT, **dict.fromkeys(("target", *LOAD_COLUMNS), NUMBER)
)


def _parse_power_headers(lines: DataFrame, aliases: Sequence[str]) -> DataFrame:
    return parse_csv_headers(lines).withColumn(
        "power_column", first_matching_column(["target", *aliases])
    )


def _header_name(column: str) -> Column:
    return (
        F.col("power_column")
        if column == "target"
        else F.lit(POWER_COLUMNS[column].name)
    )


def _extract_power_cells(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Extract the canonical columns as strings, deduplicated by file and timestamp.

    Other columns are pruned before the shuffle.
    """
    cells = [
        get_value_by_header(_header_name(column)).alias(column)
        for column in POWER_COLUMNS
    ]
    timestamped = normalize_time_column(parse_csv_rows(lines, headers))
    return dedup_by_time(timestamped.select("source_file", "ts", "line_no", *cells))


def build_power_series(
    lines: DataFrame, aliases: Sequence[str] = POWER_ALIASES
) -> DataFrame:
    """Parse all power files into one typed table, mapping each file's watts to ``target``."""
    cells = _extract_power_cells(lines, _parse_power_headers(lines, aliases))
    numeric_cols = {column: parse_decimal(F.col(column)) for column in POWER_COLUMNS}
    return cells.withColumns(numeric_cols).select(POWER_SERIES_SCHEMA.names)


def build_power_file_reports(
    lines: DataFrame, aliases: Sequence[str] = POWER_ALIASES
) -> DataFrame:
    """Report each file's missing, mistyped or out-of-range required columns after deduplication."""
    headers = _parse_power_headers(lines, aliases)
    checks = []
    for column, rule in POWER_COLUMNS.items():
        cell = F.col(column)
        is_out_of_range = is_decimal(cell) & ~cell.try_cast("double").between(
            rule.low, rule.high
        )
        checks.append(F.bool_or(~is_decimal(cell)).alias(f"{column}_mistyped"))
        checks.append(F.bool_or(is_out_of_range).alias(f"{column}_outside"))
    check_results = (
        _extract_power_cells(lines, headers).groupBy("source_file").agg(*checks)
    )

    def filter_column_names(predicate: Callable[[str], Column]) -> Column:
        names = [
            F.when(predicate(column), rule.name)
            for column, rule in POWER_COLUMNS.items()
        ]
        return F.array_compact(F.array(*names))

    issues = {
        "missing": filter_column_names(
            lambda name: get_value_by_header(_header_name(name), "header").isNull()
        ),
        "dtype_issues": filter_column_names(lambda name: F.col(f"{name}_mistyped")),
        "range_issues": filter_column_names(lambda name: F.col(f"{name}_outside")),
    }
    reports = headers.join(check_results, "source_file", "left").withColumns(issues)
    return reports.select(
        "source_file",
        (F.size(F.concat(*issues)) == 0).alias("ok"),
        *issues,
        F.nullif("power_column", F.lit("target")).alias("applied_alias"),
        F.lit(UNKNOWN_SCHEMA_VERSION).alias("schema_version"),
    )


def build_hourly_features(
    series: DataFrame, split_settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Build hourly means per file, power lags of exactly 1, 2, 3 and 6 hours, and a data split."""
    measures = ("target", *LOAD_COLUMNS)
    hourly_means = (
        series.groupBy("source_file", period_index("ts", HOUR_S).alias("hour_no"))
        .agg(*[F.avg(name).alias(name) for name in measures])
        .filter(F.isnotnull("target"))
    )
    host_window = series_window(["source_file"], ["hour_no"])
    lagged = hourly_means.withColumns(
        {
            name: F.max("target").over(host_window.rangeBetween(-lag, -lag))
            for name, lag in HOURLY_LAGS.items()
        }
    )
    hour_ts = F.timestamp_seconds(F.col("hour_no") * HOUR_S).alias("hour_ts")
    with_splits = assign_splits(lagged, host_window, split_settings)
    return with_splits.select("source_file", hour_ts, *measures, *HOURLY_LAGS, "split")


def build_hourly_windows(features: DataFrame, seq_len: int) -> DataFrame:
    """Build sliding-window samples with each hour's power as ``label``.

    The inputs are the load and power values of the preceding ``seq_len`` rows.
    """
    feature_vector = F.array(
        *[F.coalesce(column, F.lit(0.0)) for column in POWER_COLUMNS]
    )
    window_values = collect_preceding_values(
        feature_vector, series_window(["source_file"], ["hour_ts"]), seq_len
    )
    samples = features.select(
        *HOST_HOUR_KEY,
        "split",
        window_values.alias("window_values"),
        F.col("target").alias("label"),
    )
    return samples.filter(F.size("window_values") == seq_len)
