"""Validate a table against its expected columns, types and value ranges."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from joulecast.functions.numbers import finite
from joulecast.functions.text import parse_decimal
from joulecast.functions.times import parse_iso_time
from joulecast.operators.rows import named
from joulecast.schemas import ENERGY_FIELDS, LINK_KEY

Aliases = Mapping[str, Sequence[str]]

UNKNOWN_SCHEMA_VERSION = "unknown"


@dataclass(frozen=True)
class ColumnRule:
    """A column's expected type and range. The range is inclusive and only applies to numbers."""

    name: str
    kind: Literal["number", "time", "text"] = "number"
    low: float = 0.0
    high: float = math.inf


# Expected types and ranges for a transfer event, with its energy results flattened.
LINK_EVENT_RULES = (
    *(ColumnRule(name, "text") for name in ("exec_unit_id", *LINK_KEY)),
    *(ColumnRule(name, "time") for name in ("start_time", "end_time")),
    ColumnRule("duration_s", low=1, high=3600),
    ColumnRule("data_amount_mb"),
    ColumnRule("bandwidth_req_mbps", low=0.5, high=15),
    ColumnRule("throughput_mbps", low=0.05, high=15),
    ColumnRule("jitter_ms", low=0.1, high=250),
    ColumnRule("packet_loss_percent", high=80),
    *(ColumnRule(name) for name in ENERGY_FIELDS),
)


def resolve_aliases(columns: Sequence[str], aliases: Aliases) -> dict[str, str]:
    """Return ``{alias: canonical}`` using the first matching alias of each missing column."""
    renames = {}
    for canonical, candidates in aliases.items():
        matches = [
            name for name in candidates if name in columns and name not in renames
        ]
        if matches and canonical not in columns:
            renames[matches[0]] = canonical
    return renames


def apply_aliases(df: DataFrame, aliases: Aliases) -> DataFrame:
    """Rename aliased columns to their canonical names, unless the canonical column exists."""
    renames = resolve_aliases(df.columns, aliases)
    return df.toDF(*[renames.get(name, name) for name in df.columns])


def _get_present_and_typed_values(
    df: DataFrame, rule: ColumnRule
) -> tuple[Column, Column]:
    """Return a column's value (null if missing) and its typed value (also null if mistyped)."""
    if rule.name not in df.columns:
        return F.lit(None), F.lit(None)
    value = named(rule.name)
    data_type = df.schema[rule.name].dataType
    if rule.kind == "number" and isinstance(data_type, NumericType):
        return finite(value), finite(value)
    if rule.kind == "number":
        return value, parse_decimal(value.cast("string"))
    if rule.kind == "time" and not isinstance(data_type, TimestampType):
        return value, parse_iso_time(value.cast("string"))
    return value, value


def validate_table(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Count the missing, mistyped and out-of-range values of each rule's column in one pass."""

    def count_violations(rule: ColumnRule) -> Column:
        value, typed_value = _get_present_and_typed_values(df, rule)
        out_of_range = (
            ~typed_value.between(rule.low, rule.high)
            if rule.kind == "number"
            else F.lit(False)
        )
        return F.struct(
            F.lit(rule.name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.count_if(value.isNotNull() & typed_value.isNull()).alias("n_bad_type"),
            F.count_if(out_of_range).alias("n_out_of_range"),
        )

    counts_df = df.agg(F.array(*map(count_violations, rules)).alias("columns")).select(
        F.inline("columns")
    )
    return counts_df.withColumn(
        "ok", F.greatest("n_missing", "n_bad_type", "n_out_of_range") == 0
    )


def build_validation_report(
    df: DataFrame,
    rules: Sequence[ColumnRule],
    aliases: Aliases | None = None,
    schema_version: str = UNKNOWN_SCHEMA_VERSION,
) -> DataFrame:
    """Build a single-row validation report.

    It holds the overall result, the failing columns by violation type and, in ``columns``, the
    per-column counts.
    """
    renames = resolve_aliases(df.columns, aliases or {})
    renamed_df = apply_aliases(df, aliases or {})
    missing_columns = [
        rule.name for rule in rules if rule.name not in renamed_df.columns
    ]
    applied_aliases = F.create_map(
        *[F.lit(name) for pair in renames.items() for name in pair]
    )

    def collect_failing_columns(count_col: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col(count_col) > 0, F.col("column_name")))
        )

    return validate_table(renamed_df, rules).agg(
        (F.every("ok") & F.lit(not missing_columns)).alias("ok"),
        F.lit(missing_columns).cast("array<string>").alias("missing"),
        collect_failing_columns("n_bad_type").alias("dtype_issues"),
        collect_failing_columns("n_out_of_range").alias("range_issues"),
        applied_aliases.cast("map<string,string>").alias("applied_aliases"),
        F.lit(schema_version).alias("schema_version"),
        F.collect_list(F.struct("*")).alias("columns"),
    )
