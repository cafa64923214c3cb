"""Clean, reshape and summarize long-format node metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joulecast.functions.numbers import finite, sum_or_zero
from joulecast.functions.physics import CpuPowerModel
from joulecast.functions.quantiles import approx_percentiles
from joulecast.functions.times import (
    HOUR_S,
    format_timestamp,
    parse_iso_time,
    period_index,
    period_start,
    seconds_between,
    utc_date,
)
from joulecast.operators.nodes import NODE_DEFAULTS, enrich_with_nodes
from joulecast.operators.rows import (
    evaluate_once,
    nullify_non_finite,
    add_previous_value,
    min_row_struct,
)
from joulecast.operators.windows import WINDOW_S
from joulecast.schemas import METRIC_SERIES_KEY, STANDARD_METRICS, WINDOW_START
from joulecast.session import materialize

# Default values for fields missing from a metric record.
RECORD_DEFAULTS = {"unit": "", "quality": "measured"}


def is_standard_metric(metric: str) -> Column:
    """Return whether a row matches the given standard metric's name and subsystem."""
    subsystem, _ = STANDARD_METRICS[metric]
    return (F.col("subsystem") == subsystem) & (F.col("metric") == metric)


def _is_any_standard_metric(metrics: Sequence[str]) -> Column:
    condition = F.lit(False)
    for metric in metrics:
        condition |= is_standard_metric(metric)
    return condition


def _parse_and_filter_timestamps(records: DataFrame) -> DataFrame:
    """Parse ``ts`` into a timestamp and drop the records where parsing fails."""
    parsed = evaluate_once(records, instant=parse_iso_time(F.col("ts")))
    return (
        parsed.drop("ts").withColumnRenamed("instant", "ts").filter(F.isnotnull("ts"))
    )


def clean_metrics(records: DataFrame) -> DataFrame:
    """Drop invalid records and deduplicate by series and timestamp, keeping the smallest value.

    ``n_records`` is the number of valid records for that key before deduplication.
    """
    valid_records = (
        _parse_and_filter_timestamps(records.withColumn("value", finite("value")))
        .dropna(subset=[*METRIC_SERIES_KEY, "value"])
        .fillna({"source_type": NODE_DEFAULTS["source_type"], **RECORD_DEFAULTS})
    )
    value_cols = ("value", "source_type", "site", "unit", "interval_ms", "quality")
    return (
        valid_records.groupBy(*METRIC_SERIES_KEY, "ts")
        .agg(min_row_struct(*value_cols).alias("kept"), F.count("*").alias("n_records"))
        .select(
            *METRIC_SERIES_KEY,
            "ts",
            *[f"kept.{name}" for name in value_cols],
            "n_records",
        )
    )


def align_metrics(metrics: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Pivot the clean standard metrics into one wide row per node and window.

    Network energy is additive, so it is summed; every other metric is a gauge and is averaged.
    """

    def aggregate_metric(metric: str) -> Column:
        agg_func = F.sum if metric == "network_energy" else F.avg
        return agg_func(F.when(F.col("metric") == metric, F.col("value"))).alias(metric)

    return (
        metrics.filter(_is_any_standard_metric(list(STANDARD_METRICS)))
        .groupBy("node_id", period_start("ts", window_s).alias(WINDOW_START))
        .agg(F.count("*").alias("n_values"), *map(aggregate_metric, STANDARD_METRICS))
    )


def to_long_metrics(
    readings: DataFrame, nodes: DataFrame, cpu_model: CpuPowerModel = CpuPowerModel()
) -> DataFrame:
    """Unpivot wide readings into standard metric records with units and labels."""
    location_cols = ("region", "country", "grid_api")
    labels_by_metric = {
        "power": {
            "a": F.lit(cpu_model.a),
            "b": F.lit(cpu_model.b),
            "u_percent": F.col("utilisation"),
        },
        "energy_per_bit_tx_adjusted": {
            "energy_per_bit_raw": F.col("energy_per_bit_raw")
        },
    }

    def build_label_map(labels: dict[str, Column]) -> Column:
        label_values = [value.cast("string") for value in labels.values()]
        return F.map_from_arrays(F.lit(list(labels)), F.array(*label_values))

    def build_record(metric: str) -> Column:
        subsystem, unit = STANDARD_METRICS[metric]
        labels = F.col("shared_labels")
        if metric in labels_by_metric:
            labels = F.map_concat(labels, build_label_map(labels_by_metric[metric]))
        return F.struct(
            F.lit(subsystem).alias("subsystem"),
            F.lit(metric).alias("metric"),
            F.col(metric).alias("value"),
            F.lit(unit).alias("unit"),
            labels.alias("labels"),
        )

    valid_readings = nullify_non_finite(readings.dropna(subset=["node_id", "ts"]))
    enriched = enrich_with_nodes(
        valid_readings, nodes, ["source_type", *location_cols]
    ).withColumns(
        {
            "ts": format_timestamp("ts"),
            "shared_labels": build_label_map(
                {name: F.col(name) for name in ("node_id", *location_cols, "seq")}
            ),
        }
    )
    records = enriched.select(
        "*", F.inline(F.array(*map(build_record, STANDARD_METRICS)))
    )
    return records.select(
        "source_type",
        *METRIC_SERIES_KEY,
        "ts",
        "value",
        "unit",
        "interval_ms",
        *location_cols,
        "labels",
    )


def summarize_ticks(
    records: DataFrame, keys: Sequence[str] = ("source_type",)
) -> DataFrame:
    """Count records per tick (key and timestamp) and compute the gap since the previous tick.

    Keys have low cardinality and timestamps are unbounded, so ticks are sorted in hourly buckets.
    """
    ticks = materialize(
        _parse_and_filter_timestamps(records)
        .groupBy(*keys, F.col("ts").alias("tick_ts"))
        .agg(F.count("*").alias("n_records"))
    )
    lagged = add_previous_value(
        ticks, keys, "tick_ts", period_index("tick_ts", HOUR_S), "previous"
    )
    return lagged.select(
        *ticks.columns, seconds_between("previous", "tick_ts").alias("gap_s")
    )


def compute_record_checksums(records: DataFrame) -> DataFrame:
    """Compute counts and checksums per node and metric, to reconcile two copies of a dataset."""
    label_chars = F.length(F.array_join(F.map_values("labels"), ""))
    return records.groupBy("node_id", "metric").agg(
        F.count("*").alias("n_records"),
        F.count(finite("value")).alias("n_values"),
        F.sum(finite("value")).alias("sum_value"),
        sum_or_zero(F.array_size(F.map_keys("labels"))).alias("n_labels"),
        sum_or_zero(label_chars).alias("label_chars"),
    )


def compute_value_quantiles(metrics: DataFrame) -> DataFrame:
    """Compute each metric's fleet-wide distribution per UTC date; overall rows have a null date."""
    metric_keys = ["subsystem", "metric"]
    return (
        metrics.withColumn("date", utc_date("ts"))
        .groupingSets([[*metric_keys, "date"], metric_keys], *metric_keys, "date")
        .agg(
            F.count("*").alias("n_values"),
            F.avg("value").alias("avg_value"),
            *approx_percentiles("value", p05=0.05, p50=0.5, p95=0.95),
        )
    )


def compute_site_energy(metrics: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute daily CPU, network and renewable watt-hours per site.

    Uses the renewable share the node reported at the same timestamp, falling back to the catalog.
    """
    value = F.col("value")
    reported_share = F.col("reported_share")
    node_ts_window = Window.partitionBy("node_id", "ts")
    energy_metrics = metrics.filter(
        _is_any_standard_metric(["power", "network_energy", "renewable_share"])
    )
    with_energy = energy_metrics.withColumns(
        {
            "cpu_Wh": F.when(
                is_standard_metric("power"),
                value * F.col("interval_ms") / (HOUR_S * 1000),
            ),
            "network_Wh": F.when(is_standard_metric("network_energy"), value / HOUR_S),
            "reported_share": F.max(
                F.when(is_standard_metric("renewable_share"), value)
            ).over(node_ts_window),
        }
    )
    energy = F.coalesce("cpu_Wh", "network_Wh")
    energy_sums = [sum_or_zero(name).alias(name) for name in ("cpu_Wh", "network_Wh")]
    daily_node_totals = (
        with_energy.filter(energy.isNotNull())
        .groupBy("site", utc_date("ts").alias("date"), "node_id")
        .agg(
            *energy_sums,
            sum_or_zero(energy * reported_share).alias("reported_Wh"),
            sum_or_zero(F.when(reported_share.isNull(), energy)).alias("unreported_Wh"),
        )
    )
    renewable_energy = F.col("reported_Wh") + F.col("unreported_Wh") * F.col(
        "renewable_share"
    )
    return (
        enrich_with_nodes(daily_node_totals, nodes, ["renewable_share"])
        .groupBy("site", "date")
        .agg(
            F.count("*").alias("n_nodes"),
            *energy_sums,
            F.sum(renewable_energy).alias("renewable_Wh"),
        )
    )
