"""Gap detection, gap filling and coverage reports for link traffic."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulecast.functions.times import DAY_S, HOUR_S, period_index, utc_date
from joulecast.operators.rows import repeat_rows, repartition_across_cores
from joulecast.operators.series import series_window, unbounded_window
from joulecast.operators.windows import WINDOW_S
from joulecast.schemas import ENERGY_TARGET, LINK_KEY, TARGETS, WINDOW_START

ELAPSED_LAGS_S = {"energy_lag_5m": 300, "energy_lag_1h": HOUR_S, "energy_lag_1d": DAY_S}
TICKS_PER_BLOCK = 56 * DAY_S // WINDOW_S
_RECEIVERS_PER_BLOCK = 64


def _add_next_tick(windows: DataFrame) -> DataFrame:
    ticks_df = windows.withColumn("tick", period_index(WINDOW_START, WINDOW_S))
    return ticks_df.withColumn("next_tick", F.lead("tick").over(series_window()))


def _tick_to_timestamp(tick: Column) -> Column:
    return F.timestamp_seconds(tick * WINDOW_S)


def find_outage_gaps(windows: DataFrame) -> DataFrame:
    """Return one row per gap between consecutive observed windows of a link."""
    gap_start = F.col("tick") + 1
    gap_end = F.col("next_tick")
    gaps_df = _add_next_tick(windows).filter(gap_end > gap_start)
    return gaps_df.select(
        *LINK_KEY,
        _tick_to_timestamp(gap_start).alias("gap_start_ts"),
        _tick_to_timestamp(gap_end).alias("gap_end_ts"),
        (gap_end - gap_start).alias("n_missing_windows"),
    )


def build_tick_grid(
    windows: DataFrame, lags: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Resample each link to a regular grid from its first to last window, filling gaps with 0.

    Each row has its ``position`` among the link's ``n_ticks``, plus one column per entry in
    ``lags``, which maps an output name to a source column and an offset in ticks.

    Each window is replicated to every time block that needs it or the gap after it. The grid,
    which is far larger than its input, is therefore never shuffled, and an outlier date cannot
    make a single task generate decades of rows.
    """
    max_lag = max(ticks for _, ticks in lags.values())
    link_window = unbounded_window(series_window())
    tick = F.col("tick")
    interval_end = F.col("until")
    block_start = F.col("block") * TICKS_PER_BLOCK
    intervals_df = _add_next_tick(windows).withColumns(
        {
            "until": F.coalesce("next_tick", tick + 1),
            "first": F.min(tick).over(link_window),
            "last": F.max(tick).over(link_window),
        }
    )
    first_block = F.floor(tick / TICKS_PER_BLOCK)
    last_block = F.floor(F.least(interval_end - 1 + max_lag, "last") / TICKS_PER_BLOCK)
    replicated_df = repeat_rows(intervals_df, last_block - first_block + 1, "block")
    blocks_df = repartition_across_cores(
        replicated_df.withColumn("block", first_block + F.col("block")),
        [*LINK_KEY, "block"],
    )

    start_tick = F.greatest(tick, block_start - max_lag)
    end_tick = F.least(interval_end, block_start + TICKS_PER_BLOCK)
    grid_tick = start_tick + F.col("offset")
    grid_df = repeat_rows(blocks_df, end_tick - start_tick, "offset").select(
        *LINK_KEY,
        _tick_to_timestamp(grid_tick).alias(WINDOW_START),
        (grid_tick == tick).alias("observed"),
        *[
            F.when(grid_tick == tick, F.col(c)).otherwise(0).alias(c)
            for c in ("n_events", *TARGETS)
        ],
        (grid_tick - F.col("first")).alias("position"),
        (F.col("last") - F.col("first") + 1).alias("n_ticks"),
        "block",
    )
    block_window = series_window([*LINK_KEY, "block"])
    lagged_df = grid_df.withColumns(
        {name: F.lag(*lag).over(block_window) for name, lag in lags.items()}
    )
    return lagged_df.filter(
        F.col(WINDOW_START) >= _tick_to_timestamp(block_start)
    ).drop("block")


def fill_gaps(windows: DataFrame) -> DataFrame:
    """Fill gaps using ``build_tick_grid`` and add 5-minute, 1-hour and 1-day energy lags."""
    lags = {
        name: (ENERGY_TARGET, lag_s // WINDOW_S)
        for name, lag_s in ELAPSED_LAGS_S.items()
    }
    return build_tick_grid(windows, lags).drop("position", "n_ticks")


def _explode_date_range(start: date, end: date) -> Column:
    if end <= start:
        raise ValueError(f"The period from {start} up to {end} holds no day.")
    return F.explode(F.sequence(F.lit(start), F.lit(end - timedelta(days=1))))


def _select_site_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.select("site", "node_id").dropna()


def _count_daily_windows(windows: DataFrame) -> DataFrame:
    by_link_and_date = windows.groupBy(*LINK_KEY, utc_date(WINDOW_START).alias("date"))
    return by_link_and_date.agg(F.count("*").alias("n_windows"))


def link_coverage(
    windows: DataFrame, nodes: DataFrame, start: date, end: date
) -> DataFrame:
    """List every directed intra-site link per day in ``[start, end)``, flagging days without data.

    The output size is quadratic in the number of nodes per site; use ``site_coverage`` for large
    sites. The self-join is salted by hashing receivers into blocks, to spread a site across tasks.
    """
    site_nodes = _select_site_nodes(nodes)
    n_blocks = F.ceil(F.count("*") / _RECEIVERS_PER_BLOCK).alias("blocks")
    nodes_with_block_count = site_nodes.join(
        site_nodes.groupBy("site").agg(n_blocks), "site"
    )
    senders = nodes_with_block_count.select(
        "site",
        F.col("node_id").alias("src_node"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )
    receivers = nodes_with_block_count.select(
        "site",
        F.col("node_id").alias("dst_node"),
        F.pmod(F.xxhash64("node_id"), "blocks").alias("block"),
    )
    links = senders.join(receivers, ["site", "block"]).filter(
        F.col("src_node") != F.col("dst_node")
    )
    return (
        links.select("site", *LINK_KEY, _explode_date_range(start, end).alias("date"))
        .join(_count_daily_windows(windows), [*LINK_KEY, "date"], "left")
        .fillna(0, ["n_windows"])
        .select(
            "site",
            *LINK_KEY,
            "date",
            "n_windows",
            (F.col("n_windows") == 0).alias("is_missing"),
        )
    )


def site_coverage(
    windows: DataFrame, nodes: DataFrame, start: date, end: date
) -> DataFrame:
    """Count the intra-site links with and without traffic per site and day in ``[start, end)``.

    Possible links are counted rather than enumerated, so the cost is linear in nodes and windows.
    """
    site_nodes = _select_site_nodes(nodes)
    activity_df = (
        _count_daily_windows(windows)
        .join(site_nodes.withColumnRenamed("node_id", "src_node"), "src_node")
        .join(site_nodes.withColumnRenamed("node_id", "dst_node"), ["site", "dst_node"])
        .groupBy("site", "date")
        .agg(
            F.count("*").alias("n_active_links"), F.sum("n_windows").alias("n_windows")
        )
    )
    n_nodes = F.col("n_nodes")
    return (
        site_nodes.groupBy("site")
        .agg(F.count("*").alias("n_nodes"))
        .withColumn("date", _explode_date_range(start, end))
        .join(activity_df, ["site", "date"], "left")
        .fillna(0, ["n_active_links", "n_windows"])
        .withColumn("n_silent_links", n_nodes * (n_nodes - 1) - F.col("n_active_links"))
    )
