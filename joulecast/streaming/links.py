"""Streaming window aggregations and features for link transfer events."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, DateType, IntegerType

from joulecast.functions.arrays import array_mean, array_std
from joulecast.functions.numbers import finite
from joulecast.functions.times import extract_calendar_parts, seconds_between, utc_date
from joulecast.operators.events import (
    EVENT_ID,
    drop_incomplete,
    filter_valid_transfers,
    normalize_events,
)
from joulecast.operators.inbound import ALLOWED_LATENESS_S
from joulecast.operators.rows import min_row_struct
from joulecast.operators.windows import (
    DEFAULT_WINDOW,
    add_efficiency_ratios,
    flatten_window_bounds,
    window_sums,
)
from joulecast.plans.gold import merge_delivery
from joulecast.schemas import (
    COUNT,
    INSTANT,
    LINK_KEY,
    NUMBER,
    TARGETS,
    TEXT,
    WINDOW_START,
    record,
)
from joulecast.settings import FeatureSettings
from joulecast.streaming.running import StreamRun, parquet_append_writer

_MEASURES = ("energy_Wh", "duration_s", "effective_mb")
_CORES_PER_WRITER = 8

# Represents null in arrays, because a stateful function cannot return null array elements.
_NULL_SENTINEL = math.inf

CLOSED_WINDOW_SCHEMA = record(
    **dict.fromkeys(LINK_KEY, TEXT),
    window_start_ts=INSTANT,
    window_end_ts=INSTANT,
    n_events=COUNT,
    **{f"sum_{measure}": NUMBER for measure in _MEASURES},
    energy_Wh_per_effective_mb=NUMBER,
    date=DateType(),
)

LIVE_FEATURES_SCHEMA = record(
    **dict.fromkeys(LINK_KEY, TEXT),
    window_start_ts=INSTANT,
    **dict.fromkeys(TARGETS, NUMBER),
    **dict.fromkeys(("energy_lags", "duration_lags"), ArrayType(NUMBER)),
    **dict.fromkeys(("energy_roll_mean", "energy_roll_std"), NUMBER),
    **dict.fromkeys(("hour", "dow"), IntegerType()),
)

_LAG_STATE_SCHEMA = record(**dict.fromkeys(TARGETS, ArrayType(NUMBER)))
_WINDOW_WITH_LAGS_SCHEMA = record(
    **dict.fromkeys(LINK_KEY, TEXT),
    micros=COUNT,
    **dict.fromkeys(TARGETS, ArrayType(NUMBER)),
)


def is_on_time(lateness_s: int) -> Column:
    """Return whether an event arrived within ``lateness_s`` seconds after its start time."""
    return (
        seconds_between("start_ts", "arrived_at")
        .between(0, lateness_s)
        .eqNullSafe(True)
    )


def aggregate_closed_windows(
    transfers: DataFrame, window: str, lateness_s: int
) -> DataFrame:
    """Aggregate on-time transfers per link, emitting each window once when the watermark passes it.

    Lateness is computed from each row's arrival time, so for rows in arrival order the watermark
    drops nothing and batch boundaries do not affect the result. Redelivered events are
    deduplicated with an initial aggregation rather than ``dropDuplicates``, because it is
    deterministic and combines duplicates before the shuffle. Both aggregations evict a window's
    state when it closes.
    """
    first_arrival = min_row_struct(
        "arrived_at", "duration_s", "energy_Wh", "effective_mb"
    )
    windows = (
        transfers.where(is_on_time(lateness_s))
        .withWatermark("start_ts", f"{lateness_s} seconds")
        .groupBy(
            F.window("start_ts", window), *LINK_KEY, EVENT_ID, F.unix_micros("start_ts")
        )
        .agg(*[first_arrival[measure].alias(measure) for measure in _MEASURES])
        .groupBy("window", *LINK_KEY)
        .agg(F.count("*").alias("n_events"), *window_sums(_MEASURES))
    )
    with_ratios = add_efficiency_ratios(flatten_window_bounds(windows))
    return with_ratios.withColumn("date", utc_date(WINDOW_START)).select(
        CLOSED_WINDOW_SCHEMA.names
    )


def append_closed_link_windows(
    events: DataFrame,
    windows_path: str,
    late_path: str,
    run: StreamRun,
    window: str = DEFAULT_WINDOW,
    lateness_s: int = ALLOWED_LATENESS_S,
) -> None:
    """Append link windows to a date-partitioned table as they close.

    Transfers that fail ``is_on_time`` are written to ``late_path`` instead.
    """
    spark = events.sparkSession
    transfers = filter_valid_transfers(drop_incomplete(normalize_events(events)))
    writers_per_date = max(
        1, spark.sparkContext.defaultParallelism // _CORES_PER_WRITER
    )
    closed_windows = aggregate_closed_windows(
        transfers, window, lateness_s
    ).repartition("date", F.pmod(F.hash(*LINK_KEY), writers_per_date))
    run.execute(
        spark,
        windows=parquet_append_writer(closed_windows, windows_path).partitionBy("date"),
        late=parquet_append_writer(transfers.where(~is_on_time(lateness_s)), late_path),
    )


def maintain_gold(
    events: DataFrame,
    gold_path: str,
    ledger_path: str,
    run: StreamRun,
    window: str = DEFAULT_WINDOW,
) -> None:
    """Merge every micro-batch into the gold table, so that late events are never dropped."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_delivery(batch_df, gold_path, ledger_path, window)

    run.execute(events.sparkSession, gold=events.writeStream.foreachBatch(merge_batch))


def _with_lagged_values(windows: DataFrame, n_lags: int) -> DataFrame:
    """Replace each target with an array of its current and ``n_lags`` prior values, newest first.

    Streaming DataFrames do not support ``lag``, so each link's latest values are kept in group
    state. The state never times out.
    """

    def compute_lags(
        link_key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(pdf_iter)
        sort_indices = np.argsort(pdf["micros"].to_numpy())
        previous_values = state.getOption or np.full(
            (len(TARGETS), n_lags), _NULL_SENTINEL
        )
        new_values = [pdf[target].to_numpy()[sort_indices] for target in TARGETS]
        series = np.hstack([np.array(previous_values, float), new_values])
        state.update(tuple(series[:, -n_lags:].tolist()))
        lag_windows = np.lib.stride_tricks.sliding_window_view(
            series, n_lags + 1, axis=1
        )[:, :, ::-1]
        lags_by_target = {
            target: values.tolist() for target, values in zip(TARGETS, lag_windows)
        }
        micros = pdf["micros"].to_numpy()[sort_indices]
        yield pd.DataFrame(
            {**dict(zip(LINK_KEY, link_key)), "micros": micros, **lags_by_target}
        )

    targets_df = windows.select(
        *LINK_KEY, F.unix_micros(WINDOW_START).alias("micros"), *TARGETS
    )
    grouped_by_link = targets_df.fillna(_NULL_SENTINEL, list(TARGETS)).groupBy(
        *LINK_KEY
    )
    lagged_df = grouped_by_link.applyInPandasWithState(
        compute_lags,
        _WINDOW_WITH_LAGS_SCHEMA,
        _LAG_STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return lagged_df.withColumns(
        {target: F.transform(target, finite) for target in TARGETS}
    )


def compute_live_features(
    windows: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute the lag and rolling features used in training on a stream of closed windows."""
    lagged_df = _with_lagged_values(windows, max(settings.max_lag, settings.rolling, 1))
    energy, duration = map(F.col, TARGETS)
    rolling_values = F.slice(energy, 1, settings.rolling)
    window_start = F.timestamp_micros("micros")
    return lagged_df.select(
        *LINK_KEY,
        window_start.alias(WINDOW_START),
        *[F.get(target, 0).alias(target) for target in TARGETS],
        F.slice(energy, 2, settings.max_lag).alias("energy_lags"),
        F.slice(duration, 2, settings.max_lag).alias("duration_lags"),
        array_mean(rolling_values).alias("energy_roll_mean"),
        array_std(rolling_values).alias("energy_roll_std"),
        *[
            extract_calendar_parts(window_start)[part].alias(part)
            for part in ("hour", "dow")
        ],
    )


def append_live_features(
    windows: DataFrame,
    path: str,
    run: StreamRun,
    settings: FeatureSettings = FeatureSettings(),
) -> None:
    """Append a feature row per window streamed from the ``append_closed_link_windows`` table."""
    run.execute(
        windows.sparkSession,
        features=parquet_append_writer(compute_live_features(windows, settings), path),
    )
