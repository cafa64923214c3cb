"""Lag features, rolling statistics, splits and sequence samples for keyed time series.

These operators sort each series in a single task, so they are meant for rows that have already
been aggregated to fixed windows. That limits a series to 105,120 five-minute windows per year,
regardless of how many events its key has. Operators on the same keys share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from joulecast.functions.numbers import EPSILON, snap_to_zero
from joulecast.functions.times import extract_calendar_parts
from joulecast.schemas import LINK_KEY, LINK_TARGET_KEY, TARGETS, WINDOW_START
from joulecast.settings import SplitSettings

SPLITS = ("train", "val", "test")
CALENDAR_COLUMNS = ("hour", "dow", "month")


def series_window(
    keys: Sequence[str] = LINK_KEY, order: Sequence[str] = (WINDOW_START,)
) -> WindowSpec:
    """Return a window spec partitioned by series key and ordered by time."""
    return Window.partitionBy(*keys).orderBy(*order)


def unbounded_window(window_spec: WindowSpec) -> WindowSpec:
    """Return a frame over the whole series that reuses the sort of ``window_spec``."""
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sort_series(
    df: DataFrame, keys: Sequence[str] = LINK_KEY, ts: str = WINDOW_START
) -> DataFrame:
    """Sort by key and time for writing. A long series is spread over consecutive partitions."""
    return df.repartitionByRange(*keys, ts).sortWithinPartitions(*keys, ts)


def add_lag_features(
    df: DataFrame, window_spec: WindowSpec, targets: Sequence[str], max_lag: int
) -> DataFrame:
    """Add ``<target>_lag_k``, the value k rows earlier, regardless of gaps in time."""
    return df.withColumns(
        {
            f"{target}_lag_{k}": F.lag(target, k).over(window_spec)
            for target in targets
            for k in range(1, max_lag + 1)
        }
    )


def add_rolling_statistics(
    df: DataFrame,
    window_spec: WindowSpec,
    targets: Sequence[str],
    length: int,
    causal: bool = False,
) -> DataFrame:
    """Add ``<target>_roll_mean`` and ``<target>_roll_std`` (sample stddev) over ``length`` rows.

    The frame ends at the current row, or at the previous row if ``causal``. Nulls are ignored.
    """
    if length <= 0:
        return df
    frame_end = -1 if causal else 0
    frame = window_spec.rowsBetween(frame_end - length + 1, frame_end)
    return df.withColumns(
        {
            f"{target}_roll_{name}": agg_func(target).over(frame)
            for target in targets
            for name, agg_func in (("mean", F.avg), ("std", F.stddev_samp))
        }
    )


def add_calendar_features(df: DataFrame, ts: str = WINDOW_START) -> DataFrame:
    """Add the UTC ``hour``, ``dow`` (Monday is 0) and ``month``."""
    return df.withColumns(extract_calendar_parts(ts))


def split_label(position: Column, length: Column, fractions: SplitSettings) -> Column:
    """Return 'train', 'val' or 'test' for a zero-based position in a series.

    Every series has a train row, and every series with at least two rows has a test row. The split
    boundaries use floating point, where 0.7 + 0.1 is just under 0.8, so ten rows split 7/0/3.
    """
    return (
        F.when(position == 0, "train")
        .when(position == length - 1, "test")
        .when(position < F.floor(length * fractions.train), "train")
        .when(position < F.floor(length * (fractions.train + fractions.val)), "val")
        .otherwise("test")
    )


def assign_splits(
    df: DataFrame, window_spec: WindowSpec, fractions: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add each row's zero-based ``position`` in its series and its chronological ``split``."""
    indexed_df = df.withColumns(
        {
            "position": F.row_number().over(window_spec).cast("long") - 1,
            "_length": F.count("*").over(unbounded_window(window_spec)),
        }
    )
    label = split_label(F.col("position"), F.col("_length"), fractions)
    return indexed_df.withColumn("split", label).drop("_length")


def in_split(*splits: str) -> Column:
    """Return a predicate that matches rows in any of the given splits."""
    return F.col("split").isin(*splits)


def select_split(df: DataFrame, *splits: str) -> DataFrame:
    """Filter to rows in the given splits."""
    return df.filter(in_split(*splits))


def split_counts(value_col: str = "y") -> list[Column]:
    """Return the aggregates ``n_train``, ``n_val`` and ``n_test``, which count non-null values."""
    return [
        F.count(F.when(in_split(name), F.col(value_col))).alias(f"n_{name}")
        for name in SPLITS
    ]


def stack_targets(df: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Unpivot to one row per link window and ``target``, with its value ``y`` and its split.

    Uses ``inline`` because it preserves the input's partitioning by link and ``unpivot`` does not.
    """
    target_structs = [
        F.struct(F.lit(name).alias("target"), F.col(name).alias("y"))
        for name in targets
    ]
    stacked_df = df.select(
        *LINK_KEY, WINDOW_START, "split", F.inline(F.array(*target_structs))
    )
    return stacked_df.select(*LINK_TARGET_KEY, WINDOW_START, "split", "y")


def stack_non_null_targets(
    df: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Apply ``stack_targets`` and drop rows where ``y`` is null."""
    return stack_targets(df, targets).filter(F.isnotnull("y"))


def collect_ordered_values(
    condition: Column | None = None, ts: str = WINDOW_START
) -> Column:
    """Collect ``y`` into a time-ordered array, optionally filtering rows by ``condition``."""
    point = F.struct(ts, "y")
    return F.sort_array(
        F.collect_list(point if condition is None else F.when(condition, point))
    )["y"]


def collect_preceding_values(
    value: Column, window_spec: WindowSpec, length: int
) -> Column:
    """Collect the values of up to ``length`` preceding rows, oldest first, preserving nulls."""
    value_structs = F.collect_list(F.struct(value.alias("value")))
    return value_structs.over(window_spec.rowsBetween(-length, -1))["value"]


def build_sequence_samples(stacked_df: DataFrame, seq_len: int) -> DataFrame:
    """Pair each value (``label``) with the previous ``seq_len`` values in its split (``history``)."""
    history = collect_preceding_values(
        F.col("y"), series_window((*LINK_TARGET_KEY, "split")), seq_len
    )
    samples_df = stacked_df.select(
        *LINK_TARGET_KEY,
        WINDOW_START,
        "split",
        history.alias("history"),
        F.col("y").alias("label"),
    )
    return samples_df.filter(F.size("history") == seq_len)


def safe_stddev(stddev: Column) -> Column:
    """Replace a null or near-zero standard deviation with 1 so that it is safe to divide by."""
    return F.when(stddev >= EPSILON, stddev).otherwise(1.0)


def scale_series(stacked_df: DataFrame) -> DataFrame:
    """Add the per-series ``train_mean`` and ``train_std``, and the standardised value ``z``."""
    window_spec = Window.partitionBy(*LINK_TARGET_KEY)
    train_value = F.when(in_split("train"), F.col("y"))
    with_stats_df = stacked_df.withColumns(
        {
            "train_mean": F.coalesce(F.avg(train_value).over(window_spec), F.lit(0.0)),
            "train_std": safe_stddev(F.stddev_samp(train_value).over(window_spec)),
        }
    )
    z = (F.col("y") - F.col("train_mean")) / F.col("train_std")
    return with_stats_df.withColumn("z", snap_to_zero(z))
