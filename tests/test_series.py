"""Tests for lags, splits, samples, KPI joins and coverage of link time series."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from joulecast.models.evaluation import compare_models, mark_champion
from joulecast.operators import series
from joulecast.operators.coverage import (
    fill_gaps,
    link_coverage,
    find_outage_gaps,
    site_coverage,
)
from joulecast.operators.events import clean_events
from joulecast.operators.windows import build_link_window_features
from joulecast.session import materialize
from joulecast.settings import SplitSettings
from joulecast.sources.tables import small_table
from tests.building import (
    LINK_SERIES_SCHEMA,
    ts_at,
    make_event,
    events,
    make_split_series_df,
)
from tests.comparing import assert_rows_equal, records, to_sorted_tuples

ENERGY_COLUMN = "sum_energy_Wh"


def test_lags_and_rolling_statistics_are_row_based_and_skip_nulls(spark):
    windows_df = make_split_series_df(spark, {"ab": [1, 2, 4, None, 8]})
    window_spec = series.series_window()
    lagged_df = series.add_lag_features(windows_df, window_spec, [ENERGY_COLUMN], 1)
    rolling_df = series.add_rolling_statistics(
        lagged_df, window_spec, [ENERGY_COLUMN], 3
    )
    assert_rows_equal(
        to_sorted_tuples(rolling_df, "position", *rolling_df.columns[-3:]),
        [
            (0, None, 1.0, None),
            (1, 1.0, 1.5, math.sqrt(0.5)),
            (2, 2.0, 7 / 3, math.sqrt(7 / 3)),
            (3, 4.0, 3.0, math.sqrt(2)),
            (4, None, 6.0, math.sqrt(8)),
        ],
    )


def test_splits_are_chronological_with_expected_sizes(spark):
    sizes = {
        1: (1, 0, 0),
        2: (1, 0, 1),
        3: (2, 0, 1),
        4: (2, 1, 1),
        5: (3, 0, 2),
        10: (7, 0, 3),
    }
    sizes |= {20: (14, 1, 5), 90: (62, 10, 18), 100: (70, 10, 20)}
    split_df = make_split_series_df(spark, {(str(n), "x"): [1] * n for n in sizes})
    rows = to_sorted_tuples(split_df, "src_node", "position", "split")
    for n, (n_train, n_val, n_test) in sizes.items():
        labels = [split for src_node, _, split in rows if src_node == str(n)]
        assert labels == ["train"] * n_train + ["val"] * n_val + ["test"] * n_test


def test_rejects_invalid_split_fractions():
    with pytest.raises(ValueError, match="share"):
        SplitSettings(0.9, 0.2)


def test_samples_preserve_null_positions_and_stay_within_a_split(spark):
    windows_df = make_split_series_df(
        spark, {"ab": [0, None, 2, 3, 4, 5, 6, 7, 8, 9], "cd": [1, 2]}
    )
    samples_df = series.build_sequence_samples(
        series.stack_targets(windows_df, [ENERGY_COLUMN]), 2
    )
    actual = [
        row[1:]
        for row in to_sorted_tuples(samples_df, "window_start_ts", "history", "label")
    ]
    assert actual[:2] == [([0.0, None], 2.0), ([None, 2.0], 3.0)]
    assert actual[-2:] == [([4.0, 5.0], 6.0), ([7.0, 8.0], 9.0)]
    assert len(actual) == 6


def test_scalers_fit_on_train_split_and_avoid_division_by_zero(spark):
    windows_df = make_split_series_df(
        spark, {"ab": [1, 3, 100], "cd": [5, 5, 7], "ef": [None, 4]}
    )
    scaled_df = series.scale_series(series.stack_targets(windows_df, [ENERGY_COLUMN]))
    assert_rows_equal(
        to_sorted_tuples(
            series.select_split(scaled_df, "test"),
            "src_node",
            "train_mean",
            "train_std",
            "z",
        ),
        [
            ("a", 2.0, math.sqrt(2), 98 / math.sqrt(2)),
            ("c", 5.0, 1.0, 2.0),
            ("e", 0.0, 1.0, 4.0),
        ],
    )


@pytest.fixture
def gold(spark):
    one_event_per_window_df = events(
        spark, *[make_event(str(n), 5 * n) for n in range(3)]
    )
    return build_link_window_features(clean_events(one_event_per_window_df))


def test_gaps_are_detected_and_filled(spark):
    rows = [("a", "b", ts_at(0), 2, 1.0, 5.0), ("a", "b", ts_at(5), 1, None, 5.0)]
    rows += [
        ("a", "b", ts_at(24 * 60), 1, 3.0, 5.0),
        ("c", "d", ts_at(50), 1, 1.0, 1.0),
    ]
    windows_df = small_table(spark, rows, LINK_SERIES_SCHEMA)
    assert to_sorted_tuples(find_outage_gaps(windows_df)) == [
        ("a", "b", ts_at(10), ts_at(24 * 60), 286)
    ]
    grid = [row[3:] for row in to_sorted_tuples(fill_gaps(windows_df))]
    assert len(grid) == 290
    assert grid[1] == (True, 1, None, 5.0, 1.0, None, None)
    assert grid[2] == (False, 0, 0.0, 0.0, None, None, None)
    assert grid[288] == (True, 1, 3.0, 5.0, 0.0, 0.0, 1.0)


def test_coverage_handles_site_spanning_multiple_blocks(spark):
    site_nodes = [("big", f"n{n}") for n in range(150)] + [
        ("alone", "x"),
        (None, "y"),
        (None, "z"),
    ]
    nodes_df = small_table(spark, site_nodes, "site string, node_id string")
    windows_df = make_split_series_df(
        spark, {("n1", "n2"): [1, 1], ("n1", "x"): [1], ("y", "z"): [1]}
    )
    date_range = (date(2025, 1, 1), date(2025, 1, 2))
    link_rows = to_sorted_tuples(
        link_coverage(windows_df, nodes_df, *date_range),
        "src_node",
        "dst_node",
        "n_windows",
    )
    assert len(set(link_rows)) == len(link_rows) == 150 * 149
    assert [row for row in link_rows if row[2]] == [("n1", "n2", 2)]
    site_rows = to_sorted_tuples(
        site_coverage(windows_df, nodes_df, *date_range).drop("date")
    )
    assert site_rows == [("alone", 1, 0, 0, 0), ("big", 150, 1, 2, 150 * 149 - 1)]


def test_comparison_uses_only_rows_predicted_by_all_models(spark):
    rows = [
        ("t", "picky", 1, 0.0, 2.0),
        ("t", "full", 1, 0.0, 1.0),
        ("t", "full", 2, 0.0, 50.0),
    ]
    rows.append(("t", "picky", 2, 0.0, None))
    schema = "target string, model string, hour int, y double, y_hat double"
    comparison_df = compare_models(small_table(spark, rows, schema), 2, ["hour"])
    assert to_sorted_tuples(
        comparison_df, "model", "n_shared", "rmse", "is_champion"
    ) == [
        ("full", 1, 1.0, True),
        ("picky", 1, 2.0, False),
    ]


def test_comparison_evaluates_prediction_udf_once_per_row(spark):
    call_count = spark.sparkContext.accumulator(0)

    def forecast(hour):
        call_count.add(1)
        return {1: None, 2: math.nan}.get(hour, 3.0)

    rows = [
        ("t", "m", hour, y)
        for hour, y in enumerate([1.0, 1.0, 1.0, None, math.nan, 5.0])
    ]
    hourly_df = materialize(
        small_table(spark, rows, "target string, model string, hour int, y double")
    )
    predictions_df = hourly_df.withColumn("y_hat", F.udf(forecast, "double")("hour"))
    assert to_sorted_tuples(
        compare_models(predictions_df, 1, ["hour"]), "n_shared", "rmse"
    ) == [(2, 2.0)]
    assert call_count.value == len(rows)


def test_champion_selection_skips_missing_rmse_and_breaks_ties_by_name(spark):
    rows = [("t", "a", None), ("t", "b", math.nan), ("t", "d", 1.0), ("t", "c", 1.0)]
    rows.append(("u", "a", None))
    marked_df = mark_champion(
        small_table(spark, rows, "target string, model string, rmse double")
    )
    assert [
        row["model"] for row in records(marked_df.filter(F.col("is_champion")))
    ] == ["c"]
