"""Tests for boosted tree models of links, nodes and hosts, using small ensembles and held-out rows."""

import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from joulecast.functions.errors import rmse
from joulecast.models.power_trees import (
    REQUEST_FEATURES,
    fit_baseline,
    predict_test_hours,
)
from joulecast.models.scoring import (
    REQUEST_ALIASES,
    align_features,
    resolve_aliases,
    score_tabular,
)
from joulecast.models.trees import TabularModel, compute_partition_count
from joulecast.operators.power import build_hourly_features, build_power_series
from joulecast.operators.series import select_split
from joulecast.schemas import SCORING_REQUEST_SCHEMA
from joulecast.session import materialize
from joulecast.settings import TreeSettings
from joulecast.sources.streams import replay_table
from joulecast.streaming.power import score_request_stream
from joulecast.streaming.running import StreamRun
from tests.building import ts_at, make_lines_df, make_power_csv_lines, make_df
from tests.comparing import records, to_sorted_tuples

SMALL_TREE_SETTINGS = TreeSettings(
    n_trees=3, max_depth=3, learning_rate=0.3, min_leaf_rows=5
)
ENERGY = "sum_energy_Wh"
DURATION = "sum_duration_s"
SERIES = {"ab": [1, 5, 9] * 40, "cb": [None] + [20, 30] * 40, "ef": [5]}


def test_partition_count_grows_with_ensemble_size_unless_dataset_is_small():
    assert [
        compute_partition_count(3_000_000, n_trees) for n_trees in (8, 24, 400)
    ] == [2, 2, 11]
    assert compute_partition_count(30_000, 400) == 2


def test_request_features_are_aligned_to_model_features(spark):
    feature_maps = [[("b", 2.0), ("z", 9.0)], [("a", math.nan), ("B", 1.0)], [], None]
    rows = [
        {"request_id": n, "features": features}
        for n, features in enumerate(feature_maps)
    ]
    requests_df = make_df(spark, SCORING_REQUEST_SCHEMA, rows)
    columns = ["aligned", "n_padded", "n_dropped"]
    assert to_sorted_tuples(
        align_features(requests_df, ["a", "b"]), "request_id", *columns
    ) == [
        (0, [0.0, 2.0], 1, 1),
        (1, [None, 0.0], 1, 1),
        (2, [0.0, 0.0], 2, 0),
        (3, None, None, None),
    ]
    assert to_sorted_tuples(align_features(requests_df, []), "request_id", *columns)[
        0
    ] == (0, [2.0, 9.0], 0, 0)


def test_alias_resolution_prefers_canonical_name_then_first_alias(spark):
    cpu_feature, memory_feature = REQUEST_ALIASES
    feature_maps = [
        [("mem", 3.0), ("cpu", 2.0), ("cpu_util", 1.0)],
        [(cpu_feature, None), ("cpu", 2.0)],
    ]
    feature_maps += [[("CPU", 2.0)], None]
    rows = [
        {"request_id": n, "features": features}
        for n, features in enumerate(feature_maps)
    ]
    requests_df = make_df(spark, SCORING_REQUEST_SCHEMA, rows)
    columns = ["applied_aliases", "aligned"]
    resolved_df = align_features(
        resolve_aliases(requests_df, REQUEST_ALIASES), [cpu_feature, memory_feature]
    )
    assert to_sorted_tuples(resolved_df, "request_id", *columns) == [
        (0, ["cpu_util", "mem"], [1.0, 3.0]),
        (1, [], [None, 0.0]),
        (2, [], [0.0, 0.0]),
        (3, None, None),
    ]
    assert to_sorted_tuples(
        resolve_aliases(requests_df, {}), *requests_df.columns
    ) == to_sorted_tuples(requests_df)


def test_reloaded_baseline_imputes_and_scores_stream_and_batch_identically(
    spark, tmp_path
):
    hourly_df = materialize(
        build_hourly_features(
            build_power_series(
                make_lines_df(spark, {"a.csv": make_power_csv_lines(400)})
            )
        )
    )
    fit_baseline(hourly_df, SMALL_TREE_SETTINGS).save(str(tmp_path / "model"))
    model = TabularModel.load(str(tmp_path / "model"))
    assert tuple(model.feature_names) == REQUEST_FEATURES
    summary_df = predict_test_hours(model, hourly_df).agg(
        F.min("n_imputed"), rmse() / F.stddev("y")
    )
    [(min_imputed, relative_error)] = to_sorted_tuples(summary_df)
    assert min_imputed == 1 and relative_error < 0.2

    high_load_features = [
        ("cpu_usage_percent", 90.0),
        ("lag_1h", 365.0),
        ("lag_6h", None),
    ]
    feature_maps = [
        high_load_features,
        [("unknown", 1.0), *high_load_features[::-1]],
        [],
        None,
    ]
    rows = [
        {"request_id": n, "features": features}
        for n, features in enumerate(feature_maps)
    ]
    requests_df = make_df(spark, SCORING_REQUEST_SCHEMA, rows)
    columns = ["request_id", "power_forecast", "error"]
    batch_results = to_sorted_tuples(score_tabular(requests_df, model), *columns)
    assert batch_results[0][1] == batch_results[1][1] > batch_results[2][1] + 100
    assert batch_results[3] == (3, None, "missing_features")
    for stream in replay_table(requests_df, str(tmp_path / "landing"), "request_id"):
        run = StreamRun(str(tmp_path / "checkpoints"))
        score_request_stream(stream, model, str(tmp_path / "answers"), run)
    assert (
        to_sorted_tuples(spark.read.parquet(str(tmp_path / "answers")), *columns)
        == batch_results
    )
