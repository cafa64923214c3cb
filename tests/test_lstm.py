"""Tests for LSTM computations, per-link models and the sharded power model."""

import math
import tracemalloc

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from joulecast.functions.errors import rmse
from joulecast.models import power_lstm
from joulecast.models.power_lstm import SequenceModel, fit_sequence_model
from joulecast.models.scoring import score_sequences
from joulecast.operators.power import (
    build_hourly_features,
    build_hourly_windows,
    build_power_series,
)
from joulecast.operators.series import (
    select_split,
    build_sequence_samples,
    stack_targets,
)
from joulecast.schemas import SCORING_REQUEST_SCHEMA
from joulecast.session import materialize
from joulecast.settings import LstmSettings
from tests.building import make_lines_df, make_power_csv_lines, make_df
from tests.comparing import records, to_sorted_tuples

SMALL_LSTM_SETTINGS = LstmSettings(
    seq_len=6, hidden_size=12, epochs=8, batch_size=16, learning_rate=0.02
)
SINE_WAVE = list(np.sin(np.arange(200) / 2))


def reference_lstm(
    weights: np.ndarray, window: np.ndarray, hidden_size: int, n_layers: int
) -> float:
    """Run a standard LSTM forward pass in double precision, one time step and layer at a time."""
    for _ in range(n_layers):
        n_weights = 4 * hidden_size * (window.shape[1] + hidden_size + 1)
        layer_weights = weights[:n_weights].reshape(4, hidden_size, -1)
        weights = weights[n_weights:]
        hidden = np.zeros(hidden_size)
        cell = np.zeros(hidden_size)
        hidden_states = []
        for step in window:
            preactivations = layer_weights @ np.concatenate([step, hidden, [1]])
            input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-preactivations[:3]))
            cell = forget_gate * cell + input_gate * np.tanh(preactivations[3])
            hidden = output_gate * np.tanh(cell)
            hidden_states.append(hidden)
        window = np.array(hidden_states)
    return weights @ np.append(window[-1], 1)


@pytest.fixture(scope="module")
def windows(spark):
    lines_df = make_lines_df(
        spark,
        {
            "a.csv": make_power_csv_lines(300),
            "b.csv": make_power_csv_lines(300, phase=2),
        },
    )
    return materialize(
        build_hourly_windows(
            build_hourly_features(build_power_series(lines_df)),
            SMALL_LSTM_SETTINGS.seq_len,
        )
    )


@pytest.fixture(scope="module")
def model(windows):
    return fit_sequence_model(select_split(windows, "train"), SMALL_LSTM_SETTINGS)


def test_sharded_model_is_accurate_and_survives_save_and_load(
    spark, windows, model, tmp_path
):
    model.save(spark, str(tmp_path))
    assert SequenceModel.load(spark, str(tmp_path)) == model
    test_df = select_split(windows, "test").withColumn(
        "y_hat", model.predict(F.col("window_values"))
    )
    assert test_df.agg(rmse("label") / F.stddev("label")).first()[0] < 0.2


def test_training_is_deterministic_across_cluster_configs(
    windows, model, monkeypatch, configure
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    assert (
        fit_sequence_model(
            select_split(windows, "train").repartition(5), SMALL_LSTM_SETTINGS
        )
        == model
    )


def test_epochs_read_all_windows_from_prepacked_blocks(windows, monkeypatch):
    sizes = []

    def record_shard_sizes(shards, model, optimiser, *_):
        sizes.append(
            to_sorted_tuples(shards.agg(F.count("*"), F.sum(F.length("windows"))))
        )
        return model, optimiser

    monkeypatch.setattr(power_lstm, "_mixed_epoch", record_shard_sizes)
    model = fit_sequence_model(windows, LstmSettings(epochs=1))
    assert sizes == [
        [(2, windows.count() * SMALL_LSTM_SETTINGS.seq_len * model.n_inputs * 4)]
    ]


def test_scoring_flags_invalid_windows_and_does_not_truncate_valid_ones(spark, model):
    step = [50.0, 8e9, 0.0, 250.0]
    invalid_windows = [
        [],
        [None],
        [step, step[:3]],
        [step + [1.0]],
        [[*step[:3], None]],
        [[math.nan] * 4],
    ]
    valid_windows = [
        [step],
        [step] * 3,
        [[0.0] * 4, *[step] * 3],
        [[1e300] * 4] * 500,
        [step] * 3,
    ]
    rows = [
        {"request_id": n, "window_values": w}
        for n, w in enumerate([None, *invalid_windows, *valid_windows])
    ]
    scored_df = score_sequences(make_df(spark, SCORING_REQUEST_SCHEMA, rows), model)
    _, errors, forecasts = zip(
        *to_sorted_tuples(scored_df, "request_id", "error", "power_forecast")
    )
    assert errors == (
        "missing_window",
        *["bad_window"] * len(invalid_windows),
        *[None] * len(valid_windows),
    )
    assert forecasts[: -len(valid_windows)] == (None,) * (1 + len(invalid_windows))
    valid_forecasts = forecasts[-len(valid_windows) :]
    assert all(map(math.isfinite, valid_forecasts))
    assert valid_forecasts[1] == valid_forecasts[4] and len(set(valid_forecasts)) == 4
