"""Tests for streaming jobs with late data, unusual batch boundaries, restarts and replayed batches."""

import json
import os
from collections import Counter
from dataclasses import replace
from datetime import UTC

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from joulecast.functions.errors import rmse
from joulecast.operators.events import normalize_events
from joulecast.operators.power import POWER_SERIES_SCHEMA
from joulecast.schemas import (
    DEAD_LETTER_SCHEMA,
    DEVICE_CHANGE_SCHEMA,
    LANDED_LINK_EVENT_SCHEMA,
)
from joulecast.sources import change_log, streams
from joulecast.sources.json_files import write_ndjson
from joulecast.sources.streams import read_table_stream, replay_table, read_file_stream
from joulecast.sources.tables import read_table, small_table
from joulecast.streaming import fleet, links
from joulecast.streaming.messages import route_stream
from joulecast.streaming.power import ingest_power_files
from joulecast.streaming.retraining import (
    LIVE_FORECAST_SCHEMA,
    TRIAL_SCHEMA,
    RetrainSettings,
    select_champions,
    retrain_and_forecast,
)
from joulecast.streaming.running import StreamRun, parquet_append_writer
from tests.building import (
    simulate_arma,
    ts_at,
    make_event,
    events,
    make_messages_df,
    data_file_mtimes,
    write_tree,
)
from tests.comparing import assert_rows_equal, to_sorted_tuples


class StreamHarness:
    """Manage the landing, checkpoint and output directories of a streaming job under test."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.run = StreamRun(self.path("checkpoints"))

    def path(self, name):
        return str(self.root / name)

    def land(self, df):
        df.write.parquet(self.path("landing"), mode="append")
        return read_file_stream(self.spark, self.path("landing"), df.schema)

    def read(self, name, schema, *columns):
        return to_sorted_tuples(
            read_table(self.spark, self.path(name), schema), *columns
        )

    def lose_last_commit(self, query_name):
        """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
        commits_dir = self.root / "checkpoints" / query_name / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_reading_payload(minute, value):
    return f'{{"ts":"{ts_at(minute).isoformat()}","value":{value}}}'


def test_replay_writes_every_row_once_and_in_order(spark, rig):
    history_df = spark.range(100).repartition(3)
    snapshots = []
    for _ in replay_table(history_df, rig.path("landing"), "id", deliveries=3):
        snapshots.append(
            [
                row_id
                for (row_id,) in to_sorted_tuples(
                    spark.read.parquet(rig.path("landing/*"))
                )
            ]
        )
    assert all(ids == list(range(len(ids))) for ids in snapshots)
    assert 0 < len(snapshots[0]) < len(snapshots[1]) < len(snapshots[2]) == 100


def test_continuous_run_stops_all_queries_when_one_fails(spark, rig):
    def fail_on_second_batch(_, batch_id):
        if batch_id:
            raise RuntimeError("the sink is full")
        rig.land(spark.range(1))

    stream = rig.land(spark.range(1))
    with pytest.raises(StreamingQueryException, match="the sink is full"):
        StreamRun(rig.path("checkpoints"), every="100 milliseconds").execute(
            spark,
            healthy=stream.writeStream.format("noop"),
            failing=stream.writeStream.foreachBatch(fail_on_second_batch),
        )
    assert not spark.streams.active


def test_routing_is_idempotent_on_batch_replay(spark, rig):
    # The second payload is intentionally invalid UTF-8.
    stream = rig.land(make_messages_df(spark, [make_reading_payload(0, 1), b"\xff"]))
    route_stream(stream, rig.path("clean"), rig.path("dead"), rig.run)
    rig.lose_last_commit("route")
    route_stream(stream, rig.path("clean"), rig.path("dead"), rig.run)
    assert spark.read.parquet(rig.path("clean")).count() == 1
    dead_letters = rig.read("dead", DEAD_LETTER_SCHEMA, "reason", "topic", "payload")
    assert dead_letters == [("bad_payload", "ecc/metrics/IoT/s1/n1/cpu/power", b"\xff")]


def test_stale_change_does_not_restore_deleted_device(spark, rig):
    def apply_changes(*changes):
        rows = [(key, offset, ts_at(0), body) for key, offset, body in changes]
        stream = rig.land(small_table(spark, rows, DEVICE_CHANGE_SCHEMA))
        fleet.maintain_device_table(stream, rig.path("devices"), rig.run)
        return to_sorted_tuples(
            fleet.read_device_table(spark, rig.path("devices")), "device_key", "body"
        )

    assert apply_changes(("a", 2, "new")) == [("a", "new")]
    assert apply_changes(("a", 5, None), ("b", 6, None)) == []
    rig.lose_last_commit("devices")
    assert apply_changes(("a", 4, "stale"), ("b", 7, "")) == [("b", "")]


def test_upsert_preserves_existing_files_and_survives_interruption(
    spark, rig, monkeypatch
):
    def make_changes_df(n_devices, offset):
        key = F.col("id").cast("string")
        changed_at = F.lit(None).cast("timestamp")
        df = spark.range(n_devices).select(
            key, F.lit(offset).cast("long"), changed_at, key
        )
        return df.toDF(*DEVICE_CHANGE_SCHEMA.names)

    def raise_interrupted(*_):
        raise InterruptedError

    log = replace(fleet.device_log(spark, rig.path("devices")), changes_per_snapshot=2)
    log.upsert(make_changes_df(100_000, 1))
    mtimes_before = data_file_mtimes(rig.root / "devices")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(change_log, "move", raise_interrupted)
        log.upsert(make_changes_df(500, 9))
    log.upsert(make_changes_df(100, 2))
    assert mtimes_before.items() < data_file_mtimes(rig.root / "devices").items()
    assert to_sorted_tuples(log.read().groupBy("change_offset").count()) == [
        (1, 99_900),
        (2, 100),
    ]

    log.upsert(make_changes_df(10, 3))
    assert all("snapshot" in path for path in log.read().inputFiles())
    assert to_sorted_tuples(log.read().groupBy("change_offset").count()) == [
        (1, 99_900),
        (2, 90),
        (3, 10),
    ]


def test_backlog_runs_in_multiple_batches_with_bounded_state(spark, rig, monkeypatch):
    monkeypatch.setattr(streams, "_MIN_ROWS_PER_FILE", 1)
    history_df = events(
        spark, *[make_event(str(n), 3 * n) for n in range(1200)]
    ).repartition(5)
    [stream] = replay_table(
        history_df, rig.path("landing"), "arrived_at", 1, max_batch_bytes=1
    )
    closed_stream = links.aggregate_closed_windows(
        normalize_events(stream), "5 minutes", 7200
    )
    writer = parquet_append_writer(closed_stream, rig.path("windows")).trigger(
        availableNow=True
    )
    query = writer.start(checkpointLocation=rig.path("checkpoint"))
    query.awaitTermination()
    batches = [progress for progress in query.recentProgress if progress.numInputRows]
    state_row_counts = [
        state.numRowsTotal for batch in batches for state in batch.stateOperators
    ]
    assert len(batches) >= 6 and max(state_row_counts) < 1200 / 2
    expected_counts = Counter(
        ts_at(3 * n // 5 * 5) for n in range(1200) if 3 * n < 3475
    )
    assert (
        dict(
            rig.read(
                "windows", links.CLOSED_WINDOW_SCHEMA, "window_start_ts", "n_events"
            )
        )
        == expected_counts
    )


def test_missing_arrival_time_defaults_to_file_mtime(spark, rig):
    start_minutes = {"early": 0, "later": 200}
    for name, minute in start_minutes.items():
        line = json.dumps(make_event(name, minute, arrived_at=None))
        write_tree(rig.root / "landing", {name: [line]})
        mtime = ts_at(minute + 1).replace(tzinfo=UTC).timestamp()
        os.utime(rig.root / "landing" / name, (mtime, mtime))
    stream = read_file_stream(
        spark, rig.path("landing"), LANDED_LINK_EVENT_SCHEMA, "json"
    )
    links.append_closed_link_windows(
        stream, rig.path("windows"), rig.path("late"), rig.run
    )
    assert rig.read("windows", links.CLOSED_WINDOW_SCHEMA, "window_start_ts") == [
        (ts_at(0),)
    ]


def test_latest_values_are_selected_by_event_time(spark, rig):
    for first_id, batch in (
        (0, [make_reading_payload(9, 1), make_reading_payload(9, 2)]),
        (5, [make_reading_payload(3, 7), "junk"]),
    ):
        stream = rig.land(make_messages_df(spark, batch, first_id=first_id))
        fleet.maintain_latest_values(stream, rig.path("latest"), rig.run)
    latest_df = fleet.latest_values(spark, rig.path("latest")).read()
    assert to_sorted_tuples(latest_df, "message_id", "ts", "value") == [
        (1, ts_at(9), 2.0)
    ]


def test_metric_windows_include_late_readings_and_deduplicate_redeliveries(spark, rig):
    def ingest_payloads(*payloads):
        stream = rig.land(make_messages_df(spark, payloads))
        fleet.maintain_metric_windows(
            stream, rig.path("windows"), rig.path("readings"), rig.run
        )

    ingest_payloads(
        make_reading_payload(0, 1),
        make_reading_payload(0, 1),
        make_reading_payload(50_000, 9),
    )
    rig.lose_last_commit("metric_windows")
    ingest_payloads(
        make_reading_payload(0, 1),
        make_reading_payload(0, 3),
        make_reading_payload(4, 8),
    )
    columns = ["window_start_ts", "n_values", "avg_value", "max_value"]
    assert to_sorted_tuples(
        fleet.metric_windows(spark, rig.path("windows")).read(), *columns
    ) == [
        (ts_at(0), 3, 4.0, 8.0),
        (ts_at(50_000), 1, 9.0, 9.0),
    ]


def test_link_windows_close_once_and_retain_history_across_gaps(spark, rig):
    def ingest_events(batch_name, *rows):
        write_ndjson(events(spark, *rows), rig.path(f"landing/{batch_name}"))
        stream = read_file_stream(
            spark, rig.path("landing"), LANDED_LINK_EVENT_SCHEMA, "json"
        )
        links.append_closed_link_windows(
            stream, rig.path("windows"), rig.path("late"), rig.run
        )
        closed_stream = read_table_stream(
            spark, rig.path("windows"), links.CLOSED_WINDOW_SCHEMA
        )
        links.append_live_features(closed_stream, rig.path("features"), rig.run)
        columns = ["window_start_ts", "n_events", "sum_energy_Wh"]
        return rig.read("windows", links.CLOSED_WINDOW_SCHEMA, *columns)

    assert not ingest_events(
        "1", make_event("x", 0, energy=5.0), make_event("y", 124, arrived_at=ts_at(124))
    )
    closed_windows = ingest_events(
        "2",
        make_event("just on time", 4, arrived_at=ts_at(124)),
        make_event("too late", 3, arrived_at=ts_at(124)),
        make_event("y", 124, energy=0.5, arrived_at=ts_at(125)),
        make_event("z", 125, energy=None, arrived_at=ts_at(125)),
        make_event("from the future", 999, arrived_at=ts_at(125)),
    )
    assert closed_windows == [(ts_at(0), 2, 6.0)]
    closed_windows = ingest_events(
        "3", make_event("after a month", 50_000), make_event("still open", 51_000)
    )
    assert closed_windows[1:] == [
        (ts_at(120), 1, 1.0),
        (ts_at(125), 1, None),
        (ts_at(50_000), 1, 1.0),
    ]

    late_events = to_sorted_tuples(spark.read.parquet(rig.path("late")), "exec_unit_id")
    assert late_events == [("from the future",), ("too late",)]
    columns = ["window_start_ts", "energy_lags", "energy_roll_mean"]
    features = rig.read("features", links.LIVE_FEATURES_SCHEMA, *columns)
    assert len(features) == 4
    assert_rows_equal(
        features[-1:], [(ts_at(50_000), [None, 1.0, 6.0] + [None] * 9, 8 / 3)]
    )


def test_power_files_with_different_headers_are_ingested_exactly_once(spark, rig):
    def ingest_files(files):
        landing_dir = write_tree(rig.root / "landing", files)
        ingest_power_files(spark, landing_dir, rig.path("power"), rig.run)

    ingest_files(
        {"a.csv": ["time,power", "2025-01-01,1", "2025-01-01,2"], "notes.txt": ["x"]}
    )
    rig.lose_last_commit("power_files")
    ingest_files({"new/b.csv": ["host,pwr,ts", "h,3,1735689600000"]})
    actual = rig.read("power", POWER_SERIES_SCHEMA, "source_file", "target")
    assert actual == [("a.csv", 1.0), ("new/b.csv", 3.0)]


def test_live_forecasts_switch_to_a_better_model(spark, rig):
    # Use an alternating series, which an autoregressive model can fit but a rolling mean cannot.
    energies = simulate_arma(700, ar=-0.9, ma=0.0, level=50)
    rows = [
        make_event(str(n), 5 * n, energy=energy) for n, energy in enumerate(energies)
    ]
    new_link_rows = [make_event(f"new{n}", 2500 + 5 * n, "cd") for n in range(3)]
    for batch in (rows[:400], rows[400:] + new_link_rows):
        stream = rig.land(events(spark, *batch))
        links.append_closed_link_windows(
            stream, rig.path("windows"), rig.path("late"), rig.run
        )
        retrain_and_forecast(spark, rig.path("windows"), rig.path("out"), rig.run)

    forecasts_df = read_table(spark, rig.path("out/forecasts"), LIVE_FORECAST_SCHEMA)
    energy_df = forecasts_df.filter("target = 'sum_energy_Wh'")
    rmse_df = energy_df.groupBy("src_node", "version", "model_type").agg(rmse())
    before, after, unmodelled = to_sorted_tuples(rmse_df)
    assert before[:3] == ("a", -1, "rolling_mean") and unmodelled == (
        "c",
        0,
        "rolling_mean",
        0.0,
    )
    assert (
        after[1] == 0
        and after[2] in ("ar1", "arima")
        and after[3] < 1.2 < 2 < before[3]
    )
    n_closed = len(rig.read("windows", links.CLOSED_WINDOW_SCHEMA))
    assert (energy_df.count(), energy_df.filter("y_hat IS NULL").count()) == (
        n_closed,
        2,
    )


def test_challenger_training_includes_old_windows_and_short_series(spark, rig):
    minutes_per_year = 365 * 24 * 60
    old_events = [make_event(f"old{n}", 5 * n, energy=100.0 + n % 2) for n in range(10)]
    new_events = [
        make_event(f"new{n}", minutes_per_year + 5 * n, energy=1.0 + n % 2)
        for n in range(10)
    ]
    for batch in (
        [*old_events, make_event("a", 900, "xy")],
        [*new_events, make_event("b", minutes_per_year + 900, "xy")],
    ):
        stream = rig.land(events(spark, *batch))
        links.append_closed_link_windows(
            stream, rig.path("windows"), rig.path("late"), rig.run
        )
        retrain_and_forecast(spark, rig.path("windows"), rig.path("out"), rig.run)
    models_df = spark.read.parquet(rig.path("out/models/batch_id=1")).filter(
        "target = 'sum_energy_Wh'"
    )
    assert [
        20 < level < 90 for (level,) in to_sorted_tuples(models_df, "model.level")
    ] == [True, True]


def test_challenger_promotion_requires_minimum_improvement_and_test_size(spark):
    rows = []
    for target, n_test, error in (
        ("clear", 50, 0.9),
        ("slight", 50, 0.999),
        ("untested", 5, 0.1),
    ):
        rows += [
            (target, "holder", 1, n_test, 1.0),
            (target, "challenger", 4, n_test, error),
        ]
    selection_df = select_champions(
        small_table(spark, rows, TRIAL_SCHEMA), 4, RetrainSettings()
    )
    assert to_sorted_tuples(
        selection_df.filter("is_champion"), "target", "model_type"
    ) == [
        ("clear", "challenger"),
        ("slight", "holder"),
        ("untested", "holder"),
    ]
