"""Test jobs end to end through the CLI, using small models."""

import json
from dataclasses import replace

import numpy as np
import pytest
import yaml

from joulecast.cli import build_parser, main
from joulecast.commands import COMMANDS
from joulecast.models.registry import Champion, read_champion
from joulecast.models.scoring import score_with_champion
from joulecast.plans.power import POWER_TARGET, select_power_model
from joulecast.schemas import (
    DEVICE_CHANGE_SCHEMA,
    NODE_METRIC_SCHEMA,
    SCORING_REQUEST_SCHEMA,
)
from joulecast.settings import WorkflowSettings, apply_overrides
from joulecast.sources.json_files import read_ndjson, write_ndjson
from tests.building import (
    ts_at,
    make_event,
    events,
    make_messages_df,
    make_power_csv_lines,
    data_file_mtimes,
    make_df,
    write_tree,
)
from tests.comparing import records, to_sorted_tuples

PARAMETERS = {
    "features": {"max_lag": 3, "rolling": 3},
    "trees": {"n_trees": 2, "max_depth": 3, "min_leaf_rows": 2},
    "lstm": {
        "seq_len": 4,
        "hidden_size": 8,
        "epochs": 3,
        "batch_size": 8,
        "learning_rate": 0.02,
    },
}


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    (tmp_path / "params").write_text(yaml.safe_dump(PARAMETERS))

    def run_command(command_line):
        main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()], spark)

    return run_command


@pytest.fixture
def event_files(spark, tmp_path):
    energies = 5 + np.sin(np.arange(120))
    rows = [
        make_event(f"{link}{n}", 5 * n, link, energy, duration_s=20 * energy)
        for link in (("a_b", "c"), ("a", "b_c"))
        for n, energy in enumerate(energies)
    ]
    edge_cases = [
        make_event("short", 0, "xy"),
        make_event("empty", 5, "xy", None),
        make_event("bad", "junk"),
    ]
    write_ndjson(events(spark, *rows, *edge_cases), str(tmp_path / "events"))
    return str(tmp_path / "events")


@pytest.mark.parametrize("job", COMMANDS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([job, "--help"])
    assert "--" in capsys.readouterr().out


def test_unknown_parameters_are_rejected():
    assert apply_overrides(WorkflowSettings(), PARAMETERS).trees.learning_rate == 0.05
    with pytest.raises(ValueError, match="depth"):
        apply_overrides(WorkflowSettings(), {"trees": {"depth": 3}})


def test_analyse_runs_query_by_name(spark, run, tiny_dir, tmp_path):
    run(f"analyse --name nodes.tick_summary --data {tiny_dir} --output @ticks")
    assert spark.read.parquet(str(tmp_path / "ticks")).count() > 0


def test_link_champion_is_saved_model_with_lowest_rmse(
    spark, run, event_files, tmp_path
):
    changed_links_arg = "--changed-links @changed"
    run(
        f"merge-gold --events @events --output @gold --ledger @ledger {changed_links_arg}"
    )
    run(
        f"refresh-features --gold-table @gold --output @features --max-lag 3 --rolling 3 {changed_links_arg}"
    )
    run("select-link-champion --feature-table @features --output @out --params @params")
    predictions = records(spark.read.parquet(str(tmp_path / "out" / "predictions")))
    champions = records(read_ndjson(spark, str(tmp_path / "out" / "champions")))
    assert len(champions) == 2
    for champion in champions:
        target_rows = [
            row for row in predictions if row["target"] == champion["target"]
        ]
        shared_keys = {
            (r["src_node"], r["window_start_ts"])
            for r in target_rows
            if r["model"] == "lstm"
        }
        target_rows = [
            row
            for row in target_rows
            if (row["src_node"], row["window_start_ts"]) in shared_keys
        ]
        rmse_by_model = {
            model: root_mean_square(
                [r["y"] - r["y_hat"] for r in target_rows if r["model"] == model]
            )
            for model in ("arima", "trees", "lstm")
        }
        assert champion["model_type"] == min(rmse_by_model, key=rmse_by_model.get)
        assert champion["n_shared"] == len(shared_keys) == 2 * (25 - 4)
        assert champion["rmse"] == pytest.approx(min(rmse_by_model.values()))
        assert champion["rmse"] < root_mean_square(
            [r["y"] - r["last_value"] for r in target_rows]
        )
        assert data_file_mtimes(tmp_path / champion["model_path"])

    def forecast_energy(model_type, model_dir):
        record = Champion(
            "sum_energy_Wh", model_type, str(tmp_path / "out" / "models" / model_dir)
        )
        (tmp_path / "record").write_text(json.dumps(record._asdict()))
        run(
            "forecast-links --feature-table @features --champions @record --output @next"
        )
        columns = ["src_node", "window_start_ts", "n_history", "error", "y_hat"]
        return to_sorted_tuples(spark.read.parquet(str(tmp_path / "next")), *columns)

    for model_type, model_dir in (
        ("arima", "arima"),
        ("lstm", "lstm"),
        ("trees", "trees/sum_energy_Wh"),
    ):
        sine_forecast, _, short_history_forecast = forecast_energy(
            model_type, model_dir
        )
        assert sine_forecast == (
            "a",
            ts_at(600),
            120,
            None,
            pytest.approx(5 + np.sin(120), abs=0.5),
        )
        assert short_history_forecast[:4] == (
            "x",
            ts_at(10),
            1,
            None if model_type == "trees" else "no_model",
        )
    with pytest.raises(ValueError, match="'crystal ball'"):
        forecast_energy("crystal ball", "arima")


def test_power_champion_scores_requests_using_only_its_registry_record(
    spark, run, tmp_path
):
    exports = {
        "a.csv": make_power_csv_lines(200),
        "b.csv": make_power_csv_lines(200, 2, "pwr"),
        "c.csv": ["time"],
    }
    settings = apply_overrides(WorkflowSettings(), PARAMETERS)
    raw_dir = write_tree(tmp_path / "raw", exports)
    output_dir = str(tmp_path / "out")
    model_settings = [settings.trees, settings.lstm, settings.trees]
    comparison = records(
        select_power_model(spark, raw_dir, output_dir, *model_settings)
    )
    [champion_row] = [row for row in comparison if row["is_champion"]]
    assert (
        champion_row["rmse"]
        == min(row["rmse"] for row in comparison)
        < champion_row["mean_rmse"] / 2
    )
    assert [row["n_shared"] for row in comparison] == [80] * 3

    requests = [
        {"request_id": 0, "features": [("cpu_usage_percent", 80.0)]},
        {"request_id": 1, "window_values": [[80.0, 8e9, 0.0, 340.0]]},
    ]
    make_df(spark, SCORING_REQUEST_SCHEMA, requests).write.parquet(
        str(tmp_path / "requests")
    )
    champion = read_champion(spark, f"{output_dir}/models/champion", POWER_TARGET)
    assert champion.model_type == champion_row["model"]
    expected_errors = {
        "trees": [None, "missing_features"],
        "lstm": ["missing_window", None],
    }
    for model_type, errors in expected_errors.items():
        record = Champion(POWER_TARGET, model_type, f"{output_dir}/models/{model_type}")
        (tmp_path / "champion").write_text(json.dumps(record._asdict()))
        run(
            "score-requests --requests @requests --champion @champion --output @answers"
        )
        responses = records(
            spark.read.parquet(str(tmp_path / "answers")).orderBy("request_id")
        )
        assert [row["error"] for row in responses] == errors
        assert all(
            (row["error"] is None) != (row["power_forecast"] is None)
            for row in responses
        )

    alias_requests = [requests[0], {"request_id": 1, "features": [("cpu", 80.0)]}]
    make_df(spark, SCORING_REQUEST_SCHEMA, alias_requests).write.parquet(
        str(tmp_path / "twins")
    )
    record = Champion(POWER_TARGET, "trees", f"{output_dir}/models/trees")
    (tmp_path / "champion").write_text(json.dumps(record._asdict()))
    (tmp_path / "aliases").write_text("aliases: {cpu_usage_percent: [cpu]}")
    for flag, n_distinct in (("", 2), ("--aliases @aliases", 1)):
        run(
            f"score-requests --requests @twins --champion @champion --output @answers {flag}"
        )
        forecasts = to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "answers")), "power_forecast"
        )
        assert len(set(forecasts)) == n_distinct

    run("report-power-errors --selection @out")
    split_errors_df = read_ndjson(spark, f"{output_dir}/reports/split_errors")
    test_rmse_by_model = dict(
        to_sorted_tuples(split_errors_df.filter("split = 'test'"), "model", "rmse")
    )
    assert split_errors_df.count() == 9
    assert test_rmse_by_model == pytest.approx(
        {row["model"]: row["rmse"] for row in comparison}
    )


def test_model_comparison_is_empty_for_short_exports(spark, tmp_path):
    raw_dir = write_tree(tmp_path / "raw", {"a.csv": make_power_csv_lines(30)})
    assert select_power_model(spark, raw_dir, str(tmp_path / "out")).count() == 0


def test_unsupported_champion_model_type_is_named_in_error(spark):
    with pytest.raises(ValueError, match="'crystal ball'"):
        score_with_champion(
            make_df(spark, SCORING_REQUEST_SCHEMA, []),
            Champion("w", "crystal ball", "x"),
        )


def test_published_metrics_are_routed_to_clean_and_dead_letter_tables(
    spark, run, tmp_path
):
    record = dict(zip(NODE_METRIC_SCHEMA.names, "IoT s n cpu power 2025-01-01".split()))
    rows = [{**record, "value": 0.1 + 0.2}, record]
    write_ndjson(make_df(spark, NODE_METRIC_SCHEMA, rows), str(tmp_path / "metrics"))
    run("publish-metrics --source @metrics --inbox @inbox --rejected @rejected")
    run("stream-bridge --inbox @inbox --broker @broker --checkpoints @state")
    run(
        "stream-routes --broker @broker --clean @clean --dead-letters @dead --checkpoints @state"
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "clean")), "value") == [
        (0.1 + 0.2,)
    ]
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "dead")), "reason") == [
        ("bad_value",)
    ]


def test_fleet_jobs_share_one_inbox(spark, run, tmp_path):
    def read_rows(name, *columns):
        return to_sorted_tuples(spark.read.parquet(str(tmp_path / name)), *columns)

    make_messages_df(spark, ['{"value":2}']).write.parquet(str(tmp_path / "inbox"))
    change = {"device_key": "n1", "change_offset": 1, "body": '{"state":"on"}'}
    make_df(spark, DEVICE_CHANGE_SCHEMA, [change]).write.parquet(
        str(tmp_path / "changes")
    )
    write_tree(tmp_path, {"nodes.json": ['[{"NodeID": "n1", "Region": "north"}]']})
    common_args = "--inbox @inbox --checkpoints @state"
    run("stream-devices --changes @changes --output @devices --checkpoints @state")
    catalog_args = "--catalog @nodes.json --camel-case-catalog"
    run(
        f"stream-enriched {common_args} {catalog_args} --devices @devices --output @enriched"
    )
    run(f"stream-latest-values {common_args} --output @values")
    run("export-state --kind latest-values --table @values --output @latest")
    run("archive-messages --source @inbox --stores @stores")
    run("expire-messages --stores @stores --as-of 2025-01-20")
    assert read_rows("enriched", "value", "region", "state") == [(2.0, "north", "on")]
    assert (
        read_rows("latest", "value")
        == read_rows("stores/metrics.clean", "value")
        == [(2.0,)]
    )
    assert not read_rows("stores/metrics.raw.stream")
