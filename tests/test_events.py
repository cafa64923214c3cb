"""Test transfer event cleaning and aggregation to the gold table."""

import json
import math
from datetime import UTC, date

import pytest

from joulecast.operators.events import clean_events, count_id_collision_losses
from joulecast.operators.validation import (
    ColumnRule,
    apply_aliases,
    build_validation_report,
)
from joulecast.operators.windows import build_link_window_features
from joulecast.schemas import GOLD_SCHEMA
from joulecast.sources.json_files import read_link_events
from joulecast.sources.tables import small_table
from tests.building import START, ts_at, make_event, events, write_tree
from tests.comparing import assert_rows_equal, records, to_sorted_tuples


def make_measures(duration, requested_bandwidth, throughput, packet_loss):
    return {
        "duration_s": duration,
        "bandwidth_req_mbps": requested_bandwidth,
        "throughput_mbps": throughput,
        "packet_loss_percent": packet_loss,
    }


LAST_MICROSECOND = "2025-01-01T00:04:59.999999Z"
MIXED_EVENTS = [
    make_event(
        "e1", 0, energy=0.4, delivered=20.0, **make_measures(10.0, 2.0, 1.0, 0.0)
    ),
    *[
        make_event(
            "e2", LAST_MICROSECOND, energy=0.8, **make_measures(30.0, 6.0, 3.0, 10.0)
        )
    ]
    * 2,
    make_event(
        "e3", 5, energy=0.2, delivered=0.0, **make_measures(20.0, 0.0, 0.0, 100.0)
    ),
    make_event(
        "e4",
        "2025-01-01T02:01:00+02:00",
        "ba",
        math.nan,
        None,
        **make_measures(5.0, 2.0, 2.0, 0.0),
    ),
    make_event("e5", link="aa"),
    make_event("e6", link=("a", None)),
    make_event("e7", duration_s=0.0),
    make_event("e8", "junk"),
    make_event("e9", duration_s=math.nan, energy_results=None),
]


def test_gold_aggregates_match_hand_computed_values(spark):
    gold_df = build_link_window_features(
        clean_events(events(spark, *MIXED_EVENTS)), at=START.replace(tzinfo=UTC)
    )
    columns = [
        "src_node",
        "window_start_ts",
        "n_events",
        "sum_energy_Wh",
        *GOLD_SCHEMA.names[14:16],
    ]
    assert_rows_equal(
        to_sorted_tuples(gold_df, *columns, *GOLD_SCHEMA.names[-4:]),
        [
            ("a", ts_at(0), 2, 1.2, 1.0, 10.0, 0.04, 0.03, 0.5, START),
            ("a", ts_at(5), 1, 0.2, 0.0, 100.0, None, 0.01, None, START),
            ("b", ts_at(0), 1, None, 2.0, 0.0, None, None, 1.0, START),
        ],
    )


def test_deduplication_is_independent_of_row_order(spark):
    rows = [
        make_event("retry", 9, energy=1.0),
        make_event("retry", 3, energy=2.0),
        make_event("tie", energy=None),
        make_event("tie", energy=3.0),
        make_event(None, 2, energy=4.0),
        make_event(None, 1, "cd", energy=5.0),
        make_event("spoiled", 1, duration_s=-1.0),
        make_event("spoiled", 2),
        make_event("unplaced", "junk"),
        make_event("unplaced", 7, energy=6.0),
    ]
    expected = [("retry", 2.0), ("tie", 3.0), (None, 5.0), ("unplaced", 6.0)]
    for events_df in (
        events(spark, *rows),
        events(spark, *rows[::-1], *rows).repartition(5),
    ):
        assert_rows_equal(
            to_sorted_tuples(clean_events(events_df), "exec_unit_id", "energy_Wh"),
            expected,
        )


def test_id_collision_across_links_drops_all_but_one_transfer(spark):
    rows = [
        make_event(event_id, 0, link, 2.0)
        for event_id in ("x", None)
        for link in ("ab", "ba")
    ]
    assert to_sorted_tuples(count_id_collision_losses(events(spark, *rows))) == [
        ("a", "b", 2, 2, 0, 0.0),
        ("b", "a", 0, 2, 2, 4.0),
    ]


def test_window_spanning_midnight_has_one_row_per_date(spark):
    clean_df = clean_events(events(spark, make_event("x", -10), make_event("y", 10)))
    rows = to_sorted_tuples(
        build_link_window_features(clean_df, "7 days"), "date", "window_start_ts"
    )
    assert [day for day, _ in rows] == [date(2024, 12, 31), date(2025, 1, 1)]
    assert len({start for _, start in rows}) == 1


def test_malformed_lines_and_fields_are_read_as_nulls(spark, tmp_path):
    # Synthetic collector output, intentionally corrupted.
    lines = [
        '{"exec_unit_id":7,"duration_s":"41.5","jitter_ms":3,"energy_results":"pending"}',
        '{"exec_unit_id":{"a": 1.50},"duration_s":"NaN","Jitter_ms":3,"energy_results":{"MB":1}}',
        '[{"exec_unit_id":"a","duration_s":true},{"exec_unit_id":"b","energy_results":[1]}]',
        '{"exec_unit_id":"c","energy_results":{"total_tx_Wh":"x","MB":2},"jitter_ms":4}',
        '{"exec_unit_id":"cut","duration_s":4',
        *["collector restarted", "42", "{'exec_unit_id':'x'}", "", " \t "],
    ]
    root = write_tree(tmp_path, {"site a/x+1%.jsonl": lines})
    events_df = read_link_events(spark, root, root)
    assert set(to_sorted_tuples(events_df, "source_file")) == {("site a/x+1%.jsonl",)}
    assert_rows_equal(
        to_sorted_tuples(
            events_df, "exec_unit_id", "duration_s", "jitter_ms", "energy_results.MB"
        ),
        [
            ("7", None, 3.0, None),
            ('{"a": 1.50}', None, None, 1.0),
            ("a", None, None, None),
            ("b", None, None, None),
            ("c", None, 4.0, 2.0),
            *[(None,) * 4] * 4,
        ],
    )


def test_line_is_parsed_only_if_it_is_a_single_valid_json_value(spark, tmp_path):
    # Synthetic lines, most of them intentionally malformed.
    obj = '{"exec_unit_id":"x"}'
    lines = [
        f"{obj} junk",
        obj * 2,
        f"{obj},{obj}",
        f"[{obj}],[{obj}]",
        f"[{obj}]]",
        f"{obj}}}",
    ]
    lines += [f"[{obj},1]", f"[{obj},null]", "null", "[]", f"{obj}],[{obj}", f"{obj},"]
    lines += [
        '{"exec_unit_id":"x","energy_results":{"MB":NaN}}',
        '{"exec_unit_id":"x","a":[1,]}',
    ]
    lines += [
        '{"jitter_ms":1,\r"exec_unit_id":"cr"}\r',
        '{"exec_unit_id":1,"exec_unit_id":"last"}',
    ]

    def parse_expected_ids(line):
        try:
            value = json.loads(line, parse_constant=int)
        except ValueError:
            return [None]
        objects = value if isinstance(value, list) else [value]
        if not all(isinstance(element, dict) for element in objects):
            return [None]
        return [element["exec_unit_id"] for element in objects]

    root = write_tree(tmp_path, {f"{n:02}": [line] for n, line in enumerate(lines)})
    actual = to_sorted_tuples(
        read_link_events(spark, root, root), "source_file", "exec_unit_id"
    )
    assert actual == [
        (f"{n:02}", event_id)
        for n, line in enumerate(lines)
        for event_id in parse_expected_ids(line)
    ]


def test_validation_report_lists_issues_and_applied_aliases(spark):
    rows = [("1", "2025-01-01", 50.0), ("12 W", "soon", 101.0), (None, None, math.nan)]
    exports_df = small_table(spark, rows, "pwr string, time string, `cpu.load` double")
    rules = [
        ColumnRule("target"),
        ColumnRule("time", "time"),
        ColumnRule("cpu.load", high=100),
        ColumnRule("memory"),
    ]
    [report] = records(
        build_validation_report(exports_df, rules, {"target": ["power", "pwr"]})
    )
    counts = {
        row["column_name"]: list(row.values())[1:] for row in report.pop("columns")
    }
    assert report == {
        "ok": False,
        "missing": ["memory"],
        "dtype_issues": ["target", "time"],
        "range_issues": ["cpu.load"],
        "applied_aliases": [("pwr", "target")],
        "schema_version": "unknown",
    }
    assert counts["cpu.load"] == [3, 1, 0, 1, False] and counts["memory"] == [
        3,
        3,
        0,
        0,
        False,
    ]


def test_canonical_column_takes_precedence_over_aliases(spark):
    df = small_table(spark, [], "pwr double, power double, target double")
    aliases = {"target": ["power", "pwr"]}
    assert apply_aliases(df, aliases).columns == ["pwr", "power", "target"]
    assert apply_aliases(df.drop("target"), aliases).columns == ["pwr", "target"]
