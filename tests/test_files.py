"""Test text file I/O, CSV ingestion and publishing from files."""

import json
import math
import random
from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyarrow import parquet

from joulecast.operators.power import (
    build_hourly_features,
    build_power_file_reports,
    build_power_series,
)
from joulecast.plans.ingest import (
    ingest_csv_tree,
    read_clean_file,
    read_clean_tree,
    read_csv_tree,
)
from joulecast.plans.publish import publish_csv, publish_metrics, publish_ndjson
from joulecast.queries.messages import read_parsed_topic
from joulecast.schemas import CATALOG_ENTRY_SCHEMA, NODE_METRIC_SCHEMA
from joulecast.sources.broker import Topic, header
from joulecast.sources.json_files import (
    CAMEL_CASE_CATALOG,
    read_ndjson,
    read_node_catalog,
    write_ndjson,
    write_node_catalog,
)
from tests.building import ts_at, make_lines_df, make_df, write_tree
from tests.comparing import records, to_sorted_tuples

# Synthetic exports, some intentionally malformed.
CSV_EXPORTS = {
    "hall a/one.csv": [
        "",
        "pwr,ts,note",
        '2.5,1735689660000,"a, ""b"""',
        "1,2025-01-01,  ,surplus",
        "9,2025-01-01T01:00:00+01:00,repeat",
        "9,junk,unreadable",
        "  ",
        "9",
    ],
    "deep/er/two.csv": ["sampled,power,target,n,n", "2025-01-01 00:00:00,5,,1,x"],
    "three.csv": ["Date,timestamp,cpu_usage_percent,power", "x,2025-01-01,101,12 W"],
    "header-only.csv": ["time,power"],
    "blank.csv": [""],
    "one.csv.bak": ["time,power", "2025-01-01,1"],
}


def test_csv_schema_and_time_column_are_inferred_per_file(spark, tmp_path):
    clean_dir = str(tmp_path / "clean")
    stale_dir = write_tree(tmp_path / "stale", {"gone.csv": ["time", "2025-01-01"]})
    ingest_csv_tree(spark, stale_dir, clean_dir)
    counts_df = ingest_csv_tree(
        spark, write_tree(tmp_path / "raw", CSV_EXPORTS), clean_dir
    )
    assert [row[:5] for row in to_sorted_tuples(counts_df)] == [
        (None, 7, 2, 1, 4),
        ("blank.csv", 0, 0, 0, 0),
        ("deep/er/two.csv", 1, 0, 0, 1),
        ("hall a/one.csv", 5, 2, 1, 2),
        ("header-only.csv", 0, 0, 0, 0),
        ("three.csv", 1, 0, 0, 1),
    ]
    assert to_sorted_tuples(
        read_clean_tree(spark, clean_dir), "source_file", "ts", "cells"
    ) == [
        ("deep/er/two.csv", ts_at(0), ["5", None, "1", "x"]),
        ("hall a/one.csv", ts_at(0), ["1", "  "]),
        ("hall a/one.csv", ts_at(1), ["2.5", 'a, "b"']),
        ("three.csv", ts_at(0), ["x", "101", "12 W"]),
    ]
    typed_df = read_clean_file(spark, clean_dir, "deep/er/two.csv")
    assert records(typed_df) == [
        {"sampled": ts_at(0), "power": 5, "target": None, "n": 1, "n.1": "x"}
    ]
    assert to_sorted_tuples(read_clean_file(spark, clean_dir, "three.csv")) == [
        ("x", ts_at(0), 101, "12 W")
    ]
    arrow_table = parquet.read_table(
        f"{clean_dir}/rows/hall a/one.csv", columns=["pwr", "ts", "note"]
    )
    assert list(map(str, arrow_table.schema.types)) == [
        "double",
        "timestamp[us, tz=UTC]",
        "string",
    ]
    assert to_sorted_tuples(arrow_table) == [
        (1.0, ts_at(0), "  "),
        (2.5, ts_at(1), 'a, "b"'),
    ]


def test_ingests_long_paths_unusual_numbers_and_custom_time_formats(spark, tmp_path):
    file_path = "/".join(["a-[long]-folder-name-of-thirty"] * 10) + "/x=1.csv"
    rows = [
        "2025/01/01,+5,1e999,a",
        "2025-01-01 00:05,007,+.5,b",
        "1 Jan 2025 01:09 +01,-0,5.,c",
    ]
    raw_dir = write_tree(tmp_path / "raw", {file_path: ["time,n,N,_origin", *rows]})
    clean_dir = tmp_path / "out"
    formats = ["yyyy/MM/dd", "yyyy-MM-dd HH:mm", "d MMM yyyy HH:mm X"]
    ingest_csv_tree(spark, raw_dir, str(clean_dir), formats)
    typed_df = read_clean_file(spark, str(clean_dir), file_path)
    assert typed_df.columns == ["time", "n", "N_", "_origin_"]
    assert to_sorted_tuples(typed_df) == [
        (ts_at(0), 5, math.inf, "a"),
        (ts_at(5), 7, 0.5, "b"),
        (ts_at(9), 0, 5.0, "c"),
    ]


def test_ingests_year_one_timestamp_from_unset_clock(spark, tmp_path):
    raw_dir = write_tree(
        tmp_path / "raw", {"x.csv": ["time", "0001-01-01T00:00:00+01:00"]}
    )
    ingest_csv_tree(spark, raw_dir, str(tmp_path / "clean"))
    clean_df = read_clean_tree(spark, str(tmp_path / "clean"))
    assert to_sorted_tuples(clean_df.selectExpr("unix_seconds(ts)")) == [
        (-62_135_600_400,)
    ]


def test_directory_without_csv_files_returns_only_total_row(spark, tmp_path):
    raw_dir = write_tree(tmp_path / "raw", {"notes.txt": ["x"]})
    clean_dir = str(tmp_path / "clean")
    assert to_sorted_tuples(ingest_csv_tree(spark, raw_dir, clean_dir)) == [
        (None, 0, 0, 0, 0, None, None)
    ]
    assert read_clean_tree(spark, clean_dir).count() == 0


def test_read_csv_tree_unions_files_by_column_name(spark, tmp_path):
    files = {"a.csv": ["w,Time,n", "1,x,7"], "b/c.csv": ["time,w", "y,2.5"]}
    wide_df = read_csv_tree(spark, write_tree(tmp_path, files))
    assert wide_df.dtypes[2:] == [
        ("Time", "string"),
        ("n", "bigint"),
        ("time_", "string"),
        ("w", "double"),
    ]
    assert to_sorted_tuples(wide_df) == [
        ("a.csv", 2, "x", 7, None, 1.0),
        ("b/c.csv", 2, None, None, "y", 2.5),
    ]


def test_clean_file_is_sorted_by_timestamp(spark, tmp_path):
    minutes = random.Random(0).sample(range(500), 500)
    raw_dir = write_tree(
        tmp_path / "raw", {"x.csv": ["time", *[str(ts_at(m)) for m in minutes]]}
    )
    ingest_csv_tree(spark, raw_dir, str(tmp_path / "clean"))
    part_files = sorted((tmp_path / "clean" / "rows" / "x.csv").glob("part-*"))
    timestamps = [
        row["time"] for path in part_files for row in records(parquet.read_table(path))
    ]
    assert timestamps == [ts_at(minute) for minute in range(500)]


def test_power_column_is_resolved_once_per_file(spark):
    exports_df = make_lines_df(spark, CSV_EXPORTS)
    assert to_sorted_tuples(
        build_power_series(exports_df), "source_file", "target", "cpu_usage_percent"
    ) == [
        ("deep/er/two.csv", None, None),
        ("hall a/one.csv", 1.0, None),
        ("hall a/one.csv", 2.5, None),
        ("three.csv", None, 101.0),
    ]
    reports = {
        row["source_file"]: row for row in records(build_power_file_reports(exports_df))
    }
    assert reports["three.csv"]["missing"] == ["memory_used_bytes", "network_bw_rx_b/s"]
    assert reports["three.csv"]["dtype_issues"] == ["target"]
    assert reports["three.csv"]["range_issues"] == ["cpu_usage_percent"]
    assert reports["deep/er/two.csv"]["applied_alias"] is None
    assert len(reports["blank.csv"]["missing"]) == 4


def test_hourly_lags_are_null_for_missing_hours(spark):
    samples = [(0, 1), (30, 3), (60, ""), (120, 5), (180, 6)]
    lines = ["time,power", *[f"{ts_at(minute)},{watts}" for minute, watts in samples]]
    features_df = build_hourly_features(
        build_power_series(make_lines_df(spark, {"x.csv": lines}))
    )
    assert to_sorted_tuples(
        features_df, "hour_ts", "target", "lag_1h", "lag_2h", "lag_3h"
    ) == [
        (ts_at(0), 2.0, None, None, None),
        (ts_at(120), 5.0, None, 2.0, None),
        (ts_at(180), 6.0, 5.0, None, 2.0),
    ]


def read_published_records(spark, topic):
    messages_df = read_parsed_topic(spark, topic).withColumn(
        "line_no", header("line_no").cast("int")
    )
    rows = to_sorted_tuples(messages_df, "line_no", "message_key", "message_value")
    return [(key, json.loads(value)) for _, key, value in rows]


def test_malformed_json_line_stops_publishing_only_its_own_file(spark, tmp_path):
    valid_records = [
        {"device_id": "0", "metric_type": "w", "nested": {"list": [1, None, 2.0]}},
        {"device_id": 0.0, "NodeID": 7, "metric": "ignored"},
        {"device_id": [], "NodeID": False, "Device_ID": "x", "metric_type": {}},
        {"device_id": True, "metric_type": "é"},
    ]
    # The second file intentionally contains a truncated record.
    files = {
        "a.ndjson": [
            "",
            " \t",
            *[f" {json.dumps(record)} " for record in valid_records],
        ],
        "b.ndjson": ["{}", '{"a":1}{"a"', '{"lost":1}'],
    }
    topic = Topic(str(tmp_path / "broker"), "raw")
    report_dir = str(tmp_path / "report")
    assert (
        publish_ndjson(spark, write_tree(tmp_path / "in", files), topic, report_dir)
        == 5
    )
    keys = [
        "unknown-device:power_w",
        "0:w",
        "7:power_w",
        "unknown-device:power_w",
        "true:é",
    ]
    assert read_published_records(spark, topic) == list(zip(keys, [{}, *valid_records]))
    failed_files = to_sorted_tuples(
        read_ndjson(spark, report_dir), "source_file", "first_bad_line_no"
    )
    assert failed_files == [("b.ndjson", 2)]


def test_duplicate_json_key_does_not_stop_publishing(spark, tmp_path):
    lines = ['{"device_id":"a","device_id":"b"}', '{"n":{"k":1,"k":2}}', "{}"]
    topic = Topic(str(tmp_path / "broker"), "raw")
    source_dir = write_tree(tmp_path / "in", {"x": lines})
    publish_ndjson(spark, source_dir, topic, str(tmp_path / "report"))
    keys = ["b:power_w", "unknown-device:power_w", "unknown-device:power_w"]
    assert read_published_records(spark, topic) == list(
        zip(keys, map(json.loads, lines))
    )
    assert to_sorted_tuples(read_parsed_topic(spark, topic), "n_fields") == [
        (0,),
        (1,),
        (1,),
    ]


def test_csv_column_is_published_as_numeric_only_if_all_values_are_numeric(
    spark, tmp_path
):
    lines = ["device_id,NodeID,w,mixed", '0,"n ""1""",+.5,1', "007,,,x", "0,0"]
    topic = Topic(str(tmp_path / "broker"), "raw")
    assert publish_csv(spark, write_tree(tmp_path / "in", {"x.csv": lines}), topic) == 3
    assert read_published_records(spark, topic) == [
        ('n "1":power_w', {"device_id": 0, "NodeID": 'n "1"', "w": 0.5, "mixed": "1"}),
        ("007:power_w", {"device_id": 7, "NodeID": None, "w": None, "mixed": "x"}),
        ("0:power_w", {"device_id": 0, "NodeID": "0", "w": None, "mixed": None}),
    ]


def test_header_only_csv_publishes_no_records(spark, tmp_path):
    source_dir = write_tree(tmp_path / "in", {"x.csv": ["time,power"]})
    assert publish_csv(spark, source_dir, Topic(str(tmp_path / "broker"), "raw")) == 0


def test_publish_metrics_sets_defaults_and_send_time_and_rejects_invalid_rows(
    spark, tmp_path
):
    metric = {
        **dict(zip(NODE_METRIC_SCHEMA.names, "Grid s n cpu power soon".split())),
        "value": math.inf,
    }
    source_dir, inbox_dir, rejected_dir = (
        str(tmp_path / name) for name in ("in", "inbox", "rejected")
    )
    write_ndjson(
        make_df(spark, NODE_METRIC_SCHEMA, [metric, {**metric, "site": None}]),
        source_dir,
    )
    publish_metrics(
        spark,
        source_dir,
        inbox_dir,
        rejected_dir,
        "lab",
        "",
        datetime(2025, 1, 2, tzinfo=UTC),
    )
    payload = (
        b'{"ts":"2025-01-02T00:00:00Z","value":null,"unit":"","labels":{},'
        b'"interval_ms":null,"quality":"measured"}'
    )
    published = to_sorted_tuples(spark.read.parquet(inbox_dir), "topic", "payload")
    assert published == [("lab/Grid/s/n/cpu/power", payload)]
    assert to_sorted_tuples(
        read_ndjson(spark, rejected_dir, NODE_METRIC_SCHEMA), "node_id", "site"
    ) == [("n", None)]


def test_read_ndjson_fails_on_malformed_record(spark, tmp_path):
    source_dir = write_tree(tmp_path, {"x.json": ['{"node_id":"n"}', '{"node_id":']})
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_ndjson(spark, source_dir, NODE_METRIC_SCHEMA).collect()


def test_catalog_files_are_indented_arrays_of_bounded_size(spark, tmp_path):
    entries = [
        {"entry_no": n, "node_id": f"é\n{n}", "subsystems": ["cpu"] * n}
        for n in range(5)
    ]
    catalog_df = make_df(spark, CATALOG_ENTRY_SCHEMA, entries)
    write_node_catalog(catalog_df.coalesce(1), str(tmp_path), entries_per_file=2)
    contents = [path.read_text(encoding="utf-8") for path in tmp_path.glob("part-*")]
    assert sorted(len(json.loads(text)) for text in contents) == [1, 2, 2]
    assert all(text.startswith("[\n  {\n") for text in contents)
    assert to_sorted_tuples(
        read_node_catalog(spark, str(tmp_path))
    ) == to_sorted_tuples(catalog_df)


def test_read_node_catalog_maps_camel_case_field_names(spark, tmp_path):
    node = {
        "NodeID": "n",
        "Site": "s",
        "SiteCode": "x",
        "energyContext": {"renewableShare": 0.5},
    }
    (tmp_path / "nodes.json").write_text(json.dumps([node], indent=2))
    catalog_df = read_node_catalog(spark, str(tmp_path), CAMEL_CASE_CATALOG)
    assert catalog_df.schema == CATALOG_ENTRY_SCHEMA
    assert to_sorted_tuples(
        catalog_df, "node_id", "site", "energy_context.renewableShare"
    ) == [("n", "s", 0.5)]
