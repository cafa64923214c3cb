"""Tests for device message bridging and routing, and for node records."""

import json
import math

from joulecast.operators.devices import get_current_devices
from joulecast.operators.inbound import (
    bridge_messages,
    select_clean_messages,
    summarize_delivery_health,
    route_messages,
)
from joulecast.operators.metrics import to_long_metrics
from joulecast.operators.nodes import assign_node_ids, get_current_nodes
from joulecast.schemas import (
    CATALOG_ENTRY_SCHEMA,
    DEVICE_CHANGE_SCHEMA,
    NODE_READING_SCHEMA,
)
from joulecast.sources.tables import load, small_table
from tests.building import START, ts_at, make_messages_df, make_df
from tests.comparing import records, to_sorted_tuples

# Synthetic payloads, many of them intentionally malformed.
EDGE_CASE_PAYLOADS = [
    '{"device_id":"d1","metric_type":"w","ts":5,"value":2.0}',
    '{"device_id":"","NodeID":"n1","metric":"cpu","ingest_version":null}',
    '{"ts":null,"provenance":{"topic":"old","x":1.0,"y":"2"},"a":[1.0,{"b":null}],"c":"\\"}"}',
    '{"provenance":"relay","device_id":7041,"metric_type":false}',
    '{"provenance":null}',
    '{"provenance":{}}',
    '{"device_id":{"rack":1},"big":123456789012345678901234567890123456789012345}',
    '{"device_id":"old","device_id":"new","value":1,"nested":{"k":1,"k":2}}',
    '{"provenance":{"a":1},"provenance":{"b":2,"b":3,"topic":1,"t\\u006fpic":2},"s":"],{\\\\"}',
    '{"provenance":{"d":0.10000000000000000000001},"v":12345678901234567890.123456789,"e":[1e400]}',
    *[
        " { }\n",
        "not json",
        "[1]",
        "17.25",
        "null",
        '"{}"',
        "",
        '{"a":1} trailing',
        '{"a":1},2',
    ],
    *['{"a":1}]', '{"a":', "{'a':1}", b"a\xffb", b'\xff\xfe{"a":1}', b'{"a":"\xc3"}'],
]


def expected_envelope(message: dict) -> tuple[str, dict]:
    try:
        body = json.loads(message["payload"].decode())
    except ValueError:
        body = None
    if not isinstance(body, dict):
        body = {"raw_payload": message["payload"].decode(errors="ignore")}
    provenance = body["provenance"] if isinstance(body.get("provenance"), dict) else {}
    defaults = {
        "ts": round(message["arrived_at"].timestamp() * 1e6) // 1000,
        "ingest_version": 1,
    }
    envelope = (
        defaults | body | {"provenance": provenance | {"topic": message["topic"]}}
    )

    def get_key_part(fields, default):
        value = next(filter(None, map(body.get, fields)), default)
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    device = get_key_part(["device_id", "NodeID"], "unknown-device")
    return (
        f"{device}:{get_key_part(['metric_type', 'metric'], 'unknown-metric')}",
        envelope,
    )


def test_bridge_preserves_every_value_and_its_json_type(spark, data_dir):
    messages_df = make_messages_df(spark, EDGE_CASE_PAYLOADS).union(
        load(spark, data_dir, "broker_messages")
    )
    bridged_by_id = {
        row["message_id"]: row for row in records(bridge_messages(messages_df, "#"))
    }
    for message in messages_df.toArrow().to_pylist():
        key, envelope = expected_envelope(message)
        row = bridged_by_id.pop(message["message_id"])
        assert row["message_key"] == key
        actual_json = json.dumps(json.loads(row["message_value"]), sort_keys=True)
        assert actual_json == json.dumps(envelope, sort_keys=True)
    assert not bridged_by_id


def test_bridge_preserves_numeric_literals_when_merging_provenance(spark):
    [(value,)] = to_sorted_tuples(
        bridge_messages(make_messages_df(spark, EDGE_CASE_PAYLOADS[9:10])),
        "message_value",
    )
    for number in (
        "0.10000000000000000000001",
        "12345678901234567890.123456789",
        "[1e400]",
    ):
        assert number in value


def test_delivery_health_returns_total_row_for_empty_input(spark):
    health_df = summarize_delivery_health(
        select_clean_messages(route_messages(make_messages_df(spark, [])))
    )
    assert to_sorted_tuples(health_df, "arrival_date", "n_messages", "n_late") == [
        (None, 0, 0)
    ]


def test_first_failed_validation_sets_rejection_reason(spark):
    invalid_cases = {
        ("ecc/metrics/IoT//n/cpu/power", "junk"): "bad_topic",
        ("ecc/metrics/IoT/s/n/cpu/power/", '{"value":1}'): "bad_topic",
        ("ECC/metrics/IoT/s/n/cpu/power", '{"value":1}'): "bad_topic",
        '[{"value":1}]': "bad_payload",
        '{"value":NaN}': "bad_payload",
        '{"value":"12.5","ts":null}': "bad_value",
        '{"value":true}': "bad_value",
        '{"value":1e999}': "bad_value",
        '{"Value":1}': "bad_value",
        '{"value":1,"ts":null}': "bad_time",
        '{"value":1,"ts":"1735689660000"}': "bad_time",
        '{"value":1,"ts":1735689660000.0}': "bad_time",
        '{"value":1,"ts":1735689660}': "bad_time",
    }
    valid_payloads = [
        '{"value":"unset","value":0}',
        '{"value":2.3e-7,"ts":1735689660000}',
        '{"value":-1.5,"ts":"2025-01-02"}',
    ]
    routed_df = route_messages(
        make_messages_df(spark, [*invalid_cases, *valid_payloads])
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(
            routed_df, "message_id", "reason", "ts", "value", "site"
        )
    ] == [
        *[(reason, None, None, None) for reason in invalid_cases.values()],
        (None, START, 0.0, "s1"),
        (None, ts_at(1), 2.3e-7, "s1"),
        (None, ts_at(24 * 60), -1.5, "s1"),
    ]


def test_compaction_follows_offset_order_and_is_idempotent(spark):
    changes = [
        ("gone", 1, ts_at(9), '{"state":"on"}'),
        ("gone", 2, ts_at(0), None),
        ("back", 3, ts_at(0), None),
        ("back", 4, ts_at(0), '{"state":"on","firmware":2}'),
        ("torn", 5, ts_at(0), '{"state":"on"}'),
        ("torn", 6, ts_at(0), '{"state":"o'),
    ]
    devices_df = get_current_devices(small_table(spark, changes, DEVICE_CHANGE_SCHEMA))
    actual = to_sorted_tuples(
        devices_df, "device_key", "change_offset", "state", "firmware"
    )
    assert actual == [("back", 4, "on", None), ("torn", 6, None, None)]
    assert to_sorted_tuples(get_current_devices(devices_df)) == to_sorted_tuples(
        devices_df
    )


def test_node_ids_are_numbered_per_type_without_truncation(spark):
    base_entry = {"country": "France", "region": "Élan-du-Nord", "node_id": "n"}
    source_types = ["Network"] * 123 + [None, "iot"]
    entries = [
        {**base_entry, "entry_no": 7 * n, "source_type": source_type}
        for n, source_type in enumerate(source_types)
    ]
    assigned_df = assign_node_ids(make_df(spark, CATALOG_ENTRY_SCHEMA, entries))
    ids = [
        row[1:]
        for row in to_sorted_tuples(assigned_df, "entry_no", "assigned_id", "is_clash")
    ]
    assert ids[6] == ("FR-LAND-NET07", False)
    assert ids[122:] == [("FR-LAND-NET123", False), *[("FR-LAND-EDGE01", True)] * 2]


def test_labels_retain_keys_with_missing_values(spark):
    reading = {"node_id": "n", "ts": START, "seq": 3, "utilisation": math.nan}
    readings_df = make_df(
        spark,
        NODE_READING_SCHEMA,
        [{**reading, "energy_per_bit_raw": 2e-7}, {"seq": 4}],
    )
    metrics_df = to_long_metrics(
        readings_df, get_current_nodes(make_df(spark, CATALOG_ENTRY_SCHEMA, []))
    )
    labels = {row["metric"]: dict(row["labels"]) for row in records(metrics_df)}
    common_labels = {
        "node_id": "n",
        "region": "unknown",
        "country": "unknown",
        "grid_api": "",
        "seq": "3",
    }
    assert len(labels) == 9 and labels["link_load"] == common_labels
    assert labels["power"] == {
        **common_labels,
        "a": "0.021",
        "b": "0.45",
        "u_percent": None,
    }
    assert float(labels["energy_per_bit_tx_adjusted"]["energy_per_bit_raw"]) == 2e-7
