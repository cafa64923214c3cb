"""Builders for small test DataFrames and files. All data is synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from joulecast.operators.series import assign_splits, series_window
from joulecast.schemas import (
    DEVICE_MESSAGE_SCHEMA,
    LANDED_LINK_EVENT_SCHEMA,
    TEXT_LINE_SCHEMA,
)
from joulecast.sources.tables import small_table
from tests.comparing import records

START = datetime(2025, 1, 1)

LINK_SERIES_SCHEMA = (
    "src_node string, dst_node string, window_start_ts timestamp, n_events long, "
    "sum_energy_Wh double, sum_duration_s double"
)


def ts_at(minutes: float) -> datetime:
    """Return the naive UTC timestamp ``minutes`` after the start of 2025."""
    return START + timedelta(minutes=minutes)


def make_df(spark, schema, rows):
    """Build a DataFrame from dictionaries, filling missing columns with null."""
    return small_table(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def evaluate_column_function(spark, column_fn, values, data_type="string") -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = small_table(
        spark, list(enumerate(values)), f"place long, value {data_type}"
    )
    result_df = input_df.select("place", column_fn(F.col("value")).alias("result"))
    return [
        row["result"]
        for row in sorted(records(result_df), key=lambda row: row["place"])
    ]


def make_event(
    name, start=0, link="ab", energy=1.0, delivered=10.0, **overrides
) -> dict:
    """Build a raw transfer event; ``start`` is minutes after ``START`` or a timestamp string."""
    is_minutes = isinstance(start, int | float)
    return {
        "exec_unit_id": name,
        "src_node": link[0],
        "dst_node": link[1],
        "start_time": f"{ts_at(start).isoformat()}Z" if is_minutes else start,
        "duration_s": 10.0,
        "energy_results": {"total_energy_Wh": energy, "MB": delivered},
        "arrived_at": ts_at(start + 1) if is_minutes else START,
        **overrides,
    }


def events(spark, *rows):
    """Build a DataFrame of raw transfer events."""
    return make_df(spark, LANDED_LINK_EVENT_SCHEMA, rows)


def make_messages_df(
    spark, payloads, topic="ecc/metrics/IoT/s1/n1/cpu/power", first_id=0
):
    """Build device messages that arrive at ``START`` from payloads or (topic, payload) tuples."""
    rows = []
    for message_id, entry in enumerate(payloads, start=first_id):
        message_topic, payload = entry if isinstance(entry, tuple) else (topic, entry)
        payload_bytes = payload.encode() if isinstance(payload, str) else payload
        rows.append((message_id, message_topic, payload_bytes, START))
    return small_table(spark, rows, DEVICE_MESSAGE_SCHEMA)


def make_lines_df(spark, files: dict[str, list[str]]):
    """Build a DataFrame with one numbered row per line of the given text files."""
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return small_table(spark, rows, TEXT_LINE_SCHEMA)


def write_tree(root: Path, files: dict[str, list[str]]) -> str:
    """Write text files under a directory and return its path."""
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(root)


def data_file_mtimes(root: Path) -> dict[str, int]:
    """Return the modification time of each data file under a directory, keyed by relative path."""
    return {
        str(p.relative_to(root)): p.stat().st_mtime_ns for p in root.rglob("part-*")
    }


def make_split_series_df(spark, energies_by_link: dict):
    """Build consecutive windows per link with splits assigned; duration is 100 times the energy."""
    rows = [
        (
            *link,
            ts_at(5 * step),
            1,
            *((None, None) if y is None else (float(y), 100.0 * y)),
        )
        for link, values in energies_by_link.items()
        for step, y in enumerate(values)
    ]
    return assign_splits(small_table(spark, rows, LINK_SERIES_SCHEMA), series_window())


def simulate_arma(
    length: int, ar: float, ma: float, level: float = 10.0, seed: int = 0
) -> np.ndarray:
    """Simulate a stationary ARMA(1, 1) process with unit-variance shocks."""
    shocks = np.random.default_rng(seed).normal(size=length + 200)
    values = np.zeros(len(shocks))
    for t in range(1, len(shocks)):
        values[t] = ar * values[t - 1] + shocks[t] + ma * shocks[t - 1]
    return level + values[200:]


def make_power_csv_lines(
    hours: int, phase: float = 0.0, name: str = "power_w"
) -> list[str]:
    """Build the lines of an hourly CSV export in which power tracks a daily sinusoidal CPU load."""
    lines = [f"timestamp,{name},cpu_usage_percent,memory_used_bytes"]
    for hour in range(hours):
        load = 50 + 40 * np.sin(2 * np.pi * hour / 24 + phase)
        memory = "" if hour % 7 == 0 else "8e9"
        lines.append(
            f"{ts_at(60 * hour).isoformat()},{100 + 3 * load:.2f},{load:.2f},{memory}"
        )
    return lines
