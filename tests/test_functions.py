"""Test column functions against hand-computed cases and the Python standard library."""

import csv
import io
import json
import math
import statistics
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from joulecast.functions import arrays, numbers, physics, places, text, times, topics
from joulecast.functions.errors import build_error_metrics
from joulecast.sources.tables import small_table
from tests.building import evaluate_column_function
from tests.comparing import assert_rows_equal, is_close, to_sorted_tuples

batch_test_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def test_iso_timestamps_are_parsed_strictly_as_utc(spark):
    cases = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.5Z": datetime(2025, 3, 9, 2, 30, 0, 500000),
        "2025-03-09T02:30:00.000001+02:00": datetime(2025, 3, 9, 0, 30, 0, 1),
        "2025-03-09T22:30:00-05:30": datetime(2025, 3, 10, 4),
        **dict.fromkeys(
            ["2025", "12:00:00", "2025-3-9", "2025-02-30", " 2025-03-09", "", None]
        ),
        **dict.fromkeys(["2025-03-09T24:00:00", "2025-03-09T02:30", "2025-03-09\n"]),
        "2025-03-09T02:30:00.1234567Z": None,
        "1741487400000": None,
    }
    assert evaluate_column_function(spark, times.parse_iso_time, cases) == list(
        cases.values()
    )


def test_epoch_milliseconds_require_thirteen_digits(spark):
    parsed = evaluate_column_function(
        spark, times.parse_timestamp, ["1741487400123", "1741487400", "2025-03-09"]
    )
    assert parsed == [
        datetime(2025, 3, 9, 2, 30, 0, 123000),
        None,
        datetime(2025, 3, 9),
    ]


def test_format_timestamp_truncates_fractional_seconds_and_ignores_dst(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 7, 999000),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        None,
    ]
    seconds = evaluate_column_function(
        spark, times.format_timestamp, timestamps, "timestamp"
    )
    micros = evaluate_column_function(
        spark, partial(times.format_timestamp, micros=True), timestamps, "timestamp"
    )
    assert seconds == ["2025-03-09T02:30:07Z", "1969-12-31T23:59:59Z", None]
    assert micros == [
        "2025-03-09T02:30:07.999000Z",
        "1969-12-31T23:59:59.000001Z",
        None,
    ]
    assert evaluate_column_function(spark, times.parse_iso_time, micros) == timestamps


def test_calendar_parts_use_utc_and_start_week_on_monday(spark):
    def extract_parts(ts):
        return F.array(*times.extract_calendar_parts(ts).values())

    timestamps = [datetime(2024, 1, 1, 0, 30), datetime(2023, 12, 31, 23, 59)]
    assert evaluate_column_function(spark, extract_parts, timestamps, "timestamp") == [
        [0, 0, 1],
        [23, 6, 12],
    ]
    dates = evaluate_column_function(spark, times.utc_date, timestamps, "timestamp")
    assert dates == [date(2024, 1, 1), date(2023, 12, 31)]


def test_null_and_non_finite_values_propagate_as_null(spark):
    values = [-1.0, 0.0, 200.0, math.nan, math.inf, -math.inf, None]

    def clamp_and_divide(value):
        finite_value = numbers.finite(value)
        return F.array(
            numbers.clamp(finite_value, 0.0, 100.0),
            numbers.safe_divide(F.lit(1.0), finite_value),
        )

    expected = [[0.0, None], [0.0, None], [100.0, 0.005]] + [[None, None]] * 4
    assert (
        evaluate_column_function(spark, clamp_and_divide, values, "double") == expected
    )


def test_error_metrics(spark):
    rows = [(0.0, 0.0), (2.0, 1.0), (4.0, 8.0), (9.0, None)]
    metrics_df = small_table(spark, rows, "y double, y_hat double").agg(
        *build_error_metrics()
    )
    assert_rows_equal(to_sorted_tuples(metrics_df), [(5 / 3, math.sqrt(17 / 3), 4 / 9)])


def test_array_statistics_skip_nulls(spark):
    def compute_mean_and_std(values):
        return F.array(arrays.array_mean(values), arrays.array_std(values))

    input_arrays = [[], [None], [3.0, None], [1.0, None, 2.0, 4.0], [0.1] * 5]
    mean_and_std = [7 / 3, statistics.stdev([1, 2, 4])]
    expected = [[None, None], [None, None], [3.0, None], mean_and_std, [0.1, 0.0]]
    assert is_close(
        evaluate_column_function(
            spark, compute_mean_and_std, input_arrays, "array<double>"
        ),
        expected,
    )


@batch_test_settings
@given(
    st.lists(
        st.lists(st.text('a ,"é', max_size=4), min_size=1, max_size=4), min_size=40
    )
)
def test_csv_cells_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    cells = evaluate_column_function(
        spark, text.csv_cells, buffer.getvalue().splitlines()
    )
    assert cells == [[cell or None for cell in row] for row in rows]


def test_csv_cells_handles_long_cells_and_malformed_quotes(spark):
    long_cell = 'x,"' * 50_000
    lines = ['"' + long_cell.replace('"', '""') + '",1', '"open,1', 'a"b,"c"d']
    expected = [[long_cell, "1"], ['"open', "1"], ['a"b', '"c"d']]
    assert evaluate_column_function(spark, text.csv_cells, lines) == expected


def test_parse_decimal_accepts_only_finite_decimal_literals(spark):
    invalid_values = [
        "12 W",
        " 1",
        "1d",
        "0x1",
        "NaN",
        "Infinity",
        ".",
        "1e",
        "1e999",
        "",
    ]
    parsed = evaluate_column_function(
        spark, text.parse_decimal, ["+.5", "5.", "-1E3", *invalid_values]
    )
    assert parsed == [0.5, 5.0, -1000.0] + [None] * len(invalid_values)


def test_decimal_as_json_preserves_precision(spark):
    mantissas = ["0", "00", "007", "10", "5.", ".5", "00.50", "9" * 30]
    literals = [
        "".join(parts) for parts in product(["", "+", "-"], mantissas, ["", "e-3"])
    ]
    json_numbers = evaluate_column_function(spark, text.decimal_as_json, literals)
    parsed = [json.loads(number, parse_float=Decimal) for number in json_numbers]
    assert parsed == [Decimal(literal) for literal in literals]


# Synthetic fragments of valid, truncated and invalid UTF-8.
_BYTE_FRAGMENTS = [
    b"a",
    b"%",
    b"r",
    b"p",
    "é⚡�".encode(),
    b"\xff",
    b"\xc3",
    b"\xe2\x9a",
    b"\x80",
]
_BYTE_FRAGMENTS += [
    b"\xed\xa0\x80",
    b"\xc0\xaf",
    b"\xf0\x9f\x98",
    b"\xf4\x90\x80\x80",
    b"\xef\xbf",
]


def test_strip_invalid_utf8_matches_python_decoder(spark):
    payloads = [b"".join(fragments) for fragments in product(_BYTE_FRAGMENTS, repeat=3)]

    def decode_payload(payload):
        return text.strip_invalid_utf8(payload.cast("string"))

    expected = [payload.decode(errors="ignore") for payload in payloads]
    assert (
        evaluate_column_function(spark, decode_payload, payloads, "binary") == expected
    )


def matches_topic_filter(topic_levels: list[str], filter_levels: list[str]) -> bool:
    if filter_levels == ["#"]:
        return True
    if not filter_levels or not topic_levels:
        return filter_levels == topic_levels
    return filter_levels[0] in ("+", topic_levels[0]) and matches_topic_filter(
        topic_levels[1:], filter_levels[1:]
    )


def test_subscriptions_match_level_by_level(spark):
    levels = ["a", "a.b", "axb", "A", "", " \n"]
    topic_names = [
        "/".join(parts)
        for depth in (1, 2, 3)
        for parts in product(levels, repeat=depth)
    ]
    patterns = ["#", "+", "a/#", "/#", "a/+", "+/a.b/#", "a//a", "+/+/+"]

    def match_patterns(topic):
        return F.array(
            *[topics.matches_subscription(topic, pattern) for pattern in patterns]
        )

    expected = [
        [matches_topic_filter(n.split("/"), p.split("/")) for p in patterns]
        for n in topic_names
    ]
    assert evaluate_column_function(spark, match_patterns, topic_names) == expected


@pytest.mark.parametrize("pattern", ["#/a", "a#", "a/b+"])
def test_misplaced_wildcards_are_rejected(spark, pattern):
    with pytest.raises(ValueError, match="wildcard"):
        topics.matches_subscription(F.col("topic"), pattern)


def test_slug_region_and_country_codes(spark):
    def build_codes(name):
        return F.array(
            places.slugify(name), places.region_code(name), places.country_code(name)
        )

    assert evaluate_column_function(
        spark, build_codes, ["Île-de-France", "Spain", "ßß", "Ομβρια", " Io "]
    ) == [
        ["le-de-france", "LEDE", "ÎL"],
        ["spain", "SPAI", "ES"],
        ["", "SSSS", "SSSS"],
        ["", "REGN", "ΟΜ"],
        ["io", "IO", " I"],
    ]


def test_congestion_peaks_in_the_evening(spark):
    by_hour = evaluate_column_function(spark, physics.congestion, range(24), "int")
    assert (by_hour.index(max(by_hour)), by_hour.index(min(by_hour))) == (21, 9)
    assert is_close([max(by_hour), min(by_hour)], [1.0, 0.15])
