"""Tests for the run-length index and substring deduplication against brute-force references."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from joulecast.llm.repeats import remove_duplicate_substrings
from joulecast.llm.run_length_index import RunLengthIndex, build_cyclic_suffix_array
from tests.comparing import records
from tests.llm import brute_force
from tests.llm.building import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

BLOCKS = st.sampled_from(
    ["a", "b", "ab" * 13, "\0", "é", generate_text(0, 12), generate_text(1, 9)]
)
REPETITIVE_TEXTS = st.lists(BLOCKS, min_size=1, max_size=8).map("".join)
PASSAGES = st.lists(REPETITIVE_TEXTS, min_size=1, max_size=10)


def collect_results_by_doc(cleaned_df):
    rows = records(cleaned_df)
    return {
        r["doc_id"]: ([tuple(s.values()) for s in r["repeats"]], r["kept"])
        for r in rows
    }


@settings(deadline=None, database=None)
@given(PASSAGES)
def test_cyclic_suffix_array_sorts_rotations(passages):
    data = "".join(passages).encode() + b"\xff"
    expected = sorted(range(len(data)), key=lambda start: data[start:] + data[:start])
    assert build_cyclic_suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected


@settings(deadline=None, database=None, max_examples=40)
@given(PASSAGES)
def test_matching_statistics_equal_lcp_of_adjacent_suffixes(passages):
    passages = [passage.encode() for passage in passages]
    index = RunLengthIndex(passages)
    suffixes = {
        start + offset: passage[offset:]
        for start, passage in zip(index.starts, passages)
        for offset in range(len(passage))
    }
    matches = [match for batch in index.matching_statistics() for match in zip(*batch)]
    assert sorted(position for position, *_ in matches) == sorted(suffixes)
    position_by_row = {row: position for position, row, *_ in matches}
    for position, row, predecessor, length in matches:
        assert position_by_row.get(row - 1, predecessor) == predecessor
        assert length == len(
            os.path.commonprefix([suffixes[position], suffixes.get(predecessor, b"")])
        )


@settings(deadline=None, database=None)
@given(PASSAGES, st.sampled_from([1, 3, 20, 70]))
def test_finds_all_later_occurrences(passages, length):
    passages, seen, expected = [passage.encode() for passage in passages], set(), []
    for passage_idx, passage in enumerate(passages):
        for start in range(len(passage) - length + 1):
            expected += [1000 * passage_idx + start] * (
                passage[start : start + length] in seen
            )
            seen.add(passage[start : start + length])
    offsets = 1000 * np.arange(len(passages))
    actual = RunLengthIndex(passages[::-1]).later_occurrences(offsets[::-1], length)
    assert actual.tolist() == expected


def test_duplicate_passages_add_few_runs():
    passage = generate_text(0, 300).encode()
    assert (
        RunLengthIndex([passage] * 50).n_runs < 1.5 * RunLengthIndex([passage]).n_runs
    )


@pytest.mark.parametrize("max_shard_bytes", [1 << 20, 2000])
def test_deduplication_matches_brute_force_regardless_of_shard_size(
    spark, max_shard_bytes
):
    rng = random.Random(0)
    shared_text = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    texts = {
        n: f"{generate_text(100 + n, 20)} {shared_text[n:]} {generate_text(200 + n, 5)}"
        for n in range(40)
    }
    texts |= {
        40: None,
        41: "",
        42: "é" * 51,
        43: "x" * 100,
        44: "x" * 99,
        45: "Ab, cd! " * 14,
    }
    texts |= {
        46: long_text,
        -1: long_text[65_500:65_650],
        47: long_text[130_000:] + "!",
        48: "y" * 200_000,
    }
    texts |= {
        n: "".join(rng.choices(["ab" * 20, "c", "⚡"], k=20)) for n in range(50, 70)
    }
    texts |= {
        70: generate_text(3, 40)[:60],
        71: generate_text(3, 40)[60:],
        72: generate_text(3, 40)[:150],
    }
    docs_df = make_documents_df(spark, texts).repartition(4)
    cleaned_df = remove_duplicate_substrings(docs_df, max_shard_bytes=max_shard_bytes)
    assert collect_results_by_doc(cleaned_df) == brute_force.repeats(texts, 100)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    text = "a made-up line"
    rows = [(None, text), (1, text), (1, text), (2, f"{text}!"), (2, f"?{text}")]
    cleaned_df = remove_duplicate_substrings(
        with_conflicting_columns(make_documents_df(spark, rows)), min_length=10
    )
    assert sorted(row["kept"].decode() for row in records(cleaned_df)) == [
        "!",
        "?",
        *[text] * 3,
    ]
    assert_input_columns_preserved(cleaned_df, ["kept"])


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).count() == 0
