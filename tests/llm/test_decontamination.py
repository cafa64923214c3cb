"""Tests for benchmark decontamination against a brute-force reference."""

import pyarrow as pa
import pytest

from joulecast.llm.decontamination import Benchmark, BenchmarkNgrams
from joulecast.sources.tables import small_table
from tests.comparing import records, to_sorted_tuples
from tests.llm import brute_force
from tests.llm.building import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

QUESTION = "Which of the 12 moons of Émber rises first in the cold season?"
ITEMS = [(10, QUESTION), (9, QUESTION.upper()), (9, QUESTION.upper()), (2, "red-moon")]
ITEMS += [
    (None, "no name"),
    (3, None),
    (4, "?!"),
    (5, "first in the cold season and then"),
]


def make_benchmark(spark, items=ITEMS, **options):
    return Benchmark(small_table(spark, items, "item_id long, text string"), **options)


@pytest.mark.parametrize("max_broadcast_bytes", [10_000, 100])
def test_leaks_match_brute_force_regardless_of_broadcast_limit(
    spark, max_broadcast_bytes
):
    words = QUESTION.split()
    texts = {0: None, 1: "", 2: " ".join(words[:9]), 3: " ".join(words[9:])}
    texts |= {
        5: f"Red\n\nMOON {QUESTION} and then no name",
        6: QUESTION.lower(),
        7: "red moons",
    }
    texts |= {
        4: "_".join(words[:10]),
        8: f"{generate_text(0, 100_000)} {QUESTION} x red moon",
    }
    benchmark = make_benchmark(spark, max_broadcast_bytes=max_broadcast_bytes)
    actual = {
        row["doc_id"]: (
            row["n_words"],
            [(leak["first_word"], leak["end_word"]) for leak in row["leaks"]],
            row["item_ids"],
        )
        for row in records(
            benchmark.find_leaks(make_documents_df(spark, texts).coalesce(1))
        )
    }
    assert actual == brute_force.find_contamination(texts, ITEMS, 10)
    assert actual[5][1:] == ([(0, 19)], ["10", "2", "5", "9"])


def test_hash_collision_is_not_reported_as_match():
    # A Thue-Morse word and its complement have the same polynomial hash modulo 2 ** 64.
    word, complement = (
        "".join(pair[n.bit_count() % 2] for n in range(2048)) for pair in ("ab", "ba")
    )
    ngrams = BenchmarkNgrams(pa.array([word]), [["1"]], 10)
    assert ngrams.scan(pa.array([word, complement])).field("item_ids").to_pylist() == [
        ["1"],
        [],
    ]


def test_removes_leaked_spans_or_drops_contaminated_documents(spark):
    rows = [(1, f"é: {QUESTION} ⚡ Red moon."), *[(2, "clean")] * 2, (None, None)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    benchmark = make_benchmark(spark)
    cleaned_df = benchmark.remove_leaks(docs_df)
    filtered_df = benchmark.drop_contaminated(docs_df)
    assert to_sorted_tuples(cleaned_df, "text") == [
        (None,),
        ("clean",),
        ("clean",),
        ("é: ? ⚡ .",),
    ]
    assert to_sorted_tuples(filtered_df, "doc_id") == [(None,), (2,), (2,)]
    assert_input_columns_preserved(cleaned_df)
    assert_input_columns_preserved(filtered_df)
    assert_input_columns_preserved(benchmark.find_leaks(docs_df), ["leaks"])


def test_handles_empty_benchmark_or_documents(spark):
    assert (
        make_benchmark(spark, [])
        .drop_contaminated(make_documents_df(spark, {1: QUESTION}))
        .count()
        == 1
    )
    assert make_benchmark(spark).find_leaks(make_documents_df(spark, [])).count() == 0
