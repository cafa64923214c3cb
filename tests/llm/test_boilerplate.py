"""Tests for cross-site boilerplate line removal against an exact-count reference."""

import pytest

from joulecast.llm.boilerplate import remove_boilerplate
from tests.comparing import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.building import (
    assert_input_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.test_scaling import explain_plan


@pytest.mark.parametrize("sketch_bits", [6, 12])
def test_lines_near_threshold_match_brute_force(spark, sketch_bits):
    def make_page(site):
        return "\n".join(
            f"on {n} sites" for n in range(1, 600, 7) if (site + n) % 600 < n
        )

    rows = [(site, make_page(site), f"site{site}") for site in range(600)]
    rows += [
        (1000 + n, "only on the hot site\non 1 sites", "site599") for n in range(300)
    ]
    cleaned_df = remove_boilerplate(
        make_documents_df(spark, rows), 204, sketch_bits=sketch_bits
    )
    assert dict(
        to_sorted_tuples(cleaned_df, "doc_id", "text")
    ) == brute_force.strip_boilerplate(rows, 204)


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [(1, "Menu\n\nown\nMenu", "a"), (2, " Menu\r\n\nmenu", "b")]
    rows += [(3, None, "c"), (4, "", "d")]
    rows += [
        *[(5, "twice\nMenu", "e")] * 2,
        (6, "twice\nMenu", None),
        (None, "Menu", "a"),
    ]
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(make_documents_df(spark, rows)), 2
    )
    assert to_sorted_tuples(
        cleaned_df, "doc_id", "text", "n_lines", "n_lines_removed"
    ) == [
        (None, "", 1, 1),
        (1, "\nown", 4, 2),
        (2, "\nmenu", 3, 1),
        (3, None, 0, 0),
        (4, "", 1, 0),
        *[(5, "twice", 2, 1)] * 2,
        (6, "twice", 2, 1),
    ]
    assert_input_columns_preserved(cleaned_df, ["n_lines"])
    assert not any(
        operator in explain_plan(cleaned_df)
        for operator in ("Python", "Pandas", "MapInArrow")
    )


def test_keep_first_preserves_long_duplicated_text_in_first_document(spark):
    article = "\n".join(f"line {n}" for n in range(100_000))
    rows = [(7, article, "a"), (8, f"{article}\nend", "b")]
    cleaned_df = remove_boilerplate(make_documents_df(spark, rows), 2, keep_first=True)
    assert to_sorted_tuples(cleaned_df, "doc_id", "text") == [(7, article), (8, "end")]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents_df(spark, [])).count() == 0
