"""Tests for the corpus pipeline on a synthetic dataset with one test case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from joulecast.sources.tables import small_table, table_path
from tests.comparing import records, to_sorted_tuples
from tests.llm.building import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "All rights made up"
QUESTION = generate_text(-1, 15)
ARTICLE = generate_text(-500, 3000)
CLEAN_TEXTS = {n: generate_text(n, 40) for n in range(2, 60)}
TOXIC_TEXTS = {n: f"{generate_text(n, 40)}. You zorgle!" for n in range(100, 130)}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, f"{text}\n{FOOTER}", f"site{n}")
        for n, text in (CLEAN_TEXTS | TOXIC_TEXTS).items()
    ]
    rows += [
        (200, ARTICLE),
        (201, f"{ARTICLE} end"),
        (202, ARTICLE),
        (300, f"Say: {QUESTION}"),
    ]
    rows += [(400, FOOTER), (500, None), (501, ""), *[(600, "said twice")] * 2]
    return make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(n, int(n in TOXIC_TEXTS)) for n in CLEAN_TEXTS | TOXIC_TEXTS if n % 3]
    tables = {
        "documents": docs,
        "labels": small_table(spark, labels, "doc_id long, toxic int"),
        "benchmark": small_table(spark, [(1, QUESTION)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(table_path(path, name))
    return path


def test_removes_bad_records_and_keeps_clean_documents(spark, folder, library_ids):
    expected = CLEAN_TEXTS | {
        2: f"{CLEAN_TEXTS[2]}\n{FOOTER}",
        200: ARTICLE,
        500: None,
        600: "said twice",
    }
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, folder), "doc_id", "text", "n_chars", "token_ids"
    ) == [
        (n, text, text and len(text), library_ids(text)) for n, text in expected.items()
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_columns_and_handles_empty_input(
    spark, folder, docs, name, stage
):
    input_df = with_conflicting_columns(docs)
    is_last_stage = name == corpus_pipeline.STAGES[-1][0]
    result_df = stage(spark, input_df, folder)
    assert_input_columns_preserved(result_df, ["token_ids"] * is_last_stage)
    assert is_last_stage or result_df.dtypes == input_df.dtypes
    assert not records(stage(spark, input_df.limit(0), folder))
