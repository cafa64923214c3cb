"""Tests for the built-in corpus queries on the sample data."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from joulecast.llm import queries, queries_sql
from tests.comparing import records, to_sorted_tuples
from tests.llm import brute_force
from tests.llm.building import run_sql


@pytest.fixture(scope="module")
def start(spark, data_dir):
    return lambda query: query(spark, data_dir).toArrow()


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        to_sorted_tuples(
            run_sql("SELECT doc_id, coalesce(text, '') FROM documents", data_dir)
        )
    )


@pytest.fixture(scope="module")
def id_bytes(texts, library_ids):
    return {
        doc_id: np.array(library_ids(text), "<u4").tobytes()
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "sql",
    [
        pytest.param(sql, id=query.__name__, marks=pytest.mark.result(of=query))
        for query, sql in (
            (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
            (queries.boilerplate_lines, queries_sql.BOILERPLATE_LINES),
            (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS),
        )
    ],
)
def test_result_matches_sql(result, data_dir, sql):
    expected = run_sql(sql, data_dir)
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert to_sorted_tuples(result) == to_sorted_tuples(expected)


@pytest.mark.result(of=queries.repeated_substrings)
def test_repeated_substrings_match_brute_force(result, texts):
    assert to_sorted_tuples(result) == [
        (
            n,
            len(texts[n].encode()),
            sum(b - a for a, b in removed_spans),
            len(removed_spans),
            sha256(retained_bytes).hexdigest(),
        )
        for n, (removed_spans, retained_bytes) in brute_force.repeats(
            texts, 100
        ).items()
    ]


@pytest.mark.result(of=queries.near_duplicates)
def test_near_duplicates_match_brute_force(result, texts):
    fingerprints = {n: brute_force.reference_simhash(text) for n, text in texts.items()}
    groups = brute_force.reference_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    assert to_sorted_tuples(result) == [
        (n, f"{fingerprints[n]:016x}", groups[n]) for n in texts
    ]


@pytest.mark.result(of=queries.bpe_round_trip)
def test_token_digests_match_library(result, texts, id_bytes):
    assert to_sorted_tuples(result) == [
        (
            n,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(texts[n].encode()).hexdigest(),
        )
        for n, ids in id_bytes.items()
    ]


@pytest.mark.result(of=queries.token_shards)
def test_stored_tokens_match_library(result, id_bytes):
    ids_with_eos = [ids + b"\2\0\0\0" for ids in id_bytes.values()]
    token_counts = [len(ids) // 4 for ids in ids_with_eos]
    expected = zip(
        id_bytes,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, ids_with_eos),
    )
    assert to_sorted_tuples(result) == list(expected)


def held_out_accuracy(result, labels, prediction_col, test_fold, n_folds):
    rows = records(result)
    folds = [zlib.crc32(str(row["doc_id"]).encode()) % n_folds for row in rows]
    assert [row["held_out"] for row in rows] == [fold == test_fold for fold in folds]
    assert all(0 <= row["score"] <= 1 for row in rows)
    test_rows = [
        row for row in rows if row["held_out"] and labels.get(row["doc_id"]) is not None
    ]
    return np.mean([row[prediction_col] == labels[row["doc_id"]] for row in test_rows])


@pytest.mark.result(of=queries.document_languages)
def test_language_id_held_out_accuracy(result, data_dir):
    labels = dict(
        to_sorted_tuples(
            run_sql("SELECT doc_id, lang FROM documents WHERE text > ''", data_dir)
        )
    )
    assert held_out_accuracy(result, labels, "lang_pred", 2, 4) > 0.98


@pytest.mark.result(of=queries.document_toxicity)
def test_toxicity_held_out_accuracy(result, data_dir):
    labels = dict(
        to_sorted_tuples(run_sql("SELECT doc_id, toxic FROM labels", data_dir))
    )
    assert held_out_accuracy(result, labels, "predicted", 0, 5) > 0.94
