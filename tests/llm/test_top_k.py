"""Tests for branch-and-bound top-k search against brute-force pairwise scoring."""

import math
from itertools import zip_longest

import numpy as np
import pytest

from joulecast.llm.top_k import (
    BranchAndBoundSearch,
    ColumnarBlock,
    quantize,
    find_top_k,
)
from joulecast.sources.tables import small_table
from tests.building import evaluate_column_function
from tests.comparing import to_sorted_tuples
from tests.llm.building import with_conflicting_columns

SCORE_FUNCTIONS = {
    "inner_product": lambda a, b: a * b,
    "euclidean": lambda a, b: -((a - b) ** 2),
}


def make_vectors_df(spark, rows):
    return small_table(spark, list(rows), "vec_id long, embedding array<long>")


def brute_force_top_k(vectors, query_ids, k, metric):
    for query_id in query_ids:
        candidates = [
            (
                -sum(
                    SCORE_FUNCTIONS[metric](*pair)
                    for pair in zip_longest(vectors[query_id], v, fillvalue=0)
                ),
                n,
            )
            for n, v in vectors.items()
            if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_results_match_brute_force_across_blocks_and_ties(spark, metric):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-3, 4, (150, 20)).tolist())
    )
    vectors |= dict.fromkeys(range(150, 200), vectors[0]) | {
        200: [],
        210: [9],
        211: [1] * 30,
    }
    vectors |= {220: [2**29 + 1] * 4, 221: [2**29] * 4}
    vectors_df = with_conflicting_columns(make_vectors_df(spark, vectors.items()))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = find_top_k(
        queries_df, vectors_df, 5, metric, dimensions_per_step=4, block_rows=20
    )
    assert to_sorted_tuples(result_df) == list(
        brute_force_top_k(vectors, range(0, 230, 10), 5, metric)
    )


def test_bounds_prune_most_candidates():
    matrix = np.random.default_rng(0).integers(-100, 100, (2000, 64))
    search = BranchAndBoundSearch(10, "inner_product", True, 16)
    ids, scores = search.survivors(ColumnarBlock(np.arange(2000), matrix), 0, matrix[0])
    assert len(ids) < 20 and (scores == matrix[ids] @ matrix[0]).all()


def test_handles_invalid_rows_duplicates_and_score_overflow(spark):
    rows = [
        (0, [2**62]),
        (0, [2**62 + 1]),
        (1, None),
        (2, [1, None]),
        (None, [5]),
        (3, [-1]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, (4, [8]), (4, [8])])
    result_df = find_top_k(vectors_df.filter("vec_id < 3"), vectors_df)
    assert to_sorted_tuples(result_df) == [(0, 1, 4, 2**63 - 1), (0, 2, 3, -(2**62))]


def test_empty_queries_or_vectors_return_no_rows(spark):
    single_row_df = make_vectors_df(spark, [(0, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        find_top_k(single_row_df, empty_df).count()
        == find_top_k(empty_df, single_row_df).count()
        == 0
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [1.0, math.nan], [-math.inf], [None], None, []]
    expected = [[512, -1], None, None, None, None, []]
    assert (
        evaluate_column_function(spark, quantize, vectors, "array<float>") == expected
    )
