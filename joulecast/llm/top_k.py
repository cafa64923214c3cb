"""Exact top-k search using branch and bound over columnar vectors (de Vries et al., 2002)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joulecast.llm.tasks import materialize_step
from joulecast.operators.rows import (
    get_first_per_key,
    named,
    repeat_rows,
    repartition_across_cores,
)

Metric = Literal["inner_product", "euclidean"]

_INT64_INFO = np.iinfo(np.int64)
# Bounds are widened by this fraction of the squared norms, far more than any rounding error.
_FLOAT_TOLERANCE = 1e-12


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or not finite."""
    components = vector.cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(components, lambda x: F.floor(x * scale)))


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


class ColumnarBlock:
    """Candidate vectors stored as one contiguous array per dimension, with their squared norms."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.columns = np.ascontiguousarray(vectors.T)
        self.masses = np.square(vectors, dtype=np.float64).sum(axis=1)


@dataclass(frozen=True)
class BranchAndBoundSearch:
    """Top-k search kernel for one block of queries against one block of candidates."""

    k: int
    metric: Metric
    exclude_own: bool
    dimensions_per_step: int

    def survivors(
        self, block: ColumnarBlock, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the candidates that remain after pruning.

        Dimensions are processed in descending order of the query's absolute values. After each
        step, the current top k are scored in full to obtain a pruning threshold. By Cauchy-Schwarz,
        the remaining dimensions can add at most the product of the two residual norms, so
        candidates whose upper bound is below the threshold are pruned.
        """
        query_sq_norm = np.square(query, dtype=np.float64).sum()
        # Fall back to Python integers if int64 could overflow.
        exact_dtype = (
            np.int64
            if 4 * (query_sq_norm + block.masses.max()) < _INT64_INFO.max
            else object
        )
        active_indices = np.flatnonzero(
            (block.ids != query_id) | (not self.exclude_own)
        )
        weights = query.astype(exact_dtype)
        scores = np.zeros(len(active_indices), exact_dtype)
        if self.metric == "euclidean":
            sq_norms = np.square(block.columns.astype(exact_dtype, copy=False)).sum(
                axis=0
            )
            weights, scores = 2 * weights, -sq_norms[active_indices] - weights @ weights
        residual_sq_norms = block.masses[active_indices] * (1 + _FLOAT_TOLERANCE)
        tolerance = _FLOAT_TOLERANCE * (query_sq_norm + block.masses.max())

        remaining_dims = np.argsort(-np.abs(query.astype(np.float64)))
        while len(remaining_dims):
            step_dims, remaining_dims = np.split(
                remaining_dims, [self.dimensions_per_step]
            )
            values = (
                block.columns[step_dims]
                .take(active_indices, axis=1)
                .astype(exact_dtype, copy=False)
            )
            scores = scores + np.einsum("d,dn->n", weights[step_dims], values)
            residual_sq_norms = residual_sq_norms - np.einsum(
                "dn,dn->n", values, values
            ).astype(np.float64)
            if len(active_indices) > self.k:
                top_indices = np.argpartition(scores, -self.k)[-self.k :]
                residual_scores = weights[remaining_dims] @ block.columns[
                    np.ix_(remaining_dims, active_indices[top_indices])
                ].astype(exact_dtype)
                weight_sq_norm = np.square(
                    weights[remaining_dims].astype(np.float64)
                ).sum()
                upper_bounds = (
                    scores.astype(np.float64)
                    + np.sqrt(weight_sq_norm * residual_sq_norms)
                    + tolerance
                )
                keep_indices = np.flatnonzero(
                    upper_bounds >= float((scores[top_indices] + residual_scores).min())
                )
                active_indices = active_indices[keep_indices]
                scores = scores[keep_indices]
                residual_sq_norms = residual_sq_norms[keep_indices]
        return block.ids[active_indices], scores

    def search(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return (``query_id``, ``id``, ``score``) for each query's top k candidates in this block."""
        results = [np.empty((3, 0), np.int64)]
        if len(queries) and len(candidates):
            lengths = [
                pc.list_value_length(table["vector"]) for table in (queries, candidates)
            ]
            n_dims = max(pc.max(vector_lengths).as_py() for vector_lengths in lengths)
            block = ColumnarBlock(
                candidates["id"].to_numpy(), _to_matrix(candidates["vector"], n_dims)
            )
            for query_id, query in zip(
                queries["id"].to_numpy(), _to_matrix(queries["vector"], n_dims)
            ):
                ids, scores = self.survivors(block, query_id, query)
                scores = np.clip(scores, -_INT64_INFO.max, _INT64_INFO.max).astype(
                    np.int64
                )
                top_indices = np.lexsort((ids, -scores))[: self.k]
                results.append(
                    np.stack(
                        [
                            np.full(len(top_indices), query_id),
                            ids[top_indices],
                            scores[top_indices],
                        ]
                    )
                )
        return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])


def _assign_blocks(
    df: DataFrame, id_column: str, vector: str, block_column: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Deduplicate valid (``id``, ``vector``) rows by id and hash them into blocks.

    Returns the rows with their block number in ``block_column``, and the number of blocks.
    """
    vectors_df = df.select(
        named(id_column).cast("long").alias("id"),
        named(vector).cast("array<long>").alias("vector"),
    )
    is_valid = F.col("id").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    deduplicated_df = materialize_step(
        get_first_per_key(vectors_df.filter(is_valid), ["id"], ["vector"])
    )
    n_blocks = max(1, math.ceil(deduplicated_df.count() / block_rows))
    return (
        deduplicated_df.withColumn(block_column, F.pmod(F.xxhash64("id"), n_blocks)),
        n_blocks,
    )


def find_top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 10,
    metric: Metric = "inner_product",
    exclude_self: bool = True,
    id_column: str = "vec_id",
    vector: str = "embedding",
    dimensions_per_step: int = 16,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as (``query_id``, ``rank``, candidate id, ``score``).

    Vectors must hold integers, such as the output of ``quantize``. The score is the inner product
    or the negative squared Euclidean distance, and ties are broken by the smaller id. Both inputs
    are hashed into blocks of about ``block_rows`` and searched one pair of blocks at a time, so
    neither is broadcast. Block and step sizes do not affect the result.

    Rows with a null id, vector or component are dropped, and duplicate ids are resolved by keeping
    the smallest vector. Shorter vectors are zero-padded. Scores that overflow 64 bits are clamped
    to the long range. A query returns fewer than ``k`` rows if there are fewer candidates. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or metric not in get_args(Metric):
        raise ValueError(
            f"k must be positive and the metric one of {get_args(Metric)}."
        )
    block_keys = query_block, candidate_block = ["query_block", "candidate_block"]
    queries_df, n_query_blocks = _assign_blocks(
        queries_df, id_column, vector, query_block, block_rows
    )
    candidates_df, n_candidate_blocks = _assign_blocks(
        candidates_df, id_column, vector, candidate_block, block_rows
    )
    queries_df = repartition_across_cores(
        repeat_rows(queries_df, F.lit(n_candidate_blocks), candidate_block), block_keys
    )
    candidates_df = repartition_across_cores(
        repeat_rows(candidates_df, F.lit(n_query_blocks), query_block), block_keys
    )

    kernel = BranchAndBoundSearch(k, metric, exclude_self, dimensions_per_step)
    block_pairs = queries_df.groupBy(block_keys).cogroup(
        candidates_df.groupBy(block_keys)
    )
    block_results_df = block_pairs.applyInArrow(
        lambda left, right: kernel.search(left, right),
        "query_id long, id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked_df = block_results_df.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    )
    return ranked_df.filter(F.col("rank") <= k)
