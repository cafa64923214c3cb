"""Distributed connected components using large-star/small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulecast.llm.tasks import limit_arrow_batches, materialize_step


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _reduce_to_star_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to at most one edge per node while preserving connectivity."""
    for batch in batches:
        neighbours = batch["neighbours"]
        sources = np.repeat(
            batch["node"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        endpoints = np.concatenate([sources, neighbours.flatten().to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[_find_component_roots(*np.split(node_indices, 2), len(nodes))]
        yield pa.record_batch({"high": nodes, "low": roots}).filter(nodes != roots)


def _find_min_neighbours(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Find the minimum ``low`` neighbour of each ``high`` node.

    The result is materialized so that a join shuffles both sides, which lets AQE split partitions
    skewed by a high-degree node.
    """
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("root"), (F.min("low") < F.max("low")).alias("forks")
    )
    return materialize_step(min_neighbours, scratch_dir)


def connected_components(adjacency: DataFrame, scratch_dir: str) -> DataFrame:
    """Return (``node``, ``root``) for each connected node except the smallest in its component.

    ``adjacency`` has a long ``node`` column and a ``neighbours`` array; a node may span multiple
    rows. Dense subgraphs are reduced to stars before the first shuffle. Each iteration is
    materialized in ``scratch_dir``, which the returned DataFrame reads from.
    """
    limit_arrow_batches(adjacency.sparkSession)
    high = F.col("high")
    low = F.col("low")
    root = F.col("root")
    edges = materialize_step(
        adjacency.mapInArrow(_reduce_to_star_edges, "high long, low long"), scratch_dir
    )
    while True:
        min_neighbours = _find_min_neighbours(edges, scratch_dir)
        large_star = edges.join(min_neighbours, low == F.col("node"), "left").select(
            high, F.coalesce(root, low).alias("low"), root.isNotNull().alias("moved")
        )
        large_star = materialize_step(large_star, scratch_dir)
        if (
            large_star.filter("moved").isEmpty()
            and min_neighbours.filter("forks").isEmpty()
        ):
            return min_neighbours.select("node", "root")
        small_star = large_star.join(
            _find_min_neighbours(large_star, scratch_dir), high == F.col("node")
        ).select(
            F.when(low == root, high).otherwise(low).alias("high"), root.alias("low")
        )
        edges = materialize_step(small_star.distinct(), scratch_dir)
