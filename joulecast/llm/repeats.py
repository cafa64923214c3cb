"""Exact substring deduplication using run-length Burrows-Wheeler indexes.

A whole corpus is too large to index in one task, so it is sharded without losing any matches:

1. A *window* is a substring of ``min_length`` bytes. Its *anchor* is its minimizer, the smallest
   hash of its shorter substrings, so identical windows have the same anchor. A window whose anchor
   occurs only once cannot be a duplicate and is filtered out.
2. All windows with the same anchor are routed to one *shard*, keyed by a text block that contains
   the anchor. Adjacent anchors tend to pick the same block, so duplicated text is co-located with
   its original as long passages.
3. Each shard is indexed, its matching statistics are streamed, and every long match except the
   first occurrence is marked as a duplicate.

Text that occurs thousands of times would produce an oversized shard. In such shards, identical
passages are deduplicated by aggregation, then the distinct ones are split into single windows and
deduplicated the same way. Hashes are only used for routing: duplicates are confirmed byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from joulecast.llm.documents import (
    document_key,
    merge_ranges,
    clean_text_column,
    join_document_results,
    remove_spans,
)
from joulecast.llm.run_length_index import (
    MAX_INDEX_BYTES,
    SEPARATOR_BYTES,
    RunLengthIndex,
)
from joulecast.llm.tasks import limit_arrow_batches, materialize_step
from joulecast.llm.text_arrays import (
    SpanHasher,
    sizes_to_offsets,
    to_flat_bytes,
    iter_text_batches,
)
from joulecast.operators.rows import evaluate_once, named, repartition_across_cores
from joulecast.session import scratch_folder

MAX_SHARD_BYTES = MAX_INDEX_BYTES // 2
# Small shards are batched into one index, which is built once their total size reaches this value.
_INDEX_BATCH_BYTES = MAX_INDEX_BYTES // 4
_WINDOWS_PER_CHUNK = 1 << 16
_WINDOWS_PER_PASSAGE = 1 << 10
_OFFSET_BITS = 32
_POSITION_MASK = (1 << _OFFSET_BITS) - 1


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``width`` hashes."""
    keys = hashes & ~_POSITION_MASK | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return keys & _POSITION_MASK


def _find_minimizer_runs(
    batches: Iterable[pa.RecordBatch], min_length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's runs of windows that share an anchor, with the anchor's count per run."""
    for batch in batches:
        chunk_ids = batch["piece"].to_numpy()
        for text_batch in iter_text_batches(batch["bytes"], _WINDOWS_PER_CHUNK):
            data, offsets = to_flat_bytes(text_batch)
            hashes = SpanHasher(data).windows(anchor_bytes).view(np.int64)
            positions = _find_minimizer_positions(hashes, min_length - anchor_bytes + 1)
            is_start = np.append(True, positions[1:] != positions[:-1])
            is_start[offsets[:-1]] = True
            starts = np.flatnonzero(is_start)
            anchors = hashes[positions[starts]]
            chunk_indices = offsets.searchsorted(starts, "right") - 1

            run_heads = np.flatnonzero(
                np.append(True, np.diff(anchors) | np.diff(chunk_indices))
            )
            run_starts = starts[run_heads]
            run_chunks = chunk_indices[run_heads]
            run_ends = np.minimum(
                np.append(run_starts[1:], len(data)),
                offsets[run_chunks + 1] - min_length + 1,
            )
            columns = {
                "anchor": anchors[run_heads],
                "occurrences": np.diff(run_heads, append=len(starts)).astype(np.int32),
                "piece": chunk_ids[run_chunks],
                "start": (run_starts - offsets[run_chunks]).astype(np.int32),
                "end": (run_ends - offsets[run_chunks]).astype(np.int32),
            }
            yield pa.record_batch(columns).filter(run_starts < run_ends)
            chunk_ids = chunk_ids[len(text_batch) :]


def _batch_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup passages, already sorted by shard, into batches of whole shards that fit one index."""
    pending = []
    for batch in filter(len, batches):
        passages = pa.concat_batches([*pending, batch])
        offsets = sizes_to_offsets(
            pc.binary_length(passages["bytes"]).to_numpy() + SEPARATOR_BYTES
        )
        shard_starts = np.flatnonzero(np.diff(passages["shard"].to_numpy())) + 1
        start = 0
        while len(
            splits := shard_starts[
                offsets[shard_starts] >= offsets[start] + _INDEX_BATCH_BYTES
            ]
        ):
            yield passages[start : splits[0]]
            start = splits[0]
        pending = [passages[start:]]
    yield from pending


def _factorize_doc_keys(doc_keys: pa.StructArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct document keys and the index of each input key among them."""
    id_ranks, version_ranks = (
        pc.rank(field, tiebreaker="dense").to_numpy() for field in doc_keys.flatten()
    )
    _, first_idx, codes = np.unique(
        id_ranks << 32 | version_ranks, return_index=True, return_inverse=True
    )
    return doc_keys.take(first_idx), codes


def _find_duplicate_spans(
    batches: Iterable[pa.RecordBatch], min_length: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Index each batch of shards and yield the duplicate spans, excluding first occurrences."""
    for passages in _batch_shards(batches):
        doc_keys, doc_codes = _factorize_doc_keys(passages["doc"])
        corpus_offsets = (doc_codes << _OFFSET_BITS) + passages["offset"].to_numpy()
        index = RunLengthIndex(passages["bytes"].to_numpy(zero_copy_only=False))
        duplicate_offsets = index.later_occurrences(corpus_offsets, min_length)
        if len(duplicate_offsets):
            gaps = np.flatnonzero(np.diff(duplicate_offsets) > min_length)
            first = duplicate_offsets[np.append(0, gaps + 1)]
            last = duplicate_offsets[np.append(gaps, -1)]
            span_doc_codes, starts = np.divmod(first, 1 << _OFFSET_BITS)
            ends = starts + last - first + min_length
            yield pa.record_batch([doc_keys.take(span_doc_codes), starts, ends], schema)


def _passages_to_spans(passages: DataFrame) -> DataFrame:
    start = F.col("offset").cast("long")
    return passages.select(
        "doc", start.alias("start"), (start + F.length("bytes")).alias("end")
    )


@dataclass(frozen=True)
class _DuplicateSubstringSearch:
    """Stages of a duplicate search. Chunks and passages are (``doc``, ``offset``, ``bytes``) rows."""

    min_length: int
    max_shard_bytes: int
    scratch: str

    def cut(
        self, ranges: DataFrame, most_windows: int, *extra_columns: str
    ) -> DataFrame:
        """Split each window range [``start``, ``end``) into text slices of at most ``most_windows``."""
        slice_starts = F.sequence("start", F.col("end") - 1, F.lit(most_windows))
        slice_start = F.col("first")
        slice_length = (
            F.least(F.col("end") - slice_start, F.lit(most_windows))
            + self.min_length
            - 1
        )
        return ranges.withColumn("first", F.explode(slice_starts)).select(
            *extra_columns,
            "doc",
            (F.col("offset") + slice_start).alias("offset"),
            F.substring("bytes", slice_start + 1, slice_length).alias("bytes"),
        )

    def shared_passages(
        self, chunks: DataFrame, anchor_bytes: int, most_windows: int
    ) -> DataFrame:
        """Return the passages whose anchors occur more than once, each assigned to a ``shard``."""
        chunks = chunks.withColumn("piece", F.xxhash64("doc", "offset"))
        anchor_runs = chunks.select("piece", "bytes").mapInArrow(
            partial(
                _find_minimizer_runs,
                min_length=self.min_length,
                anchor_bytes=anchor_bytes,
            ),
            "anchor long, occurrences int, piece long, start int, end int",
        )
        anchor_runs = materialize_step(anchor_runs, self.scratch)

        occurrences = F.sum("occurrences")
        block_key = F.min(
            F.xxhash64("piece", F.floor(F.col("start") / (_WINDOWS_PER_PASSAGE // 2)))
        )
        is_hot_key = occurrences > self.max_shard_bytes // _WINDOWS_PER_PASSAGE
        shard_key = F.when(
            occurrences > 1, F.when(is_hot_key, F.col("anchor")).otherwise(block_key)
        )
        anchor_shards = (
            anchor_runs.groupBy("anchor").agg(shard_key.alias("shard")).dropna()
        )

        # Both sides are materialized, so AQE can split the skewed join partitions of hot anchors.
        sharded_runs = anchor_runs.join(
            materialize_step(anchor_shards, self.scratch), "anchor"
        )
        ranges = materialize_step(
            merge_ranges(sharded_runs, ["piece", "shard"]), self.scratch
        )
        in_bounds = F.col("start") + self.min_length <= F.length("bytes")
        clamped_end = F.least("end", F.length("bytes") - self.min_length + 1)
        with_text = (
            chunks.join(ranges, "piece").where(in_bounds).withColumn("end", clamped_end)
        )
        return materialize_step(
            self.cut(with_text, most_windows, "shard"), self.scratch
        )

    def indexed_repeats(self, passages: DataFrame) -> DataFrame:
        """Find duplicate spans in shards that are small enough to index."""
        schema = _passages_to_spans(passages).schema.toNullable()
        find_spans = partial(
            _find_duplicate_spans,
            min_length=self.min_length,
            schema=to_arrow_schema(schema),
        )
        return (
            repartition_across_cores(passages, ["shard"])
            .sortWithinPartitions("shard")
            .mapInArrow(find_spans, schema)
        )

    def fold_copies(self, passages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Deduplicate identical passages, returning the first occurrences and the duplicate spans."""
        earliest = F.min(F.struct("doc", "offset")).alias("earliest")
        deduplicated = (
            passages.groupBy("bytes").agg(earliest).select("earliest.*", "bytes")
        )
        deduplicated = materialize_step(deduplicated, self.scratch)
        return deduplicated, _passages_to_spans(passages).join(
            _passages_to_spans(deduplicated), ["doc", "start", "end"], "anti"
        )

    def crowded_repeats(self, passages: DataFrame) -> DataFrame:
        """Find duplicate spans in oversized shards without loading a whole shard into one task."""
        deduplicated, duplicate_spans = self.fold_copies(passages)
        windows = self.shared_passages(
            deduplicated, anchor_bytes=self.min_length, most_windows=1
        )
        return duplicate_spans.union(self.fold_copies(windows)[1])

    def repeats(self, texts: DataFrame) -> DataFrame:
        """Return spans covering all duplicate windows. Texts must be at least ``min_length`` bytes."""
        n_windows = F.length("bytes") - self.min_length + 1
        full_ranges = texts.withColumns(
            {"offset": F.lit(0), "start": F.lit(0), "end": n_windows}
        )
        chunks = self.cut(full_ranges, _WINDOWS_PER_CHUNK)
        passages = self.shared_passages(
            chunks, max(1, self.min_length // 3), _WINDOWS_PER_PASSAGE
        )

        shard_sizes = passages.groupBy("shard").agg(
            F.sum(F.length("bytes") + SEPARATOR_BYTES).alias("n")
        )
        oversized_shards = materialize_step(
            shard_sizes.where(F.col("n") > self.max_shard_bytes), self.scratch
        )
        if oversized_shards.isEmpty():
            return self.indexed_repeats(passages)
        spans = self.indexed_repeats(passages.join(oversized_shards, "shard", "anti"))
        return spans.union(
            self.crowded_repeats(passages.join(oversized_shards, "shard", "semi"))
        )


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 100,
    id_column: str = "doc_id",
    text: str = "text",
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_length`` bytes, keeping the first occurrence.

    Occurrences are ordered by document id, then by offset. Matches are computed on the original
    input, may overlap and never cross document boundaries. Adds the columns ``repeats``, the merged
    UTF-8 byte ranges [``start``, ``end``) that were removed, and ``kept``, the remaining bytes. A
    range may split a multi-byte character. ``max_shard_bytes`` limits memory use and does not
    affect the result.

    Null text is treated as empty. Rows with a null id are excluded from matching and keep their
    text. Rows with the same id and text count as one document and get the same result; different
    texts with the same id are ordered by their hash. Texts of any length are searched in
    overlapping chunks. Empty input gives empty output.
    """
    if min_length < 1 or not 0 < max_shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(
            f"min_length must be positive and shards at most {MAX_SHARD_BYTES} bytes."
        )
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    doc_key = document_key(id_column, text)
    text_bytes = clean_text_column(text).cast("binary")
    docs_with_id = docs.where(named(id_column).isNotNull())
    texts = docs_with_id.select(doc_key.alias("doc"), named(text).alias("text"))
    texts = evaluate_once(texts, bytes=clean_text_column("text").cast("binary")).drop(
        "text"
    )

    with scratch_folder(spark) as scratch:
        search = _DuplicateSubstringSearch(min_length, max_shard_bytes, scratch)
        spans = merge_ranges(
            search.repeats(texts.where(F.length("bytes") >= min_length)), ["doc"]
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
        spans_by_doc = materialize_step(
            spans.groupBy("doc").agg(sorted_spans.alias("found"))
        )

    def build_result(duplicate_spans: Column) -> Column:
        repeats = F.coalesce(duplicate_spans, F.array())
        return F.struct(
            repeats.alias("repeats"),
            remove_spans(text_bytes, duplicate_spans).alias("kept"),
        )

    return join_document_results(docs, doc_key, spans_by_doc, build_result)
