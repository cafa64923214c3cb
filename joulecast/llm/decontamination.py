"""Detect and remove benchmark contamination in training documents using a broadcast n-gram set."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulecast.llm.documents import (
    clean_text_column,
    make_unique_column_name,
    expand_struct,
    remove_spans,
)
from joulecast.llm.tasks import materialize_step, make_text_udf
from joulecast.llm.text_arrays import HashLookup, SpanHasher, to_flat_bytes, find_runs
from joulecast.operators.rows import evaluate_once, named

MAX_BROADCAST_TEXT_BYTES = 1 << 22

_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_HITS_SCHEMA = f"struct<n_words: long, leaks: {_SPANS_SCHEMA}, item_ids: array<string>>"


class _TokenizedTexts:
    """The normalised words of a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array):
        data, self.bounds = to_flat_bytes(texts)
        self._normalised = data.tobytes().translate(_NORMALISATION_TABLE)
        data = np.frombuffer(self._normalised, np.uint8)
        self.starts, self.ends = find_runs(data != ord(" "), self.bounds)
        self.word_bounds = np.searchsorted(self.starts, self.bounds)

    def hasher(self) -> SpanHasher:
        """Build a hasher for word sequences."""
        byte_hasher = SpanHasher(np.frombuffer(self._normalised, np.uint8))
        return SpanHasher(byte_hasher.spans(self.starts, self.ends))

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.word_bounds, word_indices, "right") - 1

    def spelled(self, start: int, width: int) -> list[bytes]:
        """Return the ``width`` consecutive words beginning at word index ``start``."""
        return self._normalised[
            self.starts[start] : self.ends[start + width - 1]
        ].split()


class BenchmarkNgrams:
    """A hash index of benchmark n-grams, with their words stored to rule out hash collisions."""

    def __init__(self, texts: pa.Array, item_ids: list[list[str]], window_words: int):
        self._words = _TokenizedTexts(texts)
        self._item_ids = item_ids
        bounds = self._words.word_bounds
        starts = np.arange(bounds[-1])
        items = self._words.owners(starts)
        widths = np.minimum(np.diff(bounds), window_words)[items]
        in_bounds = starts + widths <= bounds[items + 1]
        self._windows = np.column_stack([starts, widths, items])[in_bounds].astype(
            np.int32
        )
        self._widths = np.unique(widths).tolist()
        hashes = self._words.hasher().spans(
            starts[in_bounds], (starts + widths)[in_bounds]
        )
        self._hashes = HashLookup(hashes, np.arange(len(hashes), dtype=np.int32))

    def _items_with(self, slot: int, ngram: list[bytes]) -> list[int]:
        """Return the items that contain ``ngram``, among those matching the hash at ``slot``."""
        end = self._hashes.hashes.searchsorted(self._hashes.hashes[slot], "right")
        matched_items = set()
        for start, width, item in self._windows[self._hashes.values[slot:end]].tolist():
            if item not in matched_items and self._words.spelled(start, width) == ngram:
                matched_items.add(item)
        return list(matched_items)

    def _verified_hits(
        self, words: _TokenizedTexts
    ) -> Iterator[tuple[int, int, int, list[int]]]:
        """Yield (text index, start word, end word, items) for each verified n-gram match."""
        hasher, items_by_ngram = words.hasher(), {}
        for width in self._widths:
            starts, slots = self._hashes.find(hasher.windows(width))
            text_indices = words.owners(starts)
            in_bounds = starts + width <= words.word_bounds[text_indices + 1]
            hits = np.column_stack([text_indices, starts, slots])[in_bounds]
            for text_index, start, slot in hits.tolist():
                ngram = words.spelled(start, width)
                if (ngram_key := b" ".join(ngram)) not in items_by_ngram:
                    items_by_ngram[ngram_key] = self._items_with(slot, ngram)
                if items_by_ngram[ngram_key]:
                    yield text_index, start, start + width, items_by_ngram[ngram_key]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, merged match spans and matching item ids."""
        words = _TokenizedTexts(texts)
        ranges_by_text = defaultdict(list)
        items_by_text = defaultdict(set)
        for text_index, start, end, matched_items in self._verified_hits(words):
            ranges_by_text[text_index].append((start, end))
            items_by_text[text_index].update(matched_items)

        def get_leak_spans(text_index: int) -> list[tuple]:
            word_offset = words.word_bounds[text_index]
            byte_offset = words.bounds[text_index]
            return [
                (
                    start - word_offset,
                    end - word_offset,
                    words.starts[start] - byte_offset,
                    words.ends[end - 1] - byte_offset,
                )
                for start, end in _merged(ranges_by_text[text_index])
            ]

        def get_item_ids(text_index: int) -> list[str]:
            return sorted(
                {
                    item_id
                    for item in items_by_text[text_index]
                    for item_id in self._item_ids[item]
                }
            )

        text_indices = range(len(texts))
        span_type = pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS])
        columns = {
            "n_words": pa.array(np.diff(words.word_bounds)),
            "leaks": pa.array(map(get_leak_spans, text_indices), pa.list_(span_type)),
            "item_ids": pa.array(
                map(get_item_ids, text_indices), pa.list_(pa.string())
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def _merged(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _split_by_size(
    items: DataFrame, max_bytes: int, bit: int = 0
) -> Iterator[DataFrame]:
    """Recursively split items by hash until each chunk's measured size is at most ``max_bytes``."""
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    total, largest = items.agg(F.sum(item_bytes), F.max(item_bytes)).first()
    if (total or 0) <= max_bytes:
        yield items
    elif largest > max_bytes:
        raise ValueError(
            f"A benchmark item of {largest} bytes needs a larger max_broadcast_bytes."
        )
    else:
        hash_bit = F.bit_get(F.xxhash64("item_id", "text"), F.lit(bit))
        for bit_value in (0, 1):
            yield from _split_by_size(
                items.filter(hash_bit == bit_value), max_bytes, bit + 1
            )


def _merge_hits(previous_hits: Column, new_hits: Column) -> Column:
    """Merge the scan results of two benchmark chunks."""

    def merge_leak(acc: Column, leak: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        merged_span = last_span.withField(
            "end_word", F.greatest(last_span["end_word"], leak["end_word"])
        )
        merged_span = merged_span.withField(
            "end", F.greatest(last_span["end"], leak["end"])
        )
        extended_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        is_contiguous = leak["first_word"] <= last_span["end_word"]
        return F.when(is_contiguous, extended_spans).otherwise(
            F.array_append(acc, leak)
        )

    leaks = F.sort_array(F.concat(previous_hits["leaks"], new_hits["leaks"]))
    return F.struct(
        new_hits["n_words"].alias("n_words"),
        F.aggregate(leaks, F.array().cast(_SPANS_SCHEMA), merge_leak).alias("leaks"),
        F.sort_array(
            F.array_union(previous_hits["item_ids"], new_hits["item_ids"])
        ).alias("item_ids"),
    )


class Benchmark:
    """Test items (``item_id``, ``text``) that training documents must not contain.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    n-gram is ``window_words`` consecutive words of an item, or all words of a shorter item.
    Documents are scanned without a shuffle, and every hash match is verified word by word. At
    most ``max_broadcast_bytes`` of item text is broadcast at once; a larger benchmark is split
    into chunks, with one materialized scan per chunk, and gives the same results.

    Null and empty texts have no words, in both items and documents. Duplicate items count once,
    and an item with a null id is matched but omitted from ``item_ids``. Each document row is
    checked independently, regardless of its length. An empty benchmark matches nothing, and empty
    input produces empty output.
    """

    def __init__(
        self,
        items: DataFrame,
        window_words: int = 10,
        max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
    ):
        if window_words < 1:
            raise ValueError("window_words must be positive.")
        item_id = F.col("item_id").cast("string")
        self._items = items.select(
            item_id, clean_text_column("text").alias("text")
        ).distinct()
        self._window_words = window_words
        self._max_bytes = max_broadcast_bytes

    def _scan(self, chunk: DataFrame, text: str) -> Column:
        table = (
            chunk.groupBy("text").agg(F.collect_list("item_id").alias("ids")).toArrow()
        )
        texts = table["text"].combine_chunks()
        item_ids = table["ids"].to_pylist()
        ngrams = BenchmarkNgrams(texts, item_ids, self._window_words)
        return make_text_udf(ngrams.scan, _HITS_SCHEMA)(clean_text_column(text))

    def _with_hits(self, docs: DataFrame, text: str) -> tuple[DataFrame, str]:
        hits_column = make_unique_column_name(docs, "hits")
        new_hits_column = make_unique_column_name(docs, "more_hits")
        first_chunk, *remaining_chunks = _split_by_size(self._items, self._max_bytes)
        docs = evaluate_once(docs, **{hits_column: self._scan(first_chunk, text)})
        for chunk in remaining_chunks:
            docs = evaluate_once(
                materialize_step(docs), **{new_hits_column: self._scan(chunk, text)}
            )
            docs = docs.withColumn(
                hits_column, _merge_hits(F.col(hits_column), F.col(new_hits_column))
            ).drop(new_hits_column)
        return docs, hits_column

    def find_leaks(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``n_words``, ``leaks`` and the sorted ``item_ids`` of items with a matching n-gram.

        A leak is a maximal run of matched words, given as [``first_word``, ``end_word``) in word
        offsets and [``start``, ``end``) in UTF-8 byte offsets.
        """
        docs, hits_column = self._with_hits(docs, text)
        return expand_struct(docs, F.col(hits_column)).drop(hits_column)

    def drop_contaminated(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Drop documents that contain a leak and return the rest unchanged."""
        docs, hits_column = self._with_hits(docs, text)
        return docs.filter(F.size(F.col(hits_column)["leaks"]) == 0).drop(hits_column)

    def remove_leaks(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Remove leaked spans from ``text``, keeping every document. Null text stays null."""
        docs, hits_column = self._with_hits(docs, text)
        content = F.make_valid_utf8(named(text)).cast("binary")
        cleaned = remove_spans(content, F.col(hits_column)["leaks"]).cast("string")
        return docs.withColumn(text, cleaned).drop(hits_column)
