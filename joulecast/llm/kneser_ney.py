"""Interpolated Kneser-Ney character language models (Chen and Goodman, 1998), one per language.

Spark counts and smooths the n-grams. The result is stored in sorted hash arrays for scoring.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joulecast.llm.tasks import limit_arrow_batches, materialize_step
from joulecast.llm.text_arrays import (
    HashLookup,
    SpanHasher,
    is_letter,
    is_mark,
    to_lower_code_points,
    hash_rows,
    sum_segments,
)
from joulecast.operators.rows import join_dimension

BLOCK_CHARS = 1 << 20
# Unigrams back off to a uniform distribution over all Unicode code points.
ALPHABET_SIZE = 0x110000
# Clamp the discount, since very small samples can give an estimate of 0 or 1.
_DISCOUNT_RANGE = (0.1, 0.95)
# N-grams up to this length are never pruned, because all longer n-grams back off to them.
_MAX_UNPRUNED_LENGTH = 2


class CharacterNgrams:
    """Character n-grams for a batch of texts, one ending at each character.

    Text is lowercased, and each run of non-word characters is collapsed to a single space.
    """

    def __init__(self, texts: pa.Array, order: int):
        padded = pc.binary_join_element_wise(
            " " * order, texts.cast(pa.string()), " ", ""
        )
        code_points, offsets = to_lower_code_points(padded)
        letter_mask = is_letter(code_points)
        word_mask = letter_mask | is_mark(code_points)
        target_mask = word_mask | np.roll(word_mask, 1)
        keep_mask = target_mask.copy()
        keep_mask[offsets[:-1, None] + np.arange(order)] = True
        self._order = order
        self._predicted = target_mask[keep_mask]
        self._symbols = np.where(word_mask, code_points, ord(" "))[keep_mask]
        self.has_letter = sum_segments(letter_mask, offsets) > 0
        self.lengths = sum_segments(target_mask, offsets).astype(np.int64)

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each block's distinct n-grams (one per row) and each character's row index."""
        for start in range(self._order, len(self._symbols), BLOCK_CHARS):
            code_points = self._symbols[start - self._order + 1 : start + BLOCK_CHARS]
            ngram_starts = np.flatnonzero(self._predicted[start : start + BLOCK_CHARS])
            encoded = pc.dictionary_encode(
                SpanHasher(code_points).windows(self._order)[ngram_starts]
            )
            indices = encoded.indices.to_numpy().astype(np.int64)
            unique_starts = np.empty(len(encoded.dictionary), np.int64)
            unique_starts[indices] = ngram_starts
            yield code_points[unique_starts[:, None] + np.arange(self._order)], indices


@dataclass(frozen=True)
class CharacterModels:
    """Per-language discounted n-gram probabilities (``shares``) and context backoff weights."""

    order: int
    languages: list[str]
    shares: list[HashLookup]
    backoffs: list[HashLookup]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last character | context) for each n-gram, with one row per language."""
        if not ngrams.shape[1] or not self.languages:
            return np.full((len(self.languages), len(ngrams)), 1 / ALPHABET_SIZE)
        hashes, first_idx, inverse = np.unique(
            hash_rows(ngrams), return_index=True, return_inverse=True
        )
        ngrams = ngrams[first_idx]
        contexts = hash_rows(ngrams[:, :-1])
        lower_order = self.probabilities(ngrams[:, 1:])
        interpolated = [
            probs.get(hashes, 0.0) + backoffs.get(contexts, 1.0) * lower_probs
            for probs, backoffs, lower_probs in zip(
                self.shares, self.backoffs, lower_order
            )
        ]
        return np.take(interpolated, inverse, axis=1)

    def cross_entropies(self, ngrams: CharacterNgrams) -> np.ndarray:
        """Return each text's cross-entropy in bits per character, with one column per language."""
        bits = np.zeros((len(self.languages), len(ngrams.lengths)))
        offsets = np.append(0, np.cumsum(ngrams.lengths))
        for unique_ngrams, indices in ngrams.blocks():
            for total, neg_log_probs in zip(
                bits, -np.log2(self.probabilities(unique_ngrams))
            ):
                total += sum_segments(
                    neg_log_probs[indices], np.clip(offsets, 0, len(indices))
                )
            offsets -= len(indices)
        return (bits / np.maximum(ngrams.lengths, 1)).T


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], language))
            for ngrams, indices in CharacterNgrams(texts, order).blocks():
                ngram_strings = pa.array(ngrams.view(f"<U{order}").ravel(), pa.string())
                columns = [
                    pa.repeat(language, len(ngrams)),
                    ngram_strings,
                    np.bincount(indices),
                ]
                yield pa.record_batch(columns, ["language", "gram", "count"])


def compute_smoothed_ngrams(
    sample_df: DataFrame, order: int, scratch: str
) -> DataFrame:
    """Return (``language``, ``gram``, ``count``, ``share``) for all n-grams up to ``order``.

    The highest order uses raw counts. Lower orders use continuation counts, the number of distinct
    preceding characters. ``share`` is the discounted probability, with the discount estimated per
    language and n-gram length as n1 / (n1 + 2 n2).
    """
    limit_arrow_batches(sample_df.sparkSession)
    partial_counts = sample_df.select("label", "text").mapInArrow(
        partial(_count_ngrams, order=order), "language string, gram string, count long"
    )
    raw_counts = partial_counts.groupBy("language", "gram").agg(
        F.sum("count").alias("count")
    )
    raw_counts = materialize_step(raw_counts, scratch)
    suffixes = F.array(
        *[F.right("gram", F.lit(length)) for length in range(2, order + 1)]
    )
    distinct_suffixes = raw_counts.select(
        "language", F.explode(suffixes).alias("gram")
    ).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        "language", F.substr("gram", F.lit(2)).alias("gram")
    ).count()
    counts = raw_counts.union(
        materialize_step(continuation_counts, scratch)
    ).withColumn("length", F.length("gram"))

    count = F.col("count")
    n1 = F.count_if(count == 1)
    n2 = F.count_if(count == 2)
    min_discount, max_discount = map(F.lit, _DISCOUNT_RANGE)
    discount = F.least(
        F.greatest(F.try_divide(n1, n1 + 2 * n2), min_discount), max_discount
    )
    discounts = counts.groupBy("language", "length").agg(discount.alias("discount"))
    context_window = Window.partitionBy("language", F.left("gram", F.col("length") - 1))
    discounted_prob = (count - F.col("discount")) / F.sum(count).over(context_window)
    with_discounts = join_dimension(
        counts, materialize_step(discounts, scratch), ["language", "length"]
    )
    return with_discounts.select(
        "language", "gram", count, discounted_prob.alias("share")
    )


def _build_hash_lookups(ngrams: pa.Table, order: int) -> tuple[HashLookup, HashLookup]:
    """Build the lookups for discounted n-gram probabilities and context backoff weights.

    A context's backoff weight is its remaining probability mass, including that of pruned n-grams.
    """
    hashes, contexts, probs = [], [], []
    for length in range(1, order + 1):
        rows = ngrams.filter(pc.equal(pc.utf8_length(ngrams["gram"]), length))
        code_points = (
            np.array(rows["gram"].to_pylist(), f"<U{length}")
            .view("<u4")
            .reshape(-1, length)
        )
        hashes.append(hash_rows(code_points))
        contexts.append(hash_rows(code_points[:, :-1]))
        probs.append(rows["share"].to_numpy())
    unique_contexts, context_idx = np.unique(
        np.concatenate(contexts), return_inverse=True
    )
    backoffs = 1 - np.bincount(context_idx, np.concatenate(probs))
    return HashLookup(np.concatenate(hashes), np.concatenate(probs)), HashLookup(
        unique_contexts, backoffs
    )


def _prune_ngrams(ngrams: DataFrame, max_per_language: int) -> DataFrame:
    """Keep each language's top n-grams, ranked by ascending length and then descending count."""
    length = F.length("gram")
    rank_window = Window.partitionBy("language").orderBy(
        length, F.desc("count"), "gram"
    )
    is_kept = (F.row_number().over(rank_window) <= max_per_language) | (
        length <= _MAX_UNPRUNED_LENGTH
    )
    return ngrams.withColumn("is_kept", is_kept).filter("is_kept").drop("is_kept")


def fit_character_models(
    sample_df: DataFrame, order: int, max_ngrams: int | None, scratch: str
) -> CharacterModels:
    """Fit one model per ``label``, splitting the optional ``max_ngrams`` budget evenly."""
    ngrams = compute_smoothed_ngrams(sample_df, order, scratch)
    if max_ngrams is not None:
        ngrams = _prune_ngrams(
            ngrams, max_ngrams // max(sample_df.select("label").distinct().count(), 1)
        )
    # Sort so that the floating-point probability sums do not depend on the partitioning.
    table = ngrams.toArrow().sort_by([("count", "descending"), ("gram", "ascending")])
    languages = sorted(table["language"].unique().to_pylist())
    lookups = [
        _build_hash_lookups(table.filter(pc.field("language") == name), order)
        for name in languages
    ]
    return CharacterModels(
        order,
        languages,
        [probs for probs, _ in lookups],
        [backoffs for _, backoffs in lookups],
    )
