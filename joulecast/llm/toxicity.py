"""Toxicity classification by multiple-instance learning: document labels, sentence-level scores.

A document is toxic if any of its sentences is, so P(document) = 1 - (1 - leak) * prod(1 - p) over
the sentence probabilities p (noisy-OR). The leak term accounts for labels that no sentence
explains. A sentence's p is logistic in the weights of its selected features (cues): unigrams, word
stems and bigrams. With no selected features p is exactly 0, so length alone never makes a document
toxic. A word repeated within a sentence is counted once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulecast.llm.documents import (
    clean_text_column,
    make_unique_column_name,
    expand_struct,
)
from joulecast.llm.sampling import SampleLimits
from joulecast.llm.tasks import make_text_udf
from joulecast.llm.text_arrays import (
    HashLookup,
    SpanHasher,
    is_letter,
    is_mark,
    to_lower_code_points,
    hash_rows,
    find_runs,
    sum_segments,
)
from joulecast.operators.rows import evaluate_once, named
from joulecast.session import scratch_folder

STEM_LENGTHS = range(3, 9)
_ABSENT_FEATURE = 0
# Terminators end a sentence only before whitespace; newlines and CJK terminators always do.
_SENTENCE_TERMINATORS = [ord(char) for char in ".!?"]
_HARD_SENTENCE_BREAKS = [ord(char) for char in "\n。！？"]
# Cap on the occurrences that a single document contributes to a feature's ranking.
_MAX_VOTES = 8
_BIAS = -4.5
_LEARNING_RATE = 0.1


def _is_in(code_points: np.ndarray, candidates: list[int]) -> np.ndarray:
    return np.logical_or.reduce([code_points == candidate for candidate in candidates])


def _count_unique_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the count of each distinct row, in order of first occurrence."""
    hashes = hash_rows(
        np.column_stack([column.astype(np.uint64) for column in columns])
    )
    _, first_indices, counts = np.unique(hashes, return_index=True, return_counts=True)
    order = np.argsort(first_indices)
    return first_indices[order], counts[order]


class SentenceFeatures:
    """Sentence spans and hashed word features for a batch of texts, skipping wordless sentences."""

    def __init__(self, texts: pa.Array):
        code_points, offsets = to_lower_code_points(texts)
        starts, ends = find_runs(is_letter(code_points) | is_mark(code_points), offsets)
        is_boundary = np.append(False, _is_in(code_points, _HARD_SENTENCE_BREAKS))
        is_boundary[2:] |= _is_in(code_points[:-1], _SENTENCE_TERMINATORS) & (
            code_points[1:] <= ord(" ")
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        first_words = starts.searchsorted(boundaries)
        non_empty = np.flatnonzero(np.diff(first_words))

        self.word_bounds = np.append(first_words[non_empty], len(starts))
        self.text_bounds = boundaries[non_empty].searchsorted(offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(self.text_bounds))
        self.starts = boundaries[non_empty] - text_starts
        self.ends = boundaries[non_empty + 1] - text_starts

        hasher = SpanHasher(code_points)
        word_hashes = hasher.spans(starts, ends)
        prev_hashes = np.roll(word_hashes, 1)
        prev_hashes[self.word_bounds[:-1]] = 1
        self.features = np.full(
            (len(word_hashes), 2 + len(STEM_LENGTHS)), _ABSENT_FEATURE, np.uint64
        )
        self.features[:, 0], self.features[:, 1] = (
            word_hashes,
            word_hashes + prev_hashes * np.uint64(3),
        )
        for column, length in enumerate(STEM_LENGTHS, 2):
            long_words = np.flatnonzero(ends - starts > length)
            self.features[long_words, column] = ~hasher.spans(
                starts[long_words], starts[long_words] + length
            )

    def counted(self, flat_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate flat indices into ``features`` by sentence, word and feature.

        Returns the positions in ``flat_indices`` to keep and the sentence offsets into them.
        """
        word_indices = flat_indices // self.features.shape[1]
        sentence_indices = self.word_bounds.searchsorted(word_indices, "right") - 1
        first_indices, _ = _count_unique_rows(
            sentence_indices,
            self.features[word_indices, 0],
            self.features.take(flat_indices),
        )
        return first_indices, word_indices[first_indices].searchsorted(self.word_bounds)

    def cues(self, lookup: HashLookup) -> tuple[np.ndarray, np.ndarray]:
        """Return the lookup indices of matched features in text order, and the sentence offsets."""
        matches, lookup_indices = lookup.find(self.features.ravel())
        unique_indices, offsets = self.counted(matches)
        return lookup_indices[unique_indices], offsets


def _compute_hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return -log(1 - p) from each sentence's summed weights. Hazards add under noisy-OR."""
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def _to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR classifier: feature weights, leak hazard and classification threshold."""

    weights: HashLookup
    leak: float
    threshold: float = 0.5

    def score(self, texts: pa.Array) -> pa.Array:
        """Score a batch of texts, returning a struct of the fields that ``score_toxicity`` adds."""
        sentences = SentenceFeatures(texts)
        feature_indices, feature_offsets = sentences.cues(self.weights)
        hazards = _compute_hazard(
            sum_segments(self.weights.values[feature_indices], feature_offsets)
        )
        scores = -np.expm1(-hazards)
        toxic_indices = np.flatnonzero(scores >= self.threshold)
        scored_spans = {
            "start": sentences.starts,
            "end": sentences.ends,
            "score": scores,
        }
        columns = {
            "toxicity": -np.expm1(
                -self.leak - sum_segments(hazards, sentences.text_bounds)
            ),
            "offending_sentences": _to_list_array(
                pa.record_batch(scored_spans).take(toxic_indices).to_struct_array(),
                toxic_indices.searchsorted(sentences.text_bounds),
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def _feature_counts(texts: pa.Array) -> pa.Array:
    sentences = SentenceFeatures(texts)
    present_indices = np.flatnonzero(sentences.features != _ABSENT_FEATURE)
    unique_indices, offsets = sentences.counted(present_indices)
    features = sentences.features.take(present_indices[unique_indices])
    offsets = offsets[sentences.text_bounds]
    first_indices, counts = _count_unique_rows(
        np.repeat(np.arange(len(texts)), np.diff(offsets)), features
    )
    batch = pa.record_batch(
        {"feature": features[first_indices].view(np.int64), "n": counts}
    )
    return _to_list_array(batch.to_struct_array(), first_indices.searchsorted(offsets))


def _select_candidate_features(sample_df: DataFrame, max_features: int) -> HashLookup:
    """Select the features most associated with toxic documents, ranked by a binomial z-score.

    Uses term frequency rather than document frequency, so a stem that is frequent in toxic texts is
    still selected if many long clean texts contain it once. A feature's share of toxic occurrences
    must be more than a third of the way from the base rate to 1.
    """
    length = F.length("text")
    base_rate = sample_df.agg(
        F.sum(F.col("label") * length) / (F.sum(length) + 1)
    ).first()[0]
    if not base_rate:
        return HashLookup(np.empty(0, np.uint64))
    counts = make_text_udf(_feature_counts, "array<struct<feature: long, n: long>>")(
        F.col("text")
    )
    capped_count = F.least("n", F.lit(_MAX_VOTES))
    min_rate = base_rate + (1 - base_rate) / 3
    z_score = (
        F.sum(capped_count * F.col("label")) - F.sum(capped_count) * min_rate
    ) / F.sqrt(F.sum(capped_count))
    ranked_df = (
        sample_df.select("label", F.inline(counts))
        .groupBy("feature")
        .agg(F.when(F.sum("label") > 1, z_score).alias("excess"))
        .filter("excess > 0")
        .orderBy(F.desc("excess"), "feature")
    )
    top_features = ranked_df.limit(max_features).toArrow()
    return HashLookup(
        top_features["feature"].to_numpy().view(np.uint64),
        top_features["excess"].to_numpy(),
    )


def _build_feature_bags(sample_df: DataFrame, candidates: HashLookup) -> pa.Table:
    """Collect each document's label and per-sentence feature indices, dropping empty sentences."""

    def extract_sentence_features(texts: pa.Array) -> pa.Array:
        sentences = SentenceFeatures(texts)
        feature_indices, feature_offsets = sentences.cues(candidates)
        return _to_list_array(
            _to_list_array(feature_indices.astype(np.int32), feature_offsets),
            sentences.text_bounds,
        )

    sentences = make_text_udf(extract_sentence_features, "array<array<int>>")(
        F.col("text")
    )
    bag = F.filter(sentences, lambda sentence: F.size(sentence) > 0)
    bags = sample_df.select("draw", "label", bag.alias("bag")).toArrow()
    return bags.sort_by([("draw", "ascending"), ("label", "ascending")])


def fit_noisy_or(
    bags: pa.Array, labels: np.ndarray, penalties: np.ndarray, steps: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative feature weights and the leak by penalised maximum likelihood, using Adam.

    The regularisation term for a weight w is ``penalty * w - log(1 + w)``. A feature with a penalty
    of 1 or more therefore needs documents that no stronger feature explains, while one with a lower
    penalty keeps a positive weight even if it only ever co-occurs with other features.
    """
    sentences = bags.flatten()
    feature_indices = sentences.flatten().to_numpy()
    sentence_indices = sentences.value_parent_indices().to_numpy()
    doc_indices = bags.value_parent_indices().to_numpy()
    weights, leak = np.ones(len(penalties)), 0.01
    first_moment, second_moment = np.zeros((2, len(penalties)))
    for step in range(1, steps + 1):
        weight_sums = np.bincount(
            sentence_indices, weights[feature_indices], len(sentences)
        )
        doc_hazards = leak + np.bincount(
            doc_indices, _compute_hazard(weight_sums), len(labels)
        )
        inverse_odds = labels * np.exp(-doc_hazards) / -np.expm1(-doc_hazards)
        sentence_gradient = (1 - labels - inverse_odds)[doc_indices] / (
            1 + np.exp(-_BIAS - weight_sums)
        )
        gradient = np.bincount(
            feature_indices, sentence_gradient[sentence_indices], len(weights)
        )
        gradient = gradient + penalties - 1 / (1 + weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += max(0.02, 1 / step) * (gradient**2 - second_moment)
        learning_rate = _LEARNING_RATE * min(1, 4 * (1 - step / steps))
        weights = np.maximum(
            weights - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9), 0
        )
        # EM update with a pseudo-count of ten clean documents; keeps featureless texts below 0.5.
        leak = min((leak * inverse_odds.sum() + 0.1) / (len(labels) + 10), 0.5)
    return weights, leak


def fit_toxicity_model(
    labelled_df: DataFrame,
    label_col: str = "toxic",
    text_col: str = "text",
    sample_limits: SampleLimits = SampleLimits(),
    max_features: int = 4096,
    penalty: float = 2.0,
    steps: int = 400,
) -> ToxicityModel:
    """Fit a sentence-level model on a bounded sample of documents labelled 1 (toxic) or 0.

    Spark ranks all features in the sample and encodes each sentence using the top ``max_features``;
    only those index lists are collected to the driver to fit the weights. Rows with a null or
    invalid label, or without text, are ignored. Without toxic examples the model flags nothing.
    """
    label_value = named(label_col).cast("int")
    train_df = labelled_df.filter(label_value.isin(0, 1))
    train_df = train_df.select(
        label_value.alias("label"), named(text_col).alias("text")
    )
    with scratch_folder(labelled_df.sparkSession) as scratch_dir:
        sample_df = sample_limits.draw(train_df, "label", "text", scratch_dir)
        candidates = _select_candidate_features(sample_df, max_features)
        bags = _build_feature_bags(sample_df, candidates)
    # Penalise features with low z-scores more heavily, as in the adaptive lasso.
    weights, leak = fit_noisy_or(
        bags["bag"].combine_chunks(),
        bags["label"].to_numpy(),
        penalty / candidates.values**2,
        steps,
    )
    return ToxicityModel(
        HashLookup(candidates.hashes[weights > 0], weights[weights > 0]), leak
    )


def _compute_scores(model: ToxicityModel, text_col: str) -> Column:
    sentence_type = "struct<start: long, end: long, score: double>"
    schema = f"toxicity double, offending_sentences array<{sentence_type}>"
    return make_text_udf(model.score, schema)(clean_text_column(text_col))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a document-level ``toxicity`` score from 0 to 1 and the ``offending_sentences``.

    Offending sentences are the character ranges [``start``, ``end``) whose ``score`` reaches the
    model's threshold. Null or empty text has no sentences and gets the leak probability, which is
    below 0.5. Rows of any length are scored independently and without a shuffle, so duplicate rows
    get the same score and empty input gives empty output.
    """
    return expand_struct(docs, _compute_scores(model, text_col))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Return the documents whose ``score_toxicity`` is below the model's threshold, unchanged."""
    score_col = make_unique_column_name(docs, "toxicity")
    scored_df = evaluate_once(
        docs, **{score_col: _compute_scores(model, text_col)["toxicity"]}
    )
    return scored_df.filter(F.col(score_col) < model.threshold).drop(score_col)
