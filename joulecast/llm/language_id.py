"""Language identification by minimum cross-entropy, with calibrated confidence and rejection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulecast.llm.documents import clean_text_column, expand_struct
from joulecast.llm.kneser_ney import (
    BLOCK_CHARS,
    CharacterModels,
    CharacterNgrams,
    fit_character_models,
)
from joulecast.llm.sampling import SampleLimits
from joulecast.llm.tasks import materialize_step, make_text_udf
from joulecast.operators.rows import join_dimension
from joulecast.session import scratch_folder

UNDETERMINED_LANGUAGE = "und"
MIN_CALIBRATION_TEXTS = 50
_CALIBRATION_FOLDS = 5
_SHARPNESS_GRID = np.geomspace(0.05, 20, 50)
# Above roughly this length, style outweighs sampling noise in a language's cross-entropy variance.
_NOISE_FLOOR_CHARS = 200


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Convert cross-entropies to posterior language probabilities with a softmax.

    Logits scale with the square root of the text length because characters are not independent.
    """
    deltas = entropies - entropies.min(axis=1, keepdims=True, initial=np.inf)
    odds = np.exp(-sharpness * np.sqrt(lengths)[:, None] * deltas)
    return odds / odds.sum(axis=1, keepdims=True)


def _entropy_noise_scale(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 / np.maximum(lengths, 1) + 1 / _NOISE_FLOOR_CHARS)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models with calibration parameters fitted on held-out texts.

    A prediction is rejected if its cross-entropy exceeds the language's ``usual_entropy`` (the
    held-out median) plus its ``tolerance``, which is scaled to be wider for short texts.
    """

    models: CharacterModels
    sharpness: float
    usual_entropy: np.ndarray
    tolerance: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        """Classify each text and return a struct array of the ``identify_language`` columns."""
        ngrams = CharacterNgrams(texts, self.models.order)
        is_scorable = ngrams.has_letter & bool(self.models.languages)
        closest_idx = np.full(len(texts), -1)
        is_accepted = np.zeros(len(texts), bool)
        confidence, min_entropy = np.zeros((2, len(texts)))
        if is_scorable.any():
            entropies = self.models.cross_entropies(ngrams)[is_scorable]
            lengths = ngrams.lengths[is_scorable]
            best_idx = entropies.argmin(axis=1)
            closest_idx[is_scorable], min_entropy[is_scorable] = (
                best_idx,
                entropies.min(axis=1),
            )
            confidence[is_scorable] = _compute_posteriors(
                entropies, lengths, self.sharpness
            ).max(axis=1)
            thresholds = self.usual_entropy[best_idx] + self.tolerance[
                best_idx
            ] * _entropy_noise_scale(lengths)
            is_accepted[is_scorable] = min_entropy[is_scorable] <= thresholds
        labels = np.array([*self.models.languages, UNDETERMINED_LANGUAGE])
        columns = {
            "language": pa.array(labels[np.where(is_accepted, closest_idx, -1)]),
            "closest_language": pa.array(labels[closest_idx]),
            "confidence": confidence,
            "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
        }
        return pa.record_batch(columns).to_struct_array()


def _calibrate(
    models: CharacterModels, held_out_df: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    def score_texts(texts: pa.Array) -> pa.Array:
        ngrams = CharacterNgrams(texts, models.order)
        rows = np.column_stack([ngrams.lengths, models.cross_entropies(ngrams)])
        return pa.array(list(rows), pa.list_(pa.float64()))

    n_languages = len(models.languages)
    scores = make_text_udf(score_texts, "array<double>", BLOCK_CHARS)(F.col("text"))
    calibration_df = held_out_df.filter(F.col("label").isin(models.languages))
    table = calibration_df.select("label", scores.alias("measures")).toArrow()
    label_ids = pc.index_in(
        table["label"], pa.array(models.languages, pa.string())
    ).to_numpy()
    rows = (
        pc.list_flatten(table["measures"])
        .to_numpy()
        .reshape(len(table), n_languages + 1)
    )
    lengths = rows[:, 0]
    entropies = rows[:, 1:]
    true_label_idx = (np.arange(len(table)), label_ids)

    def log_loss(sharpness: float) -> float:
        """Return the log loss plus a weak prior around 1, which decides if no text is ambiguous."""
        likelihoods = _compute_posteriors(entropies, lengths, sharpness)[true_label_idx]
        return np.log(sharpness) ** 2 - np.log(np.maximum(likelihoods, 1e-4)).sum()

    medians = np.zeros(n_languages)
    tolerance = np.full(n_languages, np.inf)
    for label_id in np.unique(label_ids):
        mask = label_ids == label_id
        medians[label_id] = np.median(entropies[mask, label_id])
        residuals = (
            entropies[mask, label_id] - medians[label_id]
        ) / _entropy_noise_scale(lengths[mask])
        tolerance[label_id] = np.quantile(
            residuals, 1 - false_rejection_rate, method="higher"
        )
    return LanguageIdentifier(
        models, min(_SHARPNESS_GRID, key=log_loss), medians, tolerance
    )


def fit_language_identifier(
    labelled_df: DataFrame,
    label: str = "lang",
    text: str = "text",
    order: int = 5,
    sample_limits: SampleLimits = SampleLimits(),
    max_ngrams: int | None = None,
    false_rejection_rate: float = 0.005,
) -> LanguageIdentifier:
    """Fit a language identifier on a bounded sample, ignoring texts that contain no letters.

    The model is broadcast and by default holds every training n-gram. If ``max_ngrams`` is given,
    the budget is split evenly across languages and the longest n-grams are pruned first. Unigrams
    and bigrams are always kept, even if they exceed the budget.

    A fifth of each language's sample is held out to calibrate the confidence and a threshold that
    rejects about ``false_rejection_rate`` of that language's texts. A language with fewer than
    50 texts is trained on all of them and has no rejection threshold. If there are no labelled
    texts, the identifier has no languages.
    """
    if order < 2:
        raise ValueError("order must be at least 2.")
    with scratch_folder(labelled_df.sparkSession) as scratch:
        sample_df = sample_limits.draw(labelled_df, label, text, scratch)
        sample_df = sample_df.filter(F.col("text").rlike(r"\p{L}"))
        sample_df = sample_df.withColumn("label", F.col("label").cast("string"))
        sample_df = join_dimension(
            sample_df,
            materialize_step(sample_df.groupBy("label").count(), scratch),
            ["label"],
        )
        is_held_out = (F.col("count") >= MIN_CALIBRATION_TEXTS) & (
            F.col("draw") % _CALIBRATION_FOLDS == 0
        )
        models = fit_character_models(
            sample_df.filter(~is_held_out), order, max_ngrams, scratch
        )
        return _calibrate(models, sample_df.filter(is_held_out), false_rejection_rate)


def identify_language(
    docs: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add language prediction columns to each document, without a shuffle.

    ``closest_language`` is the language with the lowest ``cross_entropy``, in bits per character,
    with ties broken by name. ``confidence`` is its posterior probability among the trained
    languages. ``language`` equals ``closest_language``, or ``und`` if the cross-entropy exceeds
    that language's rejection threshold.

    Null, empty and letterless texts get ``und``, confidence 0 and a null cross-entropy, as do all
    texts if the identifier has no languages. Long texts are scored in blocks without truncation.
    Rows are scored independently, so duplicates get the same result. Empty input gives empty output.
    """
    schema = "language string, closest_language string, confidence double, cross_entropy double"
    return expand_struct(
        docs,
        make_text_udf(identifier.identify, schema, BLOCK_CHARS)(
            clean_text_column(text)
        ),
    )
