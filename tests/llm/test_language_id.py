"""Tests for Kneser-Ney smoothing against the textbook formula and for held-out language ID accuracy."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from joulecast.llm import kneser_ney
from joulecast.llm.kneser_ney import ALPHABET_SIZE, CharacterNgrams
from joulecast.llm.language_id import fit_language_identifier, identify_language
from joulecast.llm.sampling import SampleLimits
from tests.comparing import records, to_sorted_tuples
from tests.llm.building import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = {"aa": "ba do ki lu me", "bb": "ba du ko le mi", "cc": "жи ра но ве ту"}


def extract_ngrams(text, order):
    padded = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall("[a-z]+", text.lower())
    )
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = min(max(n1 / (n1 + 2 * n2 or 1), 0.1), 0.95)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(n, 3 + n % 60, s), lang)
        for lang, s in LANGUAGES.items()
        for n in range(400)
    ]
    rows += [(0, None, "aa"), (0, "123", "digits"), (0, "unlabelled", None)]
    return fit_language_identifier(
        with_conflicting_columns(make_documents_df(spark, rows)), label="source"
    )


def test_cross_entropy_matches_reference_across_blocks(spark, monkeypatch):
    train_texts = [generate_text(0, 30), "Quiz, jazz & 2 Fox!"]
    test_texts = ["", "Dome zzz; ba", generate_text(1, 20)]
    rows = [(0, text, "aa") for text in train_texts]
    models = fit_language_identifier(
        make_documents_df(spark, rows), "source", order=3
    ).models
    counts = Counter(ngram for text in train_texts for ngram in extract_ngrams(text, 3))
    surprisals = [
        [-math.log2(reference_probability(counts, g)) for g in extract_ngrams(t, 3)]
        for t in test_texts
    ]
    monkeypatch.setattr(kneser_ney, "BLOCK_CHARS", 7)
    actual = models.cross_entropies(CharacterNgrams(pa.array(test_texts), 3))[:, 0]
    assert actual == pytest.approx(
        [sum(bits) / max(len(bits), 1) for bits in surprisals]
    )


def test_identifies_held_out_texts_with_low_rejection_rate(spark, identifier):
    held_out_ids = range(1000, 1200)
    rows = [
        (n, generate_text(n, 5 + n % 200, s), lang)
        for lang, s in LANGUAGES.items()
        for n in held_out_ids
    ]
    predictions = records(identify_language(make_documents_df(spark, rows), identifier))
    assert identifier.models.languages == list(LANGUAGES)
    assert all(row["closest_language"] == row["source"] for row in predictions)
    assert all(0.9 < row["confidence"] <= 1 for row in predictions)
    assert sum(row["language"] == "und" for row in predictions) < 0.03 * len(
        predictions
    )


def test_handles_edge_case_texts_and_unknown_language(spark, identifier):
    mixed_language_text = f"{generate_text(0, 50_000, LANGUAGES['aa'])} {generate_text(0, 200_000, LANGUAGES['cc'])}"
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + ́"),
        *[(3, generate_text(0, 40, "ba do xq zw"))] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, mixed_language_text)])
    )
    predictions_df = identify_language(docs_df, identifier)
    assert to_sorted_tuples(
        predictions_df.filter("doc_id >= 0"), "language", "closest_language"
    ) == [
        *[("und", "aa")] * 2,
        *[("und", "und")] * 3,
    ]
    assert to_sorted_tuples(
        predictions_df.filter("doc_id IS NULL"), "closest_language"
    ) == [("cc",)]
    assert set(
        to_sorted_tuples(
            predictions_df.filter("doc_id < 3"), "confidence", "cross_entropy"
        )
    ) == {(0.0, None)}
    assert_input_columns_preserved(predictions_df, ["language"])


def test_handles_empty_training_set_or_input(spark, identifier):
    empty_identifier = fit_language_identifier(make_documents_df(spark, []), "source")
    assert to_sorted_tuples(
        identify_language(make_documents_df(spark, {1: "ba"}), empty_identifier),
        "language",
    ) == [("und",)]
    assert not records(identify_language(make_documents_df(spark, []), identifier))


def test_breaks_ties_alphabetically(spark):
    docs_df = make_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    predictions_df = identify_language(
        docs_df, fit_language_identifier(docs_df, "source")
    )
    assert set(to_sorted_tuples(predictions_df, "language", "confidence")) == {
        ("a", 0.5)
    }


def test_retains_rare_language_with_small_ngram_limit(spark):
    rows = [(n, generate_text(n, 200), "frequent") for n in range(40)] + [
        (40, "жира нове ту", "rare")
    ]
    docs_df = make_documents_df(spark, rows)
    identifier = fit_language_identifier(docs_df, "source", max_ngrams=100)
    assert identifier.models.languages == ["frequent", "rare"]
    predictions = identifier.identify(pa.array([generate_text(99, 20), "туве жино"]))
    assert predictions.field("closest_language").to_pylist() == ["frequent", "rare"]


def test_retains_over_a_million_ngrams_for_large_alphabet(spark):
    # Synthetic text made of random CJK ideographs.
    code_points = np.random.default_rng(0).integers(
        0x4E00, 0x9FA5, (40, 7000), dtype=np.uint32
    )
    rows = [(n, "".join(map(chr, text)), "wide") for n, text in enumerate(code_points)]
    models = fit_language_identifier(make_documents_df(spark, rows), "source").models
    train_ngrams = np.lib.stride_tricks.sliding_window_view(
        code_points, 5, axis=1
    ).reshape(-1, 5)
    assert models.probabilities(train_ngrams).min() > 0.05


def test_sample_respects_limits_regardless_of_partitioning(spark, tmp_path):
    rows = [(n, f"text {n:04}", "hot") for n in range(3000)] + [(0, "rare", "rare")] * 5

    def draw_sample(limits, n_partitions):
        docs_df = make_documents_df(spark, rows).repartition(n_partitions)
        return to_sorted_tuples(
            limits.draw(docs_df, "source", "text", str(tmp_path)), "label", "text"
        )

    sample = draw_sample(SampleLimits(texts=512), 1)
    assert sample == draw_sample(SampleLimits(texts=512), 5)
    assert 300 < len(sample) - 1 <= 512 and sample[-1] == ("rare", "rare") != sample[-2]
    assert 200 < len(draw_sample(SampleLimits(text_bytes=2560), 2)) - 1 <= 2560 // 9
