"""Tests for sentence-level toxicity scores learned from document labels. The insults are invented words."""

import random
from itertools import product
from math import prod

import pytest

from joulecast.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from joulecast.sources.tables import small_table
from tests.comparing import records, to_sorted_tuples
from tests.llm.building import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

INSULTS = [
    "You zorgle",
    "Such grumfish talk",
    "Grumfer",
    "So grumfy",
    "Go sit",
    "GRUMFOUS thing",
]


def generate_examples(seeds):
    """Yield (doc_id, text, toxic, insult) rows; 'go' and 'sit' are toxic only as the bigram 'go sit'."""
    for seed in seeds:
        rng = random.Random(seed)
        insult = rng.choice(INSULTS) if seed % 4 == 0 else "Sit and go"
        prefix, suffix = (
            generate_text(seed + offset, rng.randrange(5, 200)) for offset in (0, 0.5)
        )
        yield seed, f"{prefix}\n{insult}! {suffix}", int(seed % 4 == 0), f"{insult}! "


def make_labelled_df(spark, rows):
    return small_table(
        spark, list(rows), "doc_id long, text string, toxic int, insult string"
    )


@pytest.fixture(scope="module")
def model(spark):
    mislabelled = [(n, generate_text(n, 50), 1, None) for n in range(900, 903)]
    edge_cases = [
        (0, None, 1, None),
        (0, "", 0, None),
        (0, "ba", None, None),
        (0, "ba", 7, None),
    ]
    rows = [
        *generate_examples(range(600)),
        *generate_examples(range(20)),
        *mislabelled,
        *edge_cases,
    ]
    return fit_toxicity_model(with_conflicting_columns(make_labelled_df(spark, rows)))


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    for row in records(
        score_toxicity(
            make_labelled_df(spark, generate_examples(range(1000, 1200))), model
        )
    ):
        flagged_sentences = [
            row["text"][span["start"] : span["end"]]
            for span in row["offending_sentences"]
        ]
        assert (row["toxicity"] >= 0.5) == row["toxic"]
        assert flagged_sentences == [row["insult"]] * row["toxic"]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    texts = {0: "", 1: "É 😀. An unseen grumfling! Fine. You zorgle?"}
    empty_doc, toxic_doc = records(
        score_toxicity(make_documents_df(spark, texts), model).orderBy("doc_id")
    )
    non_toxic_probs = [
        1 - sentence["score"] for sentence in toxic_doc["offending_sentences"]
    ]
    assert [sentence["start"] for sentence in toxic_doc["offending_sentences"]] == [
        5,
        32,
    ]
    assert 1 - toxic_doc["toxicity"] == pytest.approx(
        (1 - empty_doc["toxicity"]) * prod(non_toxic_probs)
    )


def test_keeps_long_clean_document_and_detects_toxic_last_sentence(spark, model):
    long_text = generate_text(5000, 300_000)
    rows = [
        (1, long_text),
        (2, f"{long_text}. You zorgle"),
        (3, None),
        *[(None, "...")] * 2,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert to_sorted_tuples(drop_toxic(docs_df, model), "doc_id") == [
        (None,),
        (None,),
        (1,),
        (3,),
    ]
    assert_input_columns_preserved(drop_toxic(docs_df, model))
    assert_input_columns_preserved(score_toxicity(docs_df, model), ["toxicity"])
    assert not records(score_toxicity(docs_df.limit(0), model))


def predict_toxic_ids(spark, model, texts):
    return to_sorted_tuples(
        score_toxicity(make_documents_df(spark, texts), model).filter(
            "toxicity >= 0.5"
        ),
        "doc_id",
    )


def test_learns_toxic_stem_despite_single_occurrences_in_more_clean_documents(spark):
    def make_text(seed, n_stems):
        suffixes = random.Random(seed).sample(
            list(product("aeiou", "klmnrst")), n_stems
        )
        return ". ".join(
            [
                generate_text(seed, 60),
                *(f"blarg{vowel}{consonant}" for vowel, consonant in suffixes),
            ]
        )

    rows = [(n, make_text(n, 6), 1, None) for n in range(20)]
    rows += [(n, make_text(n, int(n < 50)), 0, None) for n in range(20, 300)]
    model = fit_toxicity_model(make_labelled_df(spark, rows))
    texts = {
        1: "Blargy blargz, blargw. Blargx blargq.",
        2: "One blargy",
        3: "blargy " * 40,
    }
    assert predict_toxic_ids(spark, model, texts) == [(1,)]


def test_detects_insult_that_only_co_occurs_with_another_in_training(spark):
    insults = ["You zorgle. ", "You zorgle. Snarfle. "]
    rows = [(n, insults[n % 2] + generate_text(n, 60), 1, None) for n in range(80)]
    rows += [(n, f"You see. {generate_text(n, 60)}", 0, None) for n in range(80, 400)]
    model = fit_toxicity_model(make_labelled_df(spark, rows))
    assert predict_toxic_ids(spark, model, {1: "What a snarfle.", 2: "You see."}) == [
        (1,)
    ]


@pytest.mark.parametrize(
    "seeds", [[], [1, 2, 3], [0, 4, 8]], ids=["none", "clean", "toxic"]
)
def test_single_class_or_empty_training_set_keeps_empty_and_clean_texts(spark, seeds):
    model = fit_toxicity_model(make_labelled_df(spark, generate_examples(seeds)))
    assert (
        drop_toxic(make_documents_df(spark, {1: "", 2: "plain words"}), model).count()
        == 2
    )
