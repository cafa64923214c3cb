"""Tests for SimHash fingerprints, the covering code and near-duplicate groups against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from joulecast.llm.components import connected_components
from joulecast.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    build_codeword_masks,
    find_near_duplicate_groups,
)
from joulecast.sources.tables import small_table
from tests.comparing import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.building import (
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_code_has_covering_radius_one():
    codeword_masks = build_codeword_masks(2)
    assert all(masks[0].bit_count() <= 1 for masks in codeword_masks)
    assert sum(map(len, codeword_masks)) == 1 + 32 + 32 * 31 // 2


@pytest.mark.parametrize("max_distance, block_size", [(1, 1024), (3, 2), (4, 1024)])
def test_links_all_pairs_within_hamming_distance(
    spark, tmp_path, max_distance, block_size
):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    masks = [sum(1 << bit for bit in rng.sample(range(64), n % 5)) for n in range(60)]
    fingerprints = {(centre ^ mask) - 2**63 for centre in centres for mask in masks}
    fingerprints_df = small_table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    adjacency_df = link_similar_fingerprints(
        fingerprints_df, max_distance, block_size, str(tmp_path)
    )
    pairs = [(a, b) for a in fingerprints for b in fingerprints if b < a]
    expected = {
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    }
    assert (
        set(to_sorted_tuples(adjacency_df.select("node", F.explode("neighbours"))))
        == expected
    )


def test_connected_components_merges_long_chains_and_hubs_across_partitions(
    spark, tmp_path
):
    chain = random.Random(0).sample(range(-100, 100), 200)
    rows = [(a, [b]) for a, b in zip(chain, chain[1:])] + [
        (999, [n]) for n in range(500, 600)
    ]
    adjacency_df = small_table(
        spark, rows, "node long, neighbours array<long>"
    ).repartition(5)
    expected = [(n, -100) for n in range(-99, 100)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert (
        to_sorted_tuples(connected_components(adjacency_df, str(tmp_path))) == expected
    )


def test_groups_match_brute_force(spark):
    words = generate_text(0, 600).split()
    texts = {n: " ".join(words[n * 4 :]) for n in range(30)}
    texts |= {
        30: None,
        31: " \t\n",
        32: "One",
        33: "oNE ",
        34: "a\x0bb",
        35: "a\x1cb\xa0É",
    }
    texts |= {
        36: generate_text(1, 70_000),
        37: generate_text(1, 70_000) + " more",
        -1: "a b",
    }
    fingerprints = {
        doc_id: brute_force.reference_simhash(text) for doc_id, text in texts.items()
    }
    groups = brute_force.reference_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    actual = to_sorted_tuples(
        find_near_duplicate_groups(make_documents_df(spark, texts))
    )
    assert [(n, fingerprint % 2**64, group) for n, fingerprint, group in actual] == [
        (n, fingerprints[n], groups[n]) for n in sorted(texts)
    ]
    assert (groups[31], groups[33], groups[34], groups[37]) == (30, 32, -1, 36)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "x y z"),
        (1, "X Y Z", "b"),
        (1, "X Y Z", "a"),
        (None, "x y z"),
        (None, "alone"),
    ]
    rows += [(3, None), (4, "")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert to_sorted_tuples(deduplicated_df, "doc_id", "source") == [
        (None, None),
        (1, "a"),
        (3, None),
    ]
    assert_input_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
