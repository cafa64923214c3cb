"""Near-duplicate detection using SimHash fingerprints and a covering-code similarity join.

This implements the anchor-points join of Afrati et al. (2014). Every bit string is within the
covering radius of a codeword, its nearest anchor. Any string within the distance threshold of it
is within radius plus threshold of that anchor. Each string is therefore replicated to all anchors
in that range and compared with the strings assigned to them.

A Hamming code over all 64 bits would need ten thousand replicas of a fingerprint for a threshold of
3. Fingerprints that close differ by at most one bit in one of their halves, so each half is covered
separately by the perfect Hamming code of length 31 plus one free bit, which has radius 1. This
needs 33 replicas, distributes them over 2 ** 28 anchors and misses no matching pair.
"""

from __future__ import annotations

from functools import partial, reduce, update_wrapper
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulecast.llm.components import connected_components
from joulecast.llm.documents import document_key, clean_text_column
from joulecast.llm.tasks import materialize_step, make_text_udf
from joulecast.operators.rows import (
    evaluate_once,
    get_first_per_key,
    join_dimension,
    named,
)
from joulecast.session import scratch_folder

SEED = 42
HALF_BITS = 32
COVERING_RADIUS = 1
MAX_HAMMING_DISTANCE = 5
_SHINGLE_BATCH_SIZE = 2**16 - 1


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bytes = b"".join(
        _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(fingerprint_bytes, np.int64))


def simhash(text_column: str = "text", shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null text or one without words hashes to zero.
    """
    fingerprint_fn = update_wrapper(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        _compute_fingerprints,
    )
    return make_text_udf(fingerprint_fn, "long")(
        clean_text_column(text_column).cast("binary")
    )


def build_codeword_masks(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks of up to ``radius`` bits that yield a codeword.

    Masks are ordered by Hamming weight, so the nearest codeword comes first. The syndrome of a bit
    string is the XOR of the positions of its set bits, and is zero for a codeword.
    """
    masks: list[list[int]] = [[] for _ in range(HALF_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(HALF_BITS), weight):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    return masks


def _compute_syndrome(bits: Column) -> Column:
    def compute_parity(check_bit: int) -> Column:
        parity_mask = sum(
            1 << position for position in range(HALF_BITS) if position >> check_bit & 1
        )
        return F.bit_count(bits.bitwiseAND(parity_mask)) % 2 * (1 << check_bit)

    return sum(map(compute_parity, range(HALF_BITS.bit_length() - 1)))


def _split_fingerprints(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Explode each fingerprint into two rows, one per ``half``.

    A 33rd bit marks the high half, and ``flips`` holds the XOR masks that map a half to its anchors.
    """
    low_half = F.col("fingerprint").bitwiseAND((1 << HALF_BITS) - 1)
    high_half = F.shiftrightunsigned("fingerprint", HALF_BITS) + (1 << HALF_BITS)
    masks_by_syndrome = F.from_json(
        F.lit(str(build_codeword_masks(radius))), "array<array<long>>"
    )
    halves_df = fingerprints_df.select(
        "fingerprint", F.explode(F.array(low_half, high_half)).alias("half")
    )
    return halves_df.withColumn(
        "flips", masks_by_syndrome[_compute_syndrome(F.col("half"))]
    )


def link_similar_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, block_size: int, scratch_dir: str
) -> DataFrame:
    """Build an adjacency list of distinct fingerprints within ``max_distance`` bits of each other.

    Each row holds a ``node`` and ``neighbours`` smaller than it. The fingerprints assigned to an
    anchor are collected into blocks of about ``block_size``, and the replicated probe rows are
    streamed against each block. Both sides of the join are shuffled, so a skewed anchor can be
    split across tasks.
    """
    halves_df = _split_fingerprints(
        fingerprints_df, COVERING_RADIUS + max_distance // 2
    )
    fingerprint = F.col("fingerprint")
    half = F.col("half")
    node = F.col("node")
    nearest_anchors_df = halves_df.select(
        fingerprint, half.bitwiseXOR(F.col("flips")[0]).alias("anchor")
    )
    block_counts_df = nearest_anchors_df.groupBy("anchor").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    skewed_anchors_df = materialize_step(
        block_counts_df.filter("n_blocks > 1"), scratch_dir
    )
    block_id = F.pmod(F.xxhash64(fingerprint), F.col("n_blocks")).alias("block")
    grouped_by_block = join_dimension(
        nearest_anchors_df, skewed_anchors_df, ["anchor"]
    ).groupBy("anchor", block_id)
    blocks_df = materialize_step(
        grouped_by_block.agg(F.collect_list(fingerprint).alias("residents")),
        scratch_dir,
    )

    probes_df = halves_df.withColumn("flip", F.explode("flips")).select(
        fingerprint.alias("node"), half.bitwiseXOR(F.col("flip")).alias("anchor")
    )
    neighbours = F.filter(
        "residents",
        lambda other: (other < node)
        & (F.bit_count(other.bitwiseXOR(node)) <= max_distance),
    )
    # Force a sort-merge join: Spark's size estimate ignores the exploded rows, so it might
    # otherwise broadcast the probe side.
    compared_df = evaluate_once(
        probes_df.hint("merge").join(blocks_df, "anchor"), neighbours=neighbours
    )
    return compared_df.filter(F.size("neighbours") > 0).select(node, "neighbours")


def _assign_components(
    docs_df: DataFrame,
    doc_key: Column,
    fingerprint: Column,
    max_distance: int,
    block_size: int,
) -> DataFrame:
    """Return (``doc``, ``fingerprint``, ``component_id``) for every input row."""
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}.")
    fingerprints_df = materialize_step(
        docs_df.select(doc_key.alias("doc"), fingerprint.alias("fingerprint"))
    )
    with scratch_folder(docs_df.sparkSession) as scratch_dir:
        grouped_by_fingerprint = fingerprints_df.groupBy("fingerprint")
        distinct_df = grouped_by_fingerprint.agg(
            F.min("doc.id").alias("first_id"), F.count("*").alias("n_rows")
        )
        distinct_df = materialize_step(distinct_df, scratch_dir)
        adjacency_df = link_similar_fingerprints(
            distinct_df, max_distance, block_size, scratch_dir
        )
        roots_df = connected_components(adjacency_df, scratch_dir).withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots_df = distinct_df.join(roots_df, "fingerprint", "left")
        with_roots_df = materialize_step(
            with_roots_df.withColumn("root", F.coalesce("root", "fingerprint")),
            scratch_dir,
        )
        components_df = with_roots_df.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.sum("n_rows").alias("size")
        )
        duplicate_groups_df = materialize_step(
            components_df.filter("size > 1"), scratch_dir
        )
        labels_df = materialize_step(
            with_roots_df.join(duplicate_groups_df, "root").select(
                "fingerprint", "component_id"
            )
        )
    labelled_df = join_dimension(fingerprints_df, labels_df, ["fingerprint"])
    return labelled_df.withColumn("component_id", F.coalesce("component_id", "doc.id"))


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = 1024,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are connected components, where rows are linked if their fingerprints differ in at most
    ``max_distance`` bits. Null and empty texts have fingerprint zero and are linked like any other.
    Duplicate input rows each produce an output row. Null ids are ignored when taking the minimum,
    so ``component_id`` is null only if all ids in the group are null. Other columns are ignored,
    empty input returns no rows, and ``block_size`` does not affect the result.
    """
    doc_key = document_key(id_column, text_column)
    groups_df = _assign_components(
        docs_df, doc_key, simhash(text_column, shingle_words), max_distance, block_size
    )
    return groups_df.select(
        F.col("doc.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = 1024,
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``.

    One row is kept for each distinct text with that id, with all its columns unchanged.
    """
    doc_key = document_key(id_column, text_column)
    doc = F.col("doc")
    groups_df = _assign_components(
        docs_df, doc_key, simhash(text_column, shingle_words), max_distance, block_size
    )
    canonical_keys_df = groups_df.filter(
        doc["id"].eqNullSafe(F.col("component_id"))
    ).select(doc)
    keyed_df = docs_df.select(
        doc_key.alias("doc"), F.struct(*map(named, docs_df.columns)).alias("row")
    )
    tie_breaker = F.col("row").withField(f"`{text_column}`", F.lit("")).cast("string")
    return get_first_per_key(
        keyed_df.join(canonical_keys_df, "doc", "semi"), ["doc"], [tie_breaker]
    ).select("row.*")
