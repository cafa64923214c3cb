"""Predefined queries over a corpus directory, one per operator.

Large outputs are summarized as sizes and checksums, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joulecast.llm import tables
from joulecast.llm.boilerplate import remove_boilerplate
from joulecast.llm.bpe import round_trip_documents
from joulecast.llm.decontamination import Benchmark
from joulecast.llm.language_id import fit_language_identifier, identify_language
from joulecast.llm.repeats import remove_duplicate_substrings
from joulecast.llm.simhash import find_near_duplicate_groups
from joulecast.llm.tables import load
from joulecast.llm.token_store import read_token_store, write_token_store
from joulecast.llm.top_k import quantize, find_top_k
from joulecast.llm.toxicity import fit_toxicity_model, score_toxicity
from joulecast.llm.word_encoding import LibraryEncoder, Vocabulary
from joulecast.session import new_run_dir

END_OF_DOCUMENT_ID = 2


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")


def _sum_span_lengths(spans_column: str, start_field: str, end_field: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span[end_field] - span[start_field],
    )


def _count_tokens() -> Column:
    return (F.length("token_ids") / 4).cast("long").alias("n_tokens")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load(spark, data_dir, "documents")
    is_held_out = tables.is_in_fold(*tables.LANGUAGE_TEST_FOLD)
    identifier = fit_language_identifier(docs.filter(~is_held_out))
    return identify_language(docs.select("doc_id", "text"), identifier).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("closest_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        (F.col("language") != F.col("closest_language")).alias("rejected"),
        "cross_entropy",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and flag offending sentences, holding out a fifth of the labels from training."""
    model = fit_toxicity_model(tables.load_toxicity_examples(spark, data_dir))
    return score_toxicity(_load_texts(spark, data_dir), model).select(
        "doc_id",
        tables.is_in_fold(*tables.TOXICITY_TEST_FOLD).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= model.threshold).cast("int").alias("predicted"),
        "offending_sentences",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and report the bytes removed per document."""
    n_removed = _sum_span_lengths("repeats", "start", "end")
    return remove_duplicate_substrings(
        _load_texts(spark, data_dir), min_length=100
    ).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document of its near-duplicate group."""
    docs = _load_texts(spark, data_dir)
    groups = find_near_duplicate_groups(
        docs, tables.SHINGLE_WORDS, tables.SIMHASH_MAX_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by quantized inner product."""
    vectors = load(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("embedding")
    )
    return find_top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping words and matched items."""
    benchmark = Benchmark(
        load(spark, data_dir, "benchmark"), tables.BENCHMARK_WINDOW_WORDS
    )
    return benchmark.find_leaks(_load_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _sum_span_lengths("leaks", "first_word", "end_word").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("leaks") > 0).alias("contaminated"),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in 10 or more sources and report the count removed per document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "source")
    cleaned = remove_boilerplate(docs, tables.BOILERPLATE_MIN_SITES)
    return cleaned.select("doc_id", "n_lines", "n_lines_removed", "text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return round_trip_documents(
        _load_texts(spark, data_dir), tables.get_tokenizer_path()
    ).select(
        "doc_id",
        _count_tokens(),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, then read them back and checksum each one."""
    path = new_run_dir(spark, "tokens")
    encoder = LibraryEncoder(Vocabulary(tables.get_tokenizer_path()))
    write_token_store(_load_texts(spark, data_dir), path, encoder, END_OF_DOCUMENT_ID)
    return read_token_store(spark, path, packed=True).select(
        "doc_id", "start", _count_tokens(), F.crc32("token_ids").alias("ids_crc32")
    )
