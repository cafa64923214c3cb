"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns, regardless of their names, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joulecast.llm import tables
from joulecast.llm.boilerplate import remove_boilerplate
from joulecast.llm.bpe import encode_documents
from joulecast.llm.decontamination import Benchmark
from joulecast.llm.simhash import drop_near_duplicates
from joulecast.llm.tasks import materialize_step
from joulecast.llm.toxicity import drop_toxic, fit_toxicity_model
from joulecast.session import build_session, scratch_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Null and empty texts are kept, long texts are scored without truncation, and duplicate rows
    are either all kept or all dropped.
    """
    return drop_toxic(
        docs, fit_toxicity_model(tables.load_toxicity_examples(spark, sf_dir))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, except from the first document with them.

    Documents that become blank are dropped, and ``n_chars`` is recomputed for modified texts. Null
    and empty texts are unchanged. Duplicate rows are cleaned identically, regardless of length.
    """
    packed_df = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    cleaned_df = remove_boilerplate(
        packed_df, tables.BOILERPLATE_MIN_SITES, keep_first=True
    )
    is_modified = F.col("n_lines_removed") > 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.select([column.alias(name) for name, column in columns.items()])


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the document with the smallest id per cluster.

    Fingerprints cover the full text. Null and empty texts form a single cluster, and duplicate
    rows are reduced to one.
    """
    return drop_near_duplicates(docs, tables.SHINGLE_WORDS, tables.SIMHASH_MAX_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any word n-gram from the benchmark in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    benchmark_df = tables.load(spark, sf_dir, "benchmark")
    return Benchmark(benchmark_df, tables.BENCHMARK_WINDOW_WORDS).drop_contaminated(
        docs
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's full text, adding or replacing ``token_ids`` and ``n_tokens``.

    Null text yields no tokens.
    """
    encoded_df = encode_documents(docs, tables.get_tokenizer_path())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage.

    Intermediate results are deleted when the run ends.
    """
    docs = tables.load(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in cleaning_stages:
            docs = materialize_step(stage(spark, docs, sf_dir), scratch_dir)
        return materialize_step(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
