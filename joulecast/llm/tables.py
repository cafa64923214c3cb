"""Corpus table loaders and settings shared by the analyses and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joulecast.llm.sampling import SampleLimits
from joulecast.sources.tables import table_path

TOKENIZER_NAME = "byte_bpe_50k.json"
SHINGLE_WORDS = 3
SIMHASH_MAX_DISTANCE = 3
BENCHMARK_WINDOW_WORDS = 10
BOILERPLATE_MIN_SITES = 10
# Test folds held out from classifier training, as (fold, n_folds).
LANGUAGE_TEST_FOLD = (2, 4)
TOXICITY_TEST_FOLD = (0, 5)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following tables from a corpus directory.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, toxic (0 or 1), for a subset of the documents
    - ``benchmark``: item_id, text
    - ``embeddings``: vec_id, embedding
    - ``conversations``: conv_id, turn, role, text
    """
    return spark.read.parquet(table_path(data_dir, table_name))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level BPE vocabulary path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``, assigned by its id's CRC-32 modulo ``n_folds``."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def load_toxicity_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a size-limited sample of documents outside the test fold, with their ``toxic`` label."""
    labels_df = load(spark, data_dir, "labels").filter(~is_in_fold(*TOXICITY_TEST_FOLD))
    docs_df = load(spark, data_dir, "documents").select("doc_id", "text")
    return SampleLimits().with_labels(docs_df, labels_df, "toxic")
