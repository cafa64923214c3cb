"""Builders and helpers for small synthetic corpora."""

import random
from itertools import product

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from joulecast.sources.tables import small_table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "_doc",
        "found",
        "result",
        "row",
        "hits",
        "label",
        "count",
        "bytes",
        "start",
        "id",
    ),
    *(
        "score",
        "toxicity",
        "language",
        "kept",
        "fingerprint",
        "n_lines",
        "leaks",
        "token_ids",
    ),
    *("version", "site", "tokens", "conv", "a.b", "c`d"),
)


def make_documents_df(spark, rows):
    """Build a documents DataFrame from an ``{id: text}`` dict or ``(id, text[, source])`` rows."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return small_table(spark, [(*row, None)[:3] for row in rows], DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("own")))


def assert_input_columns_preserved(result, overwritten_columns=()):
    """Assert that each conflicting column appears once and only ``overwritten_columns`` changed."""
    assert all(result.columns.count(name) == 1 for name in CONFLICTING_COLUMN_NAMES)
    rows = result.toArrow().to_pylist()
    assert {
        name for row in rows for name in CONFLICTING_COLUMN_NAMES if row[name] != "own"
    } == set(overwritten_columns)


def generate_text(seed, n_words, syllables="ba do ki lu me na po ri su te"):
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(parts)
        for n in (1, 2, 3)
        for parts in product(syllables.split(), repeat=n)
    ]
    separators = rng.choices([" ", ", ", ". "], [12, 1, 1], k=n_words)
    return "".join(map(str.__add__, rng.choices(words, k=n_words), separators)).strip()


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in a corpus directory."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "embeddings", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))
