"""Column helpers that let operators process document tables with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joulecast.llm.tasks import limit_arrow_batches
from joulecast.operators.rows import evaluate_once, named


def clean_text_column(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(name).cast("string"), F.lit("")))


def document_key(id_column: str, text: str) -> Column:
    """Build a join key that sorts by id and distinguishes different texts with the same id.

    Its fields are nullable to match the schema of a materialized table, so that joining to such a
    table preserves its partitioning.
    """
    text_hash = F.when(named(text).isNotNull(), F.xxhash64(named(text)))
    return F.struct(named(id_column).alias("id"), text_hash.alias("version"))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns of the same names."""
    temp_column = make_unique_column_name(df, "result")
    with_struct = evaluate_once(df, **{temp_column: struct})
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def join_document_results(
    docs: DataFrame,
    key: Column,
    findings: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add the fields of ``build_result(found)``.

    ``findings`` has columns (``doc``, ``found``) and one row per key. ``found`` is null for
    unmatched documents.
    """
    key_column = make_unique_column_name(docs, "doc")
    found_column = make_unique_column_name(docs, "found")
    findings = findings.select(
        F.col("doc").alias(key_column), F.col("found").alias(found_column)
    )
    joined = docs.withColumn(key_column, key).join(findings, key_column, "left")
    return expand_struct(joined, build_result(F.col(found_column))).drop(
        key_column, found_column
    )


def merge_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent or overlapping [``start``, ``end``) ranges for each key."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn("island", F.count_if("after_gap").over(window_spec))
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def _cut_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_row_spans(content: bytes, row_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(content)]
        return b"".join(content[start:end] for start, end in zip(starts, ends))

    rows = zip(contents.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            remove_row_spans(text, row_spans) if row_spans else None
            for text, row_spans in rows
        ],
        pa.binary(),
    )


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove sorted, disjoint spans from binary content.

    Content is sent to the Python worker only for rows that have spans.
    """
    limit_arrow_batches(SparkSession.active())
    cleaned = F.arrow_udf(_cut_spans, "binary")(
        F.when(F.size(spans) > 0, content), spans
    )
    return F.coalesce(cleaned, content)
