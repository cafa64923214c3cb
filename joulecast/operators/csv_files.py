"""Parse CSV files with differing headers from rows of source file, line number and line text.

All files are processed in one query plan: each row holds a ``cells`` array and its file's
``header``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulecast.functions.numbers import sum_or_zero
from joulecast.functions.text import csv_cells, is_non_blank, is_decimal, is_integer
from joulecast.functions.times import parse_timestamp
from joulecast.operators.rows import (
    evaluate_once,
    get_first_per_key,
    aggregate_with_total,
)

CSV_SUFFIX = ".csv"
LINES_PER_CHUNK = 100_000

# Candidate time column names in order of preference; the first column is used if none match.
TIME_COLUMNS = (
    "timestamp",
    "time",
    "datetime",
    "date",
    "ts",
    "Timestamp",
    "Date",
    "TIMESTAMP",
)

# Supported column types, from narrowest to widest.
COLUMN_TYPES = ("bigint", "double", "string")


def join_file_metadata(lines: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Join one row of metadata per file onto that file's lines.

    The metadata, which must include ``last_line_no``, is replicated for each chunk of lines and
    joined by chunk. This avoids skew by spreading a very large file across many tasks.
    """
    chunk_ids = F.sequence(F.lit(0), F.floor(F.col("last_line_no") / LINES_PER_CHUNK))
    chunk_metadata = metadata_df.withColumn("_chunk", F.explode(chunk_ids)).drop(
        "last_line_no"
    )
    chunked_lines = lines.withColumn(
        "_chunk", F.floor(F.col("line_no") / LINES_PER_CHUNK)
    )
    return chunked_lines.join(chunk_metadata, ["source_file", "_chunk"]).drop("_chunk")


def first_matching_column(names: Sequence[str]) -> Column:
    """Return the first of ``names`` present in the header, or null if none match."""
    return F.coalesce(
        *[F.when(F.array_contains("header", name), name) for name in names]
    )


def get_value_by_header(name: Column | str, array_col: str = "cells") -> Column:
    """Look up an element of ``array_col`` by header name; null if the header lacks that name."""
    return F.get(array_col, (F.array_position("header", name) - 1).cast("int"))


def _deduplicate_header_names(names: Column) -> Column:
    """Suffix duplicate header names with ``.1``, ``.2`` and so on."""

    def add_suffix(name: Column, index: Column) -> Column:
        n_duplicates = F.size(
            F.filter(F.slice(names, 1, index), lambda previous: previous == name)
        )
        return F.when(n_duplicates == 0, name).otherwise(
            F.concat_ws(".", name, n_duplicates)
        )

    return F.transform(names, add_suffix)


def parse_csv_headers(lines: DataFrame) -> DataFrame:
    """Return each ``.csv`` file's ``header`` (its first non-blank line) and time column."""
    non_blank_line_no = F.when(is_non_blank(F.col("line")), F.col("line_no"))
    files_df = (
        lines.filter(F.col("source_file").endswith(CSV_SUFFIX))
        .groupBy("source_file")
        .agg(
            F.min_by("line", non_blank_line_no).alias("header"),
            F.min(non_blank_line_no).alias("header_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )
    header_names = F.transform(
        csv_cells(F.col("header")), lambda name: F.coalesce(name, F.lit(""))
    )
    return (
        files_df.withColumn("header", header_names)
        .withColumn("header", _deduplicate_header_names(F.col("header")))
        .withColumn(
            "time_column",
            F.coalesce(first_matching_column(TIME_COLUMNS), F.get("header", 0)),
        )
    )


def parse_csv_rows(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse non-blank data lines into ``cells``, padded or truncated to the header's length."""
    headers = parse_csv_headers(lines) if headers is None else headers
    data_lines = join_file_metadata(
        lines.filter(is_non_blank(F.col("line"))), headers
    ).filter(F.col("line_no") > F.col("header_line_no"))
    n_columns = F.size("header")
    padded_cells = F.concat(
        csv_cells(F.col("line")), F.array_repeat(F.lit(None).cast("string"), n_columns)
    )
    return evaluate_once(data_lines, cells=F.slice(padded_cells, 1, n_columns)).drop(
        "line", "header_line_no"
    )


def normalize_time_column(df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse each file's time column into ``ts`` as ISO time, epoch millis or ``time_formats``."""
    raw_time_df = df.withColumn("_time", get_value_by_header(F.col("time_column")))
    return evaluate_once(
        raw_time_df, ts=parse_timestamp(F.col("_time"), time_formats)
    ).drop("_time")


def dedup_by_time(timestamped_df: DataFrame) -> DataFrame:
    """Keep the first row per file and timestamp, dropping rows with a null timestamp."""
    return get_first_per_key(
        timestamped_df.filter(F.isnotnull("ts")), ["source_file", "ts"], ["line_no"]
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer, per file and column, the narrowest of ``COLUMN_TYPES`` that fits all values."""
    cell = F.col("cell")
    type_rank = (
        F.when(cell.isNull() | is_integer(cell), 0)
        .when(is_decimal(cell), 1)
        .otherwise(2)
    )
    column_types_df = (
        df.select(
            "source_file", "line_no", F.posexplode("cells").alias("position", "cell")
        )
        .groupBy("source_file", "position")
        .agg(F.max(type_rank).alias("width"), F.max("line_no").alias("line_no"))
        .withColumn("type", F.get(F.lit(list(COLUMN_TYPES)), "width"))
    )
    return column_types_df.groupBy("source_file").agg(
        F.sort_array(F.collect_list(F.struct("position", "type")))["type"].alias(
            "types"
        ),
        F.max("line_no").alias("last_line_no"),
    )


def make_unique_column_names(names: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Append underscores until column names are case-insensitively unique, as Spark requires."""
    unique_names = []
    seen = {name.lower() for name in taken}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def to_wide_table(
    df: DataFrame, schemas_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Expand ``cells`` into a wide table with one typed column per distinct header name.

    ``schemas_df`` holds each file's ``header`` and ``types``. A column is cast to its widest type
    across all files, and is null for files that lack it.
    """
    type_rank = F.array_position(F.lit(list(COLUMN_TYPES)), F.col("types")) - 1
    by_name = schemas_df.select(F.inline(F.arrays_zip("header", "types"))).groupBy(
        "header"
    )
    max_type_ranks = dict(sorted(by_name.agg(F.max(type_rank)).collect()))
    columns = [
        get_value_by_header(name).cast(COLUMN_TYPES[max_type_ranks[name]]).alias(alias)
        for name, alias in zip(
            max_type_ranks, make_unique_column_names(max_type_ranks, keep)
        )
    ]
    return df.select(*keep, *columns)


def compute_ingest_counts(timestamped_df: DataFrame, headers: DataFrame) -> DataFrame:
    """Count rows read, dropped and kept per file, plus a total row with a null ``source_file``."""
    row_count = F.col("count")
    has_timestamp = F.isnotnull("ts")
    timestamp_counts = timestamped_df.groupBy("source_file", "ts").count()
    all_files = headers.select("source_file")
    return aggregate_with_total(
        timestamp_counts.unionByName(all_files, allowMissingColumns=True),
        "source_file",
        sum_or_zero(row_count).alias("n_rows"),
        sum_or_zero(F.when(~has_timestamp, row_count)).alias("n_bad_time"),
        sum_or_zero(F.when(has_timestamp, row_count - 1)).alias("n_repeated_time"),
        F.count("ts").alias("n_kept"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
