"""Convert a directory tree of CSV exports to time-indexed Parquet."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from joulecast.operators.csv_files import (
    CSV_SUFFIX,
    to_wide_table,
    infer_column_types,
    parse_csv_headers,
    parse_csv_rows,
    dedup_by_time,
    make_unique_column_names,
    compute_ingest_counts,
    join_file_metadata,
    normalize_time_column,
)
from joulecast.operators.series import sort_series
from joulecast.schemas import INSTANT, TEXT, record
from joulecast.session import run_concurrently, materialize, scratch_folder
from joulecast.sources.files import as_uri, group_batches_by_key, exists, whole_file
from joulecast.sources.json_files import store_report
from joulecast.sources.lines import read_lines, storable_path
from joulecast.sources.tables import empty_table, write_table

# Struct column added to every row so that files with different schemas can be read as one table.
ORIGIN_COLUMN = "_origin"
ORIGIN_SCHEMA = record(
    source_file=TEXT, ts=INSTANT, time_column=TEXT, cells=ArrayType(TEXT)
)

_NUMBER_TYPES = {"bigint": pa.int64(), "double": pa.float64()}


def read_csv_lines(
    spark: SparkSession, root: str, scratch_dir: str | None = None
) -> DataFrame:
    """Recursively read the lines of all CSV files under ``root``, with line numbers."""
    return read_lines(spark, root, f"*{CSV_SUFFIX}", scratch_dir)


def read_csv_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read all CSV files under ``root`` into one typed table, matching columns by name."""
    lines_df = read_csv_lines(spark, root)
    headers_df = materialize(parse_csv_headers(lines_df))
    rows_df = parse_csv_rows(lines_df, headers_df)
    file_schemas_df = headers_df.join(infer_column_types(rows_df), "source_file")
    return to_wide_table(rows_df, file_schemas_df, keep=["source_file", "line_no"])


def _to_typed_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Convert a batch of rows from a single file to that file's column names and types."""
    file_schema = rows.select(["header", "types", "time_column"])[:1].to_pylist()[0]
    n_columns = len(file_schema["header"])
    time_index = file_schema["header"].index(file_schema["time_column"])
    columns = []
    for index, type_name in enumerate(file_schema["types"]):
        values = pc.list_element(rows["cells"], index)
        if index == time_index:
            values = rows["ts"].cast(pa.timestamp("us", "UTC"))
        elif type_name in _NUMBER_TYPES:
            values = pc.ascii_ltrim(values, "+").cast(_NUMBER_TYPES[type_name])
        columns.append(values)

    non_time_cells = (
        rows["cells"]
        .flatten()
        .filter(np.arange(len(rows) * n_columns) % n_columns != time_index)
    )
    cell_lists = pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * (n_columns - 1), non_time_cells
    )
    origin = pa.StructArray.from_arrays(
        [*rows.select(ORIGIN_SCHEMA.names[:-1]), cell_lists], ORIGIN_SCHEMA.names
    )
    column_names = make_unique_column_names(
        file_schema["header"], taken=[ORIGIN_COLUMN]
    )
    return pa.record_batch([*columns, origin], [*column_names, ORIGIN_COLUMN])


def write_clean_tree(
    rows: DataFrame, file_schemas_df: DataFrame, rows_root: str
) -> None:
    """Overwrite ``rows_root`` with a time-sorted Parquet directory at each source file's path.

    Spark's writer uses one schema for all files, so the tasks of a single job write them with
    PyArrow instead. A large file is split into consecutive part files, and a retried task only
    rewrites its own part.
    """
    spark = rows.sparkSession
    write_table(empty_table(spark, ORIGIN_SCHEMA), rows_root, ["source_file"])
    root_uri = as_uri(spark, rows_root)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_name = f"part-{TaskContext.get().partitionId():07d}.parquet"
        for source_file, file_batches in group_batches_by_key(batches, "source_file"):
            typed_batches = map(_to_typed_batch, file_batches)
            first_batch = next(typed_batches)
            with (
                whole_file(
                    root_uri, f"{storable_path(source_file)}/{part_name}"
                ) as stream,
                parquet.ParquetWriter(stream, first_batch.schema) as writer,
            ):
                for batch in chain([first_batch], typed_batches):
                    writer.write_batch(batch)
        yield from ()

    sorted_df = sort_series(
        join_file_metadata(rows, file_schemas_df), ["source_file"], "ts"
    )
    sorted_df.mapInArrow(write_partition, "done int").write.format("noop").mode(
        "append"
    ).save()


def ingest_csv_tree(
    spark: SparkSession,
    raw_root: str,
    clean_root: str,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Infer types, index by time and deduplicate each CSV file, and return per-file row counts.

    Writes ``rows`` (Parquet) and ``counts`` (JSON) under ``clean_root``. Each line is parsed once.
    ``time_formats`` are fallback Spark datetime patterns for times that are neither ISO nor epoch.
    """
    with scratch_folder(spark) as scratch_dir:
        lines_df = read_csv_lines(spark, raw_root, scratch_dir)
        headers_df = materialize(parse_csv_headers(lines_df), scratch_dir)
        timestamped_df = normalize_time_column(
            parse_csv_rows(lines_df, headers_df), time_formats
        )
        rows_df = materialize(
            timestamped_df.select("source_file", "line_no", "ts", "cells"), scratch_dir
        )

        def write_rows() -> None:
            file_schemas_df = headers_df.drop("last_line_no").join(
                infer_column_types(rows_df), "source_file"
            )
            file_schemas_df = materialize(
                file_schemas_df.drop("header_line_no"), scratch_dir
            )
            write_clean_tree(
                dedup_by_time(rows_df), file_schemas_df, f"{clean_root}/rows"
            )

        write_counts = partial(
            store_report,
            compute_ingest_counts(rows_df, headers_df),
            f"{clean_root}/counts",
        )
        return run_concurrently(spark, [write_counts, write_rows])[0]


def read_clean_tree(spark: SparkSession, clean_root: str) -> DataFrame:
    """Read the clean rows of all files, with the non-time values as strings in ``cells``."""
    reader = spark.read.schema(record(**{ORIGIN_COLUMN: ORIGIN_SCHEMA}))
    stored_df = reader.parquet(f"{clean_root}/rows", recursiveFileLookup=True)
    return stored_df.select(f"{ORIGIN_COLUMN}.*")


def read_clean_file(
    spark: SparkSession, clean_root: str, source_file: str
) -> DataFrame:
    """Read one ingested file as plain Parquet, with its own column names and types."""
    path = f"{clean_root}/rows/{storable_path(source_file)}"
    if not exists(spark, path):
        raise FileNotFoundError(
            f"No rows of {source_file} are stored under {clean_root}."
        )
    return spark.read.parquet(re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)).drop(
        ORIGIN_COLUMN
    )
