"""File utilities for any file system that the Spark session can access."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute URI."""
    return resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Publish a fully written directory by renaming it to ``destination``, which must not exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, destination_path = resolve_hadoop_path(spark, destination)
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise OSError(f"Could not move {source} to {destination}.")


def write_json_document(
    spark: SparkSession, path: str, document: dict[str, Any]
) -> None:
    """Write a small JSON document, such as parameters or feature names, to a single file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON document written by ``write_json_document``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no document at {path}.")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def relative_file_path(spark: SparkSession, root: str, file_uri: Column) -> Column:
    """Return the URL-decoded path of a scanned file relative to ``root``."""
    depth = resolve_hadoop_path(spark, root)[1].depth()
    path = F.regexp_replace(
        file_uri, rf"\A[^:/]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
    )
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def resolve_arrow_path(root_uri: str, name: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the PyArrow file system and path of ``name`` under ``root_uri``, for Python tasks.

    ``root_uri`` is a directory URI as returned by ``as_uri``.
    """
    fs, root = arrow_fs.FileSystem.from_uri(root_uri.replace("s3a://", "s3://", 1))
    return fs, posixpath.join(root, name)


@contextmanager
def whole_file(root_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so a failed task exposes no partial output."""
    fs, path = resolve_arrow_path(root_uri, name)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    fs.create_dir(posixpath.dirname(path))
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, path)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """Lazily group a partition's record batches by ``key_col``, which they must be sorted by."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[key_col]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))

    return groupby(split_by_key(), lambda batch_slice: batch_slice[key_col][0].as_py())
