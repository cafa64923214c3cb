"""Sharded binary storage for token ids, with random access to individual documents.

A store is a directory containing:

- ``shards/*.zst``: one Zstandard frame per document, in id order. A frame holds little-endian
  16-bit token ids, or 32-bit ids if the vocabulary requires them.
- ``dictionary.zdict``: a compression dictionary trained on short documents, which compress poorly
  without one.
- ``index``: Parquet table with each document's shard, byte offset, size and token range.
- ``shard_starts``: Parquet table with the number of tokens before each shard.
- ``manifest.json``: the token id dtype and the dictionary's SHA-256. It is written last.

Each task attempt writes a uniquely named shard, and only shards referenced by the index that Spark
commits are part of the store. A lost executor can therefore leave an orphaned file, but cannot
corrupt the store.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joulecast.llm.documents import clean_text_column
from joulecast.llm.sampling import SampleLimits
from joulecast.llm.tasks import ARROW_BATCH_BYTES, broadcast, limit_arrow_batches
from joulecast.llm.text_arrays import sizes_to_offsets
from joulecast.llm.word_encoding import CachingEncoder, pack_token_ids
from joulecast.operators.rows import named, repartition_across_cores
from joulecast.session import scratch_folder
from joulecast.sources.files import (
    as_uri,
    exists,
    resolve_arrow_path,
    make_dirs,
    read_json_document,
    write_json_document,
)

DICTIONARY_BYTES = 1 << 17
SHORT_DOCUMENT_BYTES = 1 << 12
_TOKENS_PER_READ = ARROW_BATCH_BYTES // 4


def _open_file(uri: str, relative_path: str, write: bool = False) -> pa.NativeFile:
    file_system, path = resolve_arrow_path(uri, relative_path)
    if write:
        return file_system.open_output_stream(path, compression=None)
    return file_system.open_input_file(path)


def _serialize_token_ids(
    token_ids: pa.Array, token_dtype: str, end_id: int | None
) -> list[bytes]:
    flat_ids = token_ids.flatten().to_numpy().astype(token_dtype)
    end_bytes = np.array([] if end_id is None else [end_id], token_dtype).tobytes()
    offsets = sizes_to_offsets(token_ids.value_lengths().to_numpy())
    return [
        flat_ids[start:end].tobytes() + end_bytes for start, end in pairwise(offsets)
    ]


def _train_dictionary(samples: list[bytes], level: int) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6, level=level
        )
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw samples as the dictionary.
        return b"\0" + b"".join(samples)[:DICTIONARY_BYTES]
    return dictionary.as_bytes()


@dataclass(frozen=True)
class _ShardIO:
    """Executor-side reader and writer for the compressed frames in a store's shards."""

    uri: str
    dictionary: bytes
    id_type: str

    def write(
        self,
        batches: Iterator[pa.RecordBatch],
        encoder: Broadcast,
        end_id: int | None,
        level: int,
    ) -> Iterator[pa.RecordBatch]:
        """Tokenize a sorted partition, write it to a new shard and yield its index rows."""
        if (first_batch := next(batches, None)) is None:
            return
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
        shard_name = f"{first_batch['partition'][0].as_py():08d}-{uuid.uuid4().hex}.zst"
        bytes_per_token = np.dtype(self.id_type).itemsize
        tokens_written = 0
        with _open_file(self.uri, f"shards/{shard_name}", write=True) as file:
            for batch in chain([first_batch], batches):
                records = _serialize_token_ids(
                    encoder.value.encode(batch["text"]), self.id_type, end_id
                )
                frames = [compressor.compress(record) for record in records]
                byte_offsets = file.tell() + sizes_to_offsets(
                    [len(frame) for frame in frames]
                )
                token_offsets = tokens_written + sizes_to_offsets(
                    [len(record) // bytes_per_token for record in records]
                )
                file.write(b"".join(frames))
                tokens_written = token_offsets[-1]
                index = {
                    "doc_id": batch["doc_id"],
                    "shard": pa.repeat(shard_name, len(batch)),
                }
                index |= {"offset": byte_offsets[:-1], "size": np.diff(byte_offsets)}
                yield pa.record_batch(
                    index
                    | {"start": token_offsets[:-1], "n_tokens": np.diff(token_offsets)}
                )

    def read(
        self, batches: Iterable[pa.RecordBatch], packed: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield the token ids for the given index rows, coalescing reads of adjacent frames."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        for index_rows in chain.from_iterable(map(_group_adjacent_frames, batches)):
            byte_offsets = sizes_to_offsets(index_rows["size"].to_numpy())
            with _open_file(
                self.uri, f"shards/{index_rows['shard'][0].as_py()}"
            ) as file:
                frames = file.read_at(byte_offsets[-1], index_rows["offset"][0].as_py())
            records = (
                decompressor.decompress(frames[start:end])
                for start, end in pairwise(byte_offsets)
            )
            token_arrays = [np.frombuffer(record, self.id_type) for record in records]
            token_offsets = sizes_to_offsets(
                [len(tokens) for tokens in token_arrays]
            ).astype(np.int32)
            token_ids = pa.ListArray.from_arrays(
                token_offsets, np.concatenate(token_arrays).astype(np.int32)
            )
            token_ids = pack_token_ids(token_ids) if packed else token_ids
            yield index_rows.select(["doc_id", "start"]).append_column(
                "token_ids", token_ids
            )


def _group_adjacent_frames(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    shard_ids = pc.dictionary_encode(index["shard"]).indices.to_numpy()
    skipped_bytes = (
        index["offset"].to_numpy() - sizes_to_offsets(index["size"].to_numpy())[:-1]
    )
    chunk_ids = np.cumsum(index["n_tokens"].to_numpy()) // _TOKENS_PER_READ
    group_starts = np.flatnonzero(
        np.diff([shard_ids, skipped_bytes, chunk_ids], prepend=-1).any(axis=0)
    )
    return (index[start:end] for start, end in pairwise([*group_starts, len(index)]))


def write_token_store(
    docs_df: DataFrame,
    path: str,
    encoder: CachingEncoder,
    end_id: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_limits: SampleLimits = SampleLimits(text_bytes=1 << 24),
    level: int = 3,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write a store to a new directory ``path``.

    Documents are range-partitioned by id according to Spark's shuffle settings, with one shard per
    partition. The dictionary is trained on the texts of up to 4 KB in a sample bounded by
    ``sample_limits``.

    A null or empty text is stored as just the end id. Null ids sort last, and all rows with
    duplicate ids are written, ordered by text hash. Each text is a single frame, regardless of its
    length. Other columns are ignored, and empty input produces a valid, empty store.
    """
    spark = docs_df.sparkSession
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already.")
    limit_arrow_batches(spark)
    texts_df = docs_df.select(
        named(id_column).alias("doc_id"), clean_text_column(text_column).alias("text")
    )
    token_dtype = (
        "<u2" if max(encoder.vocabulary.size - 1, end_id or 0) < 2**16 else "<u4"
    )

    with scratch_folder(spark) as scratch_dir:
        sample_df = sample_limits.draw(
            texts_df.withColumn("all", F.lit(0)), "all", "text", scratch_dir
        )
        short_docs = sample_df.filter(
            F.octet_length("text") <= SHORT_DOCUMENT_BYTES
        ).toArrow()
    training_texts = short_docs.sort_by("draw")["text"].combine_chunks()
    dictionary = _train_dictionary(
        _serialize_token_ids(encoder.encode(training_texts), token_dtype, end_id), level
    )
    make_dirs(spark, f"{path}/shards")
    shard_io = _ShardIO(as_uri(spark, path), dictionary, token_dtype)
    with _open_file(shard_io.uri, "dictionary.zdict", write=True) as file:
        file.write(dictionary)

    # Including the source partition id lets even identical rows be spread across shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "version", "origin"]
    partitioned_df = texts_df.withColumns(
        {"version": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    partitioned_df = partitioned_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    index_df = partitioned_df.select(
        "doc_id", "text", F.spark_partition_id().alias("partition")
    ).mapInArrow(
        partial(
            shard_io.write,
            encoder=broadcast(spark, encoder),
            end_id=end_id,
            level=level,
        ),
        f"doc_id {dict(texts_df.dtypes)['doc_id']}, shard string, "
        "offset long, size long, start long, n_tokens long",
    )
    index_df.write.parquet(f"{path}/index")

    shard_totals_df = (
        spark.read.parquet(f"{path}/index")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
    )
    shard_start = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    shard_totals_df.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shard_starts"
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    manifest = {"id_type": token_dtype, "end_id": end_id, "dictionary_sha256": digest}
    write_json_document(spark, f"{path}/manifest.json", manifest)


def read_token_store(
    spark: SparkSession,
    path: str,
    doc_ids_df: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read a store as (``doc_id``, ``start``, ``token_ids``); ``start`` is the global token offset.

    ``token_ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers. If
    ``doc_ids_df`` is given, only those documents' frames are fetched. Raises an error if the store
    is incomplete or its dictionary does not match the checksum in the manifest.
    """
    manifest = read_json_document(spark, f"{path}/manifest.json")
    uri = as_uri(spark, path)
    with _open_file(uri, "dictionary.zdict") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {path} does not match the store's manifest."
        )

    index_df = spark.read.parquet(f"{path}/index")
    if doc_ids_df is not None:
        index_df = index_df.join(doc_ids_df, "doc_id", "semi")
    index_df = index_df.join(spark.read.parquet(f"{path}/shard_starts"), "shard")
    index_df = index_df.withColumn("start", F.col("shard_start") + F.col("start"))
    doc_id_type = dict(index_df.dtypes)["doc_id"]
    token_ids_type = "binary" if packed else "array<int>"
    sorted_index_df = repartition_across_cores(
        index_df, ["shard"]
    ).sortWithinPartitions("shard", "offset")
    return sorted_index_df.mapInArrow(
        partial(_ShardIO(uri, dictionary, manifest["id_type"]).read, packed=packed),
        f"doc_id {doc_id_type}, start long, token_ids {token_ids_type}",
    )
