"""Tests for lossless write/read round trips through the token store."""

from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark import TaskContext

from joulecast.llm.token_store import read_token_store, write_token_store
from joulecast.llm.word_encoding import LibraryEncoder
from tests.comparing import to_sorted_tuples
from tests.llm.building import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

TEXTS = {n * 7 % 601: generate_text(n, 25) for n in range(600)} | {
    -1: None,
    700: generate_text(0, 100_000),
}


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return LibraryEncoder(vocabulary)


def test_shards_store_all_ids_in_order_and_support_random_access(
    spark, tmp_path, configure, encoder, library_ids
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    store_path = tmp_path / "store"
    docs_df = with_conflicting_columns(make_documents_df(spark, TEXTS))
    write_token_store(docs_df.repartition(4), str(store_path), encoder, end_id=2)
    ids = [library_ids(TEXTS[doc_id]) + [2] for doc_id in sorted(TEXTS)]
    expected = list(zip(sorted(TEXTS), accumulate(map(len, ids), initial=0), ids))
    assert to_sorted_tuples(read_token_store(spark, str(store_path))) == expected
    subset_df = read_token_store(
        spark, str(store_path), docs_df.filter("doc_id IN (0, 1, 300)")
    )
    assert to_sorted_tuples(subset_df) == [
        row for row in expected if row[0] in (0, 1, 300)
    ]

    shards = sorted((store_path / "shards").iterdir())
    dictionary = zstandard.ZstdCompressionDict(
        (store_path / "dictionary.zdict").read_bytes()
    )
    frames = b"".join(shard.read_bytes() for shard in shards)
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        frames, read_across_frames=True
    )
    assert (
        len(shards) > 1 and reader.read() == np.concatenate(ids).astype("<u2").tobytes()
    )

    short_docs_df = spark.read.parquet(str(store_path / "index")).filter(
        "doc_id BETWEEN 0 AND 600"
    )
    sizes_without_dictionary = [
        len(zstandard.compress(np.array(row, "<u2").tobytes())) for row in ids[1:-1]
    ]
    assert sum(size for (size,) in to_sorted_tuples(short_docs_df, "size")) < 0.8 * sum(
        sizes_without_dictionary
    )


def test_handles_duplicate_and_null_doc_ids_and_token_ids_above_uint16(
    spark, tmp_path, encoder
):
    docs_df = make_documents_df(spark, [(None, "b"), (1, "a"), (1, "a")])
    store_path = str(tmp_path / "store")
    write_token_store(docs_df, store_path, encoder, end_id=70_000)
    expected = [(None, 4, [65, 70_000]), (1, 0, [64, 70_000]), (1, 2, [64, 70_000])]
    assert to_sorted_tuples(read_token_store(spark, store_path)) == expected


def test_store_is_correct_after_task_retry(spark, tmp_path, vocabulary):
    class FlakyEncoder(LibraryEncoder):
        def encode(self, texts):
            if TaskContext.get() and TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up lost executor")
            return super().encode(texts)

    store_path = str(tmp_path / "store")
    write_token_store(
        make_documents_df(spark, {1: "a", 2: "b"}), store_path, FlakyEncoder(vocabulary)
    )
    assert to_sorted_tuples(read_token_store(spark, store_path)) == [
        (1, 0, [64]),
        (2, 1, [65]),
    ]


def test_empty_store_is_readable_and_rejects_overwrite_and_corrupt_dictionary(
    spark, tmp_path, encoder
):
    store_path = tmp_path / "store"
    write_token_store(make_documents_df(spark, []), str(store_path), encoder)
    assert read_token_store(spark, str(store_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_store(make_documents_df(spark, []), str(store_path), encoder)
    # Simulate a corrupt compression dictionary.
    (store_path / "dictionary.zdict").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(store_path))
