"""Sending bounded models to the executors, applying them to batches and storing steps."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joulecast.llm.text_arrays import iter_text_batches
from joulecast.session import materialize

TEXT_BATCH_BYTES = 1 << 18
ARROW_BATCH_BYTES = 1 << 22
_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Bound the batches that go to Python by bytes, unless the session sets its own bound."""
    if spark.conf.get(_ARROW_BATCH_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF, str(ARROW_BATCH_BYTES))


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size with its code; each worker unpacks it only once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def make_text_udf(
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    slab_bytes: int = TEXT_BATCH_BYTES,
) -> Callable[[Column], Column]:
    """A column function that broadcasts ``function`` and applies it to slabs of whole texts."""
    spark = SparkSession.active()
    limit_arrow_batches(spark)
    shared = broadcast(spark, function)

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [shared.value(slab) for slab in iter_text_batches(texts, slab_bytes)]
        )
        pa.default_memory_pool().release_unused()
        return results

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, returns)


def materialize_step(df: DataFrame, scratch: str | None = None) -> DataFrame:
    """Write ``df`` to a shared table and free the shuffle files that led to it.

    Spark would otherwise keep them until a garbage collection, so that a job of many steps would
    need disk for all of them at once.
    """
    conf = df.sparkSession.conf
    earlier = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, scratch)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, earlier)
