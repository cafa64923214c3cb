"""Spark session setup, the cluster's shared working directory and concurrent job execution."""

from __future__ import annotations

import atexit
import math
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import RDD, SparkContext, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from joulecast.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
_MAX_CORE_GROUPS = 16
_STEPS_PER_CHECKPOINT = 20

# These settings do not affect results. The last four reduce the overhead of jobs with many short
# steps, and of tables with many small date partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}
_DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}

Result = TypeVar("Result")

_shared_dir_lock = threading.Lock()


def build_session(app_name: str, delta: bool = False) -> SparkSession:
    """Start a session for a command-line job; master and sizing come from ``spark-submit``."""
    settings = SESSION_SETTINGS | _DELTA_SETTINGS if delta else SESSION_SETTINGS
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder that lasts
    as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_local_shared_dir(sc))
    return configured_dir or sc.getCheckpointDir()


def _create_local_shared_dir(sc: SparkContext) -> str:
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="joulecast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, beside: str | None = None) -> Iterator[str]:
    """Create a temporary directory for a job's intermediate tables and delete it on exit.

    It is created under the shared directory by default. To stage data that will be moved into a
    table, pass the table's path as ``beside`` to create a sibling directory instead.
    """
    parent_dir = (
        posixpath.dirname(beside.rstrip("/")) if beside else get_shared_dir(spark)
    )
    scratch_dir = posixpath.join(parent_dir, f"scratch-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back.

    Unlike a cache, the table survives executor loss, and its actual size lets Spark decide
    whether it is small enough to broadcast.
    """
    spark = df.sparkSession
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_run_dir(spark, "table")
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def checkpointed(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``df``, preserving partitions and row order, and delete the files on exit."""
    spark = df.sparkSession
    get_shared_dir(spark)
    checkpointed_df = df.checkpoint()
    checkpoint_dir = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, checkpoint_dir)
        fs.delete(hadoop_path, True)


class IterativeRddCache:
    """Caches the latest RDD of an iterative job, checkpointing periodically to truncate lineage."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._steps = spark, 0
        self._cached: list[RDD] = []
        self._checkpoints: list[str] = []
        get_shared_dir(spark)

    def advance(self, rdd: RDD) -> RDD:
        """Cache the next iteration's RDD. An action must have materialized the previous one."""
        self._release(keep=1)
        self._steps += 1
        self._cached.append(rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if self._steps % _STEPS_PER_CHECKPOINT == 0:
            rdd.checkpoint()
        return rdd

    def close(self) -> None:
        """Unpersist the cached RDDs and delete their checkpoints."""
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        if self._cached and (checkpoint_dir := self._cached[-1].getCheckpointFile()):
            self._checkpoints.append(checkpoint_dir)
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpoints) > keep:
            fs, hadoop_path = resolve_hadoop_path(self._spark, self._checkpoints.pop(0))
            fs.delete(hadoop_path, True)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the file-based size estimate of ``df`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]


class CoreGroups:
    """Splits the cores into ``count`` groups of ``width`` so long tasks don't starve short jobs.

    Spark's FIFO scheduler assigns a free core to the oldest waiting job. A sequence of short jobs
    is therefore blocked by one large job, but not by small jobs whose combined demand leaves some
    cores free.
    """

    def __init__(self, spark: SparkSession) -> None:
        n_cores = spark.sparkContext.defaultParallelism
        self.width = math.ceil(n_cores / _MAX_CORE_GROUPS)
        self.count = n_cores // self.width
        self._spark, self._free = spark, threading.Semaphore(self.count)

    def holding(self, n_groups: int, action: Callable[[], Result]) -> Result:
        """Run ``action`` with ``n_groups`` core groups reserved, capped at the total number."""
        n_groups = min(n_groups, self.count)
        for _ in range(n_groups):
            self._free.acquire()
        try:
            return action()
        finally:
            self._free.release(n_groups)

    def fill(self, actions: Iterable[Callable[[], Result]]) -> list[Result]:
        """Start the actions in order as core groups become free. Result order is not guaranteed."""
        pending = deque(actions)
        run_next = partial(self.holding, 1, lambda: pending.popleft()())
        return run_concurrently(self._spark, [run_next] * len(pending), self.count)
