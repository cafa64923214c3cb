"""Table reads, writes and partition-level upserts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial
from json import JSONDecodeError

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from joulecast.schemas import TABLE_SCHEMAS
from joulecast.session import run_concurrently
from joulecast.sources.files import exists, read_json_document, write_json_document

_PAGE_ROW_LIMIT = 1024
_SWAP_MANIFEST_FILE = "_swapping.json"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a telemetry data directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table from a telemetry data directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def _fields(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in _fields(schema)
    ]
    return spark.range(0).select(columns).limit(0)


def small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per tree) via Arrow, without Python workers."""
    struct_type = _fields(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Read a table stored in ``table_format``.

    Passing a schema sets the partition column types, restores the column order and allows a table
    with no data files to be read as empty.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no {table_format} table at {path}.")
    if schema is None:
        return spark.read.load(path, table_format)
    reader = spark.read if table_format == "delta" else spark.read.schema(schema)
    return reader.load(path, table_format).select(schema.names)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist."""
    return (
        read_table(spark, path, schema)
        if exists(spark, path)
        else empty_table(spark, schema)
    )


def _partitioned_writer(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that rebalances by ``partition_by`` to avoid small files.

    Spark splits any oversized partition. Files are sorted by ``sort_by`` and use small Parquet
    pages, so filters on those columns can skip most pages.
    """
    clustered_df = df.hint("rebalance", *partition_by) if partition_by else df
    if not sort_by:
        return clustered_df.write.partitionBy(*partition_by)
    writer = clustered_df.sortWithinPartitions(*partition_by, *sort_by).write
    return writer.option("parquet.page.row.count.limit", _PAGE_ROW_LIMIT).partitionBy(
        *partition_by
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    table_format: str = "parquet",
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite or append to a table."""
    writer = _partitioned_writer(df, partition_by, sort_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.save(path, table_format, mode)


def overwrite_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table with ``df`` and read it back."""
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch idempotently; a retry overwrites the same ``batch_id`` partition."""
    write_table(df, f"{path}/batch_id={batch_id}")


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with partition-level updates. Concurrent writers are not supported.

    The partition column must have low cardinality, such as a date. Its values are handled as
    strings, since a sender's clock can produce dates outside Python's supported range. Spark
    commits new files only after all tasks have succeeded, so executor loss leaves the table
    unchanged. If the application crashes while committing an ``upsert``, ``repair`` uses the swap
    manifest to find the partitions to rebuild.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str = "date"
    sort_by: Sequence[str] = ()

    def _name(self) -> Column:
        return F.col(self.partition).cast("string")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``partitions``. A missing table reads as empty."""
        df = read_or_empty(self.spark, self.path, self.schema)
        return df if partitions is None else df.where(self.within(partitions))

    def within(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in ``partitions``."""
        return self._name().isin(*partitions)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        return set(df.agg(F.collect_set(self._name())).first()[0])

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing files."""
        df = df.select(self.schema.names)
        write_table(
            df, self.path, [self.partition], mode="append", sort_by=self.sort_by
        )

    def overwrite_partitions(
        self, df: DataFrame, may_empty: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``may_empty``."""
        df = df.select(self.schema.names)
        partitions_to_truncate = set(may_empty)
        if partitions_to_truncate:
            partitions_to_truncate -= self.partitions_of(
                df.where(self.within(partitions_to_truncate))
            )
        writer = _partitioned_writer(df, [self.partition], self.sort_by)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        if partitions_to_truncate:
            empty_df = empty_table(self.spark, self.schema).drop(self.partition)
            partition_dirs = [
                f"{self.path}/{self.partition}={value}"
                for value in partitions_to_truncate
            ]
            run_concurrently(
                self.spark,
                [partial(write_table, empty_df, path) for path in partition_dirs],
            )

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``changes_df`` on ``keys``, treating rows marked ``deleted`` as deletes.

        The operation is idempotent. ``changes_df`` is read more than once, so it should be
        materialized or cached.
        """
        is_deleted = (
            F.col("deleted") if "deleted" in changes_df.columns else F.lit(False)
        )
        affected_partitions, partitions_with_deletes = changes_df.agg(
            F.collect_set(self._name()), F.collect_set(F.when(is_deleted, self._name()))
        ).first()
        if affected_partitions:
            unchanged_df = self.read(affected_partitions).join(
                changes_df, list(keys), "left_anti"
            )
            merged_df = unchanged_df.unionByName(
                changes_df.where(~is_deleted).select(self.schema.names)
            )
            self._record_swap(affected_partitions)
            self.overwrite_partitions(merged_df, may_empty=partitions_with_deletes)
            self._record_swap([])

    def _record_swap(self, partitions: Collection[str]) -> None:
        write_json_document(
            self.spark,
            f"{self.path}/{_SWAP_MANIFEST_FILE}",
            {"partitions": list(partitions)},
        )

    def repair(self, rebuild: Callable[[Collection[str]], DataFrame]) -> None:
        """Rebuild and overwrite the partitions affected by an interrupted ``upsert``, if any."""
        try:
            pending_partitions = read_json_document(
                self.spark, f"{self.path}/{_SWAP_MANIFEST_FILE}"
            )["partitions"]
        except (FileNotFoundError, JSONDecodeError):
            # A partial manifest write can only happen before or after a swap, so the data is intact.
            return
        if pending_partitions:
            rebuilt_df = rebuild(pending_partitions).where(
                self.within(pending_partitions)
            )
            self.overwrite_partitions(rebuilt_df, may_empty=pending_partitions)
            self._record_swap([])
