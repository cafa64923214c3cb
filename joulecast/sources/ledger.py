"""Event ledger storage, laid out so that a merge reads only the partitions its delivery affects.

Each delivery is committed atomically as one directory. It contains the entries, partitioned by
date, and a narrow index from event ID to date, sorted by the ID's hash bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from joulecast.operators.events import EVENT_ID
from joulecast.operators.ledger import LEDGER_SCHEMA, filter_by_event_ids
from joulecast.operators.rows import isin_with_pushdown
from joulecast.schemas import TEXT, record
from joulecast.session import run_concurrently, scratch_folder
from joulecast.sources.files import move, list_dir
from joulecast.sources.tables import empty_table, read_table, write_table

_NUM_ID_BUCKETS = 1 << 12
_ID_INDEX_SCHEMA = record(id_bucket=IntegerType(), **{EVENT_ID: TEXT}, day=TEXT)


def _id_bucket() -> Column:
    return F.pmod(F.xxhash64(EVENT_ID), _NUM_ID_BUCKETS).cast("int").alias("id_bucket")


def _day_partition() -> Column:
    return F.col("date").cast("string")


@dataclass(frozen=True)
class Ledger:
    """An event ledger stored in a directory. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def is_empty(self) -> bool:
        """Return whether the ledger has no committed deliveries."""
        return not list_dir(self.spark, self.path)

    def _read(self, part: str, schema: StructType) -> DataFrame:
        if self.is_empty():
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(f"{self.path}/delivery=*/part={part}").select(
            schema.names
        )

    def entries(self, dates: Collection[str] | None = None) -> DataFrame:
        """Return the ledger entries, optionally filtered to ``dates``."""
        entries_df = self._read("entries", LEDGER_SCHEMA)
        return (
            entries_df
            if dates is None
            else entries_df.filter(_day_partition().isin(*dates))
        )

    def entries_around(self, events_df: DataFrame) -> DataFrame:
        """Return all entries in the date partitions containing any event ID from ``events_df``."""
        buckets = events_df.agg(F.collect_set(_id_bucket())).first()[0]
        index_df = self._read("ids", _ID_INDEX_SCHEMA).filter(
            isin_with_pushdown("id_bucket", buckets)
        )
        return self.entries(
            filter_by_event_ids(index_df, events_df)
            .agg(F.collect_set("day"))
            .first()[0]
        )

    def append(self, entries_df: DataFrame) -> DataFrame:
        """Atomically commit a materialized ``entries_df`` as one delivery and read it back."""
        index_df = entries_df.select(
            _id_bucket(), EVENT_ID, _day_partition().alias("day")
        )
        index_df = index_df.hint("rebalance", "id_bucket")
        delivery_path = f"{self.path}/delivery=d{uuid.uuid4().hex}"
        with scratch_folder(self.spark, beside=self.path) as staging_dir:
            staged_path = f"{staging_dir}/delivery"
            writes = [
                partial(
                    write_table, entries_df, f"{staged_path}/part=entries", ["date"]
                ),
                partial(
                    write_table,
                    index_df,
                    f"{staged_path}/part=ids",
                    sort_by=["id_bucket"],
                ),
            ]
            run_concurrently(self.spark, writes)
            move(self.spark, staged_path, delivery_path)
        return read_table(self.spark, f"{delivery_path}/part=entries", LEDGER_SCHEMA)
