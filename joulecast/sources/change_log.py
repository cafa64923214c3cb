"""Current-state tables stored as append-only change logs and merged on read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from joulecast.operators.devices import get_latest_per_key
from joulecast.session import scratch_folder
from joulecast.sources.files import make_dirs, move, list_dir
from joulecast.sources.tables import empty_table

CHANGES_PER_SNAPSHOT = 100
_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class ChangeLog:
    """Versioned Parquet directories where the latest row per key, by ``order``, is current.

    Each directory is committed atomically and is immutable, so a writer can safely fail at any
    point and readers need no lock. Duplicate and stale changes have no effect. The log is
    periodically compacted into a snapshot that supersedes all earlier directories, which a
    retention policy may then delete.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    order: Sequence[str]
    changes_per_snapshot: int = CHANGES_PER_SNAPSHOT

    def _live_folders(self) -> list[str]:
        names = list_dir(self.spark, self.path)
        commit_dirs = [name for name in names if name.endswith((_SNAPSHOT, _CHANGES))]
        latest_snapshot = max(
            (name for name in commit_dirs if name.endswith(_SNAPSHOT)), default=""
        )
        return [name for name in commit_dirs if name >= latest_snapshot]

    def _commit(self, df: DataFrame, kind: str) -> None:
        version = max(
            (int(name.split("-")[0]) + 1 for name in self._live_folders()), default=0
        )
        make_dirs(self.spark, self.path)
        with scratch_folder(self.spark, beside=self.path) as staging_dir:
            df.select(self.schema.names).write.parquet(f"{staging_dir}/rows")
            move(
                self.spark, f"{staging_dir}/rows", f"{self.path}/{version:010d}-{kind}"
            )

    def read(self) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame if nothing has been written."""
        paths = [f"{self.path}/{name}" for name in self._live_folders()]
        if not paths:
            return empty_table(self.spark, self.schema)
        log_df = self.spark.read.schema(self.schema).parquet(*paths)
        return get_latest_per_key(log_df, self.keys, self.order)

    def upsert(self, changes: DataFrame) -> None:
        """Append the latest change per key. Existing data is only read when a snapshot is due."""
        self._commit(get_latest_per_key(changes, self.keys, self.order), _CHANGES)
        if len(self._live_folders()) > self.changes_per_snapshot:
            self._commit(self.read(), _SNAPSHOT)
