"""Message topics backed by Kafka or by a Parquet directory.

Both backends use the same record schema: ``topic``, UTF-8 ``key`` and ``value``, ``headers`` with
the record's provenance, and the publish ``timestamp``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import ArrayType, BinaryType

from joulecast.schemas import INSTANT, TEXT, record

KAFKA_SCHEME = "kafka://"

TOPIC_RECORD_SCHEMA = record(
    topic=TEXT,
    key=BinaryType(),
    value=BinaryType(),
    headers=ArrayType(record(key=TEXT, value=BinaryType())),
    timestamp=INSTANT,
)

Writer = TypeVar("Writer", DataFrameWriter, DataStreamWriter)


@dataclass(frozen=True)
class Topic:
    """A topic whose ``broker`` is either ``kafka://host:port[,host:port]`` or a directory path."""

    broker: str
    name: str

    @property
    def _kafka(self) -> dict[str, str] | None:
        if not self.broker.startswith(KAFKA_SCHEME):
            return None
        return {"kafka.bootstrap.servers": self.broker.removeprefix(KAFKA_SCHEME)}

    def records(self, messages_df: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
        """Serialize ``message_key``, ``message_value`` and the ``headers`` columns as records."""

        def encode_utf8(name: str) -> Column:
            return F.col(name).cast("string").cast("binary")

        header_structs = [F.struct(F.lit(name), encode_utf8(name)) for name in headers]
        return messages_df.select(
            F.lit(self.name).alias("topic"),
            encode_utf8("message_key").alias("key"),
            encode_utf8("message_value").alias("value"),
            F.array(*header_structs)
            .cast(TOPIC_RECORD_SCHEMA["headers"].dataType)
            .alias("headers"),
            F.current_timestamp().alias("timestamp"),
        )

    def sink(self, writer: Writer) -> Writer:
        """Configure a batch or streaming writer to write ``records`` output to this topic."""
        if self._kafka:
            return (
                writer.format("kafka")
                .options(**self._kafka)
                .option("kafka.linger.ms", 50)
            )
        return writer.format("parquet").option("path", f"{self.broker}/{self.name}")

    def read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the topic from the earliest offset as a batch or streaming DataFrame."""
        if self._kafka:
            kafka_reader = reader.format("kafka").options(
                **self._kafka,
                subscribe=self.name,
                startingOffsets="earliest",
                includeHeaders=True,
            )
            return kafka_reader.load().select(TOPIC_RECORD_SCHEMA.names)
        return reader.schema(TOPIC_RECORD_SCHEMA).parquet(f"{self.broker}/{self.name}")


def publish_records(
    messages_df: DataFrame, topic: Topic, headers: Sequence[str] = ()
) -> None:
    """Publish each row's ``message_value`` to ``topic``, keyed by ``message_key``."""
    topic.sink(topic.records(messages_df, headers).write).mode("append").save()


def header(name: str) -> Column:
    """Return the value of the named record header as a string, or null if it is missing."""
    matches = F.filter("headers", lambda entry: entry["key"] == name)
    return F.get(matches, 0)["value"].cast("string")
