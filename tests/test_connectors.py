"""Test the options passed to the Delta and Kafka connectors, without requiring either."""

import pytest
from joulecast.sources.broker import TOPIC_RECORD_SCHEMA, Topic
from joulecast.sources.tables import empty_table


class RecordingStub:
    """Stub reader or writer that records its format and options."""

    def __init__(self, df=None):
        self.rows, self.asked = df, {}

    def format(self, name):
        return self.options(format=name)

    def option(self, name, value):
        return self.options(**{name: value})

    def options(self, **options):
        self.asked |= options
        return self

    def load(self):
        return self.rows


def test_kafka_topic_configures_sink_and_reads_from_earliest_offset(spark):
    topic = Topic("kafka://one:9092,two:9092", "raw")
    common_options = {"format": "kafka"}
    common_options["kafka.bootstrap.servers"] = "one:9092,two:9092"
    assert topic.sink(RecordingStub()).asked == common_options | {"kafka.linger.ms": 50}
    reader = RecordingStub(empty_table(spark, TOPIC_RECORD_SCHEMA))
    assert topic.read(reader).columns == TOPIC_RECORD_SCHEMA.names
    read_options = {
        "subscribe": "raw",
        "startingOffsets": "earliest",
        "includeHeaders": True,
    }
    assert reader.asked == common_options | read_options
