"""Publish stored records as messages."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from joulecast.functions.topics import METRIC_ROOT
from joulecast.operators.csv_files import (
    infer_column_types,
    parse_csv_headers,
    parse_csv_rows,
)
from joulecast.operators.nodes import NODE_DEFAULTS
from joulecast.operators.outbound import (
    truncate_at_first_bad_line,
    build_csv_messages,
    filter_source_type,
    find_first_bad_lines,
    is_publishable,
    add_metric_payloads,
    add_metric_topics,
    build_ndjson_messages,
)
from joulecast.plans.ingest import read_csv_lines
from joulecast.schemas import NODE_METRIC_SCHEMA
from joulecast.session import materialize, scratch_folder
from joulecast.sources.broker import Topic, publish_records
from joulecast.sources.json_files import read_ndjson, write_ndjson
from joulecast.sources.lines import read_lines
from joulecast.sources.tables import write_table

log = logging.getLogger(__name__)

ORIGIN_HEADERS = ("source_file", "line_no")


def _publish_and_count(messages_df: DataFrame, topic: Topic) -> int:
    observation = Observation()
    publish_records(
        messages_df.observe(observation, F.count("*").alias("records")),
        topic,
        ORIGIN_HEADERS,
    )
    log.info("Published %d records to %s.", observation.get["records"], topic.name)
    return observation.get["records"]


def publish_ndjson(
    spark: SparkSession, source_path: str, topic: Topic, report_path: str
) -> int:
    """Publish NDJSON records keyed by ``device:metric`` and return the number published.

    Each file is published up to its first line that is not a JSON object; other files are
    unaffected. The report lists each truncated file with its first bad line.
    """
    with scratch_folder(spark) as scratch_dir:
        messages_df = materialize(
            build_ndjson_messages(read_lines(spark, source_path, scratch=scratch_dir)),
            scratch_dir,
        )
        file_status_df = materialize(find_first_bad_lines(messages_df), scratch_dir)
        write_ndjson(
            file_status_df.filter(F.isnotnull("first_bad_line_no")), report_path
        )
        return _publish_and_count(
            truncate_at_first_bad_line(messages_df, file_status_df), topic
        )


def publish_csv(spark: SparkSession, source_path: str, topic: Topic) -> int:
    """Publish each CSV data row as a keyed JSON object and return the number published."""
    with scratch_folder(spark) as scratch_dir:
        lines_df = read_csv_lines(spark, source_path, scratch_dir)
        rows_df = parse_csv_rows(
            lines_df, materialize(parse_csv_headers(lines_df), scratch_dir)
        )
        column_types_df = materialize(infer_column_types(rows_df), scratch_dir)
        return _publish_and_count(build_csv_messages(rows_df, column_types_df), topic)


def publish_metrics(
    spark: SparkSession,
    source_path: str,
    inbox_path: str,
    rejected_path: str,
    topic_root: str = METRIC_ROOT,
    source_type: str = NODE_DEFAULTS["source_type"],
    send_time: datetime | None = None,
) -> None:
    """Convert NDJSON metric records to device messages and append them to ``inbox_path``.

    An empty ``source_type`` keeps all types. Records missing a timestamp or a topic level are
    written to ``rejected_path``.
    """
    records_df = filter_source_type(
        read_ndjson(spark, source_path, NODE_METRIC_SCHEMA), source_type
    )
    payloads_df = add_metric_payloads(
        add_metric_topics(records_df.filter(is_publishable()), topic_root), send_time
    )
    messages_df = payloads_df.select(
        F.xxhash64(F.current_timestamp(), F.monotonically_increasing_id()).alias(
            "message_id"
        ),
        "topic",
        F.col("payload").cast("binary"),
        F.current_timestamp().alias("arrived_at"),
    )
    write_ndjson(records_df.filter(~is_publishable()), rejected_path)
    write_table(messages_df, inbox_path, mode="append")
