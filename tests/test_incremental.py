"""Test incremental merges, feature refreshes and message retention on stored tables."""

import random
from contextlib import contextmanager
from datetime import UTC, timedelta

import pytest

from joulecast.functions.times import format_timestamp
from joulecast.operators.events import clean_events
from joulecast.operators.windows import build_link_window_features
from joulecast.plans.retention import (
    archive_messages,
    expire_messages,
    get_message_store,
)
from joulecast.schemas import DEVICE_MESSAGE_SCHEMA
from joulecast.sources.tables import PartitionedTable, small_table
from tests.building import START, ts_at, events, data_file_mtimes
from tests.comparing import to_sorted_tuples

MINUTES_PER_DAY = 24 * 60


def recompute_gold_rows(spark, rows):
    return to_sorted_tuples(
        build_link_window_features(clean_events(events(spark, *rows))).drop(
            "ingested_at_ts"
        )
    )


@contextmanager
def killed_during_the_swap():
    """Simulate a crash mid-overwrite: old partition rows are deleted, new ones not yet written."""
    original_overwrite = PartitionedTable.overwrite_partitions

    def truncate_and_fail(table, df, may_empty):
        original_overwrite(table, df.limit(0), table.partitions_of(df) | set(may_empty))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "overwrite_partitions", truncate_and_fail)
        yield


def count_scanned_rows(spark, job) -> int:
    """Run ``job`` and return the number of rows its tasks read from files."""
    sc = spark.sparkContext
    job_group = f"scan-{id(job)}"
    sc.setJobGroup(job_group, "")
    job()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def test_retention_keeps_rows_at_cutoff_and_is_idempotent(spark, tmp_path):
    topic = "ecc/metrics/IoT/s/n/cpu/power"
    cutoff = ts_at(3 * MINUTES_PER_DAY + 720)
    arrival_times = [
        START,
        cutoff - timedelta(microseconds=1),
        cutoff,
        ts_at(5 * MINUTES_PER_DAY),
    ]
    rows = [
        (n, topic, b'{"value":1}', arrival_ts)
        for n, arrival_ts in enumerate(arrival_times)
    ]
    archive_messages(small_table(spark, rows, DEVICE_MESSAGE_SCHEMA), str(tmp_path))
    as_of = cutoff.replace(tzinfo=UTC) + timedelta(days=7)

    def run_retention():
        report = to_sorted_tuples(expire_messages(spark, str(tmp_path), as_of))
        return [
            (day.day, n_retained, n_expired)
            for store, day, n_retained, n_expired in report
            if "raw" in store
        ]

    assert run_retention() == [(1, 0, 1), (4, 1, 1), (6, 1, 0)]
    raw_store = get_message_store(spark, str(tmp_path), "metrics.raw.stream")
    assert to_sorted_tuples(raw_store.read(), "message_id") == [(2,), (3,)]
    assert get_message_store(spark, str(tmp_path), "metrics.clean").read().count() == 4

    mtimes_before = data_file_mtimes(tmp_path)
    assert run_retention() == [(4, 1, 0), (6, 1, 0)]
    assert data_file_mtimes(tmp_path) == mtimes_before
