"""Tests for query plans and partition sizes under key skew."""

import contextlib
import io
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from joulecast.operators import coverage, csv_files
from joulecast.operators.events import classify_event_outcomes
from joulecast.operators.inbound import select_clean_messages, route_messages
from joulecast.operators.nodes import get_current_nodes, enrich_with_nodes
from joulecast.operators.rows import add_previous_value, repeat_rows, add_row_number
from joulecast.queries import energy, events, features
from joulecast.schemas import CATALOG_ENTRY_SCHEMA, LANDED_LINK_EVENT_SCHEMA
from joulecast.session import materialize, scratch_folder, get_shared_dir
from joulecast.sources.files import exists
from joulecast.sources.tables import load, small_table
from tests.building import LINK_SERIES_SCHEMA, ts_at, make_event, make_df
from tests.comparing import to_sorted_tuples

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


def explain_plan(df, mode="simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def largest_partition_fraction(df) -> float:
    sizes = [n for _, n in to_sorted_tuples(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, n_rows=3000):
    """Build rows with unique IDs and skewed keys: half are 'hot' and a sixth are null."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, "hot").when(
        row_id % 3 > 0, (row_id % 101).cast("string")
    )
    return spark.range(n_rows, numPartitions=8).select(
        key.alias("key"), (row_id * 7).alias("id")
    )


def test_partial_deduplication_runs_before_shuffle(spark, tiny_dir):
    pre_shuffle_plan = explain_plan(events.clean_link_events(spark, tiny_dir)).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_series_operators_share_one_shuffle_after_aggregation(spark, tiny_dir):
    assert (
        explain_plan(features.sequence_samples(spark, tiny_dir)).count("Exchange") == 3
    )


def test_fill_gaps_builds_long_grid_in_blocks_without_shuffling_it(
    spark, configure, monkeypatch
):
    configure(CLUSTER_LIKE_SETTINGS)
    monkeypatch.setattr(coverage, "TICKS_PER_BLOCK", 100)
    energies = {0: 1.0, 1: None, 250: 2.0, 3000: 3.0, 3290: 4.0}
    rows = [
        ("a", "b", ts_at(5 * tick), 1, energy, 1.0) for tick, energy in energies.items()
    ]
    grid_df = coverage.fill_gaps(small_table(spark, rows, LINK_SERIES_SCHEMA))
    filled = [None] * 288 + [energies.get(tick, 0.0) for tick in range(3291)]
    expected = [
        (ts_at(5 * tick), filled[tick + 288], filled[tick]) for tick in range(3291)
    ]
    assert (
        to_sorted_tuples(grid_df, "window_start_ts", "sum_energy_Wh", "energy_lag_1d")
        == expected
    )
    assert (
        largest_partition_fraction(grid_df) < 0.3
        and "offset" not in explain_plan(grid_df).split("Exchange", 1)[1]
    )


def test_both_deduplications_share_one_scan(spark, tiny_dir, configure):
    configure({"spark.sql.adaptive.enabled": False})
    assert (
        explain_plan(events.shared_id_loss_report(spark, tiny_dir)).count("FileScan")
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = explain_plan(energy.estimate_network_energy(spark, tiny_dir), "formatted")
    assert "EqualTo(subsystem,wifi)" in plan and "labels" not in plan


def test_payload_is_parsed_once_despite_downstream_filters(spark, tiny_dir):
    clean_df = select_clean_messages(
        route_messages(load(spark, tiny_dir, "broker_messages"))
    )
    plan = explain_plan(clean_df.filter("value > 0"))
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


def test_row_number_and_lag_split_hot_key_across_partitions(spark, configure):
    configure(CLUSTER_LIKE_SETTINGS)
    skewed_df = make_skewed_df(spark)
    window_spec = Window.partitionBy("key").orderBy("id")
    numbered_df = add_row_number(skewed_df, ["key"], ["id"], "n")
    lagged_df = add_previous_value(
        skewed_df, ["key"], "id", F.floor(F.col("id") / 100), "n"
    )
    assert to_sorted_tuples(numbered_df) == to_sorted_tuples(
        skewed_df.withColumn("n", F.row_number().over(window_spec))
    )
    assert to_sorted_tuples(lagged_df) == to_sorted_tuples(
        skewed_df.withColumn("n", F.lag("id").over(window_spec))
    )
    assert (
        largest_partition_fraction(numbered_df) < 0.3
        and largest_partition_fraction(lagged_df) < 0.3
    )


def test_duplicate_events_do_not_skew_partitions(spark, configure):
    configure(CLUSTER_LIKE_SETTINGS)
    event_df = make_df(spark, LANDED_LINK_EVENT_SCHEMA, [make_event("x")])
    outcomes_df = classify_event_outcomes(
        repeat_rows(event_df, F.lit(3000), "copy").drop("copy").repartition(40)
    )
    assert to_sorted_tuples(outcomes_df.groupBy("outcome").count()) == [
        ("duplicate_id", 2999),
        ("kept", 1),
    ]
    assert largest_partition_fraction(outcomes_df.filter("outcome != 'kept'")) < 0.3


def test_large_csv_file_is_joined_in_chunks(spark, configure, monkeypatch):
    configure(CLUSTER_LIKE_SETTINGS)
    monkeypatch.setattr(csv_files, "LINES_PER_CHUNK", 50)
    lines_df = spark.range(1, 3001).select(
        F.lit("huge.csv").alias("source_file"),
        F.col("id").alias("line_no"),
        F.concat_ws(",", "id", "id").alias("line"),
    )
    parsed_df = csv_files.parse_csv_rows(lines_df)
    assert parsed_df.count() == 2999 and largest_partition_fraction(parsed_df) < 0.3


def test_skew_join_splits_hot_node_when_catalog_is_not_broadcast(spark, configure):
    configure(
        {
            **CLUSTER_LIKE_SETTINGS,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    nodes_df = get_current_nodes(
        make_df(spark, CATALOG_ENTRY_SCHEMA, [{"entry_no": 1, "node_id": "hot"}])
    )
    metrics_df = make_skewed_df(spark, 100_000).withColumnRenamed("key", "node_id")
    enriched_df = enrich_with_nodes(metrics_df, nodes_df)
    partition_counts_df = enriched_df.groupBy(F.spark_partition_id()).agg(
        F.count_if("in_catalog"), F.count("id")
    )
    _, match_counts, sizes = zip(*to_sorted_tuples(partition_counts_df))
    assert (sum(match_counts), sum(sizes)) == (50_000, 100_000) and max(sizes) < 20_000


def test_repeat_rows_handles_counts_spanning_multiple_blocks(spark):
    counts_df = spark.createDataFrame([(25_001,), (1,), (None,)], "copies long")
    grouped_copies = repeat_rows(counts_df, F.col("copies"), "copy").groupBy("copies")
    assert to_sorted_tuples(
        grouped_copies.agg(F.count("*"), F.count_distinct("copy"), F.max("copy"))
    ) == [
        (None, 1, 1, 0),
        (1, 1, 1, 0),
        (25_001, 25_001, 25_001, 25_000),
    ]


def test_intermediate_tables_use_shared_dir_and_are_cleaned_up(spark):
    with scratch_folder(spark) as scratch_dir:
        materialized_df = materialize(spark.range(3), scratch_dir)
        assert all(
            spark.conf.get("spark.checkpoint.dir") in path
            for path in materialized_df.inputFiles()
        )
    assert not exists(spark, scratch_dir) and exists(spark, get_shared_dir(spark))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
