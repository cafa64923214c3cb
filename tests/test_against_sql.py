"""Tests that compare each query expressible in SQL with its reference SQL in DuckDB."""

import pytest

from joulecast.queries import (
    energy,
    energy_sql,
    features,
    messages,
    messages_sql,
    nodes,
    nodes_sql,
    streams,
)
from tests.comparing import assert_approx_quantile, is_close, records, run_sql


@pytest.fixture(scope="module")
def start(spark, data_dir):
    return lambda query: query(spark, data_dir)


def pair_with_sql_rows(result_df, sql, data_dir, join_keys):
    """Join result rows to SQL rows on the keys, assert that shared columns match, and return the pairs."""
    expected_by_key = {
        tuple(row[key] for key in join_keys): row
        for row in records(run_sql(sql, data_dir))
    }
    pairs = [
        (row, expected_by_key.pop(tuple(row[key] for key in join_keys)))
        for row in records(result_df)
    ]
    assert pairs and not expected_by_key
    for row, expected in pairs:
        assert all(
            is_close(row[column], expected[column])
            for column in row.keys() & expected.keys()
        )
    return pairs


def test_link_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    result_df = energy.link_quality_quantiles(spark, data_dir)
    join_keys = ["src_node", "dst_node", "measure"]
    for row, expected in pair_with_sql_rows(
        result_df, energy_sql.LINK_QUALITY_VALUES, data_dir, join_keys
    ):
        for column, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            assert_approx_quantile(row[column], quantile, expected["sorted_values"])


def test_metric_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    result_df = nodes.metric_value_quantiles(spark, data_dir)
    join_keys = ["subsystem", "metric", "date"]
    for row, expected in pair_with_sql_rows(
        result_df, nodes_sql.METRIC_VALUES_BY_DAY, data_dir, join_keys
    ):
        for column, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert_approx_quantile(row[column], quantile, expected["sorted_values"])


def test_delivery_health_estimates_are_within_tolerance(spark, data_dir):
    result_df = messages.message_delivery_health(spark, data_dir)
    join_keys = ["arrival_date"]
    for row, expected in pair_with_sql_rows(
        result_df, messages_sql.DELIVERY_DELAYS, data_dir, join_keys
    ):
        assert_approx_quantile(row["p50_delay_s"], 0.5, expected["sorted_values"])
        assert_approx_quantile(row["p99_delay_s"], 0.99, expected["sorted_values"])
        assert row["approx_nodes"] == pytest.approx(
            expected["n_nodes"], rel=0.05, abs=2
        )
        assert row["approx_topics"] == pytest.approx(
            expected["n_topics"], rel=0.05, abs=2
        )
