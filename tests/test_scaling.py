"""Tests that query plans distribute work evenly and minimize data movement at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tests.support.compare import get_physical_plan
from tests.support.rows import MINUTES_PER_DAY, make_candle
from wickwork import schemas
from wickwork.plans import analytics, monitoring, warehouse
from wickwork.warehouse import bronze, silver


def build_minute_runs(spark, candles):
    staged_df = bronze.staged_candles(
        rows.create_df(spark, schemas.CANDLES_LOG, candles)
    )
    return silver.minute_runs(silver.minute_grid(staged_df))


def count_plan_operators(df, operator_name):
    return len(
        re.findall(rf"^\(\d+\) {operator_name}$", get_physical_plan(df), re.MULTILINE)
    )


def test_single_symbol_avoids_skew_and_gaps_stay_compact(spark):
    runs_df = build_minute_runs(
        spark, [make_candle("A", 0, 1), make_candle("A", 100 * MINUTES_PER_DAY, 2)]
    )
    minutes_df = silver.technical_indicators(runs_df).select(
        F.spark_partition_id().alias("task")
    )
    partition_sizes = rows.values(minutes_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 100 * MINUTES_PER_DAY + 2
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert runs_df.count() < 130


@pytest.mark.parametrize(
    "query",
    [warehouse.technical_indicators, warehouse.daily_candles, analytics.candle_rollups],
)
def test_dense_series_is_never_shuffled(spark, sample_dir, query):
    sparse_shuffles = count_plan_operators(
        warehouse.continuous_candles(spark, sample_dir), "Exchange"
    )
    assert (
        count_plan_operators(query(spark, sample_dir), "Exchange")
        == sparse_shuffles
        > 0
    )


def test_unused_indicators_are_not_computed(spark, sample_dir):
    assert "sma_20" not in get_physical_plan(
        warehouse.periodic_performance(spark, sample_dir)
    )


def test_superseded_versions_are_dropped_before_shuffle(spark, sample_dir):
    assert "row_number(), 1, Partial" in get_physical_plan(
        warehouse.staged_candles(spark, sample_dir)
    )


def test_panel_pushes_down_metric_filter(spark, sample_dir):
    plan = get_physical_plan(monitoring.consumer_group_lag(spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*EqualTo\(metric,kafka_consumergroup_lag\)", plan
    )
