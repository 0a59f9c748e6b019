"""Measure ingestion delay and the effect of watermarks on late-arriving trades."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import (
    MICROSECOND,
    MINUTE,
    SECOND,
    intervals_between,
    with_floor,
)
from wickwork.operators.chunks import running, running_max
from wickwork.operators.ohlcv import ALLOWED_LATENESS, CANDLE_INTERVAL, is_on_time
from wickwork.session import materialize

DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
LATENESS_THRESHOLDS_SECONDS = (0, 10, 30, 60, 120, 300, 900, 3600)


def compute_delay_quantiles(trades_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of the ingestion delay per symbol and day."""
    delay_ms = (
        intervals_between("event_timestamp", "processing_timestamp", MICROSECOND) / 1000
    )
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(DELAY_QUANTILES)
    ]
    return (
        trades_df.withColumn("delay", delay_ms)
        .groupBy("event_date", "symbol")
        .agg(
            F.expr("count(*) AS trades"),
            quantiles.alias("quantiles"),
            F.expr("max(delay) AS max_ms"),
        )
        .selectExpr("symbol", "event_date", "trades", *quantile_exprs, "max_ms")
    )


def evaluate_lateness_thresholds(
    trades_df: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS_SECONDS
) -> DataFrame:
    """Count the trades and candles the log would miss, per day and allowed lateness in seconds."""
    lost_counts = [
        F.count_if(~is_on_time("processing_timestamp", seconds * SECOND)).alias(
            f"lost_{seconds}"
        )
        for seconds in thresholds
    ]
    stack_args = ", ".join(f"{seconds}, lost_{seconds}" for seconds in thresholds)
    return (
        with_floor(trades_df, "window_start", "event_timestamp", MINUTE)
        .groupBy("window_start", "symbol", "event_date")
        .agg(F.expr("count(*) AS trades"), *lost_counts)
        .selectExpr(
            "*", f"stack({len(thresholds)}, {stack_args}) AS (lateness_seconds, lost)"
        )
        .groupBy("event_date", "lateness_seconds")
        .agg(
            F.expr("sum(trades) AS trades"),
            F.expr("sum(lost) AS lost_trades"),
            F.expr("count(*) AS candles"),
            F.expr("count_if(lost BETWEEN 1 AND trades - 1) AS incomplete_candles"),
            F.expr("count_if(lost = trades) AS missing_candles"),
        )
    )


def late_trades(
    trades_df: DataFrame,
    batch_interval: timedelta = CANDLE_INTERVAL,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count trades behind their batch's watermark, and those it would drop, per symbol and day.

    A trade cannot be late if it leads its batch's start by more than any watermark ever did.
    Such trades, normally the vast majority, are pre-aggregated, so only the remaining ones are
    compared with their batch's watermark.
    """
    trades_df = with_floor(trades_df, "batch", "processing_timestamp", batch_interval)
    watermarks_df = materialize(_compute_watermarks(trades_df, lateness), "watermarks")
    max_lead = watermarks_df.selectExpr("max(watermark - batch)").scalar()
    aggregated_df = (
        trades_df.withColumn(
            "is_suspect", F.col("event_timestamp") < F.col("batch") + max_lead
        )
        .groupBy(
            "symbol",
            "event_date",
            F.expr("IF(is_suspect, batch, NULL) AS batch"),
            F.expr("IF(is_suspect, event_timestamp, NULL) AS event_timestamp"),
        )
        .agg(F.expr("count(*) AS trades"), F.expr("sum(quantity) AS quantity"))
    )
    return (
        aggregated_df.join(watermarks_df, "batch", "left")
        .groupBy("symbol", "event_date")
        .agg(
            F.expr("sum(trades) AS trades"),
            F.expr("sum(IF(event_timestamp < watermark, trades, 0)) AS late_trades"),
            F.expr(
                "sum(IF(event_timestamp < first_open_minute, trades, 0)) AS dropped_trades"
            ),
            F.expr(
                "sum(IF(event_timestamp < first_open_minute, quantity, 0)) AS dropped_quantity"
            ),
        )
    )


def _compute_watermarks(trades_df: DataFrame, lateness: timedelta) -> DataFrame:
    """Compute the ``watermark`` and earliest open minute for each batch after the first."""
    batches_df = trades_df.groupBy("batch").agg(
        F.expr("max(event_timestamp) AS newest")
    )
    running_max_df = running(
        batches_df,
        [],
        "batch",
        {"newest": running_max("newest")},
        include_current=False,
    )
    watermarks_df = running_max_df.select(
        "batch", (F.col("newest") - lateness).alias("watermark")
    )
    return with_floor(watermarks_df, "first_open_minute", "watermark", MINUTE)
