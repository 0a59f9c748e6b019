"""Build final candles and per-batch candle versions from the trade archive."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.clock import MINUTE, with_floor
from wickwork.operators.ohlcv import (
    ALLOWED_LATENESS,
    CANDLE_INTERVAL,
    aggregate_trades,
    select_candle_columns,
    is_on_time,
    build_minute_candles,
)


def build_archive_candles(trades: DataFrame) -> DataFrame:
    """Build one candle per symbol and minute from all trades, including late arrivals."""
    return build_minute_candles(
        trades, "event_timestamp", tie_break=["processing_timestamp"]
    )


def build_candle_versions(
    trades: DataFrame,
    interval: timedelta = CANDLE_INTERVAL,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Build the cumulative candle versions that micro-batches of ``interval`` would have logged.

    Trades are pre-aggregated, so each window partition has one row per batch rather than per trade.
    """
    trades = with_floor(trades, "window_start", "event_timestamp", MINUTE)
    trades = with_floor(trades, "batch_start", "processing_timestamp", interval)
    batch_aggs = aggregate_trades(
        trades.filter(is_on_time("processing_timestamp", lateness)),
        keys=["batch_start", "symbol", "window_start"],
        order=["event_timestamp", "processing_timestamp"],
    )
    window = Window.partitionBy("window_start", "symbol").orderBy("batch_start")
    agg_fns = {
        "first_trade": F.min,
        "high": F.max,
        "low": F.min,
        "last_trade": F.max,
        "volume": F.sum,
        "num_trades": F.sum,
    }
    versions = batch_aggs.withColumns(
        {name: fn(name).over(window) for name, fn in agg_fns.items()}
    )
    versions = versions.withColumn("batch_end", F.col("batch_start") + interval)
    return select_candle_columns(versions, "symbol", "window_start", "batch_end")
