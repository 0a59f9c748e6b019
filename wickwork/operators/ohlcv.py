"""Aggregate trades into OHLCV candles. Shared by streaming and batch jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import MINUTE, SECOND, with_floor

CANDLE_VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "num_trades")
# How often candle updates are logged, and how long after a window ends late trades are accepted.
CANDLE_INTERVAL = 10 * SECOND
ALLOWED_LATENESS = MINUTE


def is_on_time(
    arrival_col: str, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> Column:
    """Return whether a trade arrived before the end of its minute plus the allowed lateness."""
    return F.col(arrival_col) < F.col("window_start") + (MINUTE + allowed_lateness)


def aggregate_trades(
    trades: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``price`` and ``quantity`` into OHLCV values, grouped by ``keys``.

    ``first_trade`` and ``last_trade`` are structs of the ``order`` columns followed by the price,
    so that partial candles can be merged later.
    """
    return (
        trades.withColumn("_trade", F.struct(*order, "price"))
        .groupBy(*keys)
        .agg(
            F.expr("min(_trade) AS first_trade"),
            F.expr("max(price) AS high"),
            F.expr("min(price) AS low"),
            F.expr("max(_trade) AS last_trade"),
            F.expr("sum(quantity) AS volume"),
            F.expr("count(*) AS num_trades"),
            *extra_aggs,
        )
    )


def combine_candles(
    partial_candles: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial candles from :func:`aggregate_trades` as if aggregated in a single pass."""
    return partial_candles.groupBy(*keys).agg(
        F.expr("min(first_trade) AS first_trade"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr("max(last_trade) AS last_trade"),
        F.expr("sum(volume) AS volume"),
        F.expr("sum(num_trades) AS num_trades"),
        *extra_aggs,
    )


def select_candle_columns(aggregated: DataFrame, *key_exprs: str) -> DataFrame:
    """Select ``key_exprs`` and the candle value columns from :func:`aggregate_trades` output."""
    return aggregated.selectExpr(
        *key_exprs,
        "first_trade.price AS open",
        "high",
        "low",
        "last_trade.price AS close",
        "volume",
        "num_trades",
    )


def build_minute_candles(
    trades: DataFrame, time_col: str, tie_break: Sequence[str]
) -> DataFrame:
    """Build one candle per symbol and minute, breaking time ties by ``tie_break``, then price."""
    trades = with_floor(trades, "window_start", time_col, MINUTE)
    return select_candle_columns(
        aggregate_trades(trades, ["window_start", "symbol"], [time_col, *tie_break]),
        "symbol",
        "window_start",
        "window_start + INTERVAL 1 MINUTE AS window_end",
    )
