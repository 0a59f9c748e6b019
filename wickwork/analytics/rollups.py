"""Roll up market data to longer candle intervals and from symbols to sectors."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import DAY, MINUTE, with_floor

BAR_MINUTES = (5, 15, 60)


def roll_up_candles(
    candles_df: DataFrame, bar_minutes: Sequence[int] = BAR_MINUTES
) -> DataFrame:
    """Roll up gap-filled minute candles to bars of each length, including incomplete bars.

    The input is scanned once and pre-aggregated to the greatest common divisor of the bar lengths.
    Bars never cross midnight, so input already partitioned by symbol and day is not reshuffled.
    """
    if any(length <= 0 or DAY % (length * MINUTE) for length in bar_minutes):
        raise ValueError(f"bars of {bar_minutes} minutes don't all divide a day")
    base_df = candles_df.selectExpr(
        "symbol",
        "trade_date",
        "window_start AS part_start",
        "open_price AS open",
        "highest_price AS high",
        "lowest_price AS low",
        "close_price AS close",
        "trade_volume AS volume",
        "total_trades AS num_trades",
        "int(NOT is_gap_filled) AS real_minutes",
    )
    base_df = with_floor(
        base_df, "bar_start", "part_start", math.gcd(*bar_minutes) * MINUTE
    )
    base_df = _aggregate_bars(base_df, "bar_start").withColumnRenamed(
        "bar_start", "part_start"
    )
    for length in bar_minutes:
        base_df = with_floor(base_df, f"start_{length}", "part_start", length * MINUTE)
    bar_structs = ", ".join(
        f"struct({n} AS bar_minutes, start_{n} AS bar_start)" for n in bar_minutes
    )
    bars_df = _aggregate_bars(
        base_df.selectExpr("*", f"inline(array({bar_structs}))"),
        "bar_minutes",
        "bar_start",
    )
    value_cols = bars_df.drop("symbol", "trade_date", "bar_minutes").columns
    return bars_df.select("bar_minutes", "symbol", *value_cols)


def _aggregate_bars(df: DataFrame, *bar_keys: str) -> DataFrame:
    return df.groupBy("symbol", "trade_date", *bar_keys).agg(
        F.expr("min_by(open, part_start) AS open"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr("max_by(close, part_start) AS close"),
        F.expr("sum(volume) AS volume"),
        F.expr("sum(num_trades) AS num_trades"),
        F.expr("sum(real_minutes) AS real_minutes"),
    )


def compute_sector_performance(performance_df: DataFrame) -> DataFrame:
    """Compute turnover, mean return and best symbol per sector and day, breaking ties by name."""
    rank_key = "nvl2(return_1d, struct(0 - return_1d AS shortfall, symbol), NULL)"
    return performance_df.groupBy("sector", "trade_date").agg(
        F.expr("count(*) AS symbol_count"),
        F.expr("sum(daily_volume * daily_close) AS turnover"),
        F.expr("avg(return_1d) AS mean_return_1d"),
        F.expr("count_if(return_1d > 0) AS gainers"),
        F.expr(f"min({rank_key}).symbol AS best_symbol"),
    )
