"""Silver models: the gap-filled minute series, its indicators and its daily candles.

All three derive from one intermediate result, :func:`minute_runs`. The optimizer prunes the
indicator windows from the plan of a model that doesn't use them.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import MINUTE
from wickwork.functions.keys import surrogate_key
from wickwork.operators.chunks import Chunking
from wickwork.operators.gapfill import (
    PRICE_COLUMNS,
    SYMBOL_DAY_CHUNKING,
    DayPartitioner,
    MinuteGrid,
    filter_aligned_candles,
    explode_runs,
)

FAST_MINUTES = 5
SLOW_MINUTES = 20
RSI_MINUTES = 14
# The slow moving average has the longest lookback of any indicator.
WARM_UP = (SLOW_MINUTES - 1) * MINUTE
INDICATOR_DAYS = replace(SYMBOL_DAY_CHUNKING, before=WARM_UP)

INDICATOR_COLUMNS = (
    "prev_price",
    "diff",
    "gain",
    "loss",
    "sma_5",
    "sma_20",
    "avg_gain_14",
    "avg_loss_14",
    "rsi_14",
)
_VALUE_COLUMNS = (*PRICE_COLUMNS, "trade_volume", "total_trades")


def grid_candles(staged: DataFrame) -> DataFrame:
    """Select the staged candles that are aligned to the minute grid."""
    return filter_aligned_candles(
        staged.selectExpr(
            "symbol", "start_time AS window_start", "end_time", *_VALUE_COLUMNS
        )
    )


def minute_grid(staged: DataFrame, include_open_end: bool = True) -> MinuteGrid:
    """Build each symbol's grid from its first candle through the market's still-open minute.

    If ``include_open_end`` is false, the series stop at the last completed minute.
    """
    candles = grid_candles(staged)
    if not include_open_end:
        candles = candles.withColumn("end_time", F.col("end_time") - MINUTE)
    return MinuteGrid.of(candles, INDICATOR_DAYS)


def minute_runs(grid: MinuteGrid) -> DataFrame:
    """Return the run-length encoded series and indicators, one row per run of identical minutes."""
    return grid.chunking.own_rows(_with_indicators(grid.runs(), grid.chunking)).drop(
        "_slice"
    )


def continuous_candles(runs: DataFrame) -> DataFrame:
    """Return one candle per symbol and minute, forward-filling the last close with no age limit."""
    return _expand_to_candles(runs)


def technical_indicators(runs: DataFrame) -> DataFrame:
    """Return the continuous candles with their price change, moving averages and RSI."""
    return _expand_to_candles(runs, *INDICATOR_COLUMNS)


def compute_indicators(
    candles: DataFrame, partitioner: DayPartitioner | None = None
) -> DataFrame:
    """Compute indicators from continuous candles already expanded to one row per minute."""
    chunked_df = INDICATOR_DAYS.spread(candles)
    chunking = INDICATOR_DAYS
    if partitioner:
        chunked_df = partitioner.deal(chunked_df)
        chunking = partitioner.within(chunking)
    indicators = chunking.own_rows(_with_indicators(chunked_df, chunking))
    return indicators.select(*candles.columns, *INDICATOR_COLUMNS)


def daily_candles(runs: DataFrame) -> DataFrame:
    """Aggregate minute runs or continuous candles into one candle per symbol and day."""
    volatility_expr = "IF(daily_low > 0, (daily_high - daily_low) / daily_low, 0)"
    return (
        runs.groupBy("symbol", "trade_date")
        .agg(
            F.expr("min_by(open_price, window_start) AS daily_open"),
            F.expr("max(highest_price) AS daily_high"),
            F.expr("min(lowest_price) AS daily_low"),
            F.expr("max_by(close_price, window_start) AS daily_close"),
            F.expr("sum(trade_volume) AS daily_volume"),
            F.expr("sum(total_trades) AS daily_trades"),
        )
        .select(
            surrogate_key("symbol", "trade_date").alias("daily_candle_id"),
            "*",
            F.expr(f"{volatility_expr} AS intraday_volatility"),
        )
    )


def traded_minutes(staged: DataFrame, closes_after: Sequence[int] = ()) -> DataFrame:
    """Return indicators and lookahead columns for the minutes that are not gap-filled.

    ``close_after_N`` is the close ``N`` minutes later, and ``trades_go_on`` indicates whether the
    next minute has a candle.
    """
    chunking = replace(INDICATOR_DAYS, after=max([1, *closes_after]) * MINUTE)
    window_spec = chunking.window()
    lead_columns = {
        f"close_after_{n}": F.lead("close_price", n).over(window_spec)
        for n in closes_after
    }
    lead_columns["trades_go_on"] = ~F.lead("is_gap_filled").over(window_spec)
    runs = (
        MinuteGrid.of(grid_candles(staged), chunking).runs().withColumns(lead_columns)
    )
    return chunking.own_rows(_with_indicators(runs)).filter("NOT is_gap_filled")


def _with_indicators(
    runs: DataFrame, chunking: Chunking = SYMBOL_DAY_CHUNKING
) -> DataFrame:
    """Add the price change, moving average and RSI columns.

    Window frames are shorter at the start of a series. RSI uses simple moving averages and is 100
    when the average loss is zero.
    """
    window_spec = chunking.window()

    def moving_average(column: str, minutes: int) -> Column:
        return F.avg(column).over(window_spec.rowsBetween(1 - minutes, 0))

    return (
        runs.withColumn("prev_price", F.lag("close_price").over(window_spec))
        .selectExpr(
            "*",
            "close_price - prev_price AS diff",
            "IF(close_price > prev_price, close_price - prev_price, 0) AS gain",
            "IF(close_price < prev_price, prev_price - close_price, 0) AS loss",
        )
        .withColumns(
            {
                "sma_5": moving_average("close_price", FAST_MINUTES),
                "sma_20": moving_average("close_price", SLOW_MINUTES),
                "avg_gain_14": moving_average("gain", RSI_MINUTES),
                "avg_loss_14": moving_average("loss", RSI_MINUTES),
            }
        )
        .selectExpr(
            "*",
            "IF(avg_loss_14 = 0, 100, 100 - 100 / (1 + avg_gain_14 / avg_loss_14)) AS rsi_14",
        )
    )


def _expand_to_candles(runs: DataFrame, *extra_columns: str) -> DataFrame:
    return explode_runs(runs).select(
        surrogate_key("symbol", "window_start").alias("candle_id"),
        "symbol",
        "trade_date",
        "window_start",
        F.expr("window_start + INTERVAL 1 MINUTE AS window_end"),
        "is_gap_filled",
        *_VALUE_COLUMNS,
        *extra_columns,
    )
