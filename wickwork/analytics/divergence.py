"""Detect divergences: price moves that market breadth or RSI does not confirm."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import HOUR, MINUTE, to_epoch
from wickwork.functions.numbers import is_above, is_below, relative_change
from wickwork.operators.chunks import Chunking

SWING_MINUTES = 3
SWING_LOOKBACK = HOUR


def detect_breadth_divergence(market_df: DataFrame) -> DataFrame:
    """Find weak rallies: minutes in which the leader's close rose while market breadth fell."""
    chunking = Chunking([], "window_start", before=MINUTE)
    lagged_df = chunking.spread(market_df).withColumns(
        {
            "close_before": F.lag("leader_close").over(chunking.window()),
            "breadth_before": F.lag("market_breadth_pct").over(chunking.window()),
            "breadth_now": F.col("market_breadth_pct"),
        }
    )
    return (
        chunking.own_rows(lagged_df)
        .filter(
            "leader_close > close_before AND close_before > 0 AND breadth_now < breadth_before"
        )
        .select(
            "window_start",
            relative_change("close_before", "leader_close").alias("leader_return"),
            "breadth_before",
            "breadth_now",
            "market_sentiment_state",
        )
    )


def detect_rsi_divergence(
    traded_df: DataFrame,
    swing_minutes: int = SWING_MINUTES,
    lookback: timedelta = SWING_LOOKBACK,
) -> DataFrame:
    """Find likely reversals among traded minutes: new price extremes that RSI does not confirm.

    A swing high closes above all candles in the ``swing_minutes`` before it and not below any of
    those after it; a swing low is the reverse. Compared with the previous swing of the same type
    within ``lookback``, a higher high with a lower RSI is ``bearish`` and a lower low with a higher
    RSI is ``bullish``. ``confirmed_at`` is when the swing becomes known, so that backtests can
    avoid look-ahead bias.
    """
    swing_duration = swing_minutes * MINUTE
    chunking = Chunking(
        ["symbol"],
        "window_start",
        before=lookback + swing_duration,
        after=swing_duration,
    )
    ordered_window = chunking.window().orderBy("minute_no")
    preceding_window = ordered_window.rangeBetween(-swing_minutes, -1)
    following_window = ordered_window.rangeBetween(1, swing_minutes)
    lookback_window = ordered_window.rangeBetween(-(lookback // MINUTE), -1)

    close = F.col("close_price")
    is_high = (close > F.max(close).over(preceding_window)) & (
        close >= F.max(close).over(following_window)
    )
    is_low = (close < F.min(close).over(preceding_window)) & (
        close <= F.min(close).over(following_window)
    )

    def get_previous_swing(flag_col: str) -> Column:
        swing = F.expr(
            f"IF({flag_col}, struct(window_start, close_price, rsi_14), NULL)"
        )
        return F.when(
            F.col(flag_col), F.last(swing, ignorenulls=True).over(lookback_window)
        )

    swings_df = (
        chunking.spread(traded_df.filter("close_price > 0"))
        .withColumn("minute_no", to_epoch("window_start", MINUTE))
        .withColumns({"is_high": is_high, "is_low": is_low})
        .filter("is_high OR is_low")
        .withColumn(
            "earlier",
            F.coalesce(get_previous_swing("is_high"), get_previous_swing("is_low")),
        )
    )
    is_higher_high = F.expr("is_high AND close_price > earlier.close_price")
    is_lower_low = F.expr("is_low AND close_price < earlier.close_price")
    is_rsi_lower = is_below("rsi_14", "earlier.rsi_14")
    is_rsi_higher = is_above("rsi_14", "earlier.rsi_14")
    return (
        chunking.own_rows(swings_df)
        .filter((is_higher_high & is_rsi_lower) | (is_lower_low & is_rsi_higher))
        .selectExpr(
            "symbol",
            "window_start",
            "IF(is_high, 'bearish', 'bullish') AS divergence",
            "close_price",
            "rsi_14",
            "earlier.window_start AS previous_swing",
            "earlier.close_price AS previous_close",
            "earlier.rsi_14 AS previous_rsi",
            f"window_start + INTERVAL {swing_minutes + 1} MINUTES AS confirmed_at",
        )
    )
