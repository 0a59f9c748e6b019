"""Gold models: the symbol dimension and the data marts that dashboards read.

Dimension joins leave join hints to the caller. Spark broadcasts the dimension if its measured size
allows, and otherwise splits the skewed partitions of heavily traded symbols.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork import schemas
from wickwork.functions.keys import surrogate_key
from wickwork.functions.numbers import is_above, is_below, safe_divide, relative_change
from wickwork.operators.gapfill import PRICE_COLUMNS

MARKET_LEADER = "ORVUDL"

# RSI thresholds for per-symbol signals and market sentiment.
OVERSOLD = 30
FEAR = 40
GREED = 60
OVERBOUGHT = 70

RETURN_DAYS = (1, 7, 30)
RISK_DAYS = 30
LIQUIDITY_DAYS = 7
# Number of preceding days that a row of the performance mart depends on.
PERFORMANCE_LOOKBACK_DAYS = max(*RETURN_DAYS, RISK_DAYS - 1, LIQUIDITY_DAYS - 1)

SYMBOL_ATTRIBUTES = ("base_asset_name", "quote_asset", "exchange", "sector")
SIGNAL_COLUMNS = (
    "sma_5",
    "sma_20",
    "rsi_14",
    "signal_rsi",
    "trend_direction",
    "trade_recommendation",
)


def dim_symbols(listings: DataFrame) -> DataFrame:
    """Build the symbol dimension by adding a surrogate key to each listed trading pair."""
    symbol_id = surrogate_key("symbol_code").alias("symbol_id")
    return listings.select(symbol_id, *schemas.SYMBOL_LISTINGS.names)


def with_signals(indicators: DataFrame) -> DataFrame:
    """Add the RSI signal, trend direction and trade recommendation.

    The recommendation is to buy when oversold in an uptrend and sell when overbought in a downtrend.
    """
    is_oversold = is_below("rsi_14", OVERSOLD)
    is_overbought = is_above("rsi_14", OVERBOUGHT)
    is_uptrend = is_above("sma_5", "sma_20")
    is_downtrend = is_below("sma_5", "sma_20")
    rsi_signal = F.when(is_oversold, "oversold").when(is_overbought, "overbought")
    trend = F.when(is_uptrend, "uptrend").when(is_downtrend, "downtrend")
    recommendation = F.when(is_uptrend & is_oversold, "strong_buy").when(
        is_downtrend & is_overbought, "strong_sell"
    )
    return indicators.withColumns(
        {
            "signal_rsi": rsi_signal.otherwise("neutral"),
            "trend_direction": trend.otherwise("neutral"),
            "trade_recommendation": recommendation.otherwise("hold"),
        }
    )


def technical_analysis(indicators: DataFrame, symbols: DataFrame) -> DataFrame:
    """Enrich each minute with signals and symbol attributes (null for unlisted symbols)."""
    return (
        with_signals(indicators)
        .join(symbols, F.expr("symbol = symbol_code"), "left")
        .select(
            "candle_id",
            "symbol",
            *SYMBOL_ATTRIBUTES,
            "trade_date",
            "window_start",
            "window_end",
            *PRICE_COLUMNS,
            "trade_volume",
            "total_trades",
            "is_gap_filled",
            *SIGNAL_COLUMNS,
        )
    )


def market_breadth(indicators: DataFrame, leader: str = MARKET_LEADER) -> DataFrame:
    """Aggregate market-wide metrics per minute. Dominance and breadth are fractions."""
    return market_minutes(indicators, leader).drop("leader_close")


def market_minutes(indicators: DataFrame, leader: str = MARKET_LEADER) -> DataFrame:
    """The rows of :func:`market_breadth` with ``leader_close``."""
    leader_close = F.when(F.col("symbol") == leader, F.col("close_price"))
    # Each symbol has one row per minute, so count(*) avoids the extra shuffle of a distinct count.
    totals = indicators.groupBy("trade_date", "window_start").agg(
        F.expr("count(*) AS active_coins"),
        F.expr("sum(trade_volume * close_price) AS total_market_volume"),
        F.expr("sum(total_trades) AS total_market_trades"),
        F.expr("avg(rsi_14) AS avg_market_rsi"),
        F.sum(F.col("trade_volume") * leader_close).alias("leader_volume"),
        F.max(leader_close).alias("leader_close"),
        F.count_if(is_above("close_price", "sma_20")).alias("rising_coins"),
    )
    dominance = F.coalesce(
        safe_divide("leader_volume", "total_market_volume"), F.lit(0.0)
    )
    sentiment = (
        F.when(is_above("avg_market_rsi", OVERBOUGHT), "Extreme Greed")
        .when(is_above("avg_market_rsi", GREED), "Greed")
        .when(is_below("avg_market_rsi", OVERSOLD), "Extreme Fear")
        .when(is_below("avg_market_rsi", FEAR), "Fear")
        .otherwise("Neutral")
    )
    return totals.select(
        "trade_date",
        "window_start",
        F.expr("window_start + INTERVAL 1 MINUTE AS window_end"),
        "active_coins",
        "total_market_volume",
        "total_market_trades",
        "avg_market_rsi",
        dominance.alias("leader_dominance_pct"),
        F.expr("rising_coins / active_coins AS market_breadth_pct"),
        sentiment.alias("market_sentiment_state"),
        "leader_close",
    )


def periodic_performance(daily_candles: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute returns, risk and liquidity per listed symbol and day.

    Each symbol has one row per day regardless of trade volume, so window partitions stay small.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")

    def rolling_agg(agg_expr: Column, days: int) -> Column:
        return agg_expr.over(symbol_window.rowsBetween(1 - days, 0))

    lagged_closes = {
        f"close_{days}d_ago": F.lag("daily_close", days).over(symbol_window)
        for days in RETURN_DAYS
    }
    rolling_stats = {
        "risk_interday_volatility": rolling_agg(
            F.stddev_samp("daily_close"), RISK_DAYS
        ),
        "risk_intraday_volatility": rolling_agg(
            F.avg("intraday_volatility"), RISK_DAYS
        ),
        "liquidity_avg_volume_7d": rolling_agg(F.avg("daily_volume"), LIQUIDITY_DAYS),
    }
    returns = [
        relative_change(f"close_{days}d_ago", "daily_close").alias(f"return_{days}d")
        for days in RETURN_DAYS
    ]
    return (
        daily_candles.withColumns(lagged_closes | rolling_stats)
        .join(symbols, F.expr("symbol = symbol_code"))
        .select(
            "daily_candle_id",
            "symbol",
            "base_asset_name",
            "sector",
            "trade_date",
            "daily_open",
            "daily_close",
            "daily_high",
            "daily_low",
            "daily_volume",
            "daily_trades",
            *returns,
            *rolling_stats,
        )
    )
