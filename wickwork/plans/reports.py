"""Dashboard panels. Each computes its mart only for the dates it displays."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.clock import DAY, HOUR, MINUTE, timestamp_lit
from wickwork.plans import inputs
from wickwork.plans.defaults import DASHBOARD_END, DASHBOARD_START, REPORTING_TIME
from wickwork.reports import panels
from wickwork.session import materialize
from wickwork.warehouse import gold, silver


def report_market_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest market sentiment."""
    grid = inputs.grid(spark, data_dir)
    indicators = silver.technical_indicators(silver.minute_runs(grid.since(grid.end)))
    return panels.market_sentiment(gold.market_breadth(indicators))


def report_market_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DASHBOARD_START,
    end: datetime = DASHBOARD_END,
) -> DataFrame:
    """Return leader dominance, market breadth and total turnover over a time range."""
    indicators = silver.technical_indicators(inputs.runs(spark, data_dir))
    return panels.market_series(gold.market_breadth(indicators), start, end)


def report_data_lag(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    symbol: str | None = None,
) -> DataFrame:
    """Report data freshness as the age of each symbol's latest candle."""
    return panels.data_lag(inputs.grid(spark, data_dir).newest_minutes(), now, symbol)


def report_completeness(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    symbol: str | None = None,
) -> DataFrame:
    """Report each symbol's candle count for the last hour against the expected 60."""
    grid = inputs.grid(spark, data_dir).since(timestamp_lit(now - HOUR))
    return panels.completeness(
        silver.continuous_candles(silver.minute_runs(grid)), now, symbol
    )


def report_price_action(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DASHBOARD_START,
    end: datetime = DASHBOARD_END,
    symbol: str | None = None,
) -> DataFrame:
    """Return OHLCV candles with moving averages and RSI over a time range."""
    indicators = silver.technical_indicators(inputs.runs(spark, data_dir))
    return panels.price_action(indicators, start, end, symbol)


def report_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank listed symbols by weekly return on the latest trade date."""
    grid = inputs.grid(spark, data_dir)
    recent_runs = silver.minute_runs(
        grid.since(grid.end - gold.PERFORMANCE_LOOKBACK_DAYS * DAY)
    )
    daily = silver.daily_candles(recent_runs)
    performance = gold.periodic_performance(daily, inputs.symbols(spark, data_dir))
    return panels.top_movers(materialize(performance, "performance"))


def report_live_signals(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return the ten latest trade signals per symbol."""
    grid = inputs.grid(spark, data_dir)
    recent_runs = silver.minute_runs(
        grid.since(grid.end - panels.LIVE_SIGNAL_ROWS * MINUTE)
    )
    return panels.live_signals(
        gold.with_signals(silver.technical_indicators(recent_runs)), symbol
    )


def report_symbol_directory(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return listed symbols with their sort rank and attributes, optionally filtered to one."""
    return panels.symbol_directory(inputs.symbols(spark, data_dir), symbol)
