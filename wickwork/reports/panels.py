"""One function per panel. Each takes a mart, stored or computed, and returns the panel's rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork import schemas
from wickwork.functions.clock import (
    HOUR,
    MICROSECOND,
    SECOND,
    start_of_day,
    timestamp_lit,
    intervals_between,
)
from wickwork.operators.chunks import running, running_sum
from wickwork.operators.ranking import with_rank

# Minimum number of candles, out of 60, for an hour to count as complete.
MIN_COMPLETE_CANDLES = 58
LIVE_SIGNAL_ROWS = 10


def market_sentiment(breadth: DataFrame) -> DataFrame:
    """Return market sentiment for the latest minute."""
    latest = breadth.orderBy(F.desc("window_start")).limit(1)
    return latest.select("window_start", "avg_market_rsi", "market_sentiment_state")


def market_series(breadth: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return leader dominance (%), breadth (%) and total turnover per minute in a time range."""
    metrics = {
        "dominance_percent": F.expr("leader_dominance_pct * 100"),
        "breadth_percent": F.expr("market_breadth_pct * 100"),
        "total_market_volume": F.col("total_market_volume"),
    }
    points = (
        _filter_time_range(breadth, start, end)
        .withColumns(metrics)
        .select("window_start", *metrics)
    )
    ranked = with_rank(points, [F.asc("window_start")], "point_no")
    return ranked.select("window_start", "point_no", *metrics)


def data_lag(minutes: DataFrame, now: datetime, symbol: str | None = None) -> DataFrame:
    """Return the age in seconds of each symbol's latest candle and latest non-gap-filled candle."""

    def seconds_since(ts_expr: str) -> Column:
        return intervals_between(ts_expr, timestamp_lit(now), MICROSECOND) / (
            SECOND // MICROSECOND
        )

    return (
        _filter_by_symbol(minutes, symbol)
        .groupBy("symbol")
        .agg(
            seconds_since("max(window_start)").alias("lag_seconds"),
            seconds_since("max(window_start) FILTER (WHERE NOT is_gap_filled)").alias(
                "real_lag_seconds"
            ),
        )
    )


def completeness(
    minutes: DataFrame, now: datetime, symbol: str | None = None
) -> DataFrame:
    """Count total and non-gap-filled candles per symbol since one hour before `now`."""
    return (
        _filter_by_symbol(minutes, symbol)
        .withColumn("is_recent", F.col("window_start") > timestamp_lit(now - HOUR))
        .groupBy("symbol")
        .agg(
            F.expr("count_if(is_recent) AS candle_count"),
            F.expr("count_if(is_recent AND NOT is_gap_filled) AS real_candle_count"),
        )
        .selectExpr("*", f"candle_count >= {MIN_COMPLETE_CANDLES} AS is_complete")
    )


def price_action(
    analysis: DataFrame, start: datetime, end: datetime, symbol: str | None = None
) -> DataFrame:
    """Return OHLCV candles with moving averages and RSI per symbol and minute in a time range."""
    points = _filter_time_range(_filter_by_symbol(analysis, symbol), start, end)
    running_aggs = {"point_no": running_sum("1")}
    ranked = running(
        points, ["symbol"], "window_start", running_aggs, chunk=F.col("trade_date")
    )
    return ranked.selectExpr(
        "symbol",
        "window_start",
        "point_no",
        "open_price AS open",
        "highest_price AS high",
        "lowest_price AS low",
        "close_price AS close",
        "trade_volume AS volume",
        "sma_5",
        "sma_20",
        "rsi_14",
    )


def top_movers(performance: DataFrame) -> DataFrame:
    """Rank symbols by descending weekly return on the latest date, nulls (new symbols) first."""
    latest_day = performance.selectExpr("max(trade_date)").scalar()
    latest = performance.filter(F.col("trade_date") == latest_day)
    return with_rank(
        latest, [F.desc_nulls_first("return_7d"), F.asc("symbol")]
    ).selectExpr(
        "symbol",
        "rank_no",
        "trade_date",
        "return_7d * 100 AS weekly_return_percent",
        "return_30d * 100 AS monthly_return_percent",
        "risk_intraday_volatility * 100 AS daily_volatility_percent",
    )


def live_signals(
    analysis: DataFrame, symbol: str | None = None, rows: int = LIVE_SIGNAL_ROWS
) -> DataFrame:
    """Return the latest signals per symbol. Each task applies the limit before the shuffle."""
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("window_start"))
    )
    return (
        _filter_by_symbol(analysis, symbol)
        .withColumn("rank_no", recency_rank)
        .filter(F.col("rank_no") <= rows)
        .selectExpr(
            "symbol",
            "window_start",
            "bigint(rank_no) AS rank_no",
            "close_price",
            "signal_rsi",
            "trend_direction",
            "trade_recommendation",
        )
    )


def symbol_directory(symbols: DataFrame, symbol: str | None = None) -> DataFrame:
    """Return listed symbols and their attributes, ranked alphabetically before any filtering."""
    symbol_col, *attribute_cols = schemas.SYMBOL_LISTINGS.names
    ranked = with_rank(symbols.select(symbol_col, *attribute_cols), [F.asc(symbol_col)])
    return _filter_by_symbol(ranked, symbol, symbol_col).select(
        symbol_col, "rank_no", *attribute_cols
    )


def _filter_time_range(minutes: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter to an inclusive range. The date predicate avoids reading or computing other days."""
    date_filter = F.col("trade_date").between(
        timestamp_lit(start_of_day(start)), timestamp_lit(end)
    )
    return minutes.filter(
        date_filter
        & F.col("window_start").between(timestamp_lit(start), timestamp_lit(end))
    )


def _filter_by_symbol(
    rows: DataFrame, symbol: str | None, column: str = "symbol"
) -> DataFrame:
    return rows if symbol is None else rows.filter(F.col(column) == symbol)
