"""Summaries of the archived trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.numbers import safe_divide
from wickwork.operators.joins import join_lookup
from wickwork.session import materialize

LARGE_TRADE_QUANTILE = 0.99
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000


def summarize_daily_trading(trades: DataFrame) -> DataFrame:
    """Aggregate trading volume and price statistics per symbol and day."""
    return trades.groupBy("symbol", "event_date").agg(
        F.expr("count(*) AS trades"),
        F.expr("sum(quantity) AS total_quantity"),
        F.expr("sum(price * quantity) AS turnover"),
        safe_divide("sum(price * quantity)", "sum(quantity)").alias("average_price"),
        F.expr("min(price) AS low"),
        F.expr("max(price) AS high"),
    )


def summarize_archive(trades: DataFrame) -> DataFrame:
    """Return the trade count, total quantity and event time range per day and symbol."""
    return trades.groupBy("event_date", "symbol").agg(
        F.expr("count(*) AS trades"),
        F.expr("sum(quantity) AS total_quantity"),
        F.expr("min(event_timestamp) AS first_event"),
        F.expr("max(event_timestamp) AS last_event"),
    )


def profile_large_trades(
    trades: DataFrame, quantile: float = LARGE_TRADE_QUANTILE
) -> DataFrame:
    """Estimate each symbol's trade size at ``quantile`` and summarize the trades above it.

    The first pass estimates the threshold with a bounded-size sketch per symbol. The second
    computes exact counts and turnover against that threshold.
    """
    sizes = trades.selectExpr("symbol", "price * quantity AS size")
    thresholds = sizes.groupBy("symbol").agg(
        F.percentile_approx("size", quantile, QUANTILE_ACCURACY).alias("threshold")
    )
    thresholds = materialize(thresholds, "thresholds")
    return (
        join_lookup(sizes, thresholds, ["symbol"])
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS trades"),
            F.expr("sum(size) AS turnover"),
            F.expr("max(threshold) AS threshold"),
            F.expr("count_if(size > threshold) AS large_trades"),
            F.expr("sum(IF(size > threshold, size, 0)) AS large_turnover"),
        )
    )
