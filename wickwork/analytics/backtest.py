"""Backtest of the trade recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.numbers import relative_change
from wickwork.warehouse import gold, silver

HORIZON_MINUTES = (5, 15, 60)


def compute_forward_returns(
    staged_df: DataFrame, horizons: Sequence[int] = HORIZON_MINUTES
) -> DataFrame:
    """Aggregate the forward returns of minutes with trades by symbol, recommendation and horizon."""
    signals_df = gold.with_signals(
        silver.traded_minutes(staged_df, closes_after=horizons)
    )
    stack_args = ", ".join(f"{horizon}, close_after_{horizon}" for horizon in horizons)
    return (
        signals_df.selectExpr(
            "*", f"stack({len(horizons)}, {stack_args}) AS (horizon_minutes, outcome)"
        )
        .filter("close_price > 0 AND outcome > 0")
        .withColumn("forward_return", relative_change("close_price", "outcome"))
        .groupBy("symbol", "trade_recommendation", "horizon_minutes")
        .agg(
            F.expr("count(*) AS signals"),
            F.expr("count_if(outcome > close_price) AS rises"),
            F.expr("count_if(outcome < close_price) AS falls"),
            F.expr("avg(forward_return) AS mean_return"),
            F.expr("min(forward_return) AS worst_return"),
            F.expr("max(forward_return) AS best_return"),
        )
    )
