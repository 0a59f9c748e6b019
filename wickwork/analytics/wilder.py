"""RSI with Wilder's smoothing, an exponential moving average over a symbol's full history."""

from pyspark.sql import DataFrame

from wickwork.operators.chunks import running, running_last, running_sum
from wickwork.operators.smoothing import compute_decayed_sums
from wickwork.session import materialize
from wickwork.warehouse.silver import RSI_MINUTES


def compute_wilder_rsi(candles_df: DataFrame, period: int = RSI_MINUTES) -> DataFrame:
    """Compute RSI for each traded minute with an actual or forward-filled close.

    Price changes are measured across gaps. The averages are seeded with the simple means of the
    first ``period`` changes. Each later change has weight ``1 / period``, and the previous average
    decays accordingly.
    """
    closes_df = candles_df.filter("NOT is_gap_filled AND close_price IS NOT NULL")
    lagged_df = running(
        materialize(
            closes_df.select("symbol", "window_start", "close_price"), "closes"
        ),
        ["symbol"],
        "window_start",
        {"earlier_close": running_last("close_price"), "changes": running_sum("1")},
        include_current=False,
    )
    terms_df = lagged_df.selectExpr(
        "*",
        f"greatest(changes - {period}, 0) AS step",
        f"greatest(close_price - earlier_close, 0) / {period} AS avg_gain",
        f"greatest(earlier_close - close_price, 0) / {period} AS avg_loss",
    )
    avg_cols = ("avg_gain", "avg_loss")
    return (
        compute_decayed_sums(
            terms_df, ["symbol"], "step", avg_cols, decay=1 - 1 / period
        )
        .selectExpr(
            "symbol",
            "window_start",
            "close_price",
            *[f"IF(changes >= {period}, {name}, NULL) AS {name}" for name in avg_cols],
        )
        .selectExpr(
            "*",
            "IF(avg_loss = 0, 100, 100 * avg_gain / (avg_gain + avg_loss)) AS rsi_wilder",
        )
    )
