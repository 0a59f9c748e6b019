"""Detect gaps in the data: skipped trade numbers, missing offsets and minutes without a candle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import MINUTE, intervals_between
from wickwork.operators.chunks import running, running_last, running_max, running_sum
from wickwork.operators.gapfill import get_series_end
from wickwork.operators.rows import union_by_name
from wickwork.session import materialize
from wickwork.warehouse.silver import grid_candles

NUMBERS_PER_CHUNK = 1 << 16


def find_offset_gaps(records_df: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records of each topic partition."""
    gaps_df = _find_missing_ranges(
        records_df, ["topic", "partition_no"], "log_offset", "appended_at"
    )
    return gaps_df.withColumnsRenamed(
        {
            "missing": "missing_offsets",
            "before": "appended_before",
            "after": "appended_after",
        }
    )


def find_trade_number_gaps(trades_df: DataFrame) -> DataFrame:
    """Find ranges of trade numbers that a feed skipped or sent only in invalid messages."""
    series_keys = ["feed", "symbol"]
    grouped_trades = trades_df.filter("trade_no IS NOT NULL").groupBy(
        "trade_no", *series_keys
    )
    deduplicated_df = grouped_trades.agg(F.expr("min(event_time) AS event_time"))
    return _find_missing_ranges(
        deduplicated_df, series_keys, "trade_no", "event_time"
    ).withColumnsRenamed(
        {
            "missing": "missing_trades",
            "before": "traded_before",
            "after": "traded_after",
        }
    )


def find_candle_gaps(staged_df: DataFrame) -> DataFrame:
    """Find each run of gap-filled minutes and count those in which no symbol traded.

    The missing minutes are never generated. A gap lies between two boundaries of a series, which
    are its candles and a sentinel row after its end. The distinct boundary minutes of all series
    are indexed, so the indices at a gap's two ends give the number of traded minutes in between.
    """
    candles_df = grid_candles(staged_df).select(
        "symbol", "window_start", "end_time", "close_price"
    )
    candles_df = materialize(candles_df, "candles")
    series_end = get_series_end(candles_df).scalar()
    candles_df = candles_df.filter(F.col("window_start") <= series_end).drop("end_time")
    sentinels_df = (
        candles_df.select("symbol")
        .distinct()
        .withColumn("window_start", series_end + MINUTE)
    )
    boundaries_df = union_by_name(
        [candles_df, sentinels_df.selectExpr("*", "true AS is_end")]
    )

    minutes_df = boundaries_df.select("window_start").distinct()
    minute_index_df = running(
        minutes_df, [], "window_start", {"stop_no": running_sum("1")}
    )
    lagged_df = running(
        boundaries_df.join(
            materialize(minute_index_df, "market-minutes"), "window_start"
        ),
        ["symbol"],
        "window_start",
        {
            "gap_start": running_max("window_start + INTERVAL 1 MINUTE"),
            "earlier_stop_no": running_max("stop_no"),
            "carried_price": running_last("close_price"),
        },
        include_current=False,
    )
    return (
        lagged_df.filter("gap_start < window_start")
        .withColumn("gap_minutes", intervals_between("gap_start", "window_start"))
        .selectExpr(
            "symbol",
            "gap_start",
            "window_start AS gap_end",
            "gap_minutes",
            "carried_price",
            "is_end IS NOT NULL AS still_open",
            "gap_minutes - (stop_no - earlier_stop_no - 1) AS market_silent_minutes",
        )
    )


def _find_missing_ranges(
    df: DataFrame, keys: Sequence[str], sequence_col: str, time_col: str
) -> DataFrame:
    """Find gaps in each key's distinct sequence numbers, with ``time_col`` on either side."""
    lagged_df = running(
        df.select(*keys, sequence_col, time_col),
        keys,
        sequence_col,
        {"earlier": running_max(sequence_col), "before": running_last(time_col)},
        chunk=F.expr(f"{sequence_col} div {NUMBERS_PER_CHUNK}"),
        include_current=False,
    )
    return lagged_df.filter(f"{sequence_col} > earlier + 1").selectExpr(
        *keys,
        "earlier + 1 AS first_missing",
        f"{sequence_col} - 1 AS last_missing",
        f"try_subtract({sequence_col} - 1, earlier) AS missing",
        "before",
        f"{time_col} AS after",
    )
