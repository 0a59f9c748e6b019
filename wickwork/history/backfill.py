"""Backfill candles from the trade archive after outages of the candle job."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import timestamp_lit
from wickwork.history.candles import build_archive_candles
from wickwork.operators.ohlcv import CANDLE_VALUE_COLUMNS
from wickwork.sources.candle_log import CandleStore, to_log_rows
from wickwork.warehouse.bronze import get_latest_versions

# Streaming batch IDs start at zero, so this ID identifies backfilled candles.
BACKFILL_BATCH_ID = -1


def backfill(log: CandleStore, trades: DataFrame) -> Column:
    """Append a candle for every symbol and minute that has trades but no row in the log.

    The backfill is idempotent and never modifies existing rows. Returns a predicate that matches
    the log rows written by this run.
    """
    started_at = timestamp_lit(datetime.now(UTC).replace(tzinfo=None))
    join_keys = ["window_start", "symbol"]
    missing = build_archive_candles(trades).join(
        log.read().select(join_keys).distinct(), join_keys, "anti"
    )
    log.append(
        to_log_rows(missing, BACKFILL_BATCH_ID).withColumn("updated_at", started_at)
    )
    return (F.col("batch_id") == BACKFILL_BATCH_ID) & (
        F.col("updated_at") == started_at
    )


def get_latest_candles_with_origin(log: DataFrame, is_backfilled: Column) -> DataFrame:
    """Return the latest version of each candle with its ``origin``: ``log`` or ``archive``."""
    origin = F.when(is_backfilled, "archive").otherwise("log")
    candles = get_latest_versions(log.dropna(subset=["symbol", "window_start"]))
    return candles.select(
        "symbol", "window_start", *CANDLE_VALUE_COLUMNS, origin.alias("origin")
    )
