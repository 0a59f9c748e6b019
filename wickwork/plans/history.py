"""Batch jobs over the trade archive and captured messages."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickwork.history import backfill, candles, compaction, reprocess, trading
from wickwork.plans.defaults import ARCHIVE_APPENDS, HISTORY_FIRST_DAY, HISTORY_LAST_DAY
from wickwork.session import new_scratch_dir
from wickwork.sources.archive import TradeArchive
from wickwork.sources.candle_log import CandleLog
from wickwork.sources.dataset import read_table, get_table_location
from wickwork.sources.replay import split_round_robin
from wickwork.warehouse.gold import SIGNAL_COLUMNS


def archive_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candles from the full archive, including late trades."""
    return candles.build_archive_candles(read_table(spark, data_dir, "trade_archive"))


def candle_versions_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the candle versions that ten-second micro-batches would have logged."""
    return candles.build_candle_versions(read_table(spark, data_dir, "trade_archive"))


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing minutes from the archive into a log copy and return the latest candles."""
    log = CandleLog(new_scratch_dir(spark, "log")).append(
        read_table(spark, data_dir, "candles_log")
    )
    is_backfilled = backfill.backfill(log, read_table(spark, data_dir, "trade_archive"))
    return backfill.get_latest_candles_with_origin(log.read(), is_backfilled)


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive trades in several appends, compact the files and summarise the result."""
    work_dir = new_scratch_dir(spark, "archive")
    live_archive = TradeArchive(work_dir / "live")
    trades = read_table(spark, data_dir, "trade_archive")
    for batch in split_round_robin(trades, "processing_timestamp", ARCHIVE_APPENDS):
        live_archive.append(batch)
    compacted = compaction.compact(live_archive, TradeArchive(work_dir / "compacted"))
    return trading.summarize_archive(compacted.read())


def archive_history_scan(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_FIRST_DAY,
    last_day: date = HISTORY_LAST_DAY,
    symbols: Collection[str] | None = None,
) -> DataFrame:
    """Summarise daily trading in a date range, using a partitioned copy if the archive is flat."""
    archive = TradeArchive(get_table_location(spark, data_dir, "trade_archive"))
    if not (archive.location.folders() and archive.table.exists()):
        archive = TradeArchive(new_scratch_dir(spark, "archive"))
        archive.append(read_table(spark, data_dir, "trade_archive"))
    return trading.summarize_daily_trading(archive.read(first_day, last_day, symbols))


def large_trade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold and turnover of the largest 1% of trades per symbol."""
    return trading.profile_large_trades(read_table(spark, data_dir, "trade_archive"))


def messages_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess captured exchange messages, from raw JSON to trade signals, in one batch."""
    analysis = reprocess.rebuild_signals_from_messages(
        read_table(spark, data_dir, "trade_messages"),
        read_table(spark, data_dir, "symbol_listings"),
    )
    return analysis.select(
        "symbol",
        "window_start",
        "sector",
        "is_gap_filled",
        "close_price",
        "trade_volume",
        "total_trades",
        *SIGNAL_COLUMNS,
    )
