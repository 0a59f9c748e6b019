"""Audits for late, duplicate and missing data."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.audits import delivery, gaps, lateness
from wickwork.ingest.frames import decode_frames
from wickwork.ingest.messages import get_accepted_trades, classify_messages
from wickwork.plans import inputs
from wickwork.sources.dataset import read_table


def late_trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived trades that would be late or dropped under a one-minute watermark."""
    return lateness.late_trades(read_table(spark, data_dir, "trade_archive"))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades and candles the candle job would miss at each lateness threshold."""
    return lateness.evaluate_lateness_thresholds(
        read_table(spark, data_dir, "trade_archive")
    )


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail ingestion latency for watermark tuning."""
    return lateness.compute_delay_quantiles(
        read_table(spark, data_dir, "trade_archive")
    )


def candle_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the candle log for at-least-once delivery and state loss effects by symbol and day."""
    return delivery.audit_candle_log(read_table(spark, data_dir, "candles_log"))


def archive_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the trade archive with the candle log by minute."""
    log = read_table(spark, data_dir, "candles_log")
    return delivery.reconcile(log, read_table(spark, data_dir, "trade_archive"))


def trade_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades missing from the topic using gaps in each feed's trade number sequence."""
    classified = classify_messages(read_table(spark, data_dir, "trade_messages"))
    return gaps.find_trade_number_gaps(
        get_accepted_trades(classified, "feed", "trade_no")
    )


def topic_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each symbol's records use its key and a single partition, as ordering requires."""
    frames = read_table(spark, data_dir, "trade_frames")
    trades = decode_frames(frames, inputs.load_trade_schema(spark, data_dir), "msg_key")
    return delivery.audit_partition_keys(trades)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the trade topics, which the streaming jobs silently skip."""
    return gaps.find_offset_gaps(read_table(spark, data_dir, "trade_frames"))


def candle_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of gap-filled minutes to distinguish inactive symbols from outages."""
    return gaps.find_candle_gaps(inputs.staged(spark, data_dir))
