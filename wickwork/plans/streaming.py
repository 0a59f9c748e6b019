"""Streaming jobs that run over captured tables until all available data is processed.

Order-sensitive jobs replay the table in chronological batches, restarting from their checkpoint
for each batch. The other jobs stream directly from the table's existing files.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators.ohlcv import CANDLE_VALUE_COLUMNS
from wickwork.plans import inputs
from wickwork.session import new_scratch_dir
from wickwork.sources.archive import TradeArchive
from wickwork.sources.batch_state import BatchOutput
from wickwork.sources.candle_log import CandleLog
from wickwork.sources.dataset import read_table, stream_table
from wickwork.sources.replay import replay
from wickwork.sources.tables import ParquetTable
from wickwork.sources.topics import FolderTopic, StartingOffsets, Subscription
from wickwork.streaming import consumers, dedup, producer
from wickwork.streaming.alerts import AlertTracker
from wickwork.streaming.consumers import TradeStream
from wickwork.streaming.jobs import AVAILABLE_NOW
from wickwork.streaming.live import LiveIngest
from wickwork.streaming.signals import LiveSignals
from wickwork.streaming.staged import StagedCandles
from wickwork.warehouse.bronze import get_latest_versions

MIN_CATCH_UP_BATCHES = 3


def stream_publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trades from exchange messages to a topic and read the records back."""
    work_dir = new_scratch_dir(spark, "producer")
    topic = FolderTopic(work_dir / "topic")
    producer.start_producer(
        stream_table(spark, data_dir, "trade_messages"),
        inputs.load_trade_schema(spark, data_dir),
        topic,
        ParquetTable(work_dir / "rejected"),
        work_dir / "checkpoint",
        AVAILABLE_NOW,
    ).wait()
    return topic.read().selectExpr(
        "log_offset AS message_id",
        "string(msg_key) AS msg_key",
        "hex(msg_value) AS value_hex",
    )


def stream_candle_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one-minute candle updates from the trade topic and return the latest versions."""
    work_dir = new_scratch_dir(spark, "candle-job")
    log = CandleLog(work_dir / "log")
    schema = inputs.load_trade_schema(spark, data_dir)

    def consume(frames: DataFrame) -> None:
        stream = TradeStream(frames, schema, ParquetTable(work_dir / "rejected"))
        consumers.start_candle_log(
            stream, log, work_dir / "checkpoint", AVAILABLE_NOW
        ).wait()

    replay(data_dir, "trade_frames", "appended_at", work_dir, consume)
    return _get_latest_candles(log)


def stream_console_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print candle updates with an active watermark and return the latest version of each."""
    work_dir = new_scratch_dir(spark, "console-job")
    console_log = CandleLog(work_dir / "transcript").create()
    schema = inputs.load_trade_schema(spark, data_dir)

    def consume(frames: DataFrame) -> None:
        stream = TradeStream(frames, schema)
        consumers.start_console_candles(
            stream, work_dir / "checkpoint", AVAILABLE_NOW, console_log
        ).wait()

    replay(data_dir, "trade_frames", "appended_at", work_dir, consume)
    return _get_latest_candles(console_log).withColumnRenamed(
        "num_trades", "number_of_trades"
    )


def stream_trade_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's trades, partitioned by date and symbol, and read the archive back."""
    work_dir = new_scratch_dir(spark, "archive-job")
    archive = TradeArchive(work_dir / "archive")
    stream = TradeStream(
        stream_table(spark, data_dir, "trade_frames"),
        inputs.load_trade_schema(spark, data_dir),
        ParquetTable(work_dir / "rejected"),
    )
    consumers.start_trade_archive(
        stream, archive, work_dir / "checkpoint", AVAILABLE_NOW
    ).wait()
    return archive.read()


def live_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages through the producer, candle and archive jobs, then compare the two sinks."""
    work_dir = new_scratch_dir(spark, "live")
    ingest = LiveIngest(
        inputs.load_trade_schema(spark, data_dir),
        FolderTopic(work_dir / "topic"),
        CandleLog(work_dir / "log"),
        TradeArchive(work_dir / "archive"),
        work_dir,
    )
    replay(
        data_dir,
        "trade_messages",
        "received_at",
        work_dir,
        lambda df: ingest.catch_up(df).wait(),
    )
    return ingest.describe()


def stream_catch_up(
    spark: SparkSession,
    data_dir: str,
    max_records_per_batch: int | None = None,
    starting_point: StartingOffsets = "earliest",
) -> DataFrame:
    """Consume the backlog in rate-limited batches with one restart; summarise delivered offsets."""
    work_dir = new_scratch_dir(spark, "catch-up")
    backlog = read_table(spark, data_dir, "trade_frames")
    limit = max_records_per_batch or _get_catch_up_batch_limit(backlog)
    topic = FolderTopic(
        work_dir / "topic", segment_records=min(limit, FolderTopic.segment_records)
    )
    frames = topic.append(backlog).read_stream(
        Subscription(starting_point, limit), work_dir
    )
    sink = ParquetTable(work_dir / "delivered")
    consumers.start_raw_sink(frames, sink, work_dir / "checkpoint").stop()
    consumers.start_raw_sink(
        frames, sink, work_dir / "checkpoint", AVAILABLE_NOW
    ).wait()
    return consumers.summarize_delivered_offsets(sink.read())


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades from exchange messages, dropping duplicates redelivered by a feed."""
    work_dir = new_scratch_dir(spark, "dedup")
    sink = BatchOutput(work_dir / "kept")

    def consume(messages: DataFrame) -> None:
        dedup.start_dedup(messages, sink, work_dir / "checkpoint", AVAILABLE_NOW).wait()

    replay(data_dir, "trade_messages", "received_at", work_dir, consume)
    return sink.read()


def stream_staged_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the candle log into the staging table and return the latest candle versions."""
    staged = StagedCandles(new_scratch_dir(spark, "staged"))
    staged.start(stream_table(spark, data_dir, "candles_log"), AVAILABLE_NOW).wait()
    return staged.read()


def stream_live_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the candle log and return each symbol's current indicators and signal."""
    signals = LiveSignals(new_scratch_dir(spark, "signals"))
    signals.start(stream_table(spark, data_dir, "candles_log"), AVAILABLE_NOW).wait()
    return signals.current()


def stream_alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric samples and return the alert states for each site."""
    work_dir = new_scratch_dir(spark, "alerts")
    tracker = AlertTracker(work_dir)

    def consume(samples: DataFrame) -> None:
        tracker.start(samples, AVAILABLE_NOW).wait()

    replay(data_dir, "metric_samples", "ts", work_dir, consume)
    return tracker.states()


def _get_catch_up_batch_limit(backlog: DataFrame) -> int:
    """Return a record limit of one segment per core, reduced if needed to get several batches."""
    cores = backlog.sparkSession.sparkContext.defaultParallelism
    records_per_batch = math.ceil(backlog.count() / MIN_CATCH_UP_BATCHES)
    return max(1, min(records_per_batch, cores * FolderTopic.segment_records))


def _get_latest_candles(log: CandleLog) -> DataFrame:
    candles = get_latest_versions(log.read())
    return candles.select("symbol", "window_start", "window_end", *CANDLE_VALUE_COLUMNS)
