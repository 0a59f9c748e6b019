"""Streaming consumers of the trade topic: candle log, archive, console and raw sink."""

from dataclasses import dataclass
from datetime import timedelta
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from wickwork.functions.clock import (
    MINUTE,
    SECOND,
    format_duration,
    to_instant,
    with_floor,
)
from wickwork.ingest.frames import RECORD_ID_COLUMNS, decode_frames, get_rejected_frames
from wickwork.operators.ohlcv import (
    ALLOWED_LATENESS,
    CANDLE_INTERVAL,
    aggregate_trades,
    select_candle_columns,
    is_on_time,
)
from wickwork.session import cached, settings
from wickwork.sources.archive import TradeArchive, to_archive_rows
from wickwork.sources.candle_log import CandleStore, append_batch
from wickwork.sources.files import Location
from wickwork.sources.registry import RecordSchema
from wickwork.sources.tables import ParquetTable
from wickwork.streaming.candles import TRADE_ORDER, IncrementalCandleAggregator
from wickwork.streaming.jobs import (
    ROCKSDB_STATE_CONFIG,
    TriggerInterval,
    Job,
    start_job,
)

ARCHIVE_INTERVAL = MINUTE
CONSOLE_INTERVAL = 5 * SECOND
CONSOLE_PAGE_ROWS = 100
# Typical consumer lag between a topic's partitions, measured in append time.
PARTITION_DRIFT = MINUTE


@dataclass(frozen=True)
class TradeStream:
    """A stream of topic records, their schema, and a quarantine table for undecodable records."""

    frames: DataFrame
    schema: RecordSchema
    quarantine: ParquetTable | None = None

    def trades(self) -> DataFrame:
        return decode_frames(self.frames, self.schema, "appended_at")

    def start(
        self,
        checkpoint: Location,
        interval: TriggerInterval,
        **writers: DataStreamWriter,
    ) -> Job:
        if self.quarantine:
            rejected = get_rejected_frames(self.frames, self.schema)
            writers["rejected"] = self.quarantine.append_stream(rejected)
        return start_job(checkpoint, interval, **writers)


def start_candle_log(
    stream: TradeStream,
    candle_log: CandleStore,
    checkpoint: Location,
    interval: TriggerInterval = CANDLE_INTERVAL,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    drift: timedelta = PARTITION_DRIFT,
) -> Job:
    """Append every updated one-minute candle to ``candle_log``, at least once.

    Both trade lateness and state eviction are based on broker append time, so the candles don't
    depend on batch boundaries and a future-dated trade can't close other trades' windows. A
    partition that lags by more than ``drift`` causes a closed-candle lookup but loses no trades.
    """
    candle_log.create()
    trades = _with_window_start(stream.trades()).filter(
        is_on_time("appended_at", allowed_lateness)
    )
    aggregator = IncrementalCandleAggregator(
        checkpoint / "minutes", MINUTE + allowed_lateness + drift
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(candle_log, aggregator.advance(batch_df, batch_id), batch_id)

    return stream.start(
        checkpoint, interval, candles=trades.writeStream.foreachBatch(write_batch)
    )


def start_console_candles(
    stream: TradeStream,
    checkpoint: Location,
    interval: TriggerInterval = CONSOLE_INTERVAL,
    candle_log: CandleStore | None = None,
    rows_shown: int | None = None,
) -> Job:
    """Print candle updates and the number of trades dropped by the event-time watermark.

    ``rows_shown`` limits the rows printed per batch; by default all are printed. Updates are also
    appended to ``candle_log`` if one is given.
    """

    def print_batch(candles: DataFrame, batch_id: int) -> None:
        with cached(candles):
            print(f"Batch {batch_id}: {candles.count()} changed candles")
            _print_pages(
                candles.withColumnRenamed("num_trades", "number_of_trades"), rows_shown
            )
            if candle_log:
                append_batch(candle_log, candles, batch_id)

    writer = _build_candle_update_writer(
        _with_window_start(stream.trades())
    ).foreachBatch(print_batch)
    with settings(checkpoint.spark, ROCKSDB_STATE_CONFIG):
        return stream.start(checkpoint, interval, console=writer).reporting(
            _print_dropped_rows
        )


def start_trade_archive(
    stream: TradeStream,
    archive: TradeArchive,
    checkpoint: Location,
    interval: TriggerInterval = ARCHIVE_INTERVAL,
) -> Job:
    """Append every trade to ``archive`` exactly once, regardless of lateness, without a shuffle."""
    writer = archive.append_stream(to_archive_rows(stream.trades()))
    return stream.start(checkpoint, interval, archive=writer)


def start_raw_sink(
    frames: DataFrame,
    table: ParquetTable,
    checkpoint: Location,
    interval: TriggerInterval = ARCHIVE_INTERVAL,
) -> Job:
    """Append every topic record to ``table`` exactly once, including undecodable records."""
    return start_job(checkpoint, interval, copy=table.append_stream(frames))


def summarize_delivered_offsets(frames: DataFrame) -> DataFrame:
    """Summarize delivered records and missing offsets for each topic partition."""
    return frames.groupBy("topic", "partition_no").agg(
        F.expr("count(*) AS records"),
        F.expr("min(log_offset) AS first_offset"),
        F.expr("max(log_offset) AS last_offset"),
        F.expr("coalesce(sum(length(msg_value)), 0) AS value_bytes"),
        F.expr("max(log_offset) - min(log_offset) + 1 - count(*) AS missing_offsets"),
    )


def _with_window_start(trades: DataFrame) -> DataFrame:
    return with_floor(trades, "window_start", "event_time", MINUTE)


def _build_candle_update_writer(trades: DataFrame) -> DataStreamWriter:
    """Build an update-mode writer that evicts a candle once the watermark passes its window end."""
    watermarked = trades.withColumn("clock", to_instant("event_time"))
    watermarked = watermarked.withWatermark("clock", format_duration(ALLOWED_LATENESS))
    # Spark identifies the watermark column by its metadata, so copy that onto the window end.
    with_window_end = (
        watermarked.withColumn("window_end", F.col("window_start") + MINUTE)
        .withColumn("clock", to_instant("window_end"))
        .withMetadata("clock", watermarked.schema["clock"].metadata)
    )
    # Drop late trades here so they are counted per row; the aggregation would count whole groups.
    on_time_trades = with_window_end.dropDuplicates(["clock", *RECORD_ID_COLUMNS])
    candle_key = ("symbol", "window_start", "window_end")
    candles = aggregate_trades(on_time_trades, ["clock", *candle_key], TRADE_ORDER)
    return select_candle_columns(candles, *candle_key).writeStream.outputMode("update")


def _print_pages(df: DataFrame, limit: int | None) -> None:
    """Print untruncated rows in aligned pages, fetching one partition at a time to the driver."""
    row_iterator = islice(df.toLocalIterator(), limit)
    while page := list(islice(row_iterator, CONSOLE_PAGE_ROWS)):
        lines = [df.columns, *([str(value) for value in row] for row in page)]
        widths = [max(map(len, column)) for column in zip(*lines)]
        print(
            "\n".join(f"|{'|'.join(map(str.rjust, line, widths))}|" for line in lines)
        )


def _print_dropped_rows(report: StreamingQueryProgress) -> None:
    dropped_count = sum(
        state.numRowsDroppedByWatermark for state in report.stateOperators
    )
    print(f"Batch {report.batchId}: {dropped_count} late rows dropped")
