"""Live ingestion: one producer and one topic feeding the candle log and the trade archive."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork import schemas
from wickwork.operators.rows import union_by_name
from wickwork.sources.archive import TradeArchive
from wickwork.sources.candle_log import CandleStore
from wickwork.sources.files import Location
from wickwork.sources.registry import RecordSchema
from wickwork.sources.tables import ParquetTable
from wickwork.sources.topics import Subscription, Topic
from wickwork.streaming.consumers import (
    PARTITION_DRIFT,
    TradeStream,
    start_candle_log,
    start_trade_archive,
)
from wickwork.streaming.jobs import AVAILABLE_NOW, TriggerInterval, Job, start_job_group
from wickwork.streaming.producer import start_producer
from wickwork.warehouse.bronze import get_latest_versions


@dataclass(frozen=True)
class LiveIngest:
    """The live ingestion pipeline. ``work`` holds the checkpoints and both quarantine tables."""

    schema: RecordSchema
    topic: Topic
    log: CandleStore
    archive: TradeArchive
    work: Location
    subscription: Subscription = Subscription()
    drift: timedelta = PARTITION_DRIFT

    def set_up(self) -> Self:
        """Create missing stores. Raise if one is incompatible or can't serve the subscription."""
        for store in (self.topic, self.log, self.archive):
            store.create()
        self._frames()
        return self

    def start(self, messages: DataFrame, **trigger_options: TriggerInterval) -> Job:
        """Start the producer and both consumers, on their default triggers unless overridden."""
        self.set_up()
        return start_job_group(
            lambda: self.start_producer(messages, **trigger_options),
            lambda: self.start_consumers(**trigger_options),
        )

    def catch_up(self, messages: DataFrame) -> Job:
        """Publish all available messages, then start the consumers to process the backlog."""
        self.set_up()
        self.start_producer(messages, interval=AVAILABLE_NOW).wait()
        return self.start_consumers(interval=AVAILABLE_NOW)

    def start_producer(
        self, messages: DataFrame, **trigger_options: TriggerInterval
    ) -> Job:
        if not messages.isStreaming or set(schemas.TRADE_MESSAGES.names) - set(
            messages.columns
        ):
            raise ValueError(
                f"a stream of {schemas.TRADE_MESSAGES.simpleString()} is required"
            )
        quarantine = ParquetTable(self.work / "rejected_messages")
        checkpoint = self._checkpoints / "producer"
        return start_producer(
            messages, self.schema, self.topic, quarantine, checkpoint, **trigger_options
        )

    def start_consumers(self, **trigger_options: TriggerInterval) -> Job:
        return start_job_group(
            lambda: self.start_candles(**trigger_options),
            lambda: self.start_archive(**trigger_options),
        )

    def start_candles(self, **trigger_options: TriggerInterval) -> Job:
        stream = TradeStream(self._frames(), self.schema)
        checkpoint = self._checkpoints / "candles"
        return start_candle_log(
            stream, self.log, checkpoint, drift=self.drift, **trigger_options
        )

    def start_archive(self, **trigger_options: TriggerInterval) -> Job:
        """Start the archive consumer.

        Both consumers read the same records, so only this one quarantines undecodable ones.
        """
        quarantine = ParquetTable(self.work / "rejected_frames")
        stream = TradeStream(self._frames(), self.schema, quarantine)
        return start_trade_archive(
            stream, self.archive, self._checkpoints / "archive", **trigger_options
        )

    def describe(self) -> DataFrame:
        """Return totals of the archived trades and the latest candles per symbol and day."""
        archived_trades = self.archive.read().select("symbol", "event_date", "quantity")
        candles = get_latest_versions(self.log.read()).selectExpr(
            "symbol", "date(window_start) AS event_date", "num_trades", "volume"
        )
        return (
            union_by_name([archived_trades, candles])
            .groupBy("symbol", "event_date")
            .agg(
                F.expr("count(quantity) AS archived_trades"),
                F.expr("sum(quantity) AS archived_quantity"),
                F.expr("count(num_trades) AS candle_minutes"),
                F.expr("coalesce(sum(num_trades), 0) AS candle_trades"),
                F.expr("coalesce(sum(volume), 0) AS candle_volume"),
            )
        )

    @property
    def _checkpoints(self) -> Location:
        return self.work / "checkpoints"

    def _frames(self) -> DataFrame:
        return self.topic.read_stream(self.subscription, self._checkpoints)
