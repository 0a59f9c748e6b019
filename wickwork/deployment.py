"""Storage configuration for a deployment."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from wickwork.history.tiers import TieredArchive
from wickwork.sources.archive import TradeArchive
from wickwork.sources.candle_log import CandleStore, DatabaseLog
from wickwork.sources.files import Location
from wickwork.sources.topics import FolderTopic, KafkaTopic, Topic
from wickwork.warehouse.gold import MARKET_LEADER
from wickwork.warehouse.models import Warehouse


@dataclass(frozen=True)
class Deployment:
    """Data stores rooted at ``home``, with an optional Kafka topic and JDBC candle log."""

    home: Location
    leader: str = MARKET_LEADER
    topic_name: str = "trades"
    segment_records: int = 5_000
    partition_drift_seconds: float = 60
    catalog_prefix: str = ""
    kafka_servers: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    jdbc_url: str | None = field(default=None, repr=False)
    jdbc_table: str = "raw.candles_log"
    jdbc_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def topic(self) -> Topic:
        if self.kafka_servers:
            spark = self.home.spark
            return KafkaTopic(
                spark, self.kafka_servers, self.topic_name, self.kafka_options
            )
        folder = self.home / "topics" / self.topic_name
        return FolderTopic(
            folder, self.topic_name, segment_records=self.segment_records
        )

    @property
    def warehouse(self) -> Warehouse:
        spark = self.home.spark
        options = self.jdbc_options
        log = DatabaseLog(spark, self.jdbc_url, self.jdbc_table, options=options)
        external_log = log if self.jdbc_url else None
        return Warehouse(
            self.home / "warehouse", self.leader, external_log, self.catalog_prefix
        )

    @property
    def log(self) -> CandleStore:
        return self.warehouse.log

    @property
    def archive(self) -> TradeArchive:
        return TradeArchive(self.home / "archive" / "live")

    @property
    def history(self) -> TieredArchive:
        return TieredArchive(
            self.archive, TradeArchive(self.home / "archive" / "compacted")
        )

    @property
    def lake(self) -> Location:
        return self.home / "lake"

    def work(self, job: str) -> Location:
        """Return the directory for a streaming job's checkpoints, state and quarantine."""
        return self.home / "jobs" / job
