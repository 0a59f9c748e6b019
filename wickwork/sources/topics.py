"""Topics of framed records, backed by a Kafka broker or a directory that emulates one.

Both are read as streams of ``(topic, partition_no, log_offset, appended_at, msg_key, msg_value)``
and publish streams of ``(message_id, received_at, msg_key, msg_value)``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wickwork import schemas
from wickwork.functions.clock import from_instant
from wickwork.sources.files import Location
from wickwork.sources.tables import ParquetTable

StartingOffsets = Literal["earliest", "latest"]

# Producer settings: acks from all in-sync replicas, with small compressed batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.compression.type": "lz4",
    "kafka.linger.ms": "20",
    "kafka.batch.size": "16384",
}


@dataclass(frozen=True)
class Subscription:
    """Consumer settings: the starting offsets for the first run and the maximum batch size."""

    starting_point: StartingOffsets = "earliest"
    max_records_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.starting_point not in ("earliest", "latest"):
            raise ValueError(
                f"start at 'earliest' or 'latest', not {self.starting_point!r}"
            )


class Topic(Protocol):
    def create(self) -> object:
        """Ensure the topic is ready for use, or raise. Idempotent."""

    def read_stream(self, subscription: Subscription, state_dir: Location) -> DataFrame:
        """Read the records as a stream. ``state_dir`` persists consumer state between runs."""

    def publish(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends ``records`` to the topic."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. The session requires the Spark Kafka connector.

    Offsets that the broker no longer retains are skipped. Publishing is at-least-once.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, subscription: Subscription) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": subscription.starting_point,
            "failOnDataLoss": "false",
        }
        if subscription.max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(subscription.max_records_per_batch)
        return options | dict(self.options)

    def sink_options(self) -> dict[str, str]:
        connection_options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
        }
        return connection_options | PRODUCER_OPTIONS | dict(self.options)

    def create(self) -> Self:
        """Check that the topic is readable. Creating it is left to the broker's administrators."""
        options = self.source_options(Subscription())
        self.spark.read.format("kafka").options(**options).load().isEmpty()
        return self

    def read_stream(self, subscription: Subscription, state_dir: Location) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(subscription)
        )
        return from_kafka_columns(reader.load())

    def publish(self, records: DataFrame) -> DataStreamWriter:
        kafka_records = records.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        return kafka_records.writeStream.format("kafka").options(**self.sink_options())


def from_kafka_columns(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("log_offset"),
        from_instant("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files of at most ``segment_records`` records each.

    Published records use ``message_id`` as the offset and ``received_at`` as the append time.
    Publishing is exactly-once.
    """

    location: Location
    name: str = "trades"
    partitions: int = 2
    segment_records: int = 1_000_000

    @property
    def _table(self) -> ParquetTable:
        return ParquetTable(self.location)

    def create(self) -> Self:
        self._table.create(schemas.TRADE_FRAMES)
        return self

    def read(self) -> DataFrame:
        return self._table.read()

    def append(self, frames: DataFrame) -> Self:
        """Append records captured from another topic, preserving their offsets and timestamps."""
        self.create()
        writer = frames.write.mode("append").option(
            "maxRecordsPerFile", self.segment_records
        )
        writer.parquet(self.location.path)
        return self

    def read_stream(self, subscription: Subscription, state_dir: Location) -> DataFrame:
        max_records = subscription.max_records_per_batch
        if max_records and max_records < self.segment_records:
            raise ValueError(
                f"a batch takes whole segments of {self.segment_records} records"
            )
        records = self._table.read_stream(
            max_records and max_records // self.segment_records
        )
        if subscription.starting_point == "earliest":
            return records
        end_offsets = ParquetTable(state_dir / "starting_offsets")
        if not end_offsets.exists():
            by_partition = self.read().groupBy("topic", "partition_no")
            end_offsets.overwrite(
                by_partition.agg(F.max("log_offset").alias("end_offset"))
            )
        is_new = F.col("end_offset").isNull() | (
            F.col("log_offset") > F.col("end_offset")
        )
        joined = records.join(end_offsets.read(), ["topic", "partition_no"], "left")
        return joined.filter(is_new).drop("end_offset")

    def publish(self, records: DataFrame) -> DataStreamWriter:
        frames = records.select(
            F.lit(self.name).alias("topic"),
            F.pmod(F.hash("msg_key"), F.lit(self.partitions)).alias("partition_no"),
            F.col("message_id").alias("log_offset"),
            F.col("received_at").alias("appended_at"),
            "msg_key",
            "msg_value",
        )
        return self._table.append_stream(frames).option(
            "maxRecordsPerFile", self.segment_records
        )
