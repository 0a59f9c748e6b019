"""Parsing captured exchange messages and decoding captured topic records."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.ingest import frames, messages
from wickwork.plans import inputs
from wickwork.session import new_scratch_dir
from wickwork.sources.dataset import read_table
from wickwork.sources.registry import list_schema_versions
from wickwork.sources.tables import ParquetTable


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid trade events from exchange messages into typed rows."""
    classified = messages.classify_messages(
        read_table(spark, data_dir, "trade_messages")
    )
    return messages.get_accepted_trades(classified)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected messages with the rejection reason and raw payload."""
    classified = messages.classify_messages(
        read_table(spark, data_dir, "trade_messages")
    )
    quarantine = ParquetTable(new_scratch_dir(spark, "rejected-messages"))
    return quarantine.overwrite(messages.get_rejected_messages(classified)).read()


def frame_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic records into trades using the latest registered schema."""
    schema = inputs.load_trade_schema(spark, data_dir)
    return frames.decode_frames(read_table(spark, data_dir, "trade_frames"), schema)


def frame_decode_by_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic records into trades using the schema referenced in each record's header."""
    versions = list_schema_versions(read_table(spark, data_dir, "schema_versions"))
    return frames.decode_frames_by_schema(
        read_table(spark, data_dir, "trade_frames"), versions
    )


def frame_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable records with their raw bytes and list them with rejection reasons."""
    schema = inputs.load_trade_schema(spark, data_dir)
    rejected = frames.get_rejected_frames(
        read_table(spark, data_dir, "trade_frames"), schema
    )
    quarantine = ParquetTable(new_scratch_dir(spark, "rejected-frames")).overwrite(
        rejected
    )
    return quarantine.read().drop("appended_at", "msg_key", "msg_value")
