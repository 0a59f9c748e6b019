"""Builders for small synthetic test inputs."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickwork.functions.clock import EPOCH, MILLISECOND, MINUTE

START = datetime(2025, 3, 8)
MINUTES_PER_DAY = 24 * 60


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    return START + timedelta(minutes=minutes, seconds=seconds)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // MILLISECOND


def table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(table(schema, rows), schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns."""
    collected = [tuple(row) for row in df.select(*columns).collect()]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return collected if len(columns) > 1 else [row[0] for row in collected]


def make_candle(
    symbol: str | None, minute: float, close: float | None, **overrides: object
) -> dict:
    """Build a candle log row. ``updated_at`` defaults to the end of its one-minute window."""
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    window = {"window_start": at(minute), "window_end": at(minute) + MINUTE}
    totals = {"volume": 1.0, "num_trades": 1}
    metadata = {"batch_id": 1, "updated_at": window["window_end"]}
    return {"symbol": symbol} | window | prices | totals | metadata | overrides


def listing(symbol: str, **attributes: str | None) -> dict:
    return {
        "symbol_code": symbol,
        "base_asset_name": symbol.lower(),
        "sector": "All",
    } | attributes


def make_trade(
    symbol: str,
    event_time: datetime,
    price: float,
    delay: float = 0,
    quantity: float = 1,
) -> dict:
    """Build a trade archive row, ingested ``delay`` seconds after ``event_time``."""
    return {
        "symbol": symbol,
        "price": price,
        "quantity": quantity,
        "event_timestamp": event_time,
        "processing_timestamp": event_time + timedelta(seconds=delay),
        "event_date": event_time.date(),
    }


def payload(**changes: object) -> str:
    """Build the JSON payload of an exchange message. Keys set to ``...`` are omitted."""
    fields = {
        "e": "trade",
        "E": 1,
        "s": "AAA",
        "t": 7,
        "p": "10.5",
        "q": "2.0",
        "T": to_epoch_millis(START),
    }
    fields |= {"m": True, "M": True} | changes
    included_fields = {key: value for key, value in fields.items() if value is not ...}
    return json.dumps(included_fields, separators=(",", ":"))


def make_message(
    message_id: int, text: str | None, received_at: datetime = START, feed: str = "f"
) -> dict:
    return {
        "message_id": message_id,
        "feed": feed,
        "received_at": received_at,
        "payload": text,
    }


def make_topic_record(
    offset: int, value: bytes | None, appended_at: datetime = START, partition: int = 0
) -> dict:
    """Build a Kafka record for the trades topic."""
    position = {"topic": "trades", "partition_no": partition, "log_offset": offset}
    return position | {"appended_at": appended_at, "msg_value": value}


def sample(
    metric: str, ts: datetime, reading: float | None, site: str = "a", **labels: str
) -> dict:
    target = {
        "site": site,
        "job": "scrape",
        "instance": labels.pop("instance", "host-1"),
    }
    labels["metric"] = labels.pop("label_metric", None)
    return target | {"metric": metric, "labels": labels, "ts": ts, "reading": reading}
