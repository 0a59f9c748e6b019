"""The trade archive: individual trades in Parquet, partitioned by event date and symbol."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wickwork import schemas
from wickwork.functions.clock import timestamp_lit
from wickwork.sources.files import Location
from wickwork.sources.tables import NULL_PARTITION, ParquetTable

PARTITION_COLUMNS = ("event_date", "symbol")

_STORAGE_SCHEMA = schemas.extend_schema(
    schemas.TRADE_ARCHIVE, full_symbol=schemas.STRING
)
_MAX_PARTITION_SYMBOL_LENGTH = 50


def _is_valid_partition_value(symbol: Column) -> Column:
    has_valid_length = F.length(symbol).between(1, _MAX_PARTITION_SYMBOL_LENGTH)
    return has_valid_length & ~symbol.contains("\0") & (symbol != NULL_PARTITION)


def _to_partition_value(symbol: Column) -> Column:
    return F.when(_is_valid_partition_value(symbol), symbol).otherwise(F.md5(symbol))


def _to_storage_rows(trades: DataFrame) -> DataFrame:
    """Hash symbols that are invalid partition values, keeping the original in ``full_symbol``."""
    symbol = F.col("symbol")
    return trades.select(schemas.TRADE_ARCHIVE.names).withColumns(
        {
            "symbol": _to_partition_value(symbol),
            "full_symbol": F.when(~_is_valid_partition_value(symbol), symbol),
        }
    )


def to_archive_rows(trades: DataFrame) -> DataFrame:
    """Map decoded trades to the archive schema."""
    return trades.select(
        "symbol",
        "price",
        "quantity",
        F.col("event_time").alias("event_timestamp"),
        F.col("processing_time").alias("processing_timestamp"),
        F.col("event_time").cast("date").alias("event_date"),
    )


@dataclass(frozen=True)
class TradeArchive:
    """The trade archive table. ``only`` is an optional partition or file filter for all reads."""

    location: Location
    only: Column | None = None

    @property
    def table(self) -> ParquetTable:
        return ParquetTable(self.location, PARTITION_COLUMNS)

    def create(self) -> Self:
        self.table.create(_STORAGE_SCHEMA)
        return self

    def append(self, trades: DataFrame) -> Self:
        self.table.append(_to_storage_rows(trades))
        return self

    def append_stream(self, trades: DataFrame) -> DataStreamWriter:
        return self.table.append_stream(_to_storage_rows(trades))

    def read_stored(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read an inclusive date range in the storage schema, without restoring hashed symbols."""
        df = self.table.read()
        if self.only is not None:
            df = df.filter(self.only)
        if first_day:
            df = df.filter(F.col("event_date") >= timestamp_lit(first_day).cast("date"))
        if last_day:
            df = df.filter(F.col("event_date") <= timestamp_lit(last_day).cast("date"))
        return df

    def read(
        self,
        first_day: date | None = None,
        last_day: date | None = None,
        symbols: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the trades in an inclusive date range, scanning only the matching partitions."""
        df = self.read_stored(first_day, last_day)
        if symbols is not None:
            df = df.filter(
                F.col("symbol").isin([_to_partition_value(F.lit(s)) for s in symbols])
            )
        return df.withColumn("symbol", F.coalesce("full_symbol", "symbol")).drop(
            "full_symbol"
        )
