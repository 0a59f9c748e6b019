"""The raw candle log: an append-only record of every candle version from the candle job."""

import math
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickwork import schemas
from wickwork.functions.clock import DAY, EPOCH, truncate_to_day, start_of_day, utc_now
from wickwork.sources.files import Location
from wickwork.sources.jdbc import JdbcTable
from wickwork.sources.tables import DailyTable, Day, on_days

_STORAGE_SCHEMA = schemas.extend_schema(
    schemas.CANDLES_LOG, trade_date=schemas.TIMESTAMP
)
_CANDLES_PER_TASK = 500_000
_ROWS_PER_EXTRA_FILE = 25_000
_JDBC_READ_PARTITIONS = 16
_QUOTED_START_COLUMN = '"window_start"'


class CandleStore(Protocol):
    """Interface for a candle log backed by files or a database table."""

    def create(self) -> Self: ...

    def append(self, df: DataFrame, *, laid_out: bool = False) -> Self:
        """Append rows. If ``laid_out`` is set, keep their partitioning and skip the shuffle."""

    def read(self) -> DataFrame: ...

    def read_days(self, days: Collection[Day]) -> DataFrame:
        """Read all versions of the candles whose windows start on ``days``."""

    def day_sizes(self) -> dict[Day, int]:
        """Return a size for each day that increases whenever a row is appended to that day."""


def to_log_rows(candles: DataFrame, batch_id: int) -> DataFrame:
    """Add the batch ID and write timestamp to candles and conform them to the log schema."""
    log_df = candles.withColumns({"batch_id": F.lit(batch_id), "updated_at": utc_now()})
    return log_df.to(schemas.CANDLES_LOG)


def append_batch(log: CandleStore, candles: DataFrame, batch_id: int) -> None:
    """Append a micro-batch of cached or materialized candles, coalesced based on row count.

    Stateful streams run without adaptive query execution, which would otherwise choose the
    partition count.
    """
    if num_partitions := math.ceil(candles.count() / _CANDLES_PER_TASK):
        log.append(
            to_log_rows(candles, batch_id).coalesce(num_partitions), laid_out=True
        )


def append_load(log: CandleStore, df: DataFrame) -> CandleStore:
    """Append rows read from files, shuffling only the late rows if the input order allows.

    When the input is in arrival order, each task's on-time rows span few days and can be written
    without a shuffle. If that would produce too many small files, the whole input is shuffled.
    """
    dated_df = df.withColumn("day", truncate_to_day("window_start"))
    is_on_time = F.col("day").eqNullSafe(truncate_to_day("updated_at"))
    on_time_df = dated_df.filter(is_on_time)
    late_df = dated_df.filter(~is_on_time)
    sizes_df = on_time_df.groupBy(F.spark_partition_id(), "day").agg(
        F.expr("count(*) AS row_count")
    )
    file_limit_expr = (
        f"count(day) <= count(DISTINCT day) + sum(row_count) / {_ROWS_PER_EXTRA_FILE}"
    )
    if not sizes_df.selectExpr(file_limit_expr).first()[0]:
        return log.append(df)
    return log.append(
        on_time_df.union(late_df.hint("rebalance", "day")).drop("day"), laid_out=True
    )


@dataclass(frozen=True)
class CandleLog:
    """A Parquet-backed candle log, partitioned by the date of ``window_start``.

    All versions of a candle share a partition, so each day can be rebuilt independently.
    """

    location: Location
    catalog_name: str | None = None

    @property
    def table(self) -> DailyTable:
        return DailyTable(self.location, catalog_name=self.catalog_name)

    def create(self) -> Self:
        self.table.create(_STORAGE_SCHEMA)
        return self

    def append(self, df: DataFrame, *, laid_out: bool = False) -> Self:
        dated_df = df.to(schemas.CANDLES_LOG).withColumn(
            "trade_date", truncate_to_day("window_start")
        )
        self.table.append(dated_df, laid_out=laid_out)
        return self

    def read(self) -> DataFrame:
        return self.table.read().drop("trade_date")

    def day_sizes(self) -> dict[Day, int]:
        return self.table.recover().day_sizes()

    def read_days(self, days: Collection[Day]) -> DataFrame:
        return self.table.read_days(days).drop("trade_date")

    def read_stream(self) -> DataFrame:
        return self.table.read_stream().drop("trade_date")


@dataclass(frozen=True)
class DatabaseLog(JdbcTable):
    """A JDBC-backed candle log. The table should have an index on ``window_start``.

    Reads are range-partitioned on that column, with the count set by the ``numPartitions`` option.
    """

    schema: StructType = field(default_factory=lambda: schemas.CANDLES_LOG)

    def read(self) -> DataFrame:
        sql = f"SELECT MIN({_QUOTED_START_COLUMN}) AS earliest, MAX({_QUOTED_START_COLUMN}) AS latest FROM {self.name}"
        earliest, latest = self.query(sql).first()
        return self._read_split(earliest or EPOCH, latest or EPOCH)

    def read_days(self, days: Collection[Day]) -> DataFrame:
        day_starts = [start_of_day(day) for day in days if day] or [EPOCH]
        df = self._read_split(min(day_starts), max(day_starts) + DAY)
        return df.filter(on_days(days, "window_start"))

    def day_sizes(self) -> dict[Day, int]:
        day = f"CAST({_QUOTED_START_COLUMN} AS DATE)"
        sql = f"SELECT {day} AS logged_on, COUNT(*) AS logged FROM {self.name} GROUP BY {day}"
        return {day: int(count) for day, count in self.query(sql).collect()}

    def _read_split(self, start: datetime, end: datetime) -> DataFrame:
        """Read all rows, splitting the time span into equal ranges. The outer two are unbounded."""
        num_ranges = int(self.options.get("numPartitions", _JDBC_READ_PARTITIONS))
        bounds = sorted(
            {start + (end - start) * i / num_ranges for i in range(1, num_ranges)}
        )
        if not bounds:
            return super().read()
        inner = [
            f"{_QUOTED_START_COLUMN} >= '{low}' AND {_QUOTED_START_COLUMN} < '{high}'"
            for low, high in pairwise(bounds)
        ]
        first = (
            f"{_QUOTED_START_COLUMN} < '{bounds[0]}' OR {_QUOTED_START_COLUMN} IS NULL"
        )
        last = f"{_QUOTED_START_COLUMN} >= '{bounds[-1]}'"
        return self.read_where([first, *inner, last])
