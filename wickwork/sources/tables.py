"""Parquet tables with overwrite, append, and upsert into daily partitions."""

import json
import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wickwork import schemas
from wickwork.functions.clock import DAY
from wickwork.operators.joins import broadcast_if_small
from wickwork.operators.rows import create_empty_df, union_by_name
from wickwork.session import (
    cached,
    is_local_mode,
    settings,
    get_shuffle_partitions,
    run_concurrently,
)
from wickwork.sources.files import Location
from wickwork.sources.names import publish_table

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SCHEMA_FILE = "_schema.json"
_READY_FILE = "_ready"
# If a streaming sink's metadata log is present, Spark reads only the files listed in it.
_STREAM_METADATA_DIR = "_spark_metadata"
# Each file has a fixed creation cost, so keep writes parallel even when there are few rows.
_PARALLEL_WRITE_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# In local mode, starting a parallel listing job takes longer than listing on the driver.
_DRIVER_LISTING_CONFIG = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"
}
_SLICES_PER_TASK = 4
_CODEC_CONF = "spark.sql.parquet.compression.codec"

Day = date | None


def on_days(days: Collection[Day], column: str = "trade_date") -> Column:
    """Build a predicate matching timestamps on the given days. A None day matches nulls."""
    non_null_days = {day for day in days if day}
    range_starts = sorted(
        day for day in non_null_days if day - DAY not in non_null_days
    )
    range_ends = sorted(day for day in non_null_days if day + DAY not in non_null_days)
    range_predicates = [
        f"date({column}) >= DATE '{start}' AND date({column}) <= DATE '{end}'"
        for start, end in zip(range_starts, range_ends)
    ]
    return F.expr(
        " OR ".join(
            [*range_predicates, f"{column} IS NULL" if None in days else "false"]
        )
    )


def collect_distinct_days(rows: DataFrame, column: str = "trade_date") -> set[Day]:
    """Collect the distinct days in ``rows``. The result is bounded by date range, not row count."""
    return {row[0] for row in rows.selectExpr(f"date({column})").distinct().collect()}


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet directory with a stored schema, so it preserves column order and can be empty.

    If ``catalog_name`` is set, every batch write also refreshes that catalog entry for SQL readers.
    """

    location: Location
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    catalog_name: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def exists(self) -> bool:
        return (self.location / _SCHEMA_FILE).read_text() is not None

    def schema(self) -> StructType:
        schema_json = (self.location / _SCHEMA_FILE).read_text()
        if schema_json is None:
            raise FileNotFoundError(f"there is no table at {self.location.path}")
        return StructType.fromJson(json.loads(schema_json))

    def create(self, schema: StructType) -> Self:
        """Create the table if it does not exist. Raise if it exists with a different schema."""
        if not self.exists():
            self._declare(schema)
        elif (existing_schema := self.schema().simpleString()) != schema.simpleString():
            raise ValueError(
                f"the table at {self.location.path} is {existing_schema}, not {schema.simpleString()}"
            )
        return self

    def read(self) -> DataFrame:
        return self._scan([self.location])

    def read_folders(self, names: Collection[str]) -> DataFrame:
        """Read the given partition directories without listing the others."""
        if not names:
            return create_empty_df(self.spark, self.schema())
        return self._scan(
            [self.location / name for name in names], basePath=self.location.path
        )

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        schema = self.schema()
        reader = self.spark.readStream.schema(schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(self.location.path).select(schema.names)

    def publish(self, *, is_new: bool = False) -> Self:
        if name := self.catalog_name:
            publish_table(name, self.location, self.schema(), self.partition_by, is_new)
        return self

    def overwrite(self, rows: DataFrame, *, laid_out: bool = False) -> Self:
        """Overwrite the whole table. :meth:`exists` is false until the write has finished."""
        rows = rows if laid_out else self._lay_out(rows)
        self._write(rows, "overwrite", partitionOverwriteMode="static")
        self._declare(rows.schema)
        return self.publish(is_new=True)

    def append(self, rows: DataFrame, *, laid_out: bool = False) -> Self:
        """Append ``rows``. Set ``laid_out`` if they are already partitioned for writing."""
        if (self.location / _STREAM_METADATA_DIR).exists():
            raise ValueError(
                f"only its stream can add rows to the table at {self.location.path}"
            )
        self.create(rows.schema)._write(
            rows if laid_out else self._lay_out(rows), "append"
        )
        return self.publish()

    def append_stream(self, rows: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row exactly once."""
        self.create(rows.schema)
        if (
            not (self.location / _STREAM_METADATA_DIR).exists()
            and self.read().inputFiles()
        ):
            raise ValueError(
                f"a stream would hide the rows of the table at {self.location.path}"
            )
        writer = rows.writeStream.format("parquet").outputMode("append")
        return writer.partitionBy(*self.partition_by).option("path", self.location.path)

    def replace_partitions(self, rows: DataFrame, *, laid_out: bool = False) -> Self:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self.create(rows.schema)
        rows = rows if laid_out else self._lay_out(rows)
        self._write(rows, "overwrite", partitionOverwriteMode="dynamic")
        return self.publish()

    def _scan(self, folders: Sequence[Location], **options: str) -> DataFrame:
        schema = self.schema()
        reader = self.spark.read.schema(schema).options(**options)
        with settings(
            self.spark, _DRIVER_LISTING_CONFIG if is_local_mode(self.spark) else {}
        ):
            return reader.parquet(*[folder.path for folder in folders]).select(
                schema.names
            )

    def _declare(self, schema: StructType) -> None:
        (self.location / _SCHEMA_FILE).write_text(schema.json())

    def _lay_out(self, rows: DataFrame) -> DataFrame:
        """Rebalance so small partitions produce few files and large ones are split across tasks."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _file_options(self, rows: DataFrame) -> dict[str, str]:
        return {}

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        options |= self._file_options(rows)
        writer = (
            rows.write.partitionBy(*self.partition_by).mode(mode).options(**options)
        )
        with settings(self.spark, _PARALLEL_WRITE_CONFIG if self.partition_by else {}):
            writer.parquet(self.location.path)


@dataclass(frozen=True)
class DailyTable(ParquetTable):
    """A table partitioned by ``trade_date``, with rows identified by ``key``.

    ``trade_date`` is a midnight timestamp in the rows and a date in the partition paths.
    """

    partition_by: Sequence[str] = ("trade_date",)
    key: Sequence[str] = ()

    def create(self, schema: StructType) -> Self:
        return super().create(self._as_read(schema))

    def days(self) -> set[Day]:
        """Return the days that have a partition, using only the directory names."""
        values = [name.partition("=")[2] for name in self.location.folders()]
        return {
            None if value == NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def day_sizes(self) -> dict[Day, int]:
        """Return the size in bytes of each daily partition."""
        days = list(self.days())
        return dict(
            zip(
                days,
                run_concurrently(self.spark, Location.size, map(self.folder_of, days)),
            )
        )

    def partitions(self, day: Day) -> list[tuple]:
        """Return the ``partition_by`` values of each leaf partition of an existing day."""
        return [(day,)]

    def folder_of(self, *values: object) -> Location:
        return self.location / self._folder(*values)

    def in_folders(self, rows: DataFrame, days: Collection[Day]) -> DataFrame:
        """Return ``rows`` with all partition columns, following the existing layout of ``days``."""
        return rows

    def read_days(self, days: Collection[Day]) -> DataFrame:
        return self.read_folders([self._folder(day) for day in self.days() & set(days)])

    def merge(self, rows: DataFrame, days: Collection[Day]) -> Self:
        """Upsert ``rows`` by key. All rows must fall on ``days``; other days are unchanged."""
        if self.recover().days().isdisjoint(days):
            return self.replace_partitions(rows)
        return self._merge_with_stored(rows, days)

    def rewrite(
        self,
        rows: DataFrame,
        validate: Callable[[DataFrame], None] = lambda staged: None,
    ) -> Self:
        """Overwrite days with pre-partitioned ``rows`` derived from those same days.

        The rows are fully staged and passed to ``validate`` before any existing file is modified.
        If the overwrite is interrupted, the next write to the table completes it first.
        """
        validate(self.recover()._stage.overwrite(rows, laid_out=True).read())
        (self._stage.location / _READY_FILE).write_text("ready")
        return self.recover()

    def recover(self) -> Self:
        """Commit any partitions staged by :meth:`rewrite`, then truncate the staging table."""
        staging_table = self._stage
        if (staging_table.location / _READY_FILE).read_text():
            rows = _cast_trade_date(staging_table.read())
            super()._write(rows, "overwrite", partitionOverwriteMode="dynamic")
            _truncate_staging_table(staging_table)
            self.publish()
        return self

    def rebuild_days(self, rows: DataFrame, days: Collection[Day]) -> Self:
        """Replace the entire contents of ``days`` with ``rows``, regardless of their prior state."""
        existing_days = self.recover().days() & set(days)
        rows = _cast_trade_date(self.in_folders(rows, existing_days))
        self.replace_partitions(rows)
        written_partitions = (
            rows.select(*self.partition_by).distinct().collect()
            if existing_days
            else []
        )
        stale_partitions = set().union(*map(self.partitions, existing_days)) - set(
            map(tuple, written_partitions)
        )
        for values in stale_partitions:
            empty_df = rows.drop(*self.partition_by).limit(0)
            empty_df.write.mode("overwrite").parquet(self.folder_of(*values).path)
        return self.publish() if stale_partitions else self

    @property
    def _stage(self) -> "DailyTable":
        parent, _, name = self.location.path.rstrip("/").rpartition("/")
        return DailyTable(Location(self.spark, f"{parent or '.'}/_staged/{name}"))

    def _merge_with_stored(self, rows: DataFrame, days: Collection[Day]) -> Self:
        merged = self._merged(rows, self.read_days(days), len(days))
        return self.rewrite(self.in_folders(merged, days))

    def _merged(
        self,
        rows: DataFrame,
        existing_rows: DataFrame,
        day_count: int,
        prefer: Sequence[Column] = (),
    ) -> DataFrame:
        """Deduplicate new and existing rows by key and partition them for writing, in one shuffle.

        Each day is hashed into just enough slices to keep all tasks busy.
        """
        combined = union_by_name(
            [rows.withColumn("_is_new", F.lit(True)), existing_rows]
        )
        sort_columns = list(dict.fromkeys([*self.sort_by, *self.key]))
        slices_per_day = math.ceil(
            _SLICES_PER_TASK * get_shuffle_partitions(self.spark) / day_count
        )
        key_window = Window.partitionBy("trade_date", *sort_columns, "_slice")
        is_superseded = F.lag(F.lit(True)).over(
            key_window.orderBy(*prefer, F.desc_nulls_last("_is_new"))
        )
        return (
            _cast_trade_date(combined)
            .withColumn(
                "_slice", F.expr(f"pmod(xxhash64({sort_columns[0]}), {slices_per_day})")
            )
            .repartition("trade_date", "_slice")
            .withColumn("_has_better", is_superseded)
            .filter("_has_better IS NULL")
            .select(rows.columns)
        )

    def _folder(self, *values: object) -> str:
        path_values = (NULL_PARTITION if value is None else value for value in values)
        return "/".join(
            f"{name}={path_value}"
            for name, path_value in zip(self.partition_by, path_values)
        )

    def _as_read(self, schema: StructType) -> StructType:
        column_types = {
            c.name: c.dataType for c in schema if c.name not in self.partition_by[1:]
        }
        return schemas.struct(**column_types | {"trade_date": schemas.TIMESTAMP})

    def _declare(self, schema: StructType) -> None:
        super()._declare(self._as_read(schema))

    def _lay_out(self, rows: DataFrame) -> DataFrame:
        has_partition_columns = set(self.partition_by) <= set(rows.columns)
        return super()._lay_out(
            rows if has_partition_columns else self.in_folders(rows, ())
        )

    def _file_options(self, rows: DataFrame) -> dict[str, str]:
        """Default to Zstandard compression and disable dictionary encoding for doubles.

        Zstandard nearly halves hexadecimal keys and compresses prices best without a dictionary.
        """
        double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false" for name in double_columns
        }
        return encoding_options | {
            "compression": self.spark.conf.get(_CODEC_CONF, "zstd")
        }

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        self.recover()
        super()._write(_cast_trade_date(rows), mode, **options)


@dataclass(frozen=True)
class MinuteTable(DailyTable):
    """A daily table of minute-level rows, timestamped by ``time``, with partial-day upserts.

    Each day starts as a single partition, ``from_hour=0``. An upsert from a given hour splits its
    latest day at that hour, so later upserts do not rewrite the earlier hours.
    """

    partition_by: Sequence[str] = ("trade_date", "from_hour")
    time: str = "window_start"

    def partitions(self, day: Day) -> list[tuple]:
        return [
            (day, int(name.partition("=")[2])) for name in self.folder_of(day).folders()
        ]

    def in_folders(self, rows: DataFrame, days: Collection[Day]) -> DataFrame:
        return self._with_from_hour(
            rows, [partition for day in days for partition in self.partitions(day)]
        )

    def merge_from(
        self,
        rows: DataFrame,
        start_hours: Mapping[Day, int],
        prefer: Sequence[Column] = (),
    ) -> Self:
        """Like :meth:`merge`, for ``rows`` at or after their day's hour in ``start_hours``.

        If ``prefer`` is given, the first row per key in that order is kept, existing or new.
        """
        if self.recover().days().isdisjoint(start_hours):
            return self.replace_partitions(rows)
        partitions, affected_folders = [], []
        for day, hour in start_hours.items():
            day_partitions = self.partitions(day)
            first_affected_hour = max(
                (start for _, start in day_partitions if start <= hour), default=0
            )
            partitions += day_partitions
            affected_folders += [
                self._folder(day, start)
                for _, start in day_partitions
                if start >= first_affected_hour
            ]
        existing_rows = self.read_folders(affected_folders)
        day = max(filter(None, start_hours), default=None)
        if (hour := start_hours[day]) and (day, hour) not in partitions:
            if not existing_rows.filter(
                on_days([day]) & (F.hour(self.time) < hour)
            ).isEmpty():
                partitions.append((day, hour))
        merged = self._merged(rows, existing_rows, len(start_hours), prefer)
        return self.rewrite(self._with_from_hour(merged, partitions))

    def _with_from_hour(
        self, rows: DataFrame, partitions: Collection[tuple]
    ) -> DataFrame:
        """Add ``from_hour``: the day's latest partition start at or before each row's hour."""

        def when_at_or_after(hour: int) -> Column:
            split_days = [day for day, start in partitions if start == hour]
            return F.when(on_days(split_days) & (F.hour(self.time) >= hour), hour)

        split_hours = sorted({start for _, start in partitions} - {0}, reverse=True)
        return rows.withColumn(
            "from_hour", F.coalesce(*map(when_at_or_after, split_hours), F.lit(0))
        )


@dataclass(frozen=True)
class SeriesTable(MinuteTable):
    """A minute table whose ``key`` identifies a ``symbol`` and a whole minute.

    These are the largest tables, so rows are written without repartitioning. Input should have
    each symbol-day in one task and each day in few tasks, as produced by ``DayPartitioner``.
    """

    def recover(self) -> Self:
        """Commit any staged rewrite and restore retained rows lost by an interrupted merge."""
        super().recover()
        retained_table = self._kept
        if (retained_table.location / _READY_FILE).read_text():
            existing_rows = self.create(retained_table.schema()).read_days(
                retained_table.days()
            )
            self._write_with_kept(
                retained_table.read().join(existing_rows, list(self.key), "anti"),
                "append",
            )
        return self

    @property
    def _kept(self) -> DailyTable:
        return DailyTable(Location(self.spark, f"{self._stage.location.path}.kept"))

    def _merge_with_stored(self, rows: DataFrame, days: Collection[Day]) -> Self:
        """Upsert ``rows``, matching contiguous minutes by time range to avoid a shuffle.

        Only the retained existing rows are staged, so ``rows`` are written once. They are read
        twice and should be cached.
        """
        with cached(self._spans(rows)) as time_ranges:
            if not time_ranges.filter("is_unbroken IS NOT TRUE").isEmpty():
                return super()._merge_with_stored(rows, days)
            replaced_ranges = broadcast_if_small(time_ranges)
            in_range = F.expr(
                "trade_date <=> span_date AND symbol <=> span_symbol"
                f" AND {self.time} BETWEEN span_start AND span_end"
            )
            if retained_days := collect_distinct_days(
                self.read_days(days).join(replaced_ranges, in_range, "anti")
            ):
                retained_rows = self.read_days(retained_days).join(
                    replaced_ranges, in_range, "anti"
                )
                self._kept.overwrite(
                    self.in_folders(retained_rows, retained_days), laid_out=True
                )
        rows = self.in_folders(rows, days)
        if not retained_days:
            return self.replace_partitions(rows)
        (self._kept.location / _READY_FILE).write_text("ready")
        self._write_with_kept(union_by_name([rows, self._kept.read()]), "overwrite")
        return self

    def _spans(self, rows: DataFrame) -> DataFrame:
        """Return each symbol-day's time range; ``is_unbroken`` means no gaps or duplicates."""
        time_col = self.time
        minute_of_day = f"IF(extract(SECOND FROM {time_col}) = 0, hour({time_col}) * 60 + minute({time_col}), NULL)"
        has_no_duplicates = (
            f"bitmap_count(bitmap_construct_agg({minute_of_day})) = count(*)"
        )
        has_no_gaps = (
            f"max({time_col}) - min({time_col}) = (count(*) - 1) * INTERVAL 1 MINUTE"
        )
        group_keys = F.col("trade_date").alias("span_date"), F.col("symbol").alias(
            "span_symbol"
        )
        return rows.groupBy(*group_keys).agg(
            F.min(time_col).alias("span_start"),
            F.max(time_col).alias("span_end"),
            F.expr(f"{has_no_duplicates} AND {has_no_gaps} AS is_unbroken"),
        )

    def _write_with_kept(self, rows: DataFrame, mode: str) -> None:
        """Write without the usual recovery, which would clear the staged retained rows too early."""
        ParquetTable._write(
            self, _cast_trade_date(rows), mode, partitionOverwriteMode="dynamic"
        )
        _truncate_staging_table(self._kept)
        self.publish()

    def _lay_out(self, rows: DataFrame) -> DataFrame:
        return rows if "from_hour" in rows.columns else self.in_folders(rows, ())


def _truncate_staging_table(table: DailyTable) -> None:
    (table.location / _READY_FILE).write_text("")
    table.overwrite(create_empty_df(table.spark, table.schema()), laid_out=True)


def _cast_trade_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("trade_date", F.expr("date(trade_date)"))
