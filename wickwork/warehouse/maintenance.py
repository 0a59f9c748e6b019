"""Weekly maintenance: compact small files in daily partitions and refresh column statistics.

Run it while nothing else writes to those partitions. If it detects a concurrent write, it aborts
before modifying any existing file.
"""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.operators.rows import union_by_name
from wickwork.session import run_concurrently
from wickwork.sources.candle_log import CandleLog
from wickwork.sources.tables import DailyTable, Day, ParquetTable, on_days
from wickwork.warehouse.models import Warehouse

TARGET_FILE_BYTES = 96 * 1024 * 1024
# 2**15 HyperLogLog registers estimate distinct counts with a standard error of 0.6 percent.
SKETCH_BITS = 15


class MaintenanceError(RuntimeError):
    """Raised when compacted files would not contain the same rows as the files they replace."""


def run_maintenance(warehouse: Warehouse, last_day: date = date.max) -> DataFrame:
    """Compact the signal mart and any file-based candle log, then store and return statistics."""
    log = warehouse.log
    mart = warehouse.table("technical_analysis")
    tables = [mart, log.table] if isinstance(log, CandleLog) else [mart]
    run_concurrently(
        warehouse.spark, lambda table: compact_table(table, last_day), tables
    )
    statistics = union_by_name(
        compute_column_statistics(table.read()).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, table in (("candles_log", log), ("technical_analysis", mart))
    )
    return (
        ParquetTable(warehouse.location / "column_statistics")
        .overwrite(statistics)
        .read()
    )


def compact_table(
    table: DailyTable,
    last_day: date = date.max,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the daily partitions through ``last_day`` whose data would fit in fewer files."""
    days = [day for day in table.recover().days() if day is None or day <= last_day]
    file_sizes_by_day = {day: _list_file_sizes(table, day) for day in days}
    target_file_counts = {}
    for day, partitions in file_sizes_by_day.items():
        max_partition_bytes = max(
            (sum(sizes.values()) for sizes in partitions), default=0
        )
        files_per_partition = math.ceil(max_partition_bytes / target_file_bytes)
        if files_per_partition * len(partitions) < sum(map(len, partitions)):
            target_file_counts[day] = files_per_partition
    if not target_file_counts:
        return
    source_df = table.read_days(target_file_counts)

    def verify(staged_df: DataFrame) -> None:
        if _count_rows_by_day(staged_df) != _count_rows_by_day(source_df):
            raise MaintenanceError(
                f"rows of {table.location.path} would be lost or repeated"
            )
        if any(
            _list_file_sizes(table, day) != file_sizes_by_day[day]
            for day in target_file_counts
        ):
            raise MaintenanceError(f"{table.location.path} was written to meanwhile")

    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    bucketed_df = table.in_folders(
        source_df.withColumn(
            "_file_no", F.pmod(position_hash, _lookup_by_day(target_file_counts))
        ),
        target_file_counts,
    )
    table.rewrite(
        bucketed_df.repartition(*table.partition_by, "_file_no").drop("_file_no"),
        verify,
    )


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and approximate distinct count in one pass."""

    def build_stats_struct(name: str) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.least(F.hll_sketch_estimate(sketch), F.count(name)).alias(
                "distinct_estimate"
            ),
        )

    column_stats = F.array(*map(build_stats_struct, df.columns))
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))


def _list_file_sizes(table: DailyTable, day: Day) -> list[dict[str, int]]:
    return [table.folder_of(*values).file_sizes() for values in table.partitions(day)]


def _count_rows_by_day(df: DataFrame) -> dict[Day, int]:
    return dict(df.groupBy(F.expr("date(trade_date)")).count().collect())


def _lookup_by_day(values_by_day: Mapping[Day, int]) -> Column:
    def day_has_value(value: int) -> Column:
        return on_days([day for day in values_by_day if values_by_day[day] == value])

    return F.coalesce(
        *(F.when(day_has_value(value), value) for value in set(values_by_day.values()))
    )
