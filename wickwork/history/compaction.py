"""Compact the small files of a live archive into a few large files per day and symbol.

Output goes to a separate archive and the source is never modified. Each run overwrites whole
target partitions, so it is safe to retry after a failure at any point.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.joins import join_lookup
from wickwork.operators.rows import union_by_name
from wickwork.session import materialize
from wickwork.sources.archive import PARTITION_COLUMNS, TradeArchive

TARGET_FILE_BYTES = 256 * 1024 * 1024


class CompactionError(RuntimeError):
    """Raised when the compacted archive's row counts don't match the source."""


def compact(
    source: TradeArchive,
    target: TradeArchive,
    first_day: date | None = None,
    last_day: date | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> TradeArchive:
    """Compact a date range into ``target`` and validate the row count of every partition.

    Large partitions are salted across tasks to produce files of about ``file_bytes``. A partition
    never ends up with more files than it has in the source.
    """
    if source.location == target.location:
        raise ValueError("an archive can't be compacted into itself")
    source_df = source.read_stored(first_day, last_day)
    trades = source_df.selectExpr(
        "*", "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )
    partition_plan = materialize(_plan_partitions(trades, file_bytes), "compaction")
    row_hash = F.xxhash64("file_name", "row_index")
    large_partitions = partition_plan.filter("files > 1").select(
        *PARTITION_COLUMNS, "files"
    )
    repartitioned = (
        join_lookup(trades, large_partitions, PARTITION_COLUMNS)
        .select(*source_df.columns, F.pmod(row_hash, F.col("files")).alias("file_no"))
        .repartition(*PARTITION_COLUMNS, "file_no")
        .sortWithinPartitions(*PARTITION_COLUMNS, "event_timestamp")
    )
    target.table.replace_partitions(repartitioned.drop("file_no"), laid_out=True)
    _validate_row_counts(partition_plan, target.read_stored(first_day, last_day))
    return target


def _plan_partitions(trades: DataFrame, file_bytes: int) -> DataFrame:
    """Compute each partition's row count (``trades``) and target file count (``files``)."""
    return (
        trades.groupBy(*PARTITION_COLUMNS, "file_name", "file_size")
        .count()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.expr("sum(count) AS trades"),
            F.expr(f"least(count(*), ceil(sum(file_size) / {file_bytes})) AS files"),
        )
    )


def _validate_row_counts(partition_plan: DataFrame, target_df: DataFrame) -> None:
    counts = union_by_name(
        [partition_plan, target_df.selectExpr(*PARTITION_COLUMNS, "-1L AS trades")]
    )
    count_diffs = counts.groupBy(*PARTITION_COLUMNS).agg(
        F.expr("sum(trades) AS missing")
    )
    if mismatch := count_diffs.filter("missing != 0").first():
        raise CompactionError(
            f"{mismatch.symbol!r} on {mismatch.event_date} differs by {-mismatch.missing:+} trades"
        )
