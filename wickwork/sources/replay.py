"""Split a captured table into simulated incremental loads to replay through a job."""

import math
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import timestamp_lit
from wickwork.sources.dataset import get_max_batch_bytes, read_table, get_table_location
from wickwork.sources.files import Location

MIN_LOADS = 2
_MIN_ROWS_PER_FILE = 25_000


def split_at_cutoffs(
    df: DataFrame, time_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``df`` before each cutoff. The last load has the rest, including null timestamps."""
    loads = []
    for cutoff in cutoffs:
        loads.append(df.filter(F.col(time_col) < timestamp_lit(cutoff)))
        df = df.filter(
            (F.col(time_col) >= timestamp_lit(cutoff)) | F.col(time_col).isNull()
        )
    return [*loads, df]


def split_round_robin(df: DataFrame, time_col: str, num_loads: int) -> list[DataFrame]:
    """Split ``df`` round-robin by minute into ``num_loads`` loads, so each covers most days."""
    return [
        df.filter(F.zeroifnull(F.minute(time_col)) % num_loads == i)
        for i in range(num_loads)
    ]


def replay(
    data_dir: str,
    table: str,
    time_col: str,
    work_dir: Location,
    consume: Callable[[DataFrame], None],
) -> None:
    """Replay a table as a stream in ``time_col`` order, with each load sized to fit a micro-batch.

    ``consume`` is called with the stream after each load and must return once it has processed
    all available data. Loads are written in a single pass without a shuffle. Rows with the same
    timestamp go in the same load.
    """
    spark = work_dir.spark
    df = read_table(spark, data_dir, table)
    size_bytes = get_table_location(spark, data_dir, table).size()
    num_loads = max(MIN_LOADS, math.ceil(size_bytes / get_max_batch_bytes(spark)))
    quantiles = [i / num_loads for i in range(1, num_loads)]
    cutoffs, num_rows = df.agg(
        F.percentile_approx(time_col, quantiles, 10 * num_loads), F.count("*")
    ).first()
    rows_per_core = num_rows // (num_loads * spark.sparkContext.defaultParallelism)

    staging_dir = work_dir / "waiting"
    input_dir = work_dir / "inbox"
    writer = df.withColumn(
        "load_no", _bucket_index(F.col(time_col), cutoffs or [])
    ).write
    writer = writer.option("maxRecordsPerFile", max(rows_per_core, _MIN_ROWS_PER_FILE))
    writer.partitionBy("load_no").parquet(staging_dir.path)
    stream_df = spark.readStream.schema(df.schema).parquet((input_dir / "*").path)
    for load_no in range(num_loads):
        if (load_dir := staging_dir / f"load_no={load_no}").exists():
            load_dir.move_into(input_dir)
        consume(stream_df)


def _bucket_index(
    timestamp: Column, cutoffs: Sequence[datetime], offset: int = 0
) -> Column:
    """Count the sorted ``cutoffs`` at or before ``timestamp`` using a binary search expression."""
    if not cutoffs:
        return F.lit(offset)
    mid = len(cutoffs) // 2
    left = _bucket_index(timestamp, cutoffs[:mid], offset)
    right = _bucket_index(timestamp, cutoffs[mid + 1 :], offset + mid + 1)
    return F.when(timestamp < timestamp_lit(cutoffs[mid]), left).otherwise(right)
