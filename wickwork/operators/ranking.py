"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.session import materialize

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_MAX_ROWS_PER_PARTITION = 1 << 33


def with_rank(
    df: DataFrame, order_cols: Sequence[Column], output_col: str = "rank_no"
) -> DataFrame:
    """Add a 1-based global rank ordered by ``order_cols``, which must not produce ties.

    Rows are range-partitioned, sorted and materialized with their index within the partition, so
    task retries cannot renumber them. Only the partition row counts are collected to the driver.
    """
    indexed = materialize(
        df.orderBy(*order_cols).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id() % _MAX_ROWS_PER_PARTITION,
            }
        ),
        "ranking",
    )
    partition_sizes = dict(indexed.groupBy("_partition").count().collect())
    ordered_sizes = [
        partition_sizes.get(partition, 0)
        for partition in range(max(partition_sizes, default=0))
    ]
    first_ranks = F.lit(list(accumulate(ordered_sizes, initial=1)))
    rank = F.get(first_ranks, F.col("_partition")) + F.col("_place")
    return indexed.withColumn(output_col, rank).drop("_partition", "_place")
