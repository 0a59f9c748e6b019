"""Window calculations over series of any length, without processing a whole series in one task.

A window partitioned only by symbol sends that symbol's full history to one core. These operators
split each series into chunks, usually days, and process them independently:

* calculations with a bounded lookback or lookahead replicate rows from neighbouring chunks
  (:class:`Chunking`);
* calculations with an unbounded lookback use a one-row aggregate of all preceding chunks
  (:func:`running`).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickwork.functions.clock import (
    DAY,
    MINUTE,
    ZERO_DURATION,
    column,
    truncate_to_day,
    format_duration,
    explode_time_sequence,
)
from wickwork.operators.rows import union_by_name
from wickwork.session import get_shuffle_partitions


@dataclass(frozen=True)
class Chunking:
    """Splits each series, identified by ``keys``, into chunks whose start is in column ``chunk``.

    ``before`` and ``after`` are the lookback and lookahead margins included with each chunk.
    """

    keys: Sequence[str]
    time: str
    chunk: str = "chunk_start"
    length: timedelta = DAY
    before: timedelta = ZERO_DURATION
    after: timedelta = ZERO_DURATION

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row to its chunk and replicate it to every chunk whose margins cover it."""
        padded_window = F.window(
            self.time,
            windowDuration=format_duration(self.before + self.length + self.after),
            slideDuration=format_duration(self.length),
            startTime=format_duration(-self.before % self.length),
        )
        return df.withColumn(self.chunk, padded_window["start"] + self.before)

    def window(self) -> WindowSpec:
        return Window.partitionBy(self.chunk, *self.keys).orderBy(self.time)

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Drop the replicated margin rows, so that each row appears once."""
        df = df.filter(f"{self.time} >= {self.chunk}")
        if self.after:
            df = df.filter(column(self.time) < column(self.chunk) + self.length)
        return df


def fill_missing_minutes(
    df: DataFrame, series_bounds: DataFrame, day_chunking: Chunking
) -> DataFrame:
    """Split ``df`` into daily chunks and add a row of nulls for each missing minute.

    ``series_bounds`` has each series' ``first_minute`` and ``last_minute``, which must cover its
    rows. Only one placeholder per day is shuffled, then exploded within the window's partition.
    """
    day = column(day_chunking.chunk)
    partition_keys = [day_chunking.chunk, *day_chunking.keys]
    value_cols = [
        name
        for name in df.columns
        if name not in (*day_chunking.keys, day_chunking.time)
    ]
    placeholders = series_bounds.withColumn(
        day_chunking.chunk,
        explode_time_sequence(
            DAY, truncate_to_day("first_minute"), truncate_to_day("last_minute")
        ),
    ).select(
        *partition_keys,
        F.greatest("first_minute", day - day_chunking.before).alias(day_chunking.time),
        F.least("last_minute", day + (DAY - MINUTE + day_chunking.after)).alias(
            "last_minute"
        ),
    )
    return (
        union_by_name([day_chunking.spread(df), placeholders])
        .repartition(get_shuffle_partitions(df.sparkSession), *partition_keys)
        .withColumn(
            day_chunking.time,
            explode_time_sequence(
                MINUTE, day_chunking.time, f"coalesce(last_minute, {day_chunking.time})"
            ),
        )
        .groupBy(*partition_keys, day_chunking.time)
        .agg(*[F.expr(f"max({name}) AS {name}") for name in value_cols])
    )


class RunningAggregate(NamedTuple):
    """A cumulative aggregate: its input, per-chunk aggregate function and window function."""

    value: Column
    of_chunk: Callable[[str, str], Column]
    in_order: Callable[[str], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(column(value), lambda value_col, _: F.sum(value_col), F.sum)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(column(value), lambda value_col, _: F.max(value_col), F.max)


def running_last(value: Column | str) -> RunningAggregate:
    """Return an aggregate that forward-fills the latest non-null value."""
    return RunningAggregate(
        column(value),
        lambda value_col, order_col: F.expr(
            f"max_by({value_col}, nvl2({value_col}, {order_col}, NULL))"
        ),
        lambda value_col: F.last(value_col, ignorenulls=True),
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, RunningAggregate],
    *,
    chunk: Column | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add cumulative ``aggregates`` over all preceding rows of each series.

    ``order_col`` must be unique and non-null within a series. ``chunk`` must be non-decreasing in
    ``order_col`` and defaults to its day. The series-wide window processes only one row per chunk.
    """
    df = df.withColumns(
        {"_chunk": truncate_to_day(order_col) if chunk is None else chunk}
        | {name: agg.value for name, agg in aggregates.items()}
    )

    def accumulate(
        input_df: DataFrame, window: WindowSpec, frame_end: int
    ) -> DataFrame:
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return input_df.withColumns(
            {
                name: agg.in_order(name).over(cumulative_window)
                for name, agg in aggregates.items()
            }
        )

    chunk_summaries = df.groupBy("_chunk", *keys).agg(
        *[agg.of_chunk(name, order_col).alias(name) for name, agg in aggregates.items()]
    )
    carryover = accumulate(
        chunk_summaries, Window.partitionBy(*keys).orderBy("_chunk"), -1
    )
    # Carryover rows have a null sort key, so they sort first within their chunk.
    chunk_window = Window.partitionBy("_chunk", *keys).orderBy(
        F.asc_nulls_first(order_col)
    )
    return (
        accumulate(
            union_by_name([df, carryover]), chunk_window, 0 if include_current else -1
        )
        .filter(F.isnotnull(order_col))
        .drop("_chunk")
    )


def with_run_start(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    continues_run: Callable[[Callable[[str], Column]], Column],
) -> DataFrame:
    """Add ``run_start``, the first minute of each row's consecutive run (gaps and islands).

    A row continues a run if its series has a row one minute earlier and ``continues_run`` is true.
    ``continues_run`` receives a function that returns a column's value in that previous row.
    """
    chunking = Chunking(keys, time_col, before=MINUTE)

    def get_previous(name: str) -> Column:
        return F.lag(name).over(chunking.window())

    is_continuation = (
        get_previous(time_col) == F.col(time_col) - MINUTE
    ) & continues_run(get_previous)
    marked = chunking.spread(df).withColumn(
        "run_start", F.when(is_continuation, None).otherwise(F.col(time_col))
    )
    aggregates = {"run_start": running_max("run_start")}
    filled = running(
        chunking.own_rows(marked),
        keys,
        time_col,
        aggregates,
        chunk=F.col(chunking.chunk),
    )
    return filled.drop(chunking.chunk)
