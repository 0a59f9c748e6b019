"""Gap-fill sparse one-minute candles into continuous series, partitioned by symbol and day.

Only the sparse candles are shuffled, along with one opening row per symbol and day that holds
the close carried forward from earlier days. No group holds more than about a day of data.

The output is run-length encoded: each row is a *run* of minutes from ``window_start`` through
``last_minute``. Gaps are expanded only as far as sliding window results can differ, so window
cost scales with trading activity. :func:`explode_runs` generates the remaining minutes last.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.clock import (
    DAY,
    MINUTE,
    column,
    truncate_to_day,
    explode_time_sequence,
    interval,
    with_floor,
)
from wickwork.operators.chunks import Chunking
from wickwork.operators.joins import prefilter
from wickwork.operators.rows import evaluate_once, union_by_name
from wickwork.session import get_shuffle_partitions

SYMBOL_DAY_CHUNKING = Chunking(keys=["symbol"], time="window_start", chunk="trade_date")
PRICE_COLUMNS = ("open_price", "highest_price", "lowest_price", "close_price")

# Target number of minute rows per task, which are sorted in memory on write.
_MINUTES_PER_TASK = 500_000
_SLICES_PER_TASK = 4


def filter_aligned_candles(candles: DataFrame) -> DataFrame:
    """Keep candles that have a non-null symbol and start on a minute boundary."""
    return candles.filter(
        "symbol IS NOT NULL AND extract(SECOND FROM window_start) = 0"
    )


def summarise_days(
    candles: DataFrame, chunking: Chunking, *extra_aggs: Column
) -> DataFrame:
    """Aggregate candles per symbol and day into the values needed to gap-fill later days.

    Each day starts at the beginning of its chunk's lookback margin, before midnight.
    """
    day = truncate_to_day(f"window_start + {interval(chunking.before)}")
    return candles.groupBy(day.alias("trade_date"), "symbol").agg(
        F.expr("min(window_start) AS first_minute"),
        F.expr("max(window_start) AS last_real_minute"),
        F.expr(
            "max_by(close_price, nvl2(close_price, window_start, NULL)) AS last_close"
        ),
        F.expr("max(end_time) AS end_time"),
        *extra_aggs,
    )


def get_series_end(candles: DataFrame) -> DataFrame:
    """Return the final minute of all series: the open minute after the latest candle, if any."""
    max_end_time = candles.selectExpr("max(end_time) AS series_end")
    return with_floor(max_end_time, "series_end", "series_end", MINUTE)


def compute_day_openings(
    summaries: DataFrame, series_end: Column, chunking: Chunking
) -> DataFrame:
    """Return the minute range and previous close for each symbol and day through ``series_end``."""
    over_clause = "OVER (PARTITION BY symbol ORDER BY trade_date)"
    history = summaries.select(
        "symbol",
        "first_minute",
        series_end.alias("series_end"),
        F.expr("trade_date AS summarised_day"),
        F.expr(f"min(first_minute) {over_clause} AS series_start"),
        F.expr(f"last(last_close, true) {over_clause} AS last_close"),
        F.expr(f"lead(trade_date) {over_clause} AS next_day"),
    )
    # Each summary generates opening rows for the following days, through the next summary's day.
    # A symbol's first summary also generates one for its own day.
    day_after = f"summarised_day + {interval(DAY)}"
    first_day = truncate_to_day(
        f"IF(first_minute = series_start, series_start, {day_after})"
    )
    last_day = "IF(series_start <= series_end, least(next_day, series_end), NULL)"
    end_offset = interval(DAY - MINUTE + chunking.after)
    return history.withColumn(
        "trade_date", explode_time_sequence(DAY, first_day, last_day)
    ).selectExpr(
        "symbol",
        "trade_date",
        f"greatest(series_start, trade_date - {interval(chunking.before)}) AS window_start",
        f"least(series_end, trade_date + {end_offset}) AS chunk_end",
        "IF(trade_date > summarised_day, last_close, NULL) AS close_price",
    )


def explode_runs(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per minute."""
    return runs.withColumn(
        "window_start", explode_time_sequence(MINUTE, "window_start", "last_minute")
    )


@dataclass(frozen=True)
class DayPartitioner:
    """Partitions symbol-days to suit both window functions and date-partitioned writes.

    Each day is hashed by symbol into ``per_day`` slices, each of which is written as one file.
    """

    tasks: int
    per_day: int

    @classmethod
    def fitting(cls, symbol_days: DataFrame) -> Self:
        """Scale the task count to the data volume, with just enough slices to keep tasks busy."""
        num_symbol_days, num_days = symbol_days.selectExpr(
            "count(*)", "count(DISTINCT trade_date)"
        ).first()
        min_tasks = math.ceil(num_symbol_days * (DAY // MINUTE) / _MINUTES_PER_TASK)
        num_tasks = max(min_tasks, get_shuffle_partitions(symbol_days.sparkSession))
        return cls(
            num_tasks, math.ceil(_SLICES_PER_TASK * num_tasks / max(num_days, 1))
        )

    def deal(self, df: DataFrame) -> DataFrame:
        sliced = df.withColumn(
            "_slice", F.expr(f"pmod(xxhash64(symbol), {self.per_day})")
        )
        return sliced.repartition(self.tasks, "trade_date", "_slice")

    @staticmethod
    def within(chunking: Chunking) -> Chunking:
        """Add ``_slice`` to the chunking keys so that windows need no further shuffle."""
        return replace(chunking, keys=[*chunking.keys, "_slice"])


@dataclass(frozen=True)
class MinuteGrid:
    """A lazy plan for the gap-filled one-minute series of all symbols.

    Covers the symbol-days present in ``openings``. Filtering on ``trade_date`` prunes the other
    days before they are computed. If ``is_partial`` is set, candles for other symbol-days are
    dropped before the shuffle.
    """

    candles: DataFrame
    openings: DataFrame
    chunking: Chunking
    slices: DayPartitioner | None = None
    is_partial: bool = False

    @classmethod
    def of(cls, candles: DataFrame, chunking: Chunking = SYMBOL_DAY_CHUNKING) -> Self:
        """Build the full grid from ``candles``.

        Candles must pass :func:`filter_aligned_candles` and be unique per symbol and minute.
        """
        series_end = get_series_end(candles).scalar()
        return cls(
            candles,
            compute_day_openings(
                summarise_days(candles, chunking), series_end, chunking
            ),
            chunking,
        )

    @cached_property
    def end(self) -> Column:
        """The last minute of a grid that covers the whole series."""
        return get_series_end(self.candles).scalar()

    def since(self, start_time: Column) -> Self:
        """Restrict the grid to the day of ``start_time`` and later.

        The last day, which contains every symbol, is always included.
        """
        first_day = truncate_to_day(F.least(start_time, self.end))
        # The openings already scan all candles; predicate pushdown would only cause a second scan.
        is_recent = column("window_start") >= first_day - self.chunking.before
        return replace(
            self,
            candles=evaluate_once(self.candles, "recent", is_recent)
            .filter("recent")
            .drop("recent"),
            openings=self.openings.filter(column("trade_date") >= first_day),
        )

    def in_day_slices(self) -> Self:
        """Partition the grid so the same tasks compute and write it. Eagerly counts openings."""
        partitioner = DayPartitioner.fitting(self.openings)
        return replace(
            self, chunking=partitioner.within(self.chunking), slices=partitioner
        )

    def newest_minutes(self) -> DataFrame:
        """Return two rows per symbol: its latest candle minute and the gap-filled final minute."""
        minute_in_range = F.when(
            column("window_start") <= self.end, column("window_start")
        )
        traded = self.candles.select("symbol", minute_in_range.alias("traded"))
        latest = traded.groupBy("symbol").agg(F.max("traded").alias("traded")).dropna()
        return latest.withColumn("last", self.end).selectExpr(
            "symbol",
            "stack(2, traded, false, last, true) AS (window_start, is_gap_filled)",
        )

    def runs(self) -> DataFrame:
        """Return the runs for each day and its margins, forward-filling gaps with the last close.

        Windows over ``chunking.window()`` need no further shuffle. Row-based frames are exact
        within the lookback margin and, starting from a candle, within the lookahead margin.
        """
        max_expansion = interval(max(self.chunking.before, self.chunking.after, MINUTE))
        expansion_end = f"least(stretch_end, window_start + {max_expansion})"
        is_candle = "chunk_end IS NULL AND minute = window_start"

        def build_fill_expr(name: str, fill_value: str) -> str:
            return f"coalesce(IF({is_candle}, {name}, NULL), {fill_value}) AS {name}"

        return (
            self._stretches()
            .withColumn(
                "minute", explode_time_sequence(MINUTE, "window_start", expansion_end)
            )
            .selectExpr(
                *self.chunking.keys,
                "trade_date",
                "minute AS window_start",
                f"IF(minute = {expansion_end}, stretch_end, minute) AS last_minute",
                f"NOT ({is_candle}) AS is_gap_filled",
                *[
                    build_fill_expr(price_col, "carried_close")
                    for price_col in PRICE_COLUMNS
                ],
                build_fill_expr("trade_volume", "0D"),
                build_fill_expr("total_trades", "0L"),
            )
        )

    def _stretches(self) -> DataFrame:
        """Return openings and candles with ``stretch_end``, the minute before the next candle."""
        candles = self.chunking.spread(self.candles)
        if self.is_partial:
            candles = prefilter(candles, self.openings.select("symbol", "trade_date"))
        df = union_by_name([candles, self.openings])
        # Rows are exploded after this shuffle, so AQE must not coalesce it based on input size.
        if self.slices:
            df = self.slices.deal(df)
        else:
            df = df.repartition(
                get_shuffle_partitions(df.sparkSession), "trade_date", "symbol"
            )
        opening_first = F.asc_nulls_last("chunk_end")
        chunk_window = self.chunking.window().orderBy("window_start", opening_first)
        cumulative_window = chunk_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            df.withColumns(
                {
                    "carried_close": F.last("close_price", ignorenulls=True).over(
                        cumulative_window
                    ),
                    "day_end": F.max("chunk_end").over(cumulative_window),
                    "next_start": F.lead("window_start").over(chunk_window),
                }
            )
            .filter("day_end IS NOT NULL")
            .selectExpr(
                "*", "least(next_start - INTERVAL 1 MINUTE, day_end) AS stretch_end"
            )
        )
