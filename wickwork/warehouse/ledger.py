"""Change detection for the symbol-days affected by new rows in the candle log.

A day of a symbol's series depends only on its candles, including the lookback margin, and its
opening row, which holds the series bounds and the carried-forward close. The ledger stores one
summary row per symbol-day with a fingerprint of the candles, and the openings are derived from
those summaries. Comparing both with the previous run identifies the days to recompute.

A run processes the ledger only from the earliest day it can affect. Earlier days are compacted
into one summary per symbol, so the cost of a run does not grow with the history.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import DAY, HOUR, interval, timestamp_lit, shift_days
from wickwork.operators.gapfill import (
    MinuteGrid,
    compute_day_openings,
    summarise_days,
    get_series_end,
)
from wickwork.operators.rows import union_by_name
from wickwork.session import cached
from wickwork.sources.batch_state import BatchState, DailyState
from wickwork.sources.candle_log import CandleStore
from wickwork.sources.files import Location
from wickwork.sources.tables import Day, on_days
from wickwork.warehouse.bronze import staged_candles, with_candle_id
from wickwork.warehouse.silver import INDICATOR_DAYS, WARM_UP, grid_candles

_SUMMARY_TIME_EXPR = f"window_start + {interval(WARM_UP)}"
_OPENING_COLUMNS = ("window_start", "chunk_end", "close_price")
_SUMMARY_COLUMNS = (
    "trade_date",
    "symbol",
    "first_minute",
    "last_real_minute",
    "last_close",
    "end_time",
    "fingerprint",
    "margin_fingerprint",
)


@dataclass(frozen=True)
class Ledger:
    """The summaries, openings with change flags, and cached candles of a run.

    Summaries and openings start on ``first_day``; earlier days have one summary per symbol.
    ``end`` is the last minute of all series, and ``earlier_end`` is its value before the run.
    """

    summaries: DataFrame
    openings: DataFrame
    first_day: date
    end: datetime
    earlier_end: datetime
    entries: DailyState
    run_no: int
    log: CandleStore
    days_at_hand: set[date]
    staged_at_hand: DataFrame

    @property
    def candles_at_hand(self) -> DataFrame:
        return grid_candles(self.staged_at_hand)

    def staged(self, days: set[Day]) -> DataFrame:
        """Return the staged candles for ``days``, reading only uncached days from the log."""
        cached_df = with_candle_id(
            self.staged_at_hand.filter(on_days(days, "start_time"))
        )
        return cached_df.union(
            staged_candles(self.log.read_days(days - self.days_at_hand))
        )

    def with_all_days(self) -> Self:
        summaries, openings = _split_entries(self.entries.before(self.run_no + 1))
        return replace(self, summaries=summaries, openings=openings, first_day=date.min)

    def hour_fingerprints(self) -> list[int] | None:
        """Return hourly candle fingerprints for the last day, or None if it is not cached."""
        if self.end.date() not in self.days_at_hand:
            return None
        candles = self.candles_at_hand.filter(
            on_days([self.end.date()], "window_start")
        )
        by_hour = candles.groupBy(F.hour("window_start"))
        fingerprints = dict(
            by_hour.agg(
                F.expr(f"bit_xor({_null_safe_hash_expr(candles.columns)})")
            ).collect()
        )
        return [fingerprints.get(hour, 0) for hour in range(DAY // HOUR)]

    def grid(self, openings: DataFrame, days: Collection[date]) -> MinuteGrid:
        """Build the minute grid for the openings on ``days``, without reading older history."""
        candles = self.candles_at_hand
        if uncached_days := shift_days(days, [-1, 0]) - self.days_at_hand:
            candles = candles.union(_read_grid_candles(self.log, uncached_days))
        openings = openings.filter(on_days(days) & F.isnotnull("chunk_end"))
        return MinuteGrid(
            candles.filter(
                on_days(days, "window_start") | on_days(days, _SUMMARY_TIME_EXPR)
            ),
            openings.selectExpr("symbol", "trade_date", *_OPENING_COLUMNS),
            INDICATOR_DAYS,
        )


@contextmanager
def advanced_ledger(
    location: Location,
    log: CandleStore,
    run_no: int,
    grown: Collection[Day],
    symbols: DataFrame | None = None,
    symbols_changed: bool = False,
) -> Iterator[Ledger]:
    """Update the ledger at ``location`` for ``grown``, the days of ``log`` that have new rows.

    Only those days and adjacent ones are read, and they stay cached until the context exits.
    If the ``symbols`` dimension is given, a change to a symbol's row also marks its days changed.
    """
    entries = DailyState(location / "entries")
    summary_state = BatchState(location / "folded")
    grown = set(grown) - {None}
    days = shift_days(grown, [-1, 0, 1])
    previous_end = summary_state.time_before(run_no, "series_end")

    def summarise_from(first_day: date) -> tuple[DataFrame, datetime]:
        if first_day >= entries.first_recent_day(run_no):
            previous_summaries = summary_state.before(run_no)
        else:
            previous_summaries, _ = _split_entries(entries.before(run_no))
        summaries = _update_summaries(
            candles, shift_days(grown, [0, 1]), previous_summaries
        )
        summaries = summary_state.save(
            run_no, _compact_summaries_before(summaries, first_day)
        )
        end_row = get_series_end(summaries).first()
        return summaries, end_row[0] if end_row else datetime.min

    with cached(staged_candles(log.read_days(days)).drop("candle_id")) as staged:
        candles = grid_candles(staged)
        first_day = date.min if symbols_changed else min([*grown, previous_end.date()])
        summaries, end = summarise_from(first_day)
        if end.date() < first_day:
            summaries, end = summarise_from(first_day := end.date())
        summary_state.note_times(run_no, series_end=end)

        previous_openings = (
            _split_entries(entries.before(run_no, first_day))[1] if run_no else None
        )
        flagged_openings = _detect_changes(
            _build_openings(summaries, end, symbols), summaries, previous_openings
        )
        recent_entries = union_by_name([summaries, flagged_openings]).filter(
            F.col("trade_date") >= timestamp_lit(first_day)
        )
        _, openings = _split_entries(entries.save(run_no, first_day, recent_entries))
        yield Ledger(
            summaries,
            openings,
            first_day,
            end,
            previous_end,
            entries,
            run_no,
            log,
            days,
            staged,
        )


def _split_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ledger entries into summaries and openings, which are stored in one table."""
    summaries = entries.filter("is_changed IS NULL").select(*_SUMMARY_COLUMNS)
    return summaries, entries.filter("is_changed IS NOT NULL")


def _compact_summaries_before(summaries: DataFrame, first_day: date) -> DataFrame:
    """Merge each symbol's summaries before ``first_day`` into one row dated the previous day."""
    previous_day = timestamp_lit(max(first_day, date.min + DAY) - DAY)
    return summaries.groupBy(
        F.greatest("trade_date", previous_day).alias("trade_date"), "symbol"
    ).agg(
        F.greatest(F.min("first_minute"), previous_day).alias("first_minute"),
        F.expr("max(last_real_minute) AS last_real_minute"),
        F.expr(
            "max_by(last_close, nvl2(last_close, last_real_minute, NULL)) AS last_close"
        ),
        *[
            F.max(name).alias(name)
            for name in ("end_time", "fingerprint", "margin_fingerprint")
        ],
    )


def _read_grid_candles(log: CandleStore, days: Collection[date]) -> DataFrame:
    return grid_candles(staged_candles(log.read_days(days)))


def _update_summaries(
    candles: DataFrame, days: Collection[date], previous_df: DataFrame | None
) -> DataFrame:
    """Recompute the summaries for ``days`` and keep those in ``previous_df`` for all other days."""
    fingerprint_expr = f"bit_xor({_null_safe_hash_expr(candles.columns)})"
    is_in_margin = f"date(window_start) < date({_SUMMARY_TIME_EXPR})"
    updated_df = summarise_days(
        candles.filter(on_days(days, _SUMMARY_TIME_EXPR)),
        INDICATOR_DAYS,
        F.expr(f"{fingerprint_expr} AS fingerprint"),
        F.expr(
            f"{fingerprint_expr} FILTER (WHERE {is_in_margin}) AS margin_fingerprint"
        ),
    )
    return (
        updated_df
        if previous_df is None
        else union_by_name([updated_df, previous_df.filter(~on_days(days))])
    )


def _build_openings(
    summaries: DataFrame, end: datetime, symbols: DataFrame | None
) -> DataFrame:
    """Build the openings with their symbol's ``listing`` hash and a ``fingerprint`` of both."""
    openings = compute_day_openings(summaries, timestamp_lit(end), INDICATOR_DAYS)
    if symbols is None:
        openings = openings.selectExpr("*", "bigint(NULL) AS listing")
    else:
        listing_expr = f"{_null_safe_hash_expr(symbols.columns)} AS listing"
        listing_hashes = symbols.selectExpr("symbol_code AS symbol", listing_expr)
        openings = openings.join(listing_hashes, "symbol", "left")
    return openings.selectExpr(
        "*", f"{_null_safe_hash_expr([*_OPENING_COLUMNS, 'listing'])} AS fingerprint"
    )


def _detect_changes(
    openings: DataFrame, summaries: DataFrame, previous_df: DataFrame | None
) -> DataFrame:
    """Extend each opening's ``fingerprint`` to its symbol-day's candles and flag changes.

    ``is_changed`` marks days that differ from ``previous_df``, the previous run's result.
    ``loses_rows`` marks days that were truncated or whose symbol was delisted. A removed day
    still gets a tombstone row that covers no minutes.
    """
    # A summary's lookback margin is also the end of the previous day.
    stack_args = (
        f"trade_date, fingerprint, trade_date - {interval(DAY)}, margin_fingerprint"
    )
    candle_fingerprints = summaries.selectExpr(
        "symbol", f"stack(2, {stack_args}) AS (trade_date, fingerprint)"
    )
    previous_values = (
        openings.limit(0) if previous_df is None else previous_df
    ).selectExpr(
        "symbol",
        "trade_date",
        *[
            f"{name} AS earlier_{name}"
            for name in ("chunk_end", "listing", "fingerprint")
        ],
    )
    is_truncated = "NOT max(chunk_end) <=> max(greatest(chunk_end, earlier_chunk_end))"
    return (
        union_by_name([openings, candle_fingerprints, previous_values])
        .groupBy("symbol", "trade_date")
        .agg(
            *[
                F.expr(f"max({name}) AS {name}")
                for name in (*_OPENING_COLUMNS, "listing")
            ],
            F.expr("bit_xor(fingerprint) AS fingerprint"),
            F.expr(
                "NOT bit_xor(fingerprint) <=> max(earlier_fingerprint) AS is_changed"
            ),
            F.expr(
                f"{is_truncated} OR count(earlier_listing) > count(listing) AS loses_rows"
            ),
        )
        .filter("chunk_end IS NOT NULL OR loses_rows")
    )


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows in ``df``."""
    return str(
        df.selectExpr(
            f"sum(CAST({_null_safe_hash_expr(df.columns)} AS decimal(20)))"
        ).first()[0]
    )


def _null_safe_hash_expr(columns: Collection[str]) -> str:
    """Build a SQL hash expression with a null flag per column, since xxhash64 skips nulls."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
