"""Update each symbol's current indicators and trade signal as candle versions arrive.

An arbitrarily late correction can change the close that is forward-filled into a symbol's latest
minutes, so a fixed lookback window is not enough state. Versions are partitioned by day instead,
and a batch reads only the days it affected and the last trading days of the changed symbols.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork import schemas
from wickwork.functions.clock import (
    DAY,
    truncate_to_day,
    explode_time_sequence,
    timestamp_lit,
)
from wickwork.operators.gapfill import get_series_end
from wickwork.operators.ohlcv import CANDLE_INTERVAL
from wickwork.operators.rows import get_top_row_per_key, union_by_name
from wickwork.sources.batch_state import BatchOutput, BatchState
from wickwork.sources.candle_log import CandleLog
from wickwork.sources.files import Location
from wickwork.sources.tables import collect_distinct_days
from wickwork.streaming.jobs import TriggerInterval, Job, start_job
from wickwork.warehouse import gold, silver
from wickwork.warehouse.bronze import get_latest_versions
from wickwork.warehouse.ledger import Ledger, advanced_ledger

SIGNALS_SCHEMA = schemas.struct(
    symbol=schemas.STRING,
    window_start=schemas.TIMESTAMP,
    close_price=schemas.DOUBLE,
    sma_5=schemas.DOUBLE,
    sma_20=schemas.DOUBLE,
    rsi_14=schemas.DOUBLE,
    signal_rsi=schemas.STRING,
    trend_direction=schemas.STRING,
    trade_recommendation=schemas.STRING,
)


@dataclass(frozen=True)
class LiveSignals:
    """The streaming signal job. Its checkpoint, state and output are stored under ``location``."""

    location: Location

    @property
    def emitted(self) -> BatchOutput:
        """Per-batch output with the signal of each symbol whose candles changed in that batch."""
        return BatchOutput(self.location / "emitted")

    def start(
        self, candle_log: DataFrame, interval: TriggerInterval = CANDLE_INTERVAL
    ) -> Job:
        self.emitted.create(SIGNALS_SCHEMA)
        writer = candle_log.writeStream.foreachBatch(self.advance)
        return start_job(self.location / "checkpoint", interval, signals=writer)

    def current(self) -> DataFrame:
        """Return each symbol's signal for its latest minute with trades."""
        return self._current.latest(SIGNALS_SCHEMA)

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of candle versions. Idempotent for a given ``batch_id``."""
        candle_log = CandleLog(self.location / "versions").append(
            get_latest_versions(batch_df)
        )
        appended_days = collect_distinct_days(batch_df, "window_start")
        with advanced_ledger(
            self.location / "ledger", candle_log, batch_id, appended_days
        ) as ledger:
            self._emit(ledger, batch_df, batch_id)

    def _emit(self, ledger: Ledger, batch_df: DataFrame, batch_id: int) -> None:
        changed_symbols = _find_changed_symbols(ledger, batch_df)
        previous_signals = self._current.before(batch_id)
        unchanged_dfs = (
            []
            if previous_signals is None
            else [previous_signals.join(changed_symbols, "symbol", "anti")]
        )
        last_days = _get_last_trading_days(ledger.summaries).join(
            changed_symbols, "symbol", "semi"
        )
        if (
            min(days := collect_distinct_days(last_days), default=date.max)
            < ledger.first_day
        ):
            ledger = ledger.with_all_days()
            last_days = _get_last_trading_days(ledger.summaries).join(
                changed_symbols, "symbol", "semi"
            )
            days = collect_distinct_days(last_days)

        openings = ledger.openings.join(last_days, ["symbol", "trade_date"], "semi")
        minute_runs = silver.minute_runs(ledger.grid(openings, days))
        latest_candles = get_top_row_per_key(
            minute_runs.filter("NOT is_gap_filled"), ["symbol"], ["window_start"]
        )
        signals = gold.with_signals(latest_candles).select(SIGNALS_SCHEMA.names)
        signals = self.emitted.create(SIGNALS_SCHEMA).write(signals, batch_id)
        self._current.save(
            batch_id, union_by_name([signals, *unchanged_dfs]).hint("rebalance")
        )

    @property
    def _current(self) -> BatchState:
        return BatchState(self.location / "current")


def _find_changed_symbols(ledger: Ledger, batch_df: DataFrame) -> DataFrame:
    """Return symbols with new versions, or with candles a new series end may include or exclude."""
    series_ends = {ledger.end, ledger.earlier_end}
    cutoff = timestamp_lit(min(series_ends) if len(series_ends) > 1 else date.max)
    recent_summaries = ledger.summaries.filter(F.col("last_real_minute") > cutoff)
    return batch_df.select("symbol").union(recent_summaries.select("symbol")).distinct()


def _get_last_trading_days(summaries: DataFrame) -> DataFrame:
    """Return the one or two days spanned by each symbol's last summary within its series."""
    bounds = (
        summaries.filter(F.col("first_minute") <= get_series_end(summaries).scalar())
        .groupBy("symbol")
        .agg(
            F.expr("max(first_minute) AS first"),
            F.expr("max(last_real_minute) AS last"),
        )
    )
    spanned_days = explode_time_sequence(
        DAY, truncate_to_day("least(first, last)"), truncate_to_day("last")
    )
    return bounds.select("symbol", spanned_days.alias("trade_date"))
