"""State management for the candle job, which keeps all on-time trades despite partition lag.

A watermark follows the fastest partition and would drop trades from lagging ones. Instead, candles
are evicted by broker append time into a table of closed candles, from which a delayed trade can
reopen them.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import truncate_to_day, timestamp_lit
from wickwork.ingest.frames import RECORD_ID_COLUMNS
from wickwork.operators.ohlcv import (
    aggregate_trades,
    select_candle_columns,
    combine_candles,
)
from wickwork.operators.rows import get_top_row_per_key, union_by_name
from wickwork.session import cached
from wickwork.sources.batch_state import BatchState
from wickwork.sources.files import Location
from wickwork.sources.tables import DailyTable

TRADE_ORDER = ("event_time", *RECORD_ID_COLUMNS)

_CANDLE_KEY = ["symbol", "window_start"]


@dataclass(frozen=True)
class IncrementalCandleAggregator:
    """Aggregates trades into one-minute candles across micro-batches.

    A candle stays in the open state for ``hold`` after its window start. This affects only
    performance, not results.
    """

    location: Location
    hold: timedelta

    @property
    def at_hand(self) -> BatchState:
        return BatchState(self.location / "open")

    def advance(self, trades: DataFrame, batch_id: int) -> DataFrame:
        """Process a batch of trades and return the updated candles. Idempotent on replay."""
        eviction_cutoff = self.at_hand.time_before(batch_id, "horizon")
        is_expired = F.col("window_start") < timestamp_lit(eviction_cutoff)
        max_append_expr = F.expr("max(appended_at) AS appended_at")
        with cached(
            aggregate_trades(trades, _CANDLE_KEY, TRADE_ORDER, max_append_expr)
        ) as partial_candles:
            expired_day = F.when(is_expired, F.expr("date(window_start)"))
            max_append_time, expired_days = partial_candles.agg(
                max_append_expr, F.collect_set(expired_day)
            ).first()
            existing_candles = []
            if (previous_state := self.at_hand.before(batch_id)) is not None:
                if not (evicted := previous_state.filter(is_expired)).isEmpty():
                    self._closed.append(
                        evicted.withColumn(
                            "trade_date", truncate_to_day("window_start")
                        )
                    )
                existing_candles.append(previous_state.filter(~is_expired))
            if expired_days and self._closed.exists():
                reopened = self._closed.read_days(expired_days).join(
                    partial_candles, _CANDLE_KEY, "semi"
                )
                existing_candles.append(
                    get_top_row_per_key(reopened, _CANDLE_KEY, ["batch_id"])
                )
            versions = union_by_name(
                [
                    partial_candles.withColumn(
                        "batch_id", F.lit(batch_id).cast("long")
                    ),
                    *existing_candles,
                ]
            )
            candles = combine_candles(
                versions, _CANDLE_KEY, F.expr("max(batch_id) AS batch_id")
            )
            saved_state = self.at_hand.save(batch_id, candles)
        eviction_cutoff = (
            max(eviction_cutoff, max_append_time - self.hold)
            if max_append_time
            else eviction_cutoff
        )
        self.at_hand.note_times(batch_id, horizon=eviction_cutoff)
        updated = saved_state.filter(F.col("batch_id") == batch_id)
        return select_candle_columns(
            updated, *_CANDLE_KEY, "window_start + INTERVAL 1 MINUTE AS window_end"
        )

    @property
    def _closed(self) -> DailyTable:
        return DailyTable(self.location / "closed")
