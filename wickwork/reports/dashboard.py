"""Dashboard panels over a persisted warehouse. Each reads only the date partitions it needs.

All series end at the same minute, so a mart's latest partition contains every symbol.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import dropwhile

from pyspark.sql import DataFrame

from wickwork.functions.clock import HOUR
from wickwork.reports import panels
from wickwork.sources.tables import on_days
from wickwork.warehouse.models import Warehouse

_ANALYSIS_MART = "technical_analysis"


@dataclass(frozen=True)
class Dashboard:
    warehouse: Warehouse

    def market_sentiment(self) -> DataFrame:
        return panels.market_sentiment(self._newest("market_breadth", days=1))

    def market_series(self, start: datetime, end: datetime) -> DataFrame:
        return panels.market_series(
            self._between("market_breadth", start, end), start, end
        )

    def data_lag(self, now: datetime, symbol: str | None = None) -> DataFrame:
        """Compute data lag, doubling the lookback window while any symbol has no trades in it."""
        days = self._days(_ANALYSIS_MART)
        lookback_days = 1
        while True:
            lags = panels.data_lag(
                self._read(_ANALYSIS_MART, days[:lookback_days]), now, symbol
            )
            if (
                lookback_days >= len(days)
                or lags.filter("real_lag_seconds IS NULL").isEmpty()
            ):
                return lags
            lookback_days *= 2

    def completeness(self, now: datetime, symbol: str | None = None) -> DataFrame:
        days = self._days(_ANALYSIS_MART)
        recent_days = [day for day in days if day >= (now - HOUR).date()] or days[:1]
        return panels.completeness(self._read(_ANALYSIS_MART, recent_days), now, symbol)

    def price_action(
        self, start: datetime, end: datetime, symbol: str | None = None
    ) -> DataFrame:
        return panels.price_action(
            self._between(_ANALYSIS_MART, start, end), start, end, symbol
        )

    def top_movers(self) -> DataFrame:
        return panels.top_movers(self._newest("periodic_performance", days=1))

    def live_signals(self, symbol: str | None = None) -> DataFrame:
        return panels.live_signals(self._newest(_ANALYSIS_MART, days=2), symbol)

    def symbol_directory(self, symbol: str | None = None) -> DataFrame:
        return panels.symbol_directory(self.warehouse.read("dim_symbols"), symbol)

    def _days(self, mart: str) -> list[date]:
        """List partition dates in descending order, starting at the latest non-empty partition."""
        table = self.warehouse.table(mart)
        days_desc = sorted(table.days(), reverse=True)
        return list(dropwhile(lambda day: table.read_days([day]).isEmpty(), days_desc))

    def _newest(self, mart: str, days: int) -> DataFrame:
        return self._read(mart, self._days(mart)[:days])

    def _between(self, mart: str, start: datetime, end: datetime) -> DataFrame:
        days = self.warehouse.table(mart).days()
        return self._read(
            mart, [day for day in days if start.date() <= day <= end.date()]
        )

    def _read(self, mart: str, days: Sequence[date]) -> DataFrame:
        return self.warehouse.table(mart).read_days(days).filter(on_days(days))
