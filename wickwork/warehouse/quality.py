"""The warehouse's declared data-quality checks."""

import logging
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from wickwork.operators import checks
from wickwork.operators.checks import (
    NOT_NULL,
    UNIQUE,
    accepted_values,
    expression,
    relationships,
)
from wickwork.sources.tables import ParquetTable

logger = logging.getLogger(__name__)

_KEY_CHECKS = [UNIQUE, NOT_NULL]
_PRICE_CHECKS = [NOT_NULL, expression("> 0")]
_VOLUME_CHECKS = [NOT_NULL, expression(">= 0")]
_LISTED_SYMBOL_CHECKS = [NOT_NULL, relationships("dim_symbols", "symbol_code")]
_FRACTION_CHECKS = [expression("BETWEEN 0 AND 1")]

CHECKS = checks.build_checks(
    staged_candles={
        "candle_id": _KEY_CHECKS,
        "symbol": [NOT_NULL],
        "start_time": [NOT_NULL],
        "end_time": [NOT_NULL],
        "close_price": _PRICE_CHECKS,
        "trade_volume": _VOLUME_CHECKS,
    },
    continuous_candles={
        "symbol": [NOT_NULL],
        "window_start": [NOT_NULL],
        "window_end": [NOT_NULL],
        "close_price": _PRICE_CHECKS,
        "trade_volume": _VOLUME_CHECKS,
    },
    technical_indicators={
        "candle_id": _KEY_CHECKS,
        "rsi_14": [expression("BETWEEN 0 AND 100")],
        "sma_5": [NOT_NULL],
    },
    daily_candles={
        "daily_candle_id": _KEY_CHECKS,
        "symbol": [NOT_NULL],
        "trade_date": [NOT_NULL],
        "daily_open": [expression(">= 0")],
        "daily_close": [expression(">= 0")],
        "intraday_volatility": [expression(">= 0")],
    },
    dim_symbols={"symbol_id": _KEY_CHECKS, "symbol_code": _KEY_CHECKS},
    technical_analysis={
        "candle_id": _KEY_CHECKS,
        "symbol": _LISTED_SYMBOL_CHECKS,
        "signal_rsi": [accepted_values("oversold", "overbought", "neutral")],
        "trend_direction": [accepted_values("uptrend", "downtrend", "neutral")],
        "trade_recommendation": [accepted_values("strong_buy", "strong_sell", "hold")],
    },
    periodic_performance={
        "daily_candle_id": _KEY_CHECKS,
        "symbol": _LISTED_SYMBOL_CHECKS,
        "trade_date": [NOT_NULL],
    },
    market_breadth={
        "window_start": _KEY_CHECKS,
        "leader_dominance_pct": _FRACTION_CHECKS,
        "market_breadth_pct": _FRACTION_CHECKS,
    },
)


class QualityReport(NamedTuple):
    """Check ``results``, one row each, and the failed checks as ``model.column check``."""

    results: DataFrame
    failed: list[str]

    @property
    def passed(self) -> bool:
        return not self.failed


def get_applicable_checks(models: Collection[str]) -> list[checks.Check]:
    """Return the checks that depend only on the given models."""
    return [check for check in CHECKS if check.models() <= set(models)]


def check_models(
    models: Mapping[str, DataFrame], results_table: ParquetTable
) -> QualityReport:
    """Run all checks applicable to ``models``, even if some fail, and store the results."""
    results = checks.run_checks(models, get_applicable_checks(models))
    results_table.overwrite(results)
    return build_quality_report(results)


def build_quality_report(results: DataFrame) -> QualityReport:
    """Build a report from check results and log a summary."""
    rows = results.collect()
    failed = sorted(
        f"{r.model}.{r.column_name} {r.check_name}" for r in rows if not r.passed
    )
    if failed:
        logger.warning("%d of %d checks failed: %s", len(failed), len(rows), failed)
    else:
        logger.info("all %d checks passed", len(rows))
    return QualityReport(results, failed)


def find_failing_candles(staged: DataFrame) -> DataFrame:
    """Return one row per staged candle and failed check, for inspection and repair."""
    staged_checks = [check for check in CHECKS if check.model == "staged_candles"]
    return checks.find_failing_rows(staged, staged_checks).select(
        "symbol", "start_time", "column_name", "check_name", "candle_id", "bad_value"
    )
