"""Tests for warehouse models, using inputs small enough to verify by hand."""

import hashlib

import pytest
from pytest import approx

from tests.support.rows import (
    MINUTES_PER_DAY,
    at,
    make_candle,
    create_df,
    listing,
    values,
)
from wickwork import schemas
from wickwork.reports import panels
from wickwork.warehouse import bronze, gold, silver
from wickwork.warehouse.models import ModelPlans


def build(spark, model, log, listed_symbols=("A",), **grid_options):
    staged = bronze.staged_candles(create_df(spark, schemas.CANDLES_LOG, log))
    symbols = gold.dim_symbols(
        create_df(spark, schemas.SYMBOL_LISTINGS, map(listing, listed_symbols))
    )
    runs = silver.minute_runs(silver.minute_grid(staged, **grid_options))
    return ModelPlans(runs, symbols, leader="A").build(model)


def test_staging_keeps_latest_version_treating_null_updated_at_as_latest(spark):
    log = [
        make_candle("A", 0, 5, batch_id=9),
        make_candle("A", 0, 6, batch_id=2, updated_at=at(2)),
        make_candle("A", 0, 7, batch_id=3, updated_at=at(2)),
        make_candle("B", 0, 8, updated_at=None),
        make_candle("B", 0, 9, updated_at=at(99)),
    ]
    staged = bronze.staged_candles(create_df(spark, schemas.CANDLES_LOG, log))
    assert values(staged, "symbol", "close_price") == [("A", 7), ("B", 8)]
    assert hashlib.md5(b"A-2025-03-08 00:00:00").hexdigest() in values(
        staged, "candle_id"
    )


@pytest.mark.parametrize("include_open_end", [True, False])
def test_forward_fills_close_through_open_minute(spark, include_open_end):
    log = [make_candle("A", 0, 10), make_candle("A", 2, 12), make_candle("B", 1, 5)]
    series = build(spark, "continuous_candles", log, include_open_end=include_open_end)
    expected = [
        ("A", at(0), False, 10, 1),
        ("A", at(1), True, 10, 0),
        ("A", at(2), False, 12, 1),
        ("A", at(3), True, 12, 0),
        ("B", at(1), False, 5, 1),
        ("B", at(2), True, 5, 0),
        ("B", at(3), True, 5, 0),
    ]
    actual = values(
        series, "symbol", "window_start", "is_gap_filled", "open_price", "total_trades"
    )
    assert actual == [row for row in expected if include_open_end or row[1] != at(3)]


def test_forward_fills_close_across_missing_days_and_nulls(spark):
    log = [
        make_candle("A", 5, None),
        make_candle("A", 1430, 3),
        make_candle("A", 3 * MINUTES_PER_DAY, None),
    ]
    daily = build(spark, "daily_candles", log)
    actual = values(daily, "trade_date", "daily_open", "daily_close", "daily_trades")
    assert [row[1:] for row in actual] == [
        (None, 3, 2),
        (3, 3, 0),
        (3, 3, 0),
        (3, 3, 1),
    ]


def test_indicators_use_partial_windows_and_span_midnight(spark):
    log = [
        make_candle("A", MINUTES_PER_DAY - 2 + n, close)
        for n, close in enumerate([10, 11, 9])
    ]
    indicators = build(spark, "technical_indicators", log)
    actual = values(
        indicators, "window_start", "diff", "sma_5", "avg_loss_14", "rsi_14"
    )
    assert [row[1:] for row in actual] == [
        (None, 10, 0, 100),
        (1, 10.5, 0, 100),
        (-2, 10, approx(2 / 3), approx(100 / 3)),
        (0, 9.75, 0.5, approx(100 / 3)),
    ]


def test_signal_thresholds_are_exclusive(spark):
    cases = {
        (30.0, 2.0): ("neutral", "uptrend", "hold"),
        (29.99, 2.0): ("oversold", "uptrend", "strong_buy"),
        (70.0, 1 + 1e-12): ("neutral", "neutral", "hold"),
        (70.01, 0.5): ("overbought", "downtrend", "strong_sell"),
        (100.0, 2.0): ("overbought", "uptrend", "hold"),
        (0.0, None): ("oversold", "neutral", "hold"),
    }
    indicators = spark.createDataFrame(list(cases), "rsi_14 double, sma_5 double")
    signals = gold.with_signals(indicators.selectExpr("*", "1D AS sma_20")).collect()
    assert {row[:2]: row[3:] for row in signals} == cases


def test_market_breadth_for_single_minute(spark):
    indicators = spark.createDataFrame(
        [("A", 10.0, 3.0, 9.0, 80.0, at()), ("B", 5.0, 14.0, 6.0, 60.0, at())],
        "symbol string, close_price double, trade_volume double, sma_20 double, rsi_14 double,"
        "window_start timestamp_ntz",
    ).selectExpr("*", "window_start AS trade_date", "2 AS total_trades")
    assert gold.market_breadth(indicators, "A").first()[3:] == (
        2,
        100,
        4,
        70,
        0.3,
        0.5,
        "Greed",
    )


def test_performance_drops_unlisted_symbols_and_analysis_keeps_them(spark):
    log = [
        make_candle("A", 1438, 100),
        make_candle("A", MINUTES_PER_DAY, 110),
        make_candle("a", MINUTES_PER_DAY, 1),
    ]
    performance = build(spark, "periodic_performance", log)
    assert values(performance, "symbol", "return_1d", "risk_interday_volatility") == [
        ("A", None, None),
        ("A", approx(0.1), approx(50**0.5)),
    ]
    analysis = build(spark, "technical_analysis", log)
    assert set(values(analysis, "symbol", "sector")) == {("A", "All"), ("a", None)}


@pytest.mark.parametrize("end", [None, at(-5)])
def test_series_is_empty_when_end_is_null_or_before_start(spark, end):
    assert build(
        spark, "continuous_candles", [make_candle("A", 0, 1, window_end=end)]
    ).isEmpty()


def test_panels_filter_by_symbol(spark):
    analysis = build(
        spark, "technical_analysis", [make_candle("A", 0, 1), make_candle("B", 70, 2)]
    )
    price_action = panels.price_action(analysis, at(69), at(71), "B")
    assert values(price_action, "window_start", "point_no") == [
        (at(70), 1),
        (at(71), 2),
    ]
    assert panels.data_lag(analysis, at(71, 30), "A").collect() == [
        ("A", 30, 71.5 * 60)
    ]
    assert panels.completeness(analysis, at(71, 30), "A").collect() == [
        ("A", 60, 0, True)
    ]
    directory = panels.symbol_directory(
        build(spark, "dim_symbols", [], ["b", "A", "C"]), "C"
    )
    assert values(directory, "symbol_code", "rank_no") == [("C", 2)]
