import os
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pytest import approx

from tests.support import captured, rows
from tests.support.compare import assert_same_rows
from tests.support.rows import MINUTES_PER_DAY, at, make_trade
from wickwork import schemas
from wickwork.audits.lateness import late_trades
from wickwork.functions.clock import MILLISECOND
from wickwork.history.backfill import backfill, get_latest_candles_with_origin
from wickwork.history.compaction import CompactionError, compact
from wickwork.history.tiers import TieredArchive
from wickwork.plans import audits, history
from wickwork.sources.archive import TradeArchive
from wickwork.sources.candle_log import CandleLog
from wickwork.sources.tables import ParquetTable


@pytest.fixture
def archive(spark, folder):
    """Archive of three appends, each with a hot symbol's duplicate trades and a sparse symbol on two days."""
    hot_trades = [make_trade("HOT", at(seconds=n % 700), n % 700) for n in range(2100)]
    sparse_trades = [make_trade("a/b", at(day * MINUTES_PER_DAY), 1) for day in (0, 1)]
    archive = TradeArchive(folder / "live")
    for _ in range(3):
        archive.append(
            rows.create_df(spark, schemas.TRADE_ARCHIVE, hot_trades + sparse_trades)
        )
    return archive


def list_parquet_files(archive):
    return list(Path(archive.location.path).glob("*/*/*.parquet"))


def count_files_per_partition(archive):
    return sorted(Counter(file.parent for file in list_parquet_files(archive)).values())


def assert_near_quantile(estimate, values, quantile, relative_error):
    values = sorted(values)
    ranks = range(bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1)
    rank_error = min(abs(rank - quantile * len(values)) for rank in ranks)
    assert rank_error <= relative_error * len(values) + 1


def test_compaction_preserves_rows_and_reduces_file_count(archive, folder):
    target = TradeArchive(folder / "compacted")
    compact(archive, target, last_day=date(2025, 3, 8))
    compact(archive, target)
    assert (count_files_per_partition(archive), count_files_per_partition(target)) == (
        [3, 3, 3],
        [1, 1, 1],
    )
    assert_same_rows(target.read(), archive.read())


def test_compaction_splits_large_partition_without_increasing_file_count(
    archive, folder
):
    target = compact(archive, TradeArchive(folder / "compacted"), file_bytes=5000)
    assert count_files_per_partition(target) in ([1, 1, 2], [1, 1, 3])
    assert_same_rows(target.read(), archive.read())


def test_tiered_archive_reads_compacted_and_late_rows_exactly_once(
    spark, archive, folder
):
    tiered_archive = TieredArchive(archive, TradeArchive(folder / "compacted"))
    tiered_archive.compact(date(2025, 3, 8), date(2025, 3, 8))
    superseded_files = [
        file
        for file in list_parquet_files(archive)
        if "03-08" in file.parent.parent.name
    ]
    archive.append(
        rows.create_df(spark, schemas.TRADE_ARCHIVE, [make_trade("HOT", at(5), 0.5)])
    )
    expected = archive.read().toArrow()
    for file in superseded_files:
        timestamps = file.stat().st_atime_ns, file.stat().st_mtime_ns
        file.write_bytes(b"damaged on purpose, so that reading it would fail")
        os.utime(file, ns=timestamps)
    assert_same_rows(tiered_archive.read(), expected)
    assert tiered_archive.read(date(2025, 3, 8), date(2025, 3, 8), ["a/b"]).count() == 3


def test_partitioned_archive_is_scanned_in_place(spark, folder):
    trades = rows.create_df(
        spark, schemas.TRADE_ARCHIVE, [make_trade("A", at(20 * MINUTES_PER_DAY), 2)]
    )
    TradeArchive(folder / "trade_archive.parquet").append(trades)
    summary = history.archive_history_scan(spark, folder.path)
    assert summary.count() == 1 and all(
        folder.path in file for file in summary.inputFiles()
    )


def test_compaction_raises_on_row_count_mismatch(archive, folder, monkeypatch):
    original_replace = ParquetTable.replace_partitions

    def lossy_replace(table, trades, **options):
        return original_replace(table, trades.filter("price != 5"), **options)

    monkeypatch.setattr(ParquetTable, "replace_partitions", lossy_replace)
    with pytest.raises(CompactionError, match="'HOT' on 2025-03-08 differs by -9"):
        compact(archive, TradeArchive(folder / "compacted"))


def test_archive_read_prunes_partitions(archive):
    for file in list_parquet_files(archive):
        if "HOT" in file.parent.name or "03-09" in file.parent.parent.name:
            file.write_bytes(b"damaged on purpose, so that reading it would fail")
    assert archive.read(last_day=date(2025, 3, 8), symbols=["a/b"]).count() == 3


def test_backfill_adds_only_missing_minutes_and_is_idempotent(spark, folder):
    log = CandleLog(folder).append(
        rows.create_df(spark, schemas.CANDLES_LOG, [rows.make_candle("A", 0, 1)])
    )
    trades = [
        make_trade("A", at(0), 7),
        make_trade("A", at(1), 8),
        make_trade("A", at(1, 30), 9),
    ]
    trades = rows.create_df(spark, schemas.TRADE_ARCHIVE, trades)
    is_backfilled = backfill(log, trades)
    backfill(log, trades)
    assert log.read().count() == 2
    latest_candles = get_latest_candles_with_origin(log.read(), is_backfilled)
    assert rows.values(latest_candles, "close", "origin") == [
        (1, "log"),
        (9, "archive"),
    ]


def test_late_trade_is_dropped_only_after_watermark_passes_window_end(spark):
    trades = [
        make_trade("A", at(2, 10), 1),
        make_trade("B", at(0, 30), 1, delay=105),
        make_trade("C", at(1, 5), 1, delay=80),
        make_trade("D", at(0, 50), 1, delay=95, quantity=4),
    ]
    audit = late_trades(rows.create_df(spark, schemas.TRADE_ARCHIVE, trades))
    assert rows.values(
        audit, "symbol", "late_trades", "dropped_trades", "dropped_quantity"
    ) == [
        ("A", 0, 0, 0),
        ("B", 0, 0, 0),
        ("C", 1, 0, 0),
        ("D", 1, 1, 4),
    ]


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = captured.group_rows(
        captured.table(data_dir, "trade_archive"), "symbol", "event_date"
    )
    actual = audits.ingest_delay_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        trades = groups[row.symbol, row.event_date]
        delays = [
            (t["processing_timestamp"] - t["event_timestamp"]) / MILLISECOND
            for t in trades
        ]
        assert (row.trades, row.max_ms) == (len(delays), max(delays))
        for estimate, quantile in (
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ):
            assert_near_quantile(estimate, delays, quantile, 0.002)


def test_large_trade_counts_are_exact_for_approximate_threshold(spark, data_dir):
    groups = captured.group_rows(captured.table(data_dir, "trade_archive"), "symbol")
    actual = history.large_trade_profile(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        notionals = [t["price"] * t["quantity"] for t in groups[(row.symbol,)]]
        large_notionals = [
            notional for notional in notionals if notional > row.threshold
        ]
        assert_near_quantile(row.threshold, notionals, 0.99, 0.001)
        assert (row.trades, row.turnover) == (len(notionals), approx(sum(notionals)))
        assert (row.large_trades, row.large_turnover) == (
            len(large_notionals),
            approx(sum(large_notionals)),
        )
