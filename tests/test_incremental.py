"""Test that incremental runs match a full refresh, minimize I/O, and recover from interruptions."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import awkward, rows
from tests.support.compare import assert_same_rows, get_physical_plan, run_sql
from tests.support.rows import MINUTES_PER_DAY, at, make_candle
from tests.support.writes import MINUTE_MODELS, WriteRecorder, count_shuffled_rows
from wickwork import schemas, sql
from wickwork.operators import joins
from wickwork.operators.gapfill import DayPartitioner
from wickwork.plans.warehouse import upsert_technical_indicators
from wickwork.session import settings
from wickwork.sources.candle_log import CandleLog, DatabaseLog
from wickwork.sources.tables import DailyTable
from wickwork.warehouse.bronze import staged_candles
from wickwork.warehouse.incremental import IncrementalUpdate, IncrementalState
from wickwork.warehouse.models import Warehouse
from wickwork.warehouse.refresh import build_models

FUTURE_TIME = at(99 * MINUTES_PER_DAY)
FOUR_DAY_LOG = [
    make_candle(symbol, day * MINUTES_PER_DAY + 600, 10)
    for symbol in "AB"
    for day in (0, 2, 3)
]


class IncrementalLoadHarness:
    """Load a warehouse in batches and compare it with reference SQL run over the full input."""

    def __init__(self, folder, *models, outside_log=None):
        self.spark = folder.spark
        self.models = models
        self.log = []
        self.listings = rows.create_df(
            self.spark, schemas.SYMBOL_LISTINGS, [rows.listing("A")]
        )
        self.warehouse = Warehouse(folder, outside_log=outside_log).store_symbols(
            self.listings
        )

    def add(self, batch):
        self.log += batch
        self.warehouse.log.append(
            rows.create_df(self.spark, schemas.CANDLES_LOG, batch)
        )

    def run(self, batch=()):
        if batch:
            self.add(batch)
        return IncrementalUpdate(self.warehouse, self.models).run()[self.models[0]]

    def assert_current(self):
        tables = {
            "candles_log": rows.table(schemas.CANDLES_LOG, self.log),
            "symbol_listings": self.listings.toArrow(),
        }
        for model in self.models:
            expected = run_sql(sql.statement(model), **tables)
            assert_same_rows(self.warehouse.table(model).read(), expected)

    def files(self):
        return set(
            Path(self.warehouse.table(self.models[0]).location.path).rglob("*.parquet")
        )


def march_dates(*days):
    return {date(2025, 3, day) for day in days}


def test_out_of_order_batches_match_full_refresh(folder):
    rng = random.Random(11)
    log = awkward.generate_candle_log(
        rng, [at(day * MINUTES_PER_DAY) for day in (0, 1, 4)], per_session=60
    )
    rng.shuffle(log)
    harness = IncrementalLoadHarness(
        folder, "technical_indicators", "daily_candles", "market_breadth"
    )
    for start, end in ((0, 6), (6, 20), (20, len(log) - 5), (len(log) - 5, len(log))):
        harness.run(log[start:end])
        harness.assert_current()


def test_rewrites_only_affected_date_partitions(folder):
    harness = IncrementalLoadHarness(folder, "continuous_candles")
    harness.run(FOUR_DAY_LOG)
    initial_files = harness.files()
    assert harness.run() == harness.run(FOUR_DAY_LOG) == set()
    assert harness.files() == initial_files

    assert harness.run(
        [make_candle("A", 600, 10, volume=5.0, updated_at=FUTURE_TIME)]
    ) == march_dates(8)
    assert harness.run(
        [make_candle("B", 600, 11, updated_at=FUTURE_TIME)]
    ) == march_dates(8, 9, 10)
    assert {file.parts[-3] for file in initial_files & harness.files()} == {
        "trade_date=2025-03-11"
    }
    harness.assert_current()


def test_changed_day_recomputes_following_thirty_days(folder):
    harness = IncrementalLoadHarness(folder, "periodic_performance")
    harness.run(
        [make_candle("A", day * MINUTES_PER_DAY, 100 + day) for day in range(34)]
    )
    written_dates = harness.run(
        [make_candle("A", MINUTES_PER_DAY, 1, updated_at=FUTURE_TIME)]
    )
    assert (min(written_dates), max(written_dates)) == (
        date(2025, 3, 9),
        date(2025, 4, 9),
    )
    harness.assert_current()


def test_listing_changes_propagate_to_historical_partitions(spark, folder):
    harness = IncrementalLoadHarness(
        folder, "technical_analysis", "periodic_performance"
    )
    harness.run(FOUR_DAY_LOG)

    def run_with_listings(*listings):
        harness.listings = rows.create_df(spark, schemas.SYMBOL_LISTINGS, listings)
        harness.warehouse.store_symbols(harness.listings)
        return harness.run()

    assert run_with_listings(rows.listing("A"), rows.listing("UNTRADED")) == set()
    run_with_listings(rows.listing("A", sector="Other"), rows.listing("B"))
    harness.assert_current()
    run_with_listings(rows.listing("B"))
    harness.assert_current()


def test_moving_window_end_earlier_deletes_stale_rows(folder):
    harness = IncrementalLoadHarness(folder, "continuous_candles")
    harness.run(
        [
            make_candle("B", 2, 1),
            make_candle("A", 5, 1, window_end=at(3 * MINUTES_PER_DAY)),
        ]
    )
    harness.run([make_candle("A", 5, 1, updated_at=FUTURE_TIME)])
    harness.assert_current()


def test_recovers_rows_lost_in_interrupted_merge(folder, monkeypatch):
    def overwrite_and_fail(table, changed_rows, days):
        table.replace_partitions(changed_rows)
        raise OSError("the machine went down")

    harness = IncrementalLoadHarness(folder, "technical_analysis")
    harness.run(FOUR_DAY_LOG)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DailyTable, "merge", overwrite_and_fail)
        harness.run([make_candle("A", 600, 99, updated_at=FUTURE_TIME)])
    harness.run([make_candle("A", 600, 10, updated_at=None)])
    harness.assert_current()


def test_update_is_correct_after_intervening_full_refresh(folder):
    harness = IncrementalLoadHarness(folder, "daily_candles")
    harness.run(FOUR_DAY_LOG)
    harness.add([make_candle("A", 600, 99, updated_at=FUTURE_TIME)])
    staged = staged_candles(harness.warehouse.log.read())
    build_models(harness.warehouse, staged, harness.listings, harness.models)
    harness.assert_current()
    harness.run([make_candle("A", 600, 10, updated_at=None)])
    harness.assert_current()


def test_database_log_is_read_incrementally_with_predicate_pushdown(
    spark, folder, database_url
):
    log = DatabaseLog(spark, database_url, "log")
    harness = IncrementalLoadHarness(folder, "daily_candles", outside_log=log)
    harness.run([*FOUR_DAY_LOG, make_candle("A", 0, 1, window_start=None)])
    assert harness.run(
        [make_candle("A", 600, 10, volume=5.0, updated_at=FUTURE_TIME)]
    ) == march_dates(8)
    harness.assert_current()
    assert log.read().rdd.getNumPartitions() == 16 and log.read().count() == len(
        harness.log
    )
    assert log.read_days([None]).count() == 1
    assert "*LessThan(window_start,2025-03-09" in get_physical_plan(
        log.read_days(march_dates(8))
    )


def test_empty_log_produces_empty_tables_that_pass_checks(folder):
    harness = IncrementalLoadHarness(
        folder, "continuous_candles", "periodic_performance"
    )
    update = IncrementalUpdate(harness.warehouse, harness.models)
    update.run()
    assert update.check().passed
    harness.assert_current()


def test_invalid_candle_is_reported_when_no_table_changes(folder):
    harness = IncrementalLoadHarness(folder, "daily_candles")
    harness.add([make_candle(None, 0, 1)])
    update = IncrementalUpdate(harness.warehouse, harness.models)
    update.run()
    assert update.check().failed == ["staged_candles.symbol not_null"]


def test_invalid_candle_fails_checks_on_every_run_until_corrected(folder):
    harness = IncrementalLoadHarness(folder, "continuous_candles")
    update = IncrementalUpdate(harness.warehouse, harness.models)
    invalid_candle = make_candle("A", 5, 1, volume=-1.0)
    for batch in (
        [*FOUR_DAY_LOG, invalid_candle],
        [make_candle("A", 9 * MINUTES_PER_DAY, 1)],
        [],
    ):
        harness.run(batch)
        assert update.check().failed == [
            "continuous_candles.trade_volume expression",
            "staged_candles.trade_volume expression",
        ]
    harness.run([make_candle("A", 5, 1, updated_at=FUTURE_TIME)])
    harness.run([make_candle("A", 9 * MINUTES_PER_DAY + 1, 1)])
    assert update.check().passed
    history = (
        update.quality_history.read().select("run_no", "warehouse_passed").distinct()
    )
    assert sorted(history.collect()) == [(1, False), (2, False), (3, False), (4, True)]


def test_retrying_interrupted_check_does_not_duplicate_history(folder, monkeypatch):
    def failing_save(state, file):
        raise OSError("the machine went down")

    update = IncrementalUpdate(
        IncrementalLoadHarness(folder).warehouse, ["daily_candles"]
    )
    update.run()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(IncrementalState, "save", failing_save)
        update.check()
    assert update.check().results.count() == update.quality_history.read().count()


def test_new_minute_does_not_rewrite_earlier_hours_and_noop_run_writes_nothing(folder):
    def run_and_list_written_files(batch):
        def snapshot_files():
            return {
                (f, f.stat().st_mtime_ns)
                for f in Path(folder.path).rglob("*")
                if f.is_file()
            }

        before = snapshot_files()
        harness.warehouse.store_symbols(harness.listings)
        harness.run(batch)
        return [file for file, _ in snapshot_files() - before]

    harness = IncrementalLoadHarness(
        folder, "technical_indicators", "daily_candles", "market_breadth"
    )
    noon = 30 * MINUTES_PER_DAY + 720
    harness.run(
        [*FOUR_DAY_LOG, make_candle("B", noon - 300, 8), make_candle("A", noon, 3)]
    )
    harness.run([make_candle("A", noon + 1, 4)])
    assert run_and_list_written_files([]) == []
    written = [
        f
        for f in run_and_list_written_files([make_candle("A", noon + 2, 5)])
        if f.suffix == ".parquet"
    ]

    def count_written_rows(table_name):
        return sum(
            pq.read_metadata(file).num_rows
            for file in written
            if table_name in file.parts
        )

    assert (
        count_written_rows("technical_indicators"),
        count_written_rows("ledger"),
    ) == (2 * 4, 8)
    harness.assert_current()
    later_batches = [
        [make_candle("A", noon + 130, 6)],
        [make_candle("A", noon - 3, 9), make_candle("C", noon - 100, 1)],
        [
            make_candle("B", 3 * MINUTES_PER_DAY + 600, None, updated_at=FUTURE_TIME),
            make_candle("C", -5, 2),
        ],
        [make_candle("A", noon + 130, 6, window_end=at(noon), updated_at=FUTURE_TIME)],
    ]
    for batch in later_batches:
        harness.run(batch)
        harness.assert_current()


def test_run_writes_each_minute_once_without_shuffle(folder, monkeypatch):
    harness = IncrementalLoadHarness(folder, *MINUTE_MODELS, "market_breadth")
    harness.run(FOUR_DAY_LOG)
    writes = WriteRecorder(monkeypatch)
    assert harness.run(
        [make_candle("B", 600, 11, updated_at=FUTURE_TIME)]
    ) == march_dates(8, 9, 10)
    assert writes.rows == dict.fromkeys(MINUTE_MODELS, 2 * (3 * MINUTES_PER_DAY - 600))
    assert writes.shuffles == dict.fromkeys(MINUTE_MODELS, 0)
    harness.assert_current()


def test_check_reuses_staged_candles_from_run(folder, monkeypatch):
    def spy_read_days(log, days):
        requested_days.append(set(days))
        return original_read_days(log, days)

    harness = IncrementalLoadHarness(folder, "daily_candles")
    requested_days = []
    original_read_days = CandleLog.read_days
    harness.run(FOUR_DAY_LOG)
    harness.add(
        [
            make_candle(None, 3 * MINUTES_PER_DAY, 1),
            make_candle("A", 0, 1, window_start=None),
        ]
    )
    update = IncrementalUpdate(harness.warehouse, harness.models)
    with update.running():
        monkeypatch.setattr(CandleLog, "read_days", spy_read_days)
        assert update.check().failed == [
            "staged_candles.start_time not_null",
            "staged_candles.symbol not_null",
        ]
        staged = update.models()["staged_candles"].toArrow()
    assert requested_days == 2 * [march_dates(8) | {None}]
    assert_same_rows(harness.warehouse.read("staged_candles"), staged)


def test_merge_stages_only_retained_rows(folder, monkeypatch):
    harness = IncrementalLoadHarness(folder, "technical_indicators")
    minutes = 3 * MINUTES_PER_DAY - 600
    harness.run(FOUR_DAY_LOG)
    writes = WriteRecorder(monkeypatch)
    harness.run([make_candle("B", 600, 11, updated_at=FUTURE_TIME)])
    assert writes.rows["technical_indicators"] == 3 * minutes
    assert writes.shuffles["technical_indicators"] == 0
    harness.assert_current()


def test_technical_analysis_joins_small_symbol_table_without_shuffle(
    spark, folder, monkeypatch
):
    harness = IncrementalLoadHarness(folder, "technical_analysis")
    writes = WriteRecorder(monkeypatch)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        harness.run(FOUR_DAY_LOG)
        harness.run([make_candle("B", 600, 11, updated_at=FUTURE_TIME)])
    assert (
        writes.rows["technical_analysis"] and writes.shuffles["technical_analysis"] == 0
    )
    harness.assert_current()


def test_batches_in_arrival_order_shuffle_only_late_rows(spark, tmp_path, monkeypatch):
    def spy_write(writer, path, **options):
        if path.endswith("raw/candles_log"):
            shuffled_row_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, path, **options)

    minutes = [day * MINUTES_PER_DAY + 600 for day in (10, 13, 28)]
    log = [make_candle(symbol, minute, minute) for minute in minutes for symbol in "AB"]
    log += [
        make_candle("A", minutes[0], 1, updated_at=FUTURE_TIME),
        make_candle("B", 0, 2, updated_at=None),
    ]
    pq.write_table(
        rows.table(schemas.CANDLES_LOG, log), tmp_path / "candles_log.parquet"
    )
    shuffled_row_counts = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    merged = upsert_technical_indicators(spark, str(tmp_path))
    assert shuffled_row_counts == [0, 0, 2]
    assert_same_rows(
        merged, run_sql(sql.statement("technical_indicators"), str(tmp_path))
    )


@pytest.mark.parametrize(
    ("limit", "symbols"), [(joins.BROADCAST_LIMIT_BYTES, "B"), (0, "AB")]
)
def test_merge_repartitions_only_changed_symbols_when_broadcastable(
    folder, monkeypatch, limit, symbols
):
    def spy_repartition(partitioner, candles):
        seen_symbols.update(rows.values(candles, "symbol"))
        return repartition(partitioner, candles)

    harness = IncrementalLoadHarness(folder, "technical_indicators")
    seen_symbols = set()
    repartition = DayPartitioner.deal
    harness.run([*FOUR_DAY_LOG, make_candle("B", 2 * MINUTES_PER_DAY - 3, 20)])
    monkeypatch.setattr(DayPartitioner, "deal", spy_repartition)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    assert harness.run([make_candle("B", 2 * MINUTES_PER_DAY + 5, 11)]) == march_dates(
        10
    )
    assert seen_symbols == set(symbols)
    harness.assert_current()
