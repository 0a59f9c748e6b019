"""Tests for a persisted warehouse: catalog names, model selection, maintenance and dashboard."""

import random
import re
import uuid
from pathlib import Path

import pytest

from tests.support import awkward, rows
from tests.support.compare import assert_same_rows, get_physical_plan, run_sql
from tests.support.rows import MINUTES_PER_DAY, at, make_candle
from tests.support.writes import (
    MINUTE_MODELS,
    WriteRecorder,
    count_shuffles_with_column,
)
from wickwork import schemas, sql
from wickwork.plans import reports
from wickwork.plans.warehouse import warehouse_maintenance
from wickwork.reports import panels
from wickwork.reports.dashboard import Dashboard
from wickwork.sources.candle_log import CandleLog
from wickwork.sources.files import Location
from wickwork.sources.tables import ParquetTable
from wickwork.warehouse.bronze import candles_latest
from wickwork.warehouse.incremental import IncrementalUpdate
from wickwork.warehouse.maintenance import compact_table
from wickwork.warehouse.models import STORED_MODELS, Warehouse
from wickwork.warehouse.refresh import full_refresh
from wickwork.warehouse.selection import check_selected, run_selected

LAST_MINUTE = 9 * MINUTES_PER_DAY + 3
LOG = [
    make_candle("SILENT", 1430, 7),
    *(make_candle("A", LAST_MINUTE - n * 7, 9 + n % 4) for n in range(40)),
]


def build_refreshed_warehouse(spark, folder):
    warehouse = Warehouse(folder, catalog_prefix=f"w{uuid.uuid4().hex}_").publish()
    log = warehouse.log.append(rows.create_df(spark, schemas.CANDLES_LOG, LOG))
    listings_df = rows.create_df(spark, schemas.SYMBOL_LISTINGS, [rows.listing("A")])
    full_refresh(warehouse, log.read(), listings_df)
    return warehouse


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    return build_refreshed_warehouse(
        spark, Location(spark, str(tmp_path_factory.mktemp("a warehouse")))
    )


def test_catalog_exposes_new_partitions_after_incremental_update(spark, folder):
    warehouse = build_refreshed_warehouse(spark, folder).publish()
    mart = warehouse.catalog_name("gold", "technical_analysis")
    assert spark.sql(f"SELECT max(window_start) FROM {mart}").first()[0] == at(
        LAST_MINUTE + 1
    )
    new_candles = [
        make_candle("A", LAST_MINUTE + MINUTES_PER_DAY, 1),
        make_candle("A", 0, 1, window_start=None),
    ]
    warehouse.log.append(rows.create_df(spark, schemas.CANDLES_LOG, new_candles))
    view_df = spark.table(warehouse.catalog_name("bronze", "staged_candles"))
    assert_same_rows(view_df, warehouse.read("staged_candles"))
    IncrementalUpdate(warehouse, ["technical_analysis"]).run()
    expected_df = warehouse.read("technical_analysis")
    assert_same_rows(
        spark.sql(f"SELECT * FROM {mart}").select(expected_df.columns), expected_df
    )


def test_publish_rejects_catalog_names_of_another_warehouse(stored, folder):
    with pytest.raises(ValueError, match="is taken"):
        Warehouse(folder, catalog_prefix=stored.publish().catalog_prefix).publish()


def test_models_built_from_stored_parents_match_full_refresh(stored):
    refreshed_tables = {name: stored.read(name).toArrow() for name in STORED_MODELS}
    run_selected(stored, STORED_MODELS[::-1])
    for name, expected in refreshed_tables.items():
        assert_same_rows(stored.read(name), expected)


def test_selection_rebuilds_and_checks_only_selected_models(stored):
    files_before = set(Path(stored.location.path).rglob("*.parquet"))
    run_selected(stored, ["daily_candles"])
    assert check_selected(stored, ["daily_candles"]).passed
    failed_checks = check_selected(stored, ["technical_analysis"]).failed
    assert failed_checks == ["technical_analysis.symbol relationships"]
    changed_files = files_before ^ set(Path(stored.location.path).rglob("*.parquet"))
    assert {file.parent.parent.name for file in changed_files} == {"daily_candles"}
    with pytest.raises(ValueError, match="weekly_candles"):
        run_selected(stored, ["weekly_candles"])


@pytest.mark.parametrize(
    ("panel", "mart", "arguments", "days"),
    [
        ("market_sentiment", "market_breadth", (), 1),
        ("live_signals", "technical_analysis", (), 2),
        ("completeness", "technical_analysis", (at(LAST_MINUTE),), 2),
        ("completeness", "technical_analysis", (at(9 * LAST_MINUTE),), 1),
        ("data_lag", "technical_analysis", (at(LAST_MINUTE), "A"), 1),
        ("data_lag", "technical_analysis", (at(LAST_MINUTE),), 10),
        (
            "price_action",
            "technical_analysis",
            (at(LAST_MINUTE - 30), at(LAST_MINUTE)),
            2,
        ),
    ],
)
def test_panel_prunes_date_partitions(stored, panel, mart, arguments, days):
    panel_df = getattr(Dashboard(stored), panel)(*arguments)
    assert re.search(r"PartitionFilters: \[.*trade_date", get_physical_plan(panel_df))
    assert len({Path(file).parent for file in panel_df.inputFiles()}) == days
    assert_same_rows(panel_df, getattr(panels, panel)(stored.read(mart), *arguments))


@pytest.mark.parametrize(
    "query",
    [
        reports.report_market_sentiment,
        reports.report_completeness,
        reports.report_live_signals,
        reports.report_data_lag,
    ],
)
def test_panel_scans_raw_log_once(spark, sample_dir, query):
    panel_df = query(spark, sample_dir)
    panel_df.collect()
    final_plans = re.findall(
        r"== Final Plan ==(.*?)== Initial Plan ==", get_physical_plan(panel_df), re.S
    )
    assert len(set(re.findall(r"Scan parquet +\(\d+\)", "".join(final_plans)))) == 1


def test_compaction_merges_files_and_recovers_from_partial_write(
    spark, folder, monkeypatch
):
    log = CandleLog(folder / "log")
    load_df = rows.create_df(
        spark, schemas.CANDLES_LOG, [*LOG, make_candle("A", 0, 1, window_start=None)]
    )
    log.append(load_df).append(load_df)
    original_write = ParquetTable._write

    def fail_after_partial_write(table, df, mode, **options):
        if table != log.table:
            return original_write(table, df, mode, **options)
        original_write(table, df.filter("close = 9"), mode, **options)
        raise OSError("the machine went down")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "_write", fail_after_partial_write)
        compact_table(log.table)
    compact_table(log.append(load_df).table)
    assert_same_rows(log.read(), load_df.union(load_df).union(load_df))
    assert len(list(Path(folder.path).rglob("*.parquet"))) == len(log.table.days()) == 4


def test_column_statistics_are_exact_or_within_tolerance(spark, data_dir):
    mart, expected = "technical_analysis", {}
    for name, statement in {
        "candles_log": "FROM candles_log",
        mart: sql.statement(mart),
    }.items():
        table = run_sql(statement, data_dir)
        expected |= {(name, column): table[column] for column in table.column_names}
    actual = {row[:2]: row for row in warehouse_maintenance(spark, data_dir).collect()}
    assert actual.keys() == expected.keys() and len(actual) == 33
    for (name, column), values in expected.items():
        row, distinct_count = actual[name, column], len(values.drop_null().unique())
        assert (row.row_count, row.null_count) == (len(values), values.null_count)
        assert 0 <= row.distinct_estimate <= row.row_count - row.null_count
        if column not in ("sma_5", "sma_20", "rsi_14"):
            assert (
                abs(row.distinct_estimate - distinct_count) <= 0.05 * distinct_count + 1
            )


def assert_clustered_and_sorted(warehouse, model):
    """Assert that the rows for each symbol and day are stored in one file, sorted by time."""
    offset_expr = "_metadata.row_index - hour(window_start) * 60 - minute(window_start)"
    offsets_df = warehouse.read(model).selectExpr(
        "symbol", "trade_date", "_metadata.file_path", offset_expr
    )
    assert (
        offsets_df.distinct().count()
        == offsets_df.select("symbol", "trade_date").distinct().count()
    )


def test_full_refresh_writes_minute_models_without_shuffle(spark, folder, monkeypatch):
    recorder = WriteRecorder(monkeypatch)
    warehouse = build_refreshed_warehouse(spark, folder)
    for model in MINUTE_MODELS:
        assert (recorder.rows[model], recorder.shuffles[model]) == (
            warehouse.read(model).count(),
            0,
        )
        assert_clustered_and_sorted(warehouse, model)


def test_candles_latest_view_prunes_unused_price_columns(spark, folder):
    warehouse = Warehouse(folder, catalog_prefix=f"w{uuid.uuid4().hex}_").publish()
    log_df = rows.create_df(
        spark,
        schemas.CANDLES_LOG,
        awkward.generate_candle_log(random.Random(5), [at()], 4000),
    )
    warehouse.log.append(log_df)
    view_df = spark.table(warehouse.catalog_name("raw", "candles_latest"))
    assert_same_rows(view_df, candles_latest(log_df))
    summary_df = view_df.selectExpr("count(*)", "max(window_start)")
    assert count_shuffles_with_column(
        summary_df, "symbol"
    ) == 1 and "close" not in get_physical_plan(summary_df)


def test_selection_shuffles_minute_rows_only_for_indicators(spark, folder, monkeypatch):
    warehouse = build_refreshed_warehouse(spark, folder)
    new_candles = [make_candle(f"S{index}", 0, 1) for index in range(20)]
    warehouse.log.append(rows.create_df(spark, schemas.CANDLES_LOG, new_candles))
    recorder = WriteRecorder(monkeypatch)
    run_selected(warehouse, MINUTE_MODELS)
    assert recorder.shuffles == dict.fromkeys(MINUTE_MODELS, 0) | {
        "technical_indicators": 1
    }
    for model in MINUTE_MODELS:
        assert_clustered_and_sorted(warehouse, model)
        assert len(warehouse.read(model).inputFiles()) <= 4 * len(
            warehouse.table(model).days()
        )
