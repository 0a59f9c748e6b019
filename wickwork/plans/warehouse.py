"""Warehouse models and the jobs that build, update, validate and export them."""

from collections.abc import Iterator, Sequence
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork import schemas
from wickwork.operators.rows import union_by_name
from wickwork.plans import inputs
from wickwork.plans.defaults import (
    EXPORT_DAY,
    LOAD_CUTOFFS,
    LOG_APPENDS,
    SELECTED_COMMANDS,
)
from wickwork.session import materialize, meanwhile, new_scratch_dir
from wickwork.sources.candle_log import append_load
from wickwork.sources.csv_files import read_csv
from wickwork.sources.dataset import read_table
from wickwork.sources.layers import ViewLayer
from wickwork.sources.replay import split_round_robin, split_at_cutoffs
from wickwork.warehouse import bronze, export, gold, quality, refresh, serving, silver
from wickwork.warehouse.incremental import IncrementalUpdate, WrittenDays
from wickwork.warehouse.maintenance import run_maintenance
from wickwork.warehouse.models import (
    GOLD_MODELS,
    MODELS,
    STORED_MODELS,
    ModelPlans,
    Warehouse,
    describe,
    describe_catalog,
)
from wickwork.warehouse.selection import check_selected, run_selected


def staged_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze view of the latest candle versions, with business column names."""
    return bronze.register_staged_view(read_table(spark, data_dir, "candles_log"))


def candles_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw view with one version per candle and batch, deduplicating replayed inserts."""
    return bronze.candles_latest(read_table(spark, data_dir, "candles_log"))


def continuous_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver minute series per symbol, forward-filling gaps with the last close."""
    return silver.continuous_candles(inputs.runs(spark, data_dir))


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver model of price changes, moving averages and RSI per symbol and minute."""
    return silver.technical_indicators(inputs.runs(spark, data_dir))


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver model of daily candles with intraday volatility."""
    return silver.daily_candles(inputs.runs(spark, data_dir))


def dim_symbols(
    spark: SparkSession, data_dir: str, listings_csv: str | None = None
) -> DataFrame:
    """Write the gold dimension of listed pairs and their keys from the listings table or a CSV."""
    if listings_csv:
        listings = read_csv(spark, listings_csv, schemas.SYMBOL_LISTINGS, header=True)
    else:
        listings = read_table(spark, data_dir, "symbol_listings")
    return _create_temp_warehouse(spark).store_symbols(listings).symbols()


def technical_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold mart of per-minute signals and recommendations with symbol attributes."""
    indicators = technical_indicators(spark, data_dir)
    return gold.technical_analysis(indicators, inputs.symbols(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold mart of market turnover, leader dominance, breadth and sentiment by minute."""
    return gold.market_breadth(technical_indicators(spark, data_dir))


def periodic_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold mart of returns, volatility and liquidity per listed symbol and day."""
    daily = daily_candles(spark, data_dir)
    return gold.periodic_performance(daily, inputs.symbols(spark, data_dir))


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and validate all models, returning one summary row per model."""
    log = read_table(spark, data_dir, "candles_log")
    listings = read_table(spark, data_dir, "symbol_listings")
    summary, _ = refresh.full_refresh(_create_temp_warehouse(spark), log, listings)
    return summary


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = LOAD_CUTOFFS
) -> DataFrame:
    """Load the log incrementally, updating, validating and summarising models after each load."""
    update = IncrementalUpdate(_create_warehouse_with_symbols(spark, data_dir))
    summaries = []
    for load_no, _ in enumerate(
        _run_incremental_loads(update, data_dir, cuts), start=1
    ):
        with meanwhile(spark, update.check):
            summary = materialize(describe(update.models()), "description")
        summaries.append(summary.select(F.lit(load_no).alias("load_no"), "*"))
    return union_by_name(summaries)


def warehouse_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse-wide data quality results for each load and a final run with no new data."""
    update = IncrementalUpdate(_create_warehouse_with_symbols(spark, data_dir))
    for _ in _run_incremental_loads(update, data_dir, LOAD_CUTOFFS):
        update.check()
    update.run()
    update.check()
    return update.quality_history.read()


def warehouse_catalog(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Summarise each layer in the SQL catalog after a full refresh, an append and an update."""
    warehouse = Warehouse(
        new_scratch_dir(spark, "warehouse"), catalog_prefix=prefix
    ).publish()
    log = read_table(spark, data_dir, "candles_log")
    initial_load, incremental_load = split_at_cutoffs(
        log, "updated_at", LOAD_CUTOFFS[-1:]
    )

    def snapshot_catalog(stage_no: int) -> DataFrame:
        snapshot = describe_catalog(warehouse).select(
            F.lit(stage_no).alias("stage_no"), "*"
        )
        return materialize(snapshot, "catalog")

    listings = read_table(spark, data_dir, "symbol_listings")
    refresh.full_refresh(
        warehouse, append_load(warehouse.log, initial_load).read(), listings
    )
    after_refresh = snapshot_catalog(1)
    append_load(warehouse.log, incremental_load)
    after_append = snapshot_catalog(2)
    IncrementalUpdate(warehouse).run()
    return union_by_name([after_refresh, after_append, snapshot_catalog(3)])


def warehouse_selected_run(
    spark: SparkSession,
    data_dir: str,
    commands: Sequence[
        tuple[Literal["run", "test"], Sequence[str]]
    ] = SELECTED_COMMANDS,
) -> DataFrame:
    """Run or test selected models in a stale warehouse; summarise all models after each command."""
    warehouse = _create_temp_warehouse(spark)
    log = read_table(spark, data_dir, "candles_log")
    initial_load, incremental_load = split_at_cutoffs(
        log, "updated_at", LOAD_CUTOFFS[:1]
    )
    listings = read_table(spark, data_dir, "symbol_listings")
    refresh.full_refresh(
        warehouse, append_load(warehouse.log, initial_load).read(), listings
    )
    append_load(warehouse.log, incremental_load)

    def execute(command_no: int, action: str, models: Sequence[str]) -> DataFrame:
        report = {"run": run_selected, "test": check_selected}[action](
            warehouse, models
        )
        failure_counts = (
            report.results.groupBy("model").sum("failures").collect() if report else []
        )
        failure_exprs = [
            F.when(F.col("model") == model, count) for model, count in failure_counts
        ]
        summary = describe({name: warehouse.read(name) for name in MODELS}).select(
            F.lit(command_no).alias("command_no"),
            "model",
            F.col("model").isin(*models).alias("selected"),
            "row_count",
            "control_sum",
            F.coalesce(*failure_exprs, F.lit(None)).cast("long").alias("failures"),
        )
        return materialize(summary, "description")

    return union_by_name(
        [
            execute(command_no, *command)
            for command_no, command in enumerate(commands, start=1)
        ]
    )


def warehouse_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small files in the candle log and signal mart and return their column statistics."""
    warehouse = _create_temp_warehouse(spark)
    log = read_table(spark, data_dir, "candles_log")
    for batch in split_round_robin(log, "updated_at", LOG_APPENDS):
        warehouse.log.append(batch)
    listings = read_table(spark, data_dir, "symbol_listings")
    staged = warehouse.read("staged_candles")
    refresh.build_models(warehouse, staged, listings, ["technical_analysis"])
    return run_maintenance(warehouse)


def upsert_continuous_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert continuous candles from the log and return the table."""
    return _build_model_incrementally(
        _create_temp_warehouse(spark), data_dir, "continuous_candles"
    )


def upsert_technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert technical indicators from the log and return the table."""
    return _build_model_incrementally(
        _create_temp_warehouse(spark), data_dir, "technical_indicators"
    )


def upsert_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert daily candles from the log and return the table."""
    return _build_model_incrementally(
        _create_temp_warehouse(spark), data_dir, "daily_candles"
    )


def upsert_technical_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the signal mart from the log and return the table."""
    return _build_model_incrementally(
        _create_warehouse_with_symbols(spark, data_dir), data_dir, "technical_analysis"
    )


def upsert_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the market breadth mart from the log and return the table."""
    return _build_model_incrementally(
        _create_temp_warehouse(spark), data_dir, "market_breadth"
    )


def upsert_periodic_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the performance mart from the log and return the table."""
    return _build_model_incrementally(
        _create_warehouse_with_symbols(spark, data_dir),
        data_dir,
        "periodic_performance",
    )


def warehouse_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared data quality checks on the eight models and count failures per check."""
    runs = materialize(inputs.runs(spark, data_dir), "minute-runs")
    model_plans = ModelPlans(runs, inputs.symbols(spark, data_dir))
    models = {name: model_plans.build(name) for name in STORED_MODELS}
    models["staged_candles"] = inputs.staged(spark, data_dir)
    return quality.check_models(
        models, _create_temp_warehouse(spark).check_results
    ).results


def quality_failing_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze candles that fail data quality checks, one row per candle and failed check."""
    return quality.find_failing_candles(inputs.staged(spark, data_dir))


def gold_daily_export(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DAY
) -> DataFrame:
    """Export a daily CSV snapshot of each gold table and return counts for the exported data."""
    warehouse = _create_temp_warehouse(spark)
    lake_dir = new_scratch_dir(spark, "lake")
    listings = read_table(spark, data_dir, "symbol_listings")
    refresh.build_models(
        warehouse, inputs.staged(spark, data_dir), listings, GOLD_MODELS
    )
    snapshots = export.export_layer(warehouse.layer("gold"), lake_dir, day)
    return export.describe_snapshots(lake_dir, snapshots)


def gold_snapshot_restore(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DAY
) -> DataFrame:
    """Export a daily CSV snapshot of the signal mart and restore it with the original schema."""
    lake_dir = new_scratch_dir(spark, "lake")
    mart = "technical_analysis"
    layer = ViewLayer("gold", {mart: technical_analysis(spark, data_dir)})
    export.export_table(layer, mart, lake_dir, day)
    return export.restore_table(
        lake_dir, day, layer.name, mart, layer.read(mart).schema
    )


def serving_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three marts in date partitions sorted by symbol and time; summarise each date."""
    staged = inputs.staged(spark, data_dir)
    listings = read_table(spark, data_dir, "symbol_listings")
    marts = refresh.build_models(
        _create_temp_warehouse(spark), staged, listings, serving.MARTS
    )
    return serving.describe_days(marts)


def _create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(new_scratch_dir(spark, "warehouse"))


def _create_warehouse_with_symbols(spark: SparkSession, data_dir: str) -> Warehouse:
    return _create_temp_warehouse(spark).store_symbols(
        read_table(spark, data_dir, "symbol_listings")
    )


def _run_incremental_loads(
    update: IncrementalUpdate, data_dir: str, cuts: Sequence[datetime]
) -> Iterator[WrittenDays]:
    """Append each batch to the raw log, run the update and yield the written partition dates."""
    log = read_table(update.warehouse.spark, data_dir, "candles_log")
    for batch in split_at_cutoffs(log, "updated_at", cuts):
        append_load(update.warehouse.log, batch)
        with update.running() as written_days:
            yield written_days


def _build_model_incrementally(
    warehouse: Warehouse, data_dir: str, model: str
) -> DataFrame:
    list(
        _run_incremental_loads(
            IncrementalUpdate(warehouse, [model]), data_dir, LOAD_CUTOFFS
        )
    )
    return warehouse.table(model).read()
