"""Full refresh: rebuild the layers from the raw log, regardless of existing table contents."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.session import cached, materialize, run_concurrently
from wickwork.warehouse import bronze, gold, silver
from wickwork.warehouse.models import (
    STORED_MODELS,
    ModelPlans,
    Warehouse,
    describe,
    group_by_stage,
)
from wickwork.warehouse.quality import QualityReport, check_models


@contextmanager
def runs_to_store(staged: DataFrame) -> Iterator[DataFrame]:
    """Yield the minute runs partitioned by output file, caching their candles until exit."""
    grid = silver.minute_grid(staged)
    with cached(grid.candles):
        yield silver.minute_runs(grid.in_day_slices())


def build_models(
    warehouse: Warehouse,
    staged: DataFrame,
    listings: DataFrame,
    models: Collection[str] = STORED_MODELS,
) -> dict[str, DataFrame]:
    """Overwrite the tables of ``models`` in dependency order and read them back."""
    built_models = {}

    def rebuild(name: str) -> DataFrame:
        return warehouse.table(name).overwrite(plans.build(name)).read()

    with runs_to_store(staged) as runs, cached(runs):
        # Force evaluation so that an unreadable log fails before any table is overwritten.
        runs.count()
        symbols = gold.dim_symbols(warehouse.load_listings(listings))
        plans = ModelPlans(runs, symbols, warehouse.leader)
        warehouse.refresh_mark.write_text(uuid.uuid4().hex)
        for stage in group_by_stage(models):
            built_models.update(
                zip(stage, run_concurrently(warehouse.spark, rebuild, stage))
            )
    return built_models


def full_refresh(
    warehouse: Warehouse, log: DataFrame, listings: DataFrame
) -> tuple[DataFrame, QualityReport]:
    """Build and check all models. Return one summary row per model and the quality report."""
    # Snapshot the bronze view so that all models see the same rows despite concurrent appends.
    candles = materialize(bronze.register_staged_view(log).drop("candle_id"), "staged")
    staged = bronze.with_candle_id(candles)
    models = {"staged_candles": staged} | build_models(warehouse, staged, listings)
    report = check_models(models, warehouse.check_results)
    failure_counts = report.results.groupBy("model").agg(
        F.expr("count_if(NOT passed) AS failed_checks")
    )
    summary = describe(models)
    return (
        summary.join(failure_counts, "model").select(*summary.columns, "failed_checks"),
        report,
    )
