"""Rebuild or check selected models of an existing warehouse, leaving the others unchanged."""

import uuid
from collections.abc import Collection
from contextlib import ExitStack

from pyspark.sql import DataFrame

from wickwork.operators.checks import run_checks
from wickwork.operators.gapfill import DayPartitioner
from wickwork.operators.joins import broadcast_if_small
from wickwork.warehouse import gold, silver
from wickwork.warehouse.models import MODELS, STORED_MODELS, Warehouse
from wickwork.warehouse.quality import CHECKS, QualityReport, build_quality_report
from wickwork.warehouse.refresh import runs_to_store


def run_selected(warehouse: Warehouse, models: Collection[str]) -> None:
    """Rebuild the selected models in dependency order, each from its stored direct parents."""
    _validate_model_names(models)
    warehouse.refresh_mark.write_text(uuid.uuid4().hex)
    for name in STORED_MODELS:
        if name in models:
            with ExitStack() as cache_stack:
                warehouse.table(name).overwrite(
                    _build_from_upstream(warehouse, name, cache_stack)
                )


def check_selected(warehouse: Warehouse, models: Collection[str]) -> QualityReport:
    """Run the selected models' checks on their stored rows, without writing anything."""
    _validate_model_names(models)
    checks = [check for check in CHECKS if check.model in models]
    required_models = set().union(*(check.models() for check in checks))
    return build_quality_report(
        run_checks({name: warehouse.read(name) for name in required_models}, checks)
    )


def _validate_model_names(models: Collection[str]) -> None:
    if (unknown := set(models) - MODELS.keys()) or not models:
        raise ValueError(
            f"choose among the models {list(MODELS)}, not {sorted(unknown)}"
        )


def _build_from_upstream(
    warehouse: Warehouse, name: str, cache_stack: ExitStack
) -> DataFrame:
    read_model = warehouse.read
    match name:
        case "continuous_candles":
            runs = cache_stack.enter_context(
                runs_to_store(read_model("staged_candles"))
            )
            return silver.continuous_candles(runs)
        case "technical_indicators":
            candles = read_model("continuous_candles")
            partitioner = DayPartitioner.fitting(
                candles.select("trade_date", "symbol").distinct()
            )
            return silver.compute_indicators(candles, partitioner)
        case "daily_candles":
            return silver.daily_candles(read_model("continuous_candles"))
        case "dim_symbols":
            return gold.dim_symbols(warehouse.listings.read())
        case "technical_analysis":
            symbols = broadcast_if_small(read_model("dim_symbols"))
            return gold.technical_analysis(read_model("technical_indicators"), symbols)
        case "market_breadth":
            return gold.market_breadth(
                read_model("technical_indicators"), warehouse.leader
            )
        case "periodic_performance":
            return gold.periodic_performance(
                read_model("daily_candles"), read_model("dim_symbols")
            )
    raise ValueError(f"{name} is not a stored model")
