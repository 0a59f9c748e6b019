"""Analytics jobs built on the warehouse models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickwork.analytics import (
    backtest,
    classifier,
    comovement,
    divergence,
    regimes,
    rollups,
    wilder,
)
from wickwork.plans import inputs, warehouse
from wickwork.plans.defaults import TRAINING_END
from wickwork.warehouse import gold, silver


def candle_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gap-filled minute candles to 5, 15 and 60 minutes for wider chart ranges."""
    return rollups.roll_up_candles(warehouse.continuous_candles(spark, data_dir))


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover, mean return and the top-performing symbol for each sector."""
    return rollups.compute_sector_performance(
        warehouse.periodic_performance(spark, data_dir)
    )


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-, 15- and 60-minute forward returns for each trading signal."""
    return backtest.compute_forward_returns(inputs.staged(spark, data_dir))


def breadth_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weak rallies: minutes in which the market leader rises while breadth falls."""
    market_minutes = gold.market_minutes(
        warehouse.technical_indicators(spark, data_dir)
    )
    return divergence.detect_breadth_divergence(market_minutes)


def rsi_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely reversals: new swing highs or lows that RSI doesn't confirm."""
    return divergence.detect_rsi_divergence(
        silver.traded_minutes(inputs.staged(spark, data_dir))
    )


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI with Wilder's recursive smoothing over each symbol's full history."""
    return wilder.compute_wilder_rsi(inputs.runs(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols whose daily returns move together, directly or transitively."""
    return comovement.find_comovement_groups(
        warehouse.periodic_performance(spark, data_dir)
    )


def next_move_classifier(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train a classifier on the indicators to predict the probability of a price increase.

    The log losses are stored in the metadata of the ``p_up`` column.
    """
    examples = classifier.move_examples(inputs.staged(spark, data_dir), training_end)
    forecast = classifier.forecast_moves(examples)._asdict()
    return forecast.pop("predictions").withMetadata("p_up", forecast)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbol-hours into five market regimes by momentum, trend and activity."""
    traded_minutes = silver.traded_minutes(inputs.staged(spark, data_dir))
    return regimes.with_regimes(regimes.symbol_hours(traded_minutes))
