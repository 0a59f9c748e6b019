"""Shared warehouse inputs, built from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators.gapfill import MinuteGrid
from wickwork.sources.dataset import read_table
from wickwork.sources.registry import RecordSchema, get_latest_schema
from wickwork.warehouse import bronze, gold, silver


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze.staged_candles(read_table(spark, data_dir, "candles_log"))


def grid(spark: SparkSession, data_dir: str) -> MinuteGrid:
    return silver.minute_grid(staged(spark, data_dir))


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.minute_runs(grid(spark, data_dir))


def symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dim_symbols(read_table(spark, data_dir, "symbol_listings"))


def load_trade_schema(spark: SparkSession, data_dir: str) -> RecordSchema:
    return get_latest_schema(read_table(spark, data_dir, "schema_versions"))
