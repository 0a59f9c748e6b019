"""Reprocess captured exchange messages into trade signals in one batch, bypassing topic and log."""

from pyspark.sql import DataFrame

from wickwork.ingest.messages import get_accepted_trades, classify_messages
from wickwork.operators.ohlcv import build_minute_candles
from wickwork.session import materialize
from wickwork.warehouse import bronze, gold, silver


def rebuild_signals_from_messages(
    messages: DataFrame, listings: DataFrame
) -> DataFrame:
    """Rebuild the signal mart as if every valid message had arrived on time."""
    trades = get_accepted_trades(classify_messages(messages))
    # Downstream steps read the candles repeatedly, so materialize them to parse messages only once.
    candles = materialize(
        build_minute_candles(trades, "event_time", ["message_id"]), "candles"
    )
    grid = silver.minute_grid(candles.withColumnsRenamed(bronze.COLUMN_RENAMES))
    indicators = silver.technical_indicators(silver.minute_runs(grid))
    return gold.technical_analysis(indicators, gold.dim_symbols(listings))
