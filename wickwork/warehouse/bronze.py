"""Bronze models that deduplicate the at-least-once candle log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.keys import surrogate_key, surrogate_key_sql
from wickwork.operators.rows import get_top_row_per_key

STAGED_VIEW = "bronze_staged_candles"
# Maps candle log column names to warehouse column names.
COLUMN_RENAMES = {
    "batch_id": "batch_number",
    "symbol": "symbol",
    "window_start": "start_time",
    "window_end": "end_time",
    "open": "open_price",
    "high": "highest_price",
    "low": "lowest_price",
    "close": "close_price",
    "volume": "trade_volume",
    "num_trades": "total_trades",
    "updated_at": "last_updated",
}
# Sort order for picking the latest version. The value columns are only deterministic tie-breakers.
VERSION_ORDER = (
    "updated_at",
    "batch_id",
    "num_trades",
    "volume",
    "close",
    "high",
    "low",
    "open",
    "window_end",
)

_CANDLE_KEY = ("window_start", "symbol")
_CANDLE_BATCH_KEY = (*_CANDLE_KEY, "batch_id")


def get_latest_versions(candle_log: DataFrame) -> DataFrame:
    """Return the latest row per symbol and minute, keeping the log's column names."""
    return _cast_num_trades_to_long(
        get_top_row_per_key(candle_log, _CANDLE_KEY, VERSION_ORDER)
    )


def staged_candles(candle_log: DataFrame) -> DataFrame:
    """Return the latest version of each candle, including rows with a null symbol or start time."""
    renamed_df = get_latest_versions(candle_log).selectExpr(
        *map(" AS ".join, COLUMN_RENAMES.items())
    )
    return with_candle_id(renamed_df)


def with_candle_id(candles: DataFrame) -> DataFrame:
    """Add the ``candle_id`` surrogate key, which is cheaper to recompute than to store."""
    return candles.select(surrogate_key("symbol", "start_time").alias("candle_id"), "*")


def register_staged_view(candle_log: DataFrame) -> DataFrame:
    """Register the staged candles as a temporary view over ``candle_log`` and return it."""
    staged_candles(candle_log).createOrReplaceTempView(STAGED_VIEW)
    return candle_log.sparkSession.table(STAGED_VIEW)


def candles_latest(candle_log: DataFrame) -> DataFrame:
    """Return each candle's history with one version per batch, deduplicating replayed inserts."""
    return _cast_num_trades_to_long(
        get_top_row_per_key(candle_log, _CANDLE_BATCH_KEY, VERSION_ORDER)
    )


def staged_candles_view(log_name: str) -> str:
    """Return the SQL for a persistent view equivalent to :func:`staged_candles`."""
    select_list = ", ".join(map(" AS ".join, COLUMN_RENAMES.items()))
    key_expr = surrogate_key_sql("symbol", "window_start")
    return f"SELECT {key_expr} AS candle_id, {select_list} FROM ({_build_dedup_query(log_name, _CANDLE_KEY)})"


def candles_latest_view(log_name: str) -> str:
    """Return the SQL for a persistent view equivalent to :func:`candles_latest`.

    The view retains most log rows, so it uses an aggregate, which shuffles the value columns only
    if a query reads them.
    """
    value_columns = [name for name in VERSION_ORDER if name not in _CANDLE_BATCH_KEY]
    sort_fields = ", ".join(
        f"{name} IS NULL AS lacks_{name}, {name}" for name in value_columns
    )
    column_exprs = {name: f"newest.{name}" for name in value_columns}
    column_exprs["num_trades"] = "bigint(newest.num_trades)"
    select_list = ", ".join(
        f"{column_exprs.get(name, name)} AS {name}" for name in COLUMN_RENAMES
    )
    keys = ", ".join(_CANDLE_BATCH_KEY)
    latest_query = f"SELECT {keys}, max(struct({sort_fields})) AS newest FROM {log_name} GROUP BY {keys}"
    return f"SELECT {select_list} FROM ({latest_query})"


def _build_dedup_query(log_name: str, keys: Sequence[str]) -> str:
    order_by = ", ".join(f"{name} DESC NULLS FIRST" for name in VERSION_ORDER)
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    select_list = ", ".join(COLUMN_RENAMES).replace(
        "num_trades", "bigint(num_trades) AS num_trades"
    )
    return f"SELECT {select_list} FROM (SELECT *, {row_number} AS place FROM {log_name}) WHERE place = 1"


def _cast_num_trades_to_long(candle_log: DataFrame) -> DataFrame:
    return candle_log.withColumn("num_trades", F.expr("bigint(num_trades)"))
