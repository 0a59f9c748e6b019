"""Audit the delivery of trades to the topic, the candle log and the archive."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wickwork.functions.clock import MINUTE, truncate_to_day, with_floor
from wickwork.operators.rows import get_top_row_per_key
from wickwork.warehouse.bronze import VERSION_ORDER

_CANDLE_KEY = ["window_start", "symbol"]
# The prefix of the version sort order that determines the latest trade count.
_COUNT_ORDER = VERSION_ORDER[: VERSION_ORDER.index("num_trades") + 1]


def audit_partition_keys(trades_df: DataFrame) -> DataFrame:
    """Count missing or mismatched message keys and distinct partitions per topic and symbol.

    The broker only guarantees the order of a symbol's trades within a single partition.
    """
    return trades_df.groupBy("topic", "symbol").agg(
        F.expr("count(*) AS trades"),
        F.expr("count_if(msg_key IS NULL) AS missing_keys"),
        F.expr("count_if(msg_key != binary(symbol)) AS wrong_keys"),
        F.expr("count(DISTINCT partition_no) AS partition_count"),
    )


def audit_candle_log(log_df: DataFrame) -> DataFrame:
    """Count replayed inserts and candles that lost trades in a reset, per symbol and day."""
    candles_df = _summarize_logged_candles(log_df).selectExpr(
        "*", "most_trades - newest_trades AS lost"
    )
    return _group_by_symbol_and_day(candles_df).agg(
        F.expr("sum(versions) AS log_rows"),
        F.expr("count(*) AS candles"),
        F.expr("sum(versions - batches) AS replayed_rows"),
        F.expr("max(versions) AS most_versions"),
        F.expr("count_if(lost > 0) AS shrunken_candles"),
        F.expr("coalesce(sum(lost), 0) AS lost_trades"),
    )


def reconcile(log_df: DataFrame, trades_df: DataFrame) -> DataFrame:
    """Count minutes found in only one store or with mismatched trade counts, per symbol and day."""
    archive_counts_df = (
        with_floor(trades_df, "window_start", "event_timestamp", MINUTE)
        .groupBy(_CANDLE_KEY)
        .agg(F.expr("count(*) AS archived"))
    )
    log_counts_df = get_top_row_per_key(
        log_df.dropna(subset=_CANDLE_KEY), _CANDLE_KEY, _COUNT_ORDER
    ).selectExpr(*_CANDLE_KEY, "num_trades AS newest_trades", "true AS is_logged")
    return _group_by_symbol_and_day(
        log_counts_df.join(archive_counts_df, _CANDLE_KEY, "full")
    ).agg(
        F.expr("count_if(archived IS NULL) AS log_only"),
        F.expr("count_if(is_logged IS NULL) AS archive_only"),
        F.expr("count_if(newest_trades = archived) AS same_count"),
        F.expr(
            "count_if(is_logged AND coalesce(newest_trades, 0) != archived) AS other_count"
        ),
        F.expr("coalesce(sum(newest_trades), 0) AS log_trades"),
        F.expr("coalesce(sum(archived), 0) AS archive_trades"),
    )


def _summarize_logged_candles(log_df: DataFrame) -> DataFrame:
    """Return each candle's version and batch counts, and its latest and maximum trade counts."""
    nulls_last_key = ", ".join(f"{name} IS NULL, {name}" for name in _COUNT_ORDER)
    return (
        log_df.dropna(subset=_CANDLE_KEY)
        .groupBy(_CANDLE_KEY)
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("count(DISTINCT batch_id) + max(int(batch_id IS NULL)) AS batches"),
            F.expr(
                f"bigint(max(struct({nulls_last_key})).num_trades) AS newest_trades"
            ),
            F.expr("max(num_trades) AS most_trades"),
        )
    )


def _group_by_symbol_and_day(candles_df: DataFrame) -> GroupedData:
    return candles_df.groupBy(
        "symbol", truncate_to_day("window_start").alias("trade_date")
    )
