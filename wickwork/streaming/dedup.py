"""Deduplicate trades that a feed resends after a reconnect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.ingest.messages import get_accepted_trades, classify_messages
from wickwork.operators.ohlcv import CANDLE_INTERVAL
from wickwork.operators.rows import union_by_name
from wickwork.session import settings
from wickwork.sources.batch_state import BatchOutput
from wickwork.sources.files import Location
from wickwork.streaming.jobs import (
    ROCKSDB_STATE_CONFIG,
    TriggerInterval,
    Job,
    start_job,
)

_TRADE_KEY = ("feed", "symbol", "trade_no")


def start_dedup(
    messages: DataFrame,
    output: BatchOutput,
    checkpoint: Location,
    interval: TriggerInterval = CANDLE_INTERVAL,
) -> Job:
    """Keep the first message per feed, symbol and trade number, and all trades without a number.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle them all.
    Instead, the state counts occurrences per trade key: a trade is new if all of its occurrences
    are in the current batch.
    """
    trades = get_accepted_trades(
        classify_messages(messages), "feed", "trade_no", "received_at"
    )
    key_counts = trades.filter("trade_no IS NOT NULL").groupBy(*_TRADE_KEY).count()
    trades_and_counts = union_by_name([trades, key_counts])
    output.create(_deduplicate_trades(trades_and_counts).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.write(_deduplicate_trades(batch_df), batch_id)

    writer = trades_and_counts.writeStream.outputMode("update").foreachBatch(
        write_batch
    )
    with settings(messages.sparkSession, ROCKSDB_STATE_CONFIG):
        return start_job(checkpoint, interval, dedup=writer)


def _deduplicate_trades(trades_and_counts: DataFrame) -> DataFrame:
    return (
        trades_and_counts.groupBy(
            *_TRADE_KEY, F.expr("nvl2(trade_no, NULL, message_id)")
        )
        .agg(
            F.expr(
                "min(struct(received_at, message_id, price, quantity, event_time))"
                " FILTER (WHERE count IS NULL) AS first"
            ),
            F.expr("coalesce(max(count) = count_if(count IS NULL), true) AS is_new"),
        )
        .filter("is_new")
        .select(
            "first.message_id",
            *_TRADE_KEY,
            "first.price",
            "first.quantity",
            "first.event_time"
        )
    )
