"""Parse raw exchange messages into valid trades and rejected messages with a rejection reason."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions import json
from wickwork.functions.clock import (
    MAX_EPOCH_MILLIS,
    MILLISECOND,
    from_epoch,
    with_floor,
)
from wickwork.operators.rows import evaluate_once

# Maps each extracted field to its JSON key in the exchange payload.
MESSAGE_KEYS = {
    "event_type": "e",
    "symbol": "s",
    "trade_no": "t",
    "price": "p",
    "quantity": "q",
    "event_millis": "T",
}
_REQUIRED_FIELDS = ("symbol", "price", "quantity", "event_millis")

# Matches a valid trade in the exchange's exact format. Nearly all messages match, and
# splitting them on quotes is several times faster than parsing them as JSON.
_FAST_PATH_PATTERN = (
    r'\A\{"e":"trade","E":[1-9][0-9]{0,17}+,"s":"[A-Za-z0-9]*+","t":[1-9][0-9]{0,17}+,'
    r'"p":"[0-9]{1,18}+\.[0-9]++","q":"[0-9]{1,18}+\.[0-9]++","T":[1-9][0-9]{0,13}+,'
    r'"m":(?:true|false),"M":(?:true|false)\}\z'
)
_FAST_PATH_RESULT_SQL = """
    struct(
        string(NULL) AS fault,
        pieces[9] AS symbol,
        bigint(btrim(pieces[12], ':,')) AS trade_no,
        double(pieces[15]) AS price,
        double(pieces[19]) AS quantity,
        bigint(btrim(pieces[22], ':,')) AS event_millis
    )
"""


def classify_messages(messages_df: DataFrame) -> DataFrame:
    """Add the parsed trade fields to each message, and a rejection ``reason`` if it is invalid.

    ``processing_time`` is the arrival time, truncated to milliseconds to match the event time.
    """
    df = messages_df.withColumn("is_plain", F.col("payload").rlike(_FAST_PATH_PATTERN))
    slow_path_payload = F.expr("IF(is_plain, NULL, payload)")
    df = json.with_parsed_object(df, "fields", slow_path_payload, MESSAGE_KEYS)
    df = evaluate_once(
        df, "pieces", F.when(F.col("is_plain"), F.split("payload", '"', 24))
    )
    parsed = F.when(F.col("is_plain"), F.expr(_FAST_PATH_RESULT_SQL)).otherwise(
        _build_parse_result()
    )
    is_valid = " AND ".join(f"outcome.{name} IS NOT NULL" for name in _REQUIRED_FIELDS)
    df = evaluate_once(df, "outcome", parsed).select(
        *messages_df.columns,
        "outcome.*",
        F.expr(f"coalesce(outcome.fault, IF({is_valid}, NULL, 'bad_value')) AS reason"),
        from_epoch("outcome.event_millis", MILLISECOND).alias("event_time"),
    )
    df = with_floor(df, "processing_time", "received_at", MILLISECOND)
    return df.drop("fault", "event_millis")


def _build_parse_result() -> Column:
    """Build a struct of the message-level error, if any, and the trade fields (null if invalid)."""
    all_present = reduce(
        and_, [json.is_present(f"fields.{name}") for name in _REQUIRED_FIELDS]
    )
    error_reason = (
        F.when(F.isnull("fields"), "not_json_object")
        .when(~json.as_string("fields.event_type").eqNullSafe("trade"), "not_trade")
        .when(~all_present, "missing_field")
    )
    millis = json.as_integer("fields.event_millis")
    return F.struct(
        error_reason.alias("fault"),
        json.as_string("fields.symbol").alias("symbol"),
        json.as_integer("fields.trade_no").alias("trade_no"),
        json.as_decimal_number("fields.price").alias("price"),
        json.as_decimal_number("fields.quantity").alias("quantity"),
        F.when(millis.between(0, MAX_EPOCH_MILLIS), millis).alias("event_millis"),
    )


def get_accepted_trades(classified_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid trades from classified messages. Resent trades are not deduplicated."""
    return classified_df.filter("reason IS NULL").select(
        "message_id",
        *extra_columns,
        "symbol",
        "price",
        "quantity",
        "event_time",
        "processing_time",
    )


def get_rejected_messages(classified_df: DataFrame) -> DataFrame:
    """Return the rejected messages with their rejection reason and raw payload."""
    return classified_df.filter("reason IS NOT NULL").select(
        "message_id", "reason", "payload"
    )
