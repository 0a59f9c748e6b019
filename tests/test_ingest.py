"""Tests for message and topic record ingestion. Payloads are synthetic; some are deliberately malformed."""

import json
import math
import random
import re
from datetime import datetime

import pytest

from tests.support import captured, rows, wire
from tests.support.compare import assert_rows
from wickwork import schemas
from wickwork.functions.clock import MAX_EPOCH_MILLIS
from wickwork.functions.json_limits import sanitize_json
from wickwork.ingest import frames, messages
from wickwork.monitoring import progress
from wickwork.plans import audits, ingest
from wickwork.sources.registry import UnknownSubjectError, get_latest_schema


def classify(spark, payloads):
    message_rows = [
        rows.make_message(n, payload, rows.at(seconds=1.0009))
        for n, payload in enumerate(payloads)
    ]
    return messages.classify_messages(
        rows.create_df(spark, schemas.TRADE_MESSAGES, message_rows)
    )


def reference_rejection_reason(payload):
    def is_decimal(value):
        decimal_match = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", str(value), re.ASCII
        )
        return decimal_match and math.isfinite(float(str(value)))

    try:
        fields = json.loads(payload, parse_constant=int)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "not_json_object"
    if fields.get("e") != "trade":
        return "not_trade"
    symbol, price, quantity, timestamp = required_values = [
        fields.get(key) for key in "spqT"
    ]
    if None in required_values:
        return "missing_field"
    is_valid_timestamp = type(timestamp) is int and 0 <= timestamp <= MAX_EPOCH_MILLIS
    is_valid = (
        isinstance(symbol, str)
        and is_decimal(price)
        and is_decimal(quantity)
        and is_valid_timestamp
    )
    return None if is_valid else "bad_value"


def test_fuzzed_message_classification_matches_strict_parser(spark):
    rng = random.Random(6)
    mutations = [*"\"{}[],:\\ \n\t\0'/+-.e09é", "", "", "null", "NaN", "\\u0041"]
    mutations += ["e999999999", "9" * 40]
    mutations += [
        ',"e":"trade"',
        ',"p":{"a":1}',
        ',"x":{"a":1,"a":2}',
        ',"_seal":"x"',
        "},{",
    ]

    def mutate(payload):
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(payload) + 1)
            payload = (
                payload[:index]
                + rng.choice(mutations)
                + payload[index + rng.randint(0, 1) :]
            )
        return payload

    payloads = [
        mutate(rows.payload(p=rng.choice(["10.5", 10.5]))) for _ in range(20_000)
    ]
    actual = classify(spark, payloads).select("payload", "reason").collect()
    assert [
        row for row in actual if row.reason != reference_rejection_reason(row.payload)
    ] == []


JSON_EXCEEDING_PARSER_LIMITS = [
    '"x":' + "[" * 50_000 + "]" * 50_000,
    '"x":' + "1" * 5000,
    '"t":{"a":1,"a":2}',
    '"t":' + '{"a":' * 1500 + "1" + "}" * 1500,
    f'"{"k" * 60_000}":1',
]


def test_well_formed_json_of_any_size_or_depth_is_accepted(spark):
    def get_reasons(extra_fields):
        payloads = [f"{rows.payload()[:-1]},{field}}}" for field in extra_fields]
        return [
            row.reason
            for row in classify(spark, payloads).orderBy("message_id").collect()
        ]

    assert (
        get_reasons([*JSON_EXCEEDING_PARSER_LIMITS, '"p":0.' + "3" * 2000])
        == [None] * 6
    )
    assert get_reasons(['"p":{"a":1,"a":2}', '"q":' + "9" * 2000]) == ["bad_value"] * 2
    assert (
        get_reasons(f"{field}," for field in JSON_EXCEEDING_PARSER_LIMITS)
        == ["not_json_object"] * 5
    )


def test_sanitize_json_matches_strict_parser():
    rng = random.Random(8)
    tokens = [
        *"{}[]:,  ",
        '"a"',
        '"a":',
        '"\\u0061":',
        '"\\x"',
        "1",
        "-0.5e3",
        "01",
        "null",
        "{}",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(60_000)]
    for text in [*texts, *(f'{{"b":[{text}],"b2":{{{text}}}}}' for text in texts)]:
        try:
            expected = [json.loads(text)]
        except ValueError:
            expected = None
        sanitized = sanitize_json(text)
        assert (sanitized and [json.loads(sanitized)]) == expected, text


def test_both_progress_queries_accept_duplicate_json_keys(spark):
    report = (
        '{"runId":"r","timestamp":"2025-03-08T00:00:00Z","sources":[{"endOffset":{"t":{"0":1}},'
        '"latestOffset":{"t":{"0":4}}}],"durationMs":{"triggerExecution":1,"triggerExecution":2}}'
    )
    reports = rows.create_df(
        spark, schemas.STREAM_PROGRESS, [{"site": "a", "report": report}]
    )
    assert rows.values(progress.extract_progress_samples(reports), "reading") == [2]
    assert rows.values(progress.compute_stream_lag(reports), "total_lag") == [3]


def test_trade_parsing_is_independent_of_json_formatting(spark):
    canonical = rows.payload(p="250.75", q="0.004", T=1735689600123)
    reformatted = canonical.replace(",", " ,\n").replace("AAA", "A\\u0041A")
    unquoted = '{"T":1735689600123,"q":4e-3,"p":250.75,"s":"AAA","e":"trade"}'
    trades = messages.get_accepted_trades(
        classify(spark, [canonical, reformatted, unquoted])
    ).drop("message_id")
    timestamps = datetime(2025, 1, 1, microsecond=123_000), rows.at(seconds=1)
    assert trades.collect() == [("AAA", 250.75, 0.004, *timestamps)] * 3


def test_message_is_rejected_with_first_matching_reason(spark):
    reasons = {
        None: "not_json_object",
        rows.payload() + "]": "not_json_object",
        '"text"': "not_json_object",
        rows.payload(e=..., E="trade", p=...): "not_trade",
        rows.payload(T=..., p="x"): "missing_field",
        rows.payload(q=None): "missing_field",
        rows.payload(p="0x10"): "bad_value",
        rows.payload(T=253402300800000): "bad_value",
        rows.payload(T=253402300799999): None,
    }
    assert (
        dict(classify(spark, reasons).select("payload", "reason").collect()) == reasons
    )


def test_trades_round_trip_through_frames(spark):
    payloads = [
        rows.payload(s="星 ", p="-0.1", T=0),
        rows.payload(s="", T=253402300799999),
    ]
    trades = messages.get_accepted_trades(classify(spark, payloads))
    framed = frames.with_frame(trades, wire.TRADE_SCHEMA).selectExpr(
        "'t' AS topic", "0 AS partition_no", "message_id AS log_offset", "msg_value"
    )
    decoded = frames.decode_frames(framed, wire.TRADE_SCHEMA).drop(
        "topic", "partition_no"
    )
    assert sorted(decoded.collect()) == sorted(trades.collect())


def test_schema_validation_raises_on_missing_column(spark):
    with pytest.raises(frames.SchemaMismatchError, match="quantity double"):
        frames.validate_against_schema(
            classify(spark, []).drop("quantity"), wire.TRADE_SCHEMA
        )


def test_unknown_subject_error_includes_subject_name(spark):
    with pytest.raises(UnknownSubjectError, match="trades-value"):
        get_latest_schema(rows.create_df(spark, schemas.SCHEMA_VERSIONS, []))


def test_frame_decode_matches_reference(spark, data_dir):
    assert_rows(ingest.frame_decode(spark, data_dir), captured.trades(data_dir))


def test_undecodable_frames_are_quarantined(spark, data_dir):
    def get_quarantine_fields(value):
        if value is None:
            return {"reason": "no_value"}
        size = {"value_bytes": len(value)}
        if len(value) <= 5 or value[0]:
            return size | {"reason": "too_short" if len(value) <= 5 else "bad_magic"}
        return size | {"reason": "bad_body", "schema_no": int.from_bytes(value[1:5])}

    expected = [
        record | get_quarantine_fields(record["msg_value"])
        for record in captured.table(data_dir, "trade_frames")
        if not wire.decode_trade(record["msg_value"])
    ]
    assert_rows(ingest.frame_quarantine(spark, data_dir), expected)


def test_frames_decode_using_schema_id_in_header(spark, data_dir):
    schemas_by_header = {
        wire.encode_header(schema.number): schema
        for schema in captured.load_trade_schemas(data_dir)
    }
    expected = [
        record | trade | {"schema_version": schema.version}
        for record in captured.trades(data_dir)
        if (schema := schemas_by_header.get(record["msg_value"][:5]))
        and (trade := wire.decode_trade(record["msg_value"], schema.fields))
    ]
    assert_rows(ingest.frame_decode_by_schema(spark, data_dir), expected)


def test_key_audit_counts_missing_and_mismatched_keys(spark, data_dir):
    def build_audit_row(trades):
        keys = [trade["msg_key"] for trade in trades]
        return trades[0] | {
            "trades": len(keys),
            "missing_keys": keys.count(None),
            "wrong_keys": sum(
                key not in (None, trades[0]["symbol"].encode()) for key in keys
            ),
            "partition_count": len({trade["partition_no"] for trade in trades}),
        }

    groups = captured.group_rows(captured.trades(data_dir), "topic", "symbol")
    assert_rows(
        audits.topic_key_audit(spark, data_dir), map(build_audit_row, groups.values())
    )
