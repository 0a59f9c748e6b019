"""Scalar Avro encoder and decoder, used as a reference for the library's vectorised functions."""

import io
import json
import struct
from collections.abc import Sequence
from datetime import datetime

from tests.support.rows import to_epoch_millis
from wickwork.functions.avro import Field, parse_schema
from wickwork.functions.clock import EPOCH, MAX_EPOCH_MILLIS, MILLISECOND
from wickwork.sources.registry import RecordSchema

TIMESTAMP_TYPE = {"type": "long", "logicalType": "timestamp-millis"}
TRADE_FIELDS = {
    "symbol": "string",
    "price": "double",
    "quantity": "double",
    "event_time": TIMESTAMP_TYPE,
    "processing_time": TIMESTAMP_TYPE,
}
_STRUCT_FORMATS = {"float": "<f", "double": "<d"}


def schema_text(fields: dict) -> str:
    field_defs = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": "Sample", "fields": field_defs})


TRADE_SCHEMA = RecordSchema(3, 300, parse_schema(schema_text(TRADE_FIELDS)))


def encode_header(schema_id: int = TRADE_SCHEMA.number) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big")


def encode_trade_body(
    symbol: str, timestamp: datetime, price: float, quantity: float = 1.0
) -> bytes:
    return encode(
        [
            symbol,
            price,
            quantity,
            to_epoch_millis(timestamp),
            to_epoch_millis(timestamp),
        ],
        TRADE_SCHEMA.fields,
    )


def encode_long(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    varint_bytes = []
    while zigzag > 0x7F:
        varint_bytes.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*varint_bytes, zigzag])


def encode(record: Sequence, fields: Sequence[Field]) -> bytes:
    parts = []
    for value, field in zip(record, fields):
        if field.null_branch is not None:
            parts.append(
                encode_long(
                    field.null_branch if value is None else 1 - field.null_branch
                )
            )
        if isinstance(value, bool):
            parts.append(bytes([value]))
        elif isinstance(value, (str, bytes)):
            data = value.encode() if isinstance(value, str) else value
            parts.append(encode_long(len(data)) + data)
        elif value is not None:
            fmt = _STRUCT_FORMATS.get(field.kind)
            parts.append(struct.pack(fmt, value) if fmt else encode_long(value))
    return b"".join(parts)


def decode(body: bytes, fields: Sequence[Field]) -> dict | None:
    stream = io.BytesIO(body)

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(body) - stream.tell():
            raise ValueError("the record is cut")
        return stream.read(size)

    def read_varint(bits: int = 64) -> int:
        zigzag = 0
        for shift in range(0, 70, 7):
            byte = read_bytes(1)[0]
            zigzag |= (byte & 0x7F) << shift
            if byte < 0x80 and zigzag < 1 << bits:
                return (zigzag >> 1) ^ -(zigzag & 1)
            if byte < 0x80:
                break
        raise ValueError("the number is too large")

    def read_field(field: Field) -> object:
        if (
            field.null_branch is not None
            and {0: 0, 1: 1}[read_varint()] == field.null_branch
        ):
            return None
        if fmt := _STRUCT_FORMATS.get(field.kind):
            return struct.unpack(fmt, read_bytes(struct.calcsize(fmt)))[0]
        if field.kind == "boolean":
            return {0: False, 1: True}[read_bytes(1)[0]]
        if field.kind in ("int", "long"):
            return read_varint(32 if field.kind == "int" else 64)
        data = read_bytes(read_varint())
        return data.decode() if field.kind == "string" else data

    try:
        return {field.name: read_field(field) for field in fields}
    except (KeyError, ValueError):
        return None


def decode_trade(
    value: bytes | None, fields: Sequence[Field] = TRADE_SCHEMA.fields
) -> dict | None:
    """Decode a trade from a framed message value, or return None if it is missing or invalid."""
    record = decode(value[5:], fields) if value and value[0] == 0 else None
    timestamp_fields = ("event_time", "processing_time")
    if record is None or not all(
        0 <= record[name] <= MAX_EPOCH_MILLIS for name in timestamp_fields
    ):
        return None
    return record | {
        name: EPOCH + record[name] * MILLISECOND for name in timestamp_fields
    }
