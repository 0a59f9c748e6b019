"""Arrow-vectorized encoding and decoding of Avro binary records with primitive fields.

Spark's ``from_avro`` needs an extra package and reads every record with the same schema. These
functions need no extra package, decode corrupt records as null, and support per-record schemas.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

from wickwork.session import register_module_by_value

register_module_by_value(__name__)

_ARROW_TYPES = {
    "null": pa.null(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
    "string": pa.string(),
}
_TYPE_PROMOTIONS = {"int": "long", "float": "double"}
_VARINT_SHIFTS = np.arange(0, 70, 7, dtype=np.uint64)


class Field(NamedTuple):
    """A record field. ``null_branch`` is the index of null in its union, if it is nullable."""

    name: str
    kind: str
    null_branch: int | None = None
    logical_type: str | None = None


def parse_schema(text: str) -> tuple[Field, ...]:
    """Parse a record schema into fields. Only primitives and nullable primitives are supported."""
    schema = json.loads(text)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise ValueError("an Avro record schema is required")
    return tuple(
        _parse_field(field["name"], field["type"]) for field in schema["fields"]
    )


def _parse_field(name: str, avro_type: str | dict | list) -> Field:
    if isinstance(avro_type, str) and avro_type in _ARROW_TYPES:
        return Field(name, avro_type)
    if isinstance(avro_type, dict):
        return _parse_field(name, avro_type["type"])._replace(
            logical_type=avro_type.get("logicalType")
        )
    if isinstance(avro_type, list) and len(avro_type) == 2:
        branches = [_parse_field(name, branch) for branch in avro_type]
        kinds = [branch.kind for branch in branches]
        if "null" in kinds:
            null_branch = kinds.index("null")
            return branches[1 - null_branch]._replace(null_branch=null_branch)
    raise ValueError(f"field {name!r} has the unsupported Avro type {avro_type!r}")


def to_spark_type(field: Field) -> DataType:
    """Return the Spark type for a field's physical type, ignoring any logical type."""
    return from_arrow_type(_ARROW_TYPES[field.kind])


class _Reader:
    """Vectorized reader with one cursor per record. ``intact`` is cleared for corrupt records."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        offsets = np.frombuffer(offsets, np.int64)[payloads.offset :][
            : len(payloads) + 1
        ]
        self.data = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)]
        )
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.intact = payloads.is_valid().to_numpy(zero_copy_only=False)

    def read(self, field: Field) -> pa.Array:
        present = self.intact.copy()
        if field.null_branch is not None:
            branch = self._long(present)
            self.intact &= (branch == 0) | (branch == 1)
            present &= branch != field.null_branch
        values = self._values(field.kind, present)
        return pc.if_else(present, values, pa.scalar(None, values.type))

    def _values(self, kind: str, mask: np.ndarray) -> pa.Array:
        if kind == "null":
            return pa.nulls(len(mask))
        if kind == "long":
            return pa.array(self._long(mask))
        if kind == "int":
            values = self._long(mask)
            self.intact &= values == values.astype(np.int32)
            return pa.array(values.astype(np.int32))
        if kind == "boolean":
            values = self._fixed(mask, "u1")
            self.intact &= ~mask | (values <= 1)
            return pa.array(values == 1)
        if kind in ("float", "double"):
            return pa.array(self._fixed(mask, "<f4" if kind == "float" else "<f8"))
        values = self._sized(mask)
        return self._utf8(values) if kind == "string" else values

    def _advance(
        self, mask: np.ndarray, sizes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the selected cursors by ``sizes``; return start offsets and bytes consumed."""
        self.intact &= ~mask | ((sizes >= 0) & (sizes <= self.end - self.position))
        starts = self.position
        consumed = np.where(mask & self.intact, sizes, 0)
        self.position = starts + consumed
        return starts, consumed

    def _fixed(self, mask: np.ndarray, dtype: str) -> np.ndarray:
        width = np.dtype(dtype).itemsize
        starts, _ = self._advance(mask, width)
        return self.data[starts[:, None] + np.arange(width)].view(dtype).ravel()

    def _long(self, mask: np.ndarray) -> np.ndarray:
        """Read zigzag varints: seven data bits per byte, with the high bit marking continuation."""
        zigzag = np.zeros(len(mask), np.uint64)
        pending = mask & self.intact
        for shift in _VARINT_SHIFTS:
            if not pending.any():
                break
            byte = np.where(pending, self._fixed(pending, "u1"), 0).astype(np.uint64)
            if shift == _VARINT_SHIFTS[-1]:
                self.intact &= byte <= 1
            zigzag |= (byte & 0x7F) << shift
            pending &= self.intact & (byte >= 0x80)
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def _sized(self, mask: np.ndarray) -> pa.Array:
        starts, sizes = self._advance(mask, self._long(mask))
        shifts = starts - (np.cumsum(sizes) - sizes)
        return _build_binary_array(
            self.data[np.repeat(shifts, sizes) + np.arange(sizes.sum())], sizes
        )

    def _utf8(self, values: pa.Array) -> pa.Array:
        try:
            return values.cast(pa.string())
        except pa.ArrowInvalid:
            encoded = values.dictionary_encode()
            distinct = encoded.dictionary.to_pylist()
            is_utf8 = np.array(
                [text.decode(errors="ignore").encode() == text for text in distinct]
            )
            valid = is_utf8[encoded.indices.to_numpy()]
            self.intact &= valid
            return pc.if_else(valid, values, b"").cast(pa.string())


def _build_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _field_match_key(field: Field) -> tuple[str, str]:
    return field.name, _TYPE_PROMOTIONS.get(field.kind, field.kind)


def decode_batch(
    payloads: pa.Array, schema: Sequence[Field], projection: Sequence[Field]
) -> pa.Array:
    """Decode records written with ``schema`` into structs of the fields in ``projection``.

    Corrupt records become null. A projected field is null if it is missing from the writer schema
    or has an incompatible type. Trailing bytes are ignored.
    """
    reader = _Reader(payloads)
    values = {_field_match_key(field): reader.read(field) for field in schema}
    nulls = pa.nulls(len(payloads))
    return pa.StructArray.from_arrays(
        [
            values.get(_field_match_key(field), nulls).cast(_ARROW_TYPES[field.kind])
            for field in projection
        ],
        names=[field.name for field in projection],
        mask=pa.array(~reader.intact),
    )


def encode_batch(columns: Sequence[pa.Array], schema: Sequence[Field]) -> pa.Array:
    """Encode ``columns`` as Avro records, returning null where a required field is null."""
    parts = []
    for values, field in zip(columns, schema, strict=True):
        is_null = values.is_null().to_numpy(zero_copy_only=False)
        encoded = _encode_values(values.cast(_ARROW_TYPES[field.kind]), field.kind)
        if field.null_branch is not None:
            parts.append(
                _encode_varints(
                    np.where(is_null, field.null_branch, 1 - field.null_branch)
                )
            )
        nullable = field.null_branch is not None or field.kind == "null"
        null_encoding = pa.scalar(b"" if nullable else None, pa.binary())
        parts.append(pc.if_else(is_null, null_encoding, encoded))
    return pc.binary_join_element_wise(*parts, b"")


def _encode_values(values: pa.Array, kind: str) -> pa.Array:
    if kind == "null":
        return pa.nulls(len(values), pa.binary())
    if kind in ("bytes", "string"):
        data = values.cast(pa.binary()).fill_null(b"")
        return pc.binary_join_element_wise(
            _encode_varints(pc.binary_length(data).to_numpy()), data, b""
        )
    numbers = values.fill_null(pa.scalar(0).cast(values.type)).to_numpy(
        zero_copy_only=False
    )
    if kind in ("int", "long"):
        return _encode_varints(numbers)
    data = numbers.astype(numbers.dtype.newbyteorder("<")).view(np.uint8)
    return _build_binary_array(data, np.full(len(numbers), numbers.itemsize))


def _encode_varints(numbers: np.ndarray) -> pa.Array:
    numbers = numbers.astype(np.int64)
    shifted = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)[
        :, None
    ] >> _VARINT_SHIFTS
    data = (
        (shifted & 0x7F) | np.where(shifted > 0x7F, 0x80, 0).astype(np.uint64)
    ).astype(np.uint8)
    byte_mask = (shifted > 0) | (_VARINT_SHIFTS == 0)
    return _build_binary_array(data[byte_mask], byte_mask.sum(axis=1))


def _record_type(fields: Sequence[Field]) -> DataType:
    return from_arrow_type(
        pa.struct([(field.name, _ARROW_TYPES[field.kind]) for field in fields])
    )


def decode(payload: Column, schema: Sequence[Field]) -> Column:
    """Decode an Avro payload into a struct, or null if it is corrupt."""

    def decode_records(payloads: pa.Array) -> pa.Array:
        return decode_batch(payloads, schema, schema)

    return F.arrow_udf(decode_records, _record_type(schema))(payload)


def decode_by_schema(
    payload: Column,
    schema_id: Column,
    schemas: Mapping[int, Sequence[Field]],
    projection: Sequence[Field],
) -> Column:
    """Decode each record by its schema ID; return null if the ID is unknown or decoding fails."""

    def decode_records(payloads: pa.Array, schema_ids: pa.Array) -> pa.Array:
        schema_ids = schema_ids.fill_null(-1).to_numpy()
        parts = [decode_batch(pa.nulls(1, pa.binary()), (), projection)]
        take_indices = np.zeros(len(payloads), np.int64)
        for current_id in schemas.keys() & set(np.unique(schema_ids).tolist()):
            row_indices = np.flatnonzero(schema_ids == current_id)
            take_indices[row_indices] = sum(map(len, parts)) + np.arange(
                len(row_indices)
            )
            parts.append(
                decode_batch(
                    payloads.take(row_indices), schemas[current_id], projection
                )
            )
        return pa.concat_arrays(parts).take(take_indices)

    return F.arrow_udf(decode_records, _record_type(projection))(payload, schema_id)


def encode(columns: Sequence[Column], schema: Sequence[Field]) -> Column:
    """Encode one column per field as an Avro record, or null if a required field is null."""

    def encode_records(*batches: pa.Array) -> pa.Array:
        return encode_batch(batches, schema)

    return F.arrow_udf(encode_records, "binary")(*columns)
