"""Topic wire format: a zero magic byte, a four-byte big-endian schema ID, then an Avro payload."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork import schemas
from wickwork.functions import avro
from wickwork.functions.clock import MAX_EPOCH_MILLIS, MILLISECOND, from_epoch, to_epoch
from wickwork.operators.rows import evaluate_once
from wickwork.sources.registry import RecordSchema

HEADER_BYTES = 5
RECORD_ID_COLUMNS = ("topic", "partition_no", "log_offset")
# Fields that only some schema versions have.
OPTIONAL_FIELDS = (
    avro.Field("trade_id", "long"),
    avro.Field("buyer_is_maker", "boolean"),
)

_HEADER_ERROR_SQL = f"""
    CASE WHEN msg_value IS NULL THEN 'no_value'
         WHEN length(msg_value) <= {HEADER_BYTES} THEN 'too_short'
         WHEN substring(msg_value, 1, 1) != X'00' THEN 'bad_magic' END
"""
_SCHEMA_NO_SQL = "bigint(conv(hex(substring(msg_value, 2, 4)), 16, 10))"
_BODY_SQL = (
    f"IF({_HEADER_ERROR_SQL} IS NULL, substring(msg_value, {HEADER_BYTES + 1}), NULL)"
)


class SchemaMismatchError(TypeError):
    """Raised when a DataFrame's column names or types are incompatible with a record schema."""


def decode_frames(
    frames: DataFrame, schema: RecordSchema, *extra_columns: str
) -> DataFrame:
    """Decode frames with ``schema``, ignoring the header schema ID and dropping invalid records."""
    return (
        _with_decoded_record(frames, schema)
        .filter(_is_valid_record(schema.fields))
        .select(*RECORD_ID_COLUMNS, *extra_columns, *map(_from_wire, schema.fields))
    )


def get_rejected_frames(frames: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return the records :func:`decode_frames` drops, with their rejection reason and raw bytes."""
    return (
        _with_decoded_record(frames, schema)
        .filter(~_is_valid_record(schema.fields))
        .withColumn("reason", F.expr(f"coalesce({_HEADER_ERROR_SQL}, 'bad_body')"))
        .selectExpr(
            *RECORD_ID_COLUMNS,
            "reason",
            "bigint(length(msg_value)) AS value_bytes",
            f"IF(reason = 'bad_body', {_SCHEMA_NO_SQL}, NULL) AS schema_no",
            "appended_at",
            "msg_key",
            "msg_value",
        )
    )


def decode_frames_by_schema(
    frames: DataFrame,
    versions: Sequence[RecordSchema],
    optional_fields: Sequence[avro.Field] = OPTIONAL_FIELDS,
) -> DataFrame:
    """Decode each record using the schema ID in its header, dropping records with unknown IDs.

    ``versions`` must be ordered oldest first. The result has the fields of the latest version plus
    ``optional_fields``; fields missing from a record's version are null.
    """
    by_id = {schema.header_number: schema for schema in versions}
    projection = [*versions[-1].fields, *optional_fields]
    cases = " ".join(
        f"WHEN {schema_id} THEN {schema.version}" for schema_id, schema in by_id.items()
    )
    frames_with_id = frames.filter(f"{_HEADER_ERROR_SQL} IS NULL").withColumn(
        "schema_no", F.expr(_SCHEMA_NO_SQL)
    )
    record = avro.decode_by_schema(
        F.expr(_BODY_SQL),
        F.col("schema_no"),
        {schema_id: schema.fields for schema_id, schema in by_id.items()},
        projection,
    )
    return (
        evaluate_once(frames_with_id, "record", record)
        .filter(_is_valid_record(projection))
        .select(
            *RECORD_ID_COLUMNS,
            F.expr(f"CASE schema_no {cases} END AS schema_version"),
            *map(_from_wire, projection),
        )
    )


def validate_against_schema(classified: DataFrame, schema: RecordSchema) -> DataFrame:
    """Set ``reason`` to ``schema_mismatch`` on otherwise valid rows with a null required field.

    Raises :class:`SchemaMismatchError` immediately if a field has no column of its name and type.
    """
    types = {column.name: column.dataType for column in classified.schema}
    for field in schema.fields:
        expected = (
            schemas.TIMESTAMP if _is_timestamp(field) else avro.to_spark_type(field)
        )
        if types.get(field.name) != expected:
            raise SchemaMismatchError(
                f"schema {schema.number} needs a column {field.name} {expected.simpleString()}"
            )
    required = [field.name for field in schema.fields if field.null_branch is None]
    not_null_sql = " AND ".join(
        ["true", *[f"`{name}` IS NOT NULL" for name in required]]
    )
    reason = F.expr(f"coalesce(reason, IF({not_null_sql}, NULL, 'schema_mismatch'))")
    return classified.withColumn("reason", reason)


def with_frame(trades: DataFrame, schema: RecordSchema) -> DataFrame:
    """Serialize each trade, adding its symbol as ``msg_key`` and its frame as ``msg_value``."""
    header = b"\x00" + schema.header_number.to_bytes(HEADER_BYTES - 1, "big")
    payload = avro.encode([_to_wire(field) for field in schema.fields], schema.fields)
    return trades.withColumns(
        {
            "msg_key": F.expr("binary(symbol)"),
            "msg_value": F.concat(F.lit(header), payload),
        }
    )


def _with_decoded_record(frames: DataFrame, schema: RecordSchema) -> DataFrame:
    return evaluate_once(
        frames, "record", avro.decode(F.expr(_BODY_SQL), schema.fields)
    )


def _is_timestamp(field: avro.Field) -> bool:
    return field.logical_type == "timestamp-millis"


def _is_valid_record(fields: Sequence[avro.Field]) -> Column:
    """Check that ``record`` was decoded and its timestamps are between the epoch and year 9999."""
    range_checks = [
        f"(record.`{field.name}` BETWEEN 0 AND {MAX_EPOCH_MILLIS}) IS NOT FALSE"
        for field in fields
        if _is_timestamp(field)
    ]
    return F.expr(" AND ".join(["record IS NOT NULL", *range_checks]))


def _from_wire(field: avro.Field) -> Column:
    value = F.expr(f"record.`{field.name}`")
    return (from_epoch(value, MILLISECOND) if _is_timestamp(field) else value).alias(
        field.name
    )


def _to_wire(field: avro.Field) -> Column:
    value = F.col(field.name)
    return to_epoch(value, MILLISECOND) if _is_timestamp(field) else value
