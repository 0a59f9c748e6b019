"""Schemas of the stored tables. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *struct(**columns)])


TRADE_MESSAGES = struct(
    message_id=LONG, feed=STRING, received_at=TIMESTAMP, payload=STRING
)

TRADE_FRAMES = struct(
    topic=STRING,
    partition_no=INT,
    log_offset=LONG,
    appended_at=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)

SCHEMA_VERSIONS = struct(
    subject=STRING, schema_version=INT, schema_no=INT, schema_text=STRING
)

TRADE_ARCHIVE = struct(
    symbol=STRING,
    price=DOUBLE,
    quantity=DOUBLE,
    event_timestamp=TIMESTAMP,
    processing_timestamp=TIMESTAMP,
    event_date=DATE,
)

CANDLES_LOG = struct(
    batch_id=LONG,
    symbol=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=DOUBLE,
    num_trades=INT,
    updated_at=TIMESTAMP,
)

SYMBOL_LISTINGS = struct(
    symbol_code=STRING,
    base_asset_name=STRING,
    quote_asset=STRING,
    exchange=STRING,
    sector=STRING,
)

METRIC_SAMPLES = struct(
    site=STRING,
    job=STRING,
    instance=STRING,
    metric=STRING,
    labels=struct(
        topic=STRING,
        partition_no=STRING,
        consumergroup=STRING,
        run_id=STRING,
        area=STRING,
        gc=STRING,
        metric=STRING,
    ),
    ts=TIMESTAMP,
    reading=DOUBLE,
)

STREAM_PROGRESS = struct(site=STRING, logged_at=TIMESTAMP, report=STRING)

BEAN_READINGS = struct(
    site=STRING, instance=STRING, ts=TIMESTAMP, bean=STRING, reading=DOUBLE
)
