"""Read input tables with their declared schemas, one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from wickwork import schemas
from wickwork.sources.files import Location

TABLE_SCHEMAS = {
    "trade_messages": schemas.TRADE_MESSAGES,
    "trade_frames": schemas.TRADE_FRAMES,
    "schema_versions": schemas.SCHEMA_VERSIONS,
    "trade_archive": schemas.TRADE_ARCHIVE,
    "candles_log": schemas.CANDLES_LOG,
    "symbol_listings": schemas.SYMBOL_LISTINGS,
    "metric_samples": schemas.METRIC_SAMPLES,
    "stream_progress": schemas.STREAM_PROGRESS,
    "bean_readings": schemas.BEAN_READINGS,
}
STREAM_BYTES_PER_CORE = 128 * 1024 * 1024


def get_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    location = get_table_location(spark, data_dir, name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(location.path)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes to read per micro-batch."""
    return STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table's files, oldest first, in micro-batches sized for the cluster."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    pattern = get_table_location(spark, data_dir, f"{{{name}}}").path
    return reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark)).parquet(
        pattern
    )
