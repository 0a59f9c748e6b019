"""Register external tables and views in the session catalog."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wickwork.session import get_shared_dir
from wickwork.sources.files import Location


def publish_table(
    name: str,
    location: Location,
    schema: StructType,
    partition_by: Sequence[str],
    force_sync: bool,
) -> None:
    """Register or refresh the external table ``name`` (``namespace.table``) at ``location``.

    Unless ``force_sync`` is set, partitions are assumed to be append-only and are synced only
    when their count changes. Partition columns missing from ``schema`` default to ``int``.
    """
    spark = location.spark
    if not _is_registered(name, location):
        _create_namespace(spark, name)
        column_types = dict.fromkeys(partition_by, "int")
        column_types |= {field.name: field.dataType.simpleString() for field in schema}
        columns = ", ".join(
            f"`{column}` {data_type}" for column, data_type in column_types.items()
        )
        partitioning = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        path = location.uri().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {partitioning} LOCATION '{path}'"
        )
    if partition_by:
        num_registered = len(spark.sql(f"SHOW PARTITIONS {name}").collect())
        if force_sync or num_registered != location.count(
            "/".join(f"{c}=*" for c in partition_by)
        ):
            spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    _create_namespace(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _create_namespace(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rpartition('.')[0]}")


def _is_registered(name: str, location: Location) -> bool:
    """Return whether ``name`` is already registered at ``location``.

    A leftover scratch table with that name is dropped. Any other conflict raises ``ValueError``.
    """
    spark = location.spark
    if not spark.catalog.tableExists(name):
        return False
    metadata = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    registered_uri = unquote(metadata.get("Location", ""))
    if registered_uri == unquote(location.uri()):
        return True
    is_scratch = registered_uri.startswith(f"{get_shared_dir(spark).uri()}/")
    if metadata.get("Type") != "EXTERNAL" or not is_scratch:
        raise ValueError(
            f"the name {name} is taken by another table; choose a catalog prefix"
        )
    spark.sql(f"DROP TABLE {name}")
    return False
