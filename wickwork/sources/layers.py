"""Layers: named groups of tables that can be listed and read, regardless of storage backend."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wickwork.sources.files import Location
from wickwork.sources.tables import ParquetTable


class Layer(Protocol):
    name: str

    def exists(self) -> bool: ...

    def tables(self) -> list[str]: ...

    def read(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class FolderLayer:
    """A layer of Parquet tables stored under ``root/name``."""

    root: Location
    name: str

    def exists(self) -> bool:
        return (self.root / self.name).exists()

    def tables(self) -> list[str]:
        return (self.root / self.name).folders()

    def read(self, table: str) -> DataFrame:
        return ParquetTable(self.root / self.name / table).read()


@dataclass(frozen=True)
class ViewLayer:
    """A layer of views that are evaluated lazily rather than materialized."""

    name: str
    views: Mapping[str, DataFrame]

    def exists(self) -> bool:
        return bool(self.views)

    def tables(self) -> list[str]:
        return sorted(self.views)

    def read(self, table: str) -> DataFrame:
        return self.views[table]


@dataclass(frozen=True)
class CatalogLayer:
    """A layer backed by a database in a Spark catalog, such as a metastore or a JDBC catalog."""

    spark: SparkSession
    name: str
    catalog: str = "spark_catalog"

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(f"{self.catalog}.{self.name}")

    def tables(self) -> list[str]:
        tables = self.spark.catalog.listTables(f"{self.catalog}.{self.name}")
        return sorted(table.name for table in tables if not table.isTemporary)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.catalog}.{self.name}.`{table}`")
