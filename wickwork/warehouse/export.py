"""Export daily CSV snapshots of a layer to the data lake and restore tables from them."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickwork import schemas
from wickwork.operators.rows import create_empty_df, union_by_name
from wickwork.session import cached, run_concurrently
from wickwork.sources.csv_files import read_csv, read_csv_fields, write_csv
from wickwork.sources.files import Location
from wickwork.sources.layers import Layer
from wickwork.sources.tables import on_days

logger = logging.getLogger(__name__)

_SNAPSHOT_SUMMARY_SCHEMA = schemas.struct(
    table_name=schemas.STRING,
    snapshot_path=schemas.STRING,
    date_filtered=schemas.BOOLEAN,
    row_count=schemas.LONG,
    column_count=schemas.INT,
)


class Snapshot(NamedTuple):
    """Metadata for an exported snapshot. ``path`` is relative to the data lake root."""

    table: str
    path: str
    date_filtered: bool


def snapshot_path(day: date, layer: str, table: str) -> str:
    return f"dt={day}/{layer}/{table}"


def export_table(
    layer: Layer, table: str, lake: Location, day: date, date_column: str = "trade_date"
) -> Snapshot | None:
    """Export the table's rows for ``day``, or all rows if it has no ``date_column``.

    Any existing snapshot for that day is overwritten. An empty result creates no new snapshot.
    """
    df = layer.read(table)
    snapshot = Snapshot(
        table, snapshot_path(day, layer.name, table), date_column in df.columns
    )
    target = lake / snapshot.path
    if snapshot.date_filtered:
        df = df.filter(on_days([day], date_column))
    with cached(df):
        is_empty = df.isEmpty()
        if not is_empty or target.exists():
            write_csv(df, target.path)
    return None if is_empty else snapshot


def export_layer(
    layer: Layer, lake: Location, day: date, date_column: str = "trade_date"
) -> list[Snapshot]:
    """Export every table in the layer.

    A failed export doesn't block the others; all failures are raised together at the end.
    """
    if not layer.exists():
        raise FileNotFoundError(f"there is no {layer.name} layer to export")
    failures: dict[str, Exception] = {}

    def try_export(table: str) -> Snapshot | None:
        try:
            return export_table(layer, table, lake, day, date_column)
        except Exception as error:
            logger.exception("exporting %s.%s failed", layer.name, table)
            failures[table] = error
            return None

    snapshots = run_concurrently(lake.spark, try_export, layer.tables())
    if failures:
        raise ExceptionGroup(
            f"not exported: {', '.join(sorted(failures))}", [*failures.values()]
        )
    return [snapshot for snapshot in snapshots if snapshot]


def describe_snapshots(lake: Location, snapshots: list[Snapshot]) -> DataFrame:
    """Return one row per snapshot with the row and column counts read from its files."""

    def summarize_snapshot(snapshot: Snapshot) -> DataFrame:
        df = read_csv_fields(lake.spark, (lake / snapshot.path).path)
        agg_exprs = [*map(F.lit, snapshot), F.count("*"), F.lit(len(df.columns))]
        return df.agg(*agg_exprs).toDF(*_SNAPSHOT_SUMMARY_SCHEMA.names)

    summaries = run_concurrently(lake.spark, summarize_snapshot, snapshots)
    return union_by_name(
        [create_empty_df(lake.spark, _SNAPSHOT_SUMMARY_SCHEMA), *summaries]
    )


def restore_table(
    lake: Location, day: date, layer: str, table: str, schema: StructType
) -> DataFrame:
    """Read a snapshot using ``schema``, or return an empty DataFrame if none was exported."""
    source = lake / snapshot_path(day, layer, table)
    if not source.exists():
        return create_empty_df(lake.spark, schema)
    return read_csv(lake.spark, source.path, schema)
