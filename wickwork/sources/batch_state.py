"""State and output tables for streaming micro-batches, with writes that are safe to retry."""

import json
from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickwork.functions.clock import timestamp_lit
from wickwork.operators.rows import create_empty_df, union_by_name
from wickwork.sources.files import Location
from wickwork.sources.tables import DailyTable, ParquetTable


@dataclass(frozen=True)
class BatchState:
    """A state table that each micro-batch overwrites.

    Batches alternate between two directories, so a batch retried after a crash can still read
    the previous batch's state.
    """

    location: Location

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the state saved by the previous batch, or None for the first batch."""
        return self._slot(batch_id - 1).read() if batch_id else None

    def save(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Save ``rows`` as this batch's state and read them back."""
        saved_df = self._slot(batch_id).overwrite(rows).read()
        (self.location / "latest").write_text(str(batch_id))
        return saved_df

    def note_times(self, batch_id: int, **timestamps: date) -> None:
        """Store named timestamps as metadata alongside the batch's saved state."""
        metadata = {
            name: timestamp.isoformat() for name, timestamp in timestamps.items()
        }
        (self._slot(batch_id).location / "_times.json").write_text(json.dumps(metadata))

    def time_before(self, batch_id: int, name: str) -> datetime:
        """Return a timestamp from the previous batch, or ``datetime.min`` if it stored none."""
        text = (
            batch_id and (self._slot(batch_id - 1).location / "_times.json").read_text()
        )
        return datetime.fromisoformat(json.loads(text)[name]) if text else datetime.min

    def latest_batch(self) -> int | None:
        text = (self.location / "latest").read_text()
        return None if text is None else int(text)

    def latest(self, schema: StructType) -> DataFrame:
        """Read the ``schema`` columns of the latest state, which is empty until the first save."""
        batch_id = self.latest_batch()
        if batch_id is None:
            return create_empty_df(self.location.spark, schema)
        return self._slot(batch_id).read().select(schema.names)

    def _slot(self, batch_id: int) -> ParquetTable:
        return ParquetTable(self.location / ("odd" if batch_id % 2 else "even"))


@dataclass(frozen=True)
class DailyState:
    """A state table in which each micro-batch overwrites every ``trade_date`` from a cutoff on.

    Those recent days are stored in a :class:`BatchState`. As the cutoff advances, older days move
    to daily partitions, which are not rewritten unless the cutoff moves back.
    """

    location: Location

    def first_recent_day(self, batch_id: int) -> date:
        """Return the cutoff date used by the batch before ``batch_id``."""
        return self._recent.time_before(batch_id, "first_day").date()

    def before(self, batch_id: int, since: date = date.min) -> DataFrame | None:
        """Return the previous batch's state from ``since`` onward, or None for the first batch."""
        recent_df = self._recent.before(batch_id)
        if recent_df is None:
            return None
        previous_cutoff = self.first_recent_day(batch_id)
        if since >= previous_cutoff:
            return recent_df.filter(F.col("trade_date") >= timestamp_lit(since))
        days = [day for day in self._settled.days() if since <= day < previous_cutoff]
        return (
            union_by_name([recent_df, self._settled.read_days(days)])
            if days
            else recent_df
        )

    def save(self, batch_id: int, since: date, rows: DataFrame) -> DataFrame:
        """Overwrite all days from ``since`` onward with ``rows`` and read them back."""
        previous_cutoff = self.first_recent_day(batch_id)
        if batch_id and since > previous_cutoff:
            old_df = self._recent.before(batch_id).filter(
                F.col("trade_date") < timestamp_lit(since)
            )
            stale_days = [
                day for day in self._settled.days() if previous_cutoff <= day < since
            ]
            self._settled.rebuild_days(old_df, stale_days)
        saved_df = self._recent.save(batch_id, rows)
        self._recent.note_times(batch_id, first_day=since)
        return saved_df

    @property
    def _recent(self) -> BatchState:
        return BatchState(self.location / "recent")

    @property
    def _settled(self) -> DailyTable:
        return DailyTable(self.location / "settled")


@dataclass(frozen=True)
class BatchOutput:
    """An output table partitioned by batch ID. A retried batch overwrites its own partition."""

    location: Location

    def create(self, schema: StructType) -> Self:
        ParquetTable(self.location).create(schema)
        return self

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` to the batch's partition and read them back."""
        partition_dir = f"batch_id={batch_id}"
        rows.write.mode("overwrite").parquet((self.location / partition_dir).path)
        return ParquetTable(self.location).read_folders([partition_dir])

    def read(self) -> DataFrame:
        return ParquetTable(self.location).read()
