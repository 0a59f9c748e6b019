"""Tiered trade history that reads compacted data where available and live files otherwise."""

import json
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.history.compaction import compact
from wickwork.operators.rows import union_by_name
from wickwork.sources.archive import TradeArchive
from wickwork.sources.files import Location
from wickwork.sources.tables import on_days


@dataclass(frozen=True)
class TieredArchive:
    """A unified view of the live and compacted archives.

    A marker file records each day's cutoff: the latest modification time of the live files that
    were compacted. Late trades land in newer live files, so each trade is read exactly once. While
    a day is being compacted, it is removed from the marker and read from the live archive.
    """

    live: TradeArchive
    compacted: TradeArchive

    def compact(self, first_day: date, last_day: date) -> None:
        trades_by_day = self.live.read_stored(first_day, last_day).groupBy("event_date")
        cutoffs = dict(trades_by_day.agg(F.max(_file_modification_time())).collect())
        other_cutoffs = {
            day: mtime for day, mtime in self._covered().items() if day not in cutoffs
        }
        self._marker.write_text(_serialize_cutoffs(other_cutoffs))
        compact(
            replace(self.live, only=_is_compacted(cutoffs)),
            self.compacted,
            first_day,
            last_day,
        )
        self._marker.write_text(_serialize_cutoffs(other_cutoffs | cutoffs))

    def read(
        self,
        first_day: date = date.min,
        last_day: date = date.max,
        symbols: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the trades in a date range, skipping live files that have been compacted."""
        cutoffs = {
            day: t for day, t in self._covered().items() if first_day <= day <= last_day
        }
        if not cutoffs:
            return self.live.read(first_day, last_day, symbols)
        compacted = replace(self.compacted, only=on_days(cutoffs, "event_date"))
        live = replace(self.live, only=~_is_compacted(cutoffs))
        return union_by_name(
            tier.read(first_day, last_day, symbols) for tier in (compacted, live)
        )

    @property
    def _marker(self) -> Location:
        return self.compacted.location / "_covered.json"

    def _covered(self) -> dict[date, int]:
        cutoffs = json.loads(self._marker.read_text() or "{}")
        return {date.fromisoformat(day): mtime for day, mtime in cutoffs.items()}


def _serialize_cutoffs(cutoffs: dict[date, int]) -> str:
    return json.dumps({str(day): mtime for day, mtime in cutoffs.items()})


def _file_modification_time() -> Column:
    return F.unix_micros("_metadata.file_modification_time")


def _is_compacted(cutoffs: dict[date, int]) -> Column:
    """Build a predicate matching files modified at or before their day's cutoff.

    It uses only file paths and modification times, so Spark can prune files without opening them.
    """
    cutoff_map = F.from_json(F.lit(_serialize_cutoffs(cutoffs)), "map<string, long>")
    day = F.regexp_extract("_metadata.file_path", "/event_date=([^/]+)/[^/]+/[^/]+$", 1)
    return _file_modification_time() <= F.coalesce(
        F.try_element_at(cutoff_map, day), F.lit(-1)
    )
