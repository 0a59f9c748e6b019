"""Scheduled incremental update that merges new rows from the raw log into the stored models.

After each run, every table matches a full refresh over all rows received, no matter how late they
arrived. Only the day partitions containing changed symbol-days are merged and rewritten. If only
the current day changed, it is rewritten from the first changed hour onward.
The log is append-only, so days with new rows are detected by a change in size.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import shift_days
from wickwork.operators.checks import Check, count_failures, build_check_results
from wickwork.session import cached, run_concurrently
from wickwork.sources.batch_state import BatchOutput
from wickwork.sources.files import Location
from wickwork.sources.tables import Day, SeriesTable, on_days
from wickwork.warehouse import bronze, gold, silver
from wickwork.warehouse.ledger import Ledger, advanced_ledger, compute_fingerprint
from wickwork.warehouse.models import (
    MODELS,
    STORED_MODELS,
    ModelPlans,
    Warehouse,
    group_by_stage,
)
from wickwork.warehouse.quality import (
    QualityReport,
    get_applicable_checks,
    build_quality_report,
)

Models = dict[str, DataFrame]
WrittenDays = dict[str, set[Day]]

_SOURCE_TIME_EXPRS = {"staged_candles": "start_time", "dim_symbols": "NULL"}
_INDICATOR_MODELS = {"technical_indicators", "technical_analysis", "market_breadth"}


@dataclass(frozen=True)
class IncrementalState:
    """Persisted state tracking the inputs processed by completed runs and any pending work.

    ``unfinished_days`` were started by a run that has not completed. ``unchecked_days`` lists each
    model's days written since the last quality check, and ``failures`` holds the failure counts
    per check and day up to that point.
    """

    refresh_mark: str | None = None
    finished_runs: int = 0
    day_sizes: dict[str, int] = field(default_factory=dict)
    symbols_fingerprint: str | None = None
    hour_fingerprints: list[int] | None = None
    unfinished_days: list[str] = field(default_factory=list)
    finished_checks: int = 0
    unchecked_days: dict[str, list[str]] = field(default_factory=dict)
    failures: dict[str, dict[str, int]] = field(default_factory=dict)

    @classmethod
    def load(cls, file: Location) -> Self:
        return cls(**json.loads(file.read_text() or "{}"))

    def save(self, file: Location) -> None:
        file.write_text(json.dumps(asdict(self)))


@dataclass(frozen=True)
class ChangeSet:
    """The ``days`` to write and the ``openings`` with their change flags.

    A merge cannot delete rows or rely on partitions whose last rewrite was interrupted, so the days
    are rebuilt for all symbols unless ``can_merge`` is true. If the changes are limited to a single
    day from a given hour onward, ``first_hour`` is that hour.
    """

    days: set[date]
    openings: DataFrame
    can_merge: bool
    first_hour: int | None


class IncrementalUpdate:
    """Keeps the tables for ``models`` in sync with the raw log and the stored symbol dimension.

    Runs must not overlap. All days are rebuilt after a full refresh or if a table is missing.
    """

    def __init__(self, warehouse: Warehouse, models: Collection[str] = STORED_MODELS):
        # Returns need a one-month lookback, which is only cheap with materialized daily candles.
        dependencies = ["daily_candles"] if "periodic_performance" in models else []
        self.warehouse = warehouse
        self.stages = group_by_stage({*models, *dependencies} - {"dim_symbols"})
        self.tables = {
            name: warehouse.table(name) for stage in self.stages for name in stage
        }
        self.work = warehouse.location / "updates" / "-".join(self.tables)
        # Market breadth aggregates over all of a day's symbols, not just the changed ones.
        self._needs_whole_days = "market_breadth" in self.tables
        self._ledger: Ledger | None = None

    @property
    def quality_history(self) -> BatchOutput:
        """The results of every :meth:`check`, keyed by ``run_no`` starting at 1."""
        return BatchOutput(self.work / "quality_history")

    def run(self) -> WrittenDays:
        """Process new log rows and return the days that changed in each model.

        If neither the log nor the symbols have changed, nothing is written.
        """
        with self.running() as written_days:
            return written_days

    @contextmanager
    def running(self) -> Iterator[WrittenDays]:
        """Complete a :meth:`run` and keep its staged candles available until the context exits.

        Inside the context, :meth:`check` and :meth:`models` reuse them without deduplicating again.
        """
        all_tables_exist = all(table.exists() for table in self.tables.values())
        state, refresh_mark = (
            IncrementalState.load(self._marker),
            self.warehouse.refresh_mark.read_text(),
        )
        if not all_tables_exist or state.refresh_mark != refresh_mark:
            state = IncrementalState(
                refresh_mark, finished_checks=state.finished_checks
            )

        candle_log = self.warehouse.log.create()
        symbols = self.warehouse.symbols()
        day_sizes = candle_log.day_sizes()
        appended_days = {
            day
            for day, size in day_sizes.items()
            if size != state.day_sizes.get(str(day))
        }
        symbols_fingerprint = None if symbols is None else compute_fingerprint(symbols)
        symbols_changed = symbols_fingerprint != state.symbols_fingerprint
        written_days = {"staged_candles": appended_days} | {
            name: set() for name in self.tables
        }
        run_no = state.finished_runs
        unfinished_days = _days(state.unfinished_days)
        if run_no and not (appended_days or symbols_changed or unfinished_days):
            yield written_days
            return

        ledger_dir = self.work / "ledger"
        pending_days = appended_days | unfinished_days
        with advanced_ledger(
            ledger_dir, candle_log, run_no, pending_days, symbols, symbols_changed
        ) as ledger:
            hour_fingerprints = ledger.hour_fingerprints()
            changes = self._assess(
                state, ledger, None if symbols_changed else hour_fingerprints
            )
            replace(state, unfinished_days=sorted(map(str, changes.days))).save(
                self._marker
            )
            if changes.days or not all_tables_exist:
                with self._runs(changes, ledger) as minute_runs:
                    update_table = partial(self._update, changes, *minute_runs, symbols)
                    for stage in self.stages:
                        written_days |= zip(
                            stage,
                            run_concurrently(self.warehouse.spark, update_table, stage),
                        )
            unchecked_days = {
                name: sorted({*state.unchecked_days.get(name, ()), *map(str, days)})
                for name, days in (
                    written_days | {"dim_symbols": [None] if symbols_changed else []}
                ).items()
            }
            replace(
                state,
                finished_runs=run_no + 1,
                day_sizes={str(day): size for day, size in day_sizes.items()},
                symbols_fingerprint=symbols_fingerprint,
                hour_fingerprints=hour_fingerprints,
                unfinished_days=[],
                unchecked_days=unchecked_days,
            ).save(self._marker)
            self._ledger = ledger
            try:
                yield written_days
            finally:
                self._ledger = None

    def check(self) -> QualityReport:
        """Run data quality checks on the stored models and append the results to the history.

        Failure counts are stored per day, so the report covers all rows while reading only the days
        written since the last check. Keys include the day, so none spans two days. Retrying an
        interrupted check overwrites its history entry.
        """
        state = IncrementalState.load(self._marker)
        failures = self._failures_by_day(state)
        totals = {check: sum(by_day.values()) for check, by_day in failures.items()}
        report = build_quality_report(build_check_results(self.warehouse.spark, totals))
        self.warehouse.check_results.overwrite(report.results)

        run_no = state.finished_checks + 1
        history_entry = report.results.selectExpr(
            f"{run_no} AS run_no", "*", f"{report.passed} AS warehouse_passed"
        )
        self.quality_history.create(history_entry.schema).write(history_entry, run_no)
        failures_by_name = {str(check): by_day for check, by_day in failures.items()}
        state = replace(
            state, finished_checks=run_no, unchecked_days={}, failures=failures_by_name
        )
        state.save(self._marker)
        return report

    def models(self) -> Models:
        """Return the bronze view and the current contents of the tables, keyed by model name."""
        staged_df = bronze.register_staged_view(self.warehouse.log.read())
        if self._ledger:
            staged_df = self._ledger.staged(set(self.warehouse.log.day_sizes()))
        tables = {name: table.read() for name, table in self.tables.items()}
        return self._with_sources(staged_df, tables)

    @property
    def _marker(self) -> Location:
        return self.work / "progress.json"

    def _failures_by_day(self, state: IncrementalState) -> dict[Check, dict[str, int]]:
        """Return failure counts per check and day, recomputing only the unchecked days."""
        unchecked_days = {name: state.unchecked_days.get(name, []) for name in MODELS}
        staged_df = self._staged(_days(unchecked_days["staged_candles"]))
        tables = {
            name: table.read_days(_days(unchecked_days[name]))
            for name, table in self.tables.items()
        }
        models = self._with_sources(staged_df, tables)
        failures = {}
        for check in get_applicable_checks(models):
            previous_counts = state.failures.get(str(check), {})
            failures[check] = {
                day: previous_counts[day]
                for day in previous_counts.keys() - unchecked_days[check.model]
            }
        if any(unchecked_days.values()):
            time_exprs = dict.fromkeys(tables, "trade_date") | _SOURCE_TIME_EXPRS
            for (check, day), count in count_failures(
                models, list(failures), time_exprs
            ).items():
                failures[check][str(day)] = count
        return failures

    def _staged(self, days: set[Day]) -> DataFrame:
        if self._ledger:
            return self._ledger.staged(days)
        return bronze.staged_candles(self.warehouse.log.read_days(days))

    def _with_sources(self, staged_df: DataFrame, tables: Models) -> Models:
        models = {
            "staged_candles": staged_df,
            **tables,
            "dim_symbols": self.warehouse.symbols(),
        }
        return {name: df for name, df in models.items() if df is not None}

    def _assess(
        self,
        state: IncrementalState,
        ledger: Ledger,
        hour_fingerprints: list[int] | None,
    ) -> ChangeSet:
        by_day = ledger.openings.filter("is_changed").groupBy(
            F.expr("date(trade_date)")
        )
        has_deletes_by_day = dict(by_day.agg(F.expr("bool_or(loses_rows)")).collect())

        dirty_days = _days(state.unfinished_days)
        if not state.finished_runs:
            dirty_days.update(*(table.days() for table in self.tables.values()))
        can_merge = (
            state.finished_runs > 0
            and not dirty_days
            and not any(has_deletes_by_day.values())
        )
        days = dirty_days | has_deletes_by_day.keys()
        first_hour = None
        series_ends = (ledger.end, ledger.earlier_end)
        is_current_day_only = all(days == {end.date()} for end in series_ends)
        if (
            can_merge
            and is_current_day_only
            and hour_fingerprints
            and (previous_fingerprints := state.hour_fingerprints)
        ):
            changed_hours = [
                hour
                for hour, previous in enumerate(previous_fingerprints)
                if hour_fingerprints[hour] != previous
            ]
            first_hour = min([*changed_hours, min(series_ends).hour])
        return ChangeSet(days, ledger.openings, can_merge, first_hour)

    @contextmanager
    def _runs(
        self, changes: ChangeSet, ledger: Ledger
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield minute runs for the changed days and changed hours, caching the latter if reused."""
        is_partial = changes.can_merge and not self._needs_whole_days
        openings = (
            changes.openings.filter("is_changed") if is_partial else changes.openings
        )
        grid = replace(ledger.grid(openings, changes.days), is_partial=is_partial)
        full_day_runs = silver.minute_runs(grid.in_day_slices())
        if _INDICATOR_MODELS.isdisjoint(self.tables):
            full_day_runs = full_day_runs.drop(*silver.INDICATOR_COLUMNS)
        changed_hour_runs = full_day_runs.filter(
            F.hour("last_minute") >= (changes.first_hour or 0)
        )
        should_cache = len(self.tables.keys() - {"periodic_performance"}) > 1 or any(
            isinstance(table, SeriesTable) and table.exists()
            for table in self.tables.values()
        )
        with cached(changed_hour_runs) if should_cache else nullcontext():
            yield (
                full_day_runs if changes.first_hour else changed_hour_runs
            ), changed_hour_runs

    def _update(
        self,
        changes: ChangeSet,
        full_day_runs: DataFrame,
        changed_hour_runs: DataFrame,
        symbols: DataFrame | None,
        name: str,
    ) -> set[date]:
        """Apply the changes to one table and return the days that were written."""
        table, days = self.tables[name], changes.days
        if name == "periodic_performance":
            daily_table = self.tables["daily_candles"]
            day_offsets = range(gold.PERFORMANCE_LOOKBACK_DAYS + 1)
            days = days | (shift_days(days, day_offsets) & daily_table.days())
            lookback_df = daily_table.read_days(
                shift_days(days, (-offset for offset in day_offsets))
            )
            updates_df = gold.periodic_performance(lookback_df, symbols).filter(
                on_days(days)
            )
        else:
            minute_runs = (
                full_day_runs if name == "daily_candles" else changed_hour_runs
            )
            # Merging minutes that are computed anyway is cheaper than preserving the stored rows.
            use_all_symbols = name == "market_breadth" or isinstance(table, SeriesTable)
            if changes.can_merge and self._needs_whole_days and not use_all_symbols:
                changed_symbol_days = changes.openings.filter("is_changed")
                minute_runs = minute_runs.join(
                    changed_symbol_days, ["symbol", "trade_date"], "semi"
                )
            updates_df = ModelPlans(minute_runs, symbols, self.warehouse.leader).build(
                name
            )
        if changes.first_hour and "window_start" in updates_df.columns:
            updates_df = updates_df.filter(F.hour("window_start") >= changes.first_hour)

        if changes.first_hour and isinstance(table, SeriesTable):
            table.merge_from(updates_df, dict.fromkeys(days, changes.first_hour))
        elif changes.can_merge:
            table.merge(updates_df, days)
        else:
            table.rebuild_days(updates_df, days)
        return days


def _days(day_strings: Collection[str]) -> set[Day]:
    return {
        None if value == str(None) else date.fromisoformat(value)
        for value in day_strings
    }
