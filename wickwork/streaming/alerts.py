"""Evaluate alert rules continuously over metric samples that arrive in time order.

A site's latest tick stays open because more samples may arrive for it; all earlier ticks are
final. The state carried between batches holds the totals of the finalized ticks and the last few
minutes of readings. Each micro-batch is evaluated with the batch operators, so a high-volume site
is still partitioned by day.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork import schemas
from wickwork.functions.clock import MINUTE
from wickwork.monitoring import alerts
from wickwork.monitoring.samples import get_latest_per_minute
from wickwork.operators.rows import union_by_name
from wickwork.session import meanwhile
from wickwork.sources.batch_state import BatchState
from wickwork.sources.files import Location
from wickwork.streaming.jobs import TriggerInterval, Job, start_job

EVALUATION_INTERVAL = MINUTE

ALERT_STATE_SCHEMA = schemas.struct(
    site=schemas.STRING,
    rule_name=schemas.STRING,
    last_tick=schemas.TIMESTAMP,
    alert_state=schemas.STRING,
    state_since=schemas.TIMESTAMP,
    firings=schemas.LONG,
    firing_minutes=schemas.LONG,
)

# Running totals over a site's history: column -> (aggregate function, per-tick expression).
_TICK_AGGREGATIONS = {
    "state_since": ("max", "IF(alert_state <=> earlier_state, NULL, tick)"),
    "firings": (
        "sum",
        "bigint(alert_state = 'firing' AND NOT earlier_state <=> 'firing')",
    ),
    "firing_minutes": ("sum", "bigint(alert_state = 'firing')"),
}


@dataclass(frozen=True)
class AlertTracker:
    """The streaming alert job, with its checkpoint and state stored in ``location``."""

    location: Location
    rules: Sequence[alerts.AlertRule] = alerts.PRODUCTION_RULES

    def start(
        self, samples: DataFrame, interval: TriggerInterval = EVALUATION_INTERVAL
    ) -> Job:
        writer = samples.writeStream.foreachBatch(self.advance)
        return start_job(self.location / "checkpoint", interval, alerts=writer)

    def states(self) -> DataFrame:
        """Return the current alert state, firing count and firing duration per site and rule."""
        return self._state("totals").latest(ALERT_STATE_SCHEMA)

    def advance(self, samples: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Idempotent for a given ``batch_id``."""
        time_ranges = self._state("spans").save(
            batch_id, self._spans(samples, batch_id)
        )
        sample_dfs = [alerts.filter_samples_for_rules(samples, self.rules)]
        finalized_totals = []
        if batch_id > 0:
            sample_dfs.append(self._state("readings").before(batch_id))
            finalized_totals.append(
                self._state("totals")
                .before(batch_id)
                .select("site", "rule_name", "settled.*")
            )
        readings = get_latest_per_minute(union_by_name(sample_dfs))
        is_recent = F.col("tick") >= F.col("last_minute") - alerts.get_lookback(
            self.rules
        )
        recent_readings = (
            readings.join(time_ranges, "site")
            .filter(is_recent)
            .select(readings.columns)
        )
        ticks = (
            alerts.evaluate_rules(readings, time_ranges, self.rules)
            .join(time_ranges, "site")
            .filter("tick >= first_unsettled")
            .withColumns(
                {
                    name: F.expr(tick_expr)
                    for name, (_, tick_expr) in _TICK_AGGREGATIONS.items()
                }
            )
        )
        save_readings = partial(self._state("readings").save, batch_id, recent_readings)
        with meanwhile(samples.sparkSession, save_readings):
            self._state("totals").save(
                batch_id, _aggregate_ticks(union_by_name([ticks, *finalized_totals]))
            )

    def _spans(self, samples: DataFrame, batch_id: int) -> DataFrame:
        """Return each known site's time range to evaluate: unfinalized minutes plus lookback."""
        time_ranges = alerts.get_site_time_ranges(samples).selectExpr(
            "*", "CAST(NULL AS timestamp_ntz) AS open"
        )
        if batch_id > 0:
            previous_ranges = self._state("spans").before(batch_id)
            lookback_start = F.greatest(
                "first_minute", F.col("last_minute") - alerts.get_lookback(self.rules)
            )
            lookback_ranges = previous_ranges.withColumns(
                {"first_minute": lookback_start, "open": F.col("last_minute")}
            )
            time_ranges = union_by_name([time_ranges, lookback_ranges])
        return time_ranges.groupBy("site").agg(
            F.expr(
                "coalesce(max_by(first_minute, open), min(first_minute)) AS first_minute"
            ),
            F.expr("coalesce(max(open), min(first_minute)) AS first_unsettled"),
            F.expr("max(last_minute) AS last_minute"),
        )

    def _state(self, name: str) -> BatchState:
        return BatchState(self.location / name)


def _aggregate_ticks(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks per site and rule. ``settled`` holds the totals excluding the open tick."""
    agg_exprs = {
        name: f"{agg_func}({name})"
        for name, (agg_func, _) in _TICK_AGGREGATIONS.items()
    }
    finalized_exprs = ", ".join(
        f"{agg_expr} FILTER (WHERE tick IS NULL OR tick < last_minute) AS {name}"
        for name, agg_expr in agg_exprs.items()
    )
    return ticks.groupBy("site", "rule_name").agg(
        F.expr("max(tick) AS last_tick"),
        F.expr("max_by(alert_state, tick) AS alert_state"),
        *[F.expr(f"{agg_expr} AS {name}") for name, agg_expr in agg_exprs.items()],
        F.expr(f"struct({finalized_exprs}) AS settled"),
    )
