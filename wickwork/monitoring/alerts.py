"""Evaluate threshold alert rules per site and minute, and build the resulting notifications."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickwork.functions.clock import HOUR, MINUTE, intervals_between
from wickwork.functions.numbers import Operand, is_above, is_below
from wickwork.monitoring.memory import HEAP_FILTER, HEAP_LIMIT_PERCENT, HEAP_PERCENT
from wickwork.monitoring.runs import stream_metric_filter
from wickwork.monitoring.samples import get_latest_per_minute, select_valid_samples
from wickwork.operators.chunks import (
    Chunking,
    fill_missing_minutes,
    running,
    running_max,
)

REMINDER_INTERVAL = 4 * HOUR


@dataclass(frozen=True)
class AlertRule:
    """A rule that is pending once its value breaches ``limit``, and fires ``wait_minutes`` later.

    ``value`` is a SQL aggregate over a site's readings at one tick, and ``selection`` is a
    predicate for the readings it needs. A missing value is forward-filled from the preceding
    ``stale_minutes``, falling back to ``when_missing``.
    """

    name: str
    severity: str
    selection: str
    value: str
    breaks: Callable[[Operand, Operand], Column]
    limit: float
    wait_minutes: int
    stale_minutes: int = 0
    when_missing: float | None = None


JOB_STOPPED = AlertRule(
    name="job_stopped",
    severity="critical",
    selection=stream_metric_filter("input_rate"),
    value=f"sum(reading) FILTER (WHERE {stream_metric_filter('input_rate')})",
    breaks=is_below,
    limit=1,
    wait_minutes=5,
    when_missing=0,
)
LATENCY_HIGH = AlertRule(
    name="latency_high",
    severity="warning",
    selection=stream_metric_filter("latency"),
    value=f"avg(reading) FILTER (WHERE {stream_metric_filter('latency')})",
    breaks=is_above,
    limit=10_000,
    wait_minutes=2,
    stale_minutes=4,
)
HEAP_HIGH = AlertRule(
    name="heap_high",
    severity="warning",
    selection=HEAP_FILTER,
    value=HEAP_PERCENT,
    breaks=is_above,
    limit=HEAP_LIMIT_PERCENT,
    wait_minutes=5,
    stale_minutes=4,
)
PRODUCTION_RULES = (JOB_STOPPED, LATENCY_HIGH, HEAP_HIGH)


def get_lookback(rules: Sequence[AlertRule]) -> timedelta:
    """Return the lookback needed to compute the alert state at a tick and at the previous tick."""
    return (max(rule.stale_minutes + rule.wait_minutes for rule in rules) + 1) * MINUTE


def filter_samples_for_rules(
    samples: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    """Return the valid samples required by at least one rule."""
    return select_valid_samples(samples, " OR ".join(rule.selection for rule in rules))


def get_site_time_ranges(samples: DataFrame) -> DataFrame:
    """Return each site's ``first_minute`` and ``last_minute`` with a reading for any metric."""
    by_site = select_valid_samples(samples).groupBy("site")
    return by_site.agg(
        F.expr("min(tick) AS first_minute"), F.expr("max(tick) AS last_minute")
    )


def evaluate_rules(
    readings: DataFrame, time_ranges: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    """Evaluate each rule for every minute in a site's time range, including minutes with no data.

    Each row has ``alert_value``, ``alert_state`` and ``earlier_state`` (the previous minute's).
    """
    chunking = Chunking(["site"], "tick", before=get_lookback(rules))
    window = chunking.window()
    values = readings.groupBy("site", "tick").agg(
        *[F.expr(f"{rule.value} AS {rule.name}") for rule in rules]
    )
    evaluated = (
        fill_missing_minutes(values, time_ranges, chunking)
        .withColumns({rule.name: _get_rule_value(rule, window) for rule in rules})
        .withColumns({f"{rule.name}_now": _state(rule, window) for rule in rules})
        .withColumns(
            {
                f"{rule.name}_before": F.lag(f"{rule.name}_now").over(window)
                for rule in rules
            }
        )
    )
    stack_args = ", ".join(
        f"'{rule.name}', '{rule.severity}', {rule.name}, {rule.name}_now, {rule.name}_before"
        for rule in rules
    )
    output_columns = "rule_name, severity, alert_value, alert_state, earlier_state"
    return chunking.own_rows(evaluated).selectExpr(
        "site", "tick", f"stack({len(rules)}, {stack_args}) AS ({output_columns})"
    )


def compute_alert_states(
    samples: DataFrame, rules: Sequence[AlertRule] = PRODUCTION_RULES
) -> DataFrame:
    """Run :func:`evaluate_rules` for every site from its first to its last tick."""
    return evaluate_rules(
        get_latest_per_minute(filter_samples_for_rules(samples, rules)),
        get_site_time_ranges(samples),
        rules,
    )


def build_notifications(
    states: DataFrame, reminder_interval: timedelta = REMINDER_INTERVAL
) -> DataFrame:
    """Build notifications for alerts that start firing, are due for a reminder, or resolve."""
    is_firing = "alert_state = 'firing'"
    was_firing = "earlier_state <=> 'firing'"
    incidents = running(
        states.filter(f"{is_firing} OR {was_firing}"),
        ["site", "rule_name"],
        "tick",
        {"firing_since": running_max(f"IF({was_firing}, NULL, tick)")},
    )
    is_due = (
        intervals_between("firing_since", "tick") % (reminder_interval // MINUTE) == 0
    )
    notification_type = (
        F.when(F.expr(f"NOT {is_firing}"), "resolved")
        .when(F.expr(f"NOT {was_firing}"), "firing")
        .when(is_due, "reminder")
    )
    return incidents.select(
        "site",
        "rule_name",
        "tick",
        notification_type.alias("notice"),
        "severity",
        "firing_since",
    ).filter("notice IS NOT NULL")


def _get_rule_value(rule: AlertRule, window: WindowSpec) -> Column:
    latest = F.last(rule.name, ignorenulls=True).over(
        window.rowsBetween(-rule.stale_minutes, 0)
    )
    return F.coalesce(latest, F.lit(rule.when_missing))


def _state(rule: AlertRule, window: WindowSpec) -> Column:
    is_breached = rule.breaks(rule.name, rule.limit)
    breached_minutes = F.count_if(is_breached).over(
        window.rowsBetween(-rule.wait_minutes, 0)
    )
    is_firing = breached_minutes > rule.wait_minutes
    return F.when(is_firing, "firing").when(is_breached, "pending").otherwise("normal")
