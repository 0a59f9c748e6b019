"""Tests for counter rates, backlog streaks and alerts, using inputs small enough to verify by hand."""

import math

from tests.support.rows import MINUTES_PER_DAY, at, create_df, sample, values
from wickwork import schemas
from wickwork.monitoring import alerts, broker, runs, samples

INPUT_RATE = "spark_streaming_input_rate"


def table(spark, rows):
    return create_df(spark, schemas.METRIC_SAMPLES, rows)


def states(spark, rule, rows):
    alert_states = alerts.compute_alert_states(table(spark, rows), [rule])
    return "".join(state[0] for _, state in values(alert_states, "tick", "alert_state"))


def test_tick_uses_max_reading_at_latest_valid_timestamp(spark):
    readings = [(1, 9.0), (40, 2.0), (40, 3.0), (40, 3.0), (60, math.nan), (60.5, -1.0)]
    metric_samples = table(
        spark, [sample("m", at(seconds=second), value) for second, value in readings]
    )
    latest_per_minute = samples.get_latest_per_minute_with_counts(
        samples.select_valid_samples(metric_samples)
    )
    assert values(latest_per_minute, "tick", "reading", "samples") == [
        (at(1), 3, 2),
        (at(2), -1, 1),
    ]


def test_message_rate_handles_counter_resets_and_skips_long_gaps(spark):
    offsets = [(-30, 100), (30, 160), (60, 30), (121, 500), (180, 560)]
    metric = "kafka_topic_partition_current_offset"
    metric_samples = table(
        spark, [sample(metric, at(seconds=second), value) for second, value in offsets]
    )
    rates = values(
        broker.topic_message_rate(metric_samples), "tick", "messages_per_second"
    )
    assert rates == [(at(1), 1.5), (at(3), 1)]


def test_backlog_streak_resets_on_missing_minute_but_not_at_midnight(spark):
    rows = [
        sample(metric, at(minute), rate, run_id="r")
        for minute in (-2, -1, 0, 1, 3)
        for metric, rate in (
            (INPUT_RATE, 6 + minute),
            ("spark_streaming_processing_rate", 4),
        )
    ]
    actual = values(
        runs.compare_input_and_processing_rates(table(spark, rows)),
        "tick",
        "minutes_behind",
    )
    assert [minutes for _, minutes in actual] == [0, 1, 2, 3, 1]


def test_healthy_tick_resets_pending_period(spark):
    rates = {-8: 5, -3: 1, 4: 0.5}
    rows = [sample(INPUT_RATE, at(minute), rate) for minute, rate in rates.items()]
    assert states(spark, alerts.JOB_STOPPED, rows) == "nppppnpppppff"


def test_latency_sample_expires_after_five_ticks_and_no_data_does_not_alert(spark):
    rows = [sample("spark_streaming_latency", at(-2), 10_001), sample("up", at(4), 1)]
    assert states(spark, alerts.LATENCY_HIGH, rows) == "ppfffnn"


def test_long_outage_emits_reminders_until_resolved(spark):
    end = 2 * MINUTES_PER_DAY + 30
    metric_samples = table(
        spark, [sample(INPUT_RATE, at(0), 9), sample(INPUT_RATE, at(end), 9)]
    )
    notifications = alerts.build_notifications(
        alerts.compute_alert_states(metric_samples)
    )
    assert values(notifications, "tick", "notice", "firing_since") == [
        (at(6), "firing", at(6)),
        *[(at(minute), "reminder", at(6)) for minute in range(246, end, 240)],
        (at(end), "resolved", at(6)),
    ]
