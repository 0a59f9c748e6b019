"""Kafka broker dashboard panels: topic throughput, consumption rates and consumer lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.monitoring.samples import (
    LATEST_SAMPLE_EXPR,
    SERIES_KEYS,
    compute_counter_increases,
    get_latest_per_minute,
    compute_sliding_deltas,
    select_valid_samples,
)

# Filters for Kafka broker metrics.
PARTITION_COUNT_FILTER = "metric = 'kafka_topic_partitions'"
TOPIC_OFFSETS_FILTER = "metric = 'kafka_topic_partition_current_offset'"
GROUP_OFFSETS_FILTER = "metric = 'kafka_consumergroup_current_offset'"
GROUP_LAG_FILTER = "metric = 'kafka_consumergroup_lag'"
# Internal Kafka topics, excluded from dashboard filters.
INTERNAL_TOPICS = ("__consumer_offsets", "--kafka")

SLIDING_WINDOW_MINUTES = 5

_TOPIC_KEYS = ("site", "instance", "topic")
_GROUP_TOPIC_KEYS = ("site", "instance", "consumergroup", "topic")


def topic_message_rate(samples: DataFrame) -> DataFrame:
    """Compute incoming messages per second by topic and minute, handling counter resets."""
    increases = compute_counter_increases(
        select_valid_samples(samples, TOPIC_OFFSETS_FILTER)
    )
    rate = F.expr("sum(increase) / 60 AS messages_per_second")
    return increases.groupBy(*_TOPIC_KEYS, "tick").agg(rate)


def topic_messages_per_minute(
    samples: DataFrame, minutes: int = SLIDING_WINDOW_MINUTES
) -> DataFrame:
    """Compute messages per minute by topic over a sliding window. Counter resets show as dips."""
    deltas = compute_sliding_deltas(
        select_valid_samples(samples, TOPIC_OFFSETS_FILTER), minutes
    )
    rate = F.expr(f"sum(change) / {minutes} AS messages_per_minute")
    return deltas.groupBy(*_TOPIC_KEYS, "tick").agg(rate)


def group_consumed_per_minute(
    samples: DataFrame, minutes: int = SLIDING_WINDOW_MINUTES
) -> DataFrame:
    """Compute messages consumed per minute by consumer group and topic over a sliding window."""
    deltas = compute_sliding_deltas(
        select_valid_samples(samples, GROUP_OFFSETS_FILTER), minutes
    )
    rate = F.expr(f"sum(change) / {minutes} AS consumed_per_minute")
    return deltas.groupBy(*_GROUP_TOPIC_KEYS, "tick").agg(rate)


def consumer_group_lag(samples: DataFrame) -> DataFrame:
    """Compute total lag per consumer group, topic and minute, counting each partition once."""
    return (
        get_latest_per_minute(select_valid_samples(samples, GROUP_LAG_FILTER))
        .groupBy(*_GROUP_TOPIC_KEYS, "tick")
        .agg(F.expr("sum(reading) AS total_lag"), F.expr("count(*) AS series_count"))
    )


def topic_partition_counts(samples: DataFrame) -> DataFrame:
    """Return the last known partition count for each topic, regardless of sample age."""
    return (
        select_valid_samples(samples, PARTITION_COUNT_FILTER)
        .groupBy(*SERIES_KEYS)
        .agg(F.expr(f"{LATEST_SAMPLE_EXPR} AS newest"))
        .groupBy(*_TOPIC_KEYS)
        .agg(
            F.expr("sum(newest.reading) AS partition_count"),
            F.expr("max(newest.ts) AS last_seen"),
        )
    )


def label_values(samples: DataFrame) -> DataFrame:
    """Return the distinct jobs, instances and topics per site for the dashboard filters."""
    is_public_topic = F.expr(TOPIC_OFFSETS_FILTER) & ~F.col("labels.topic").isin(
        *INTERNAL_TOPICS
    )
    label_map = f"IF({PARTITION_COUNT_FILTER}, map('job', job, 'instance', instance), map('topic', labels.topic))"
    return (
        samples.filter(F.expr(PARTITION_COUNT_FILTER) | is_public_topic)
        .selectExpr("site", f"explode({label_map}) AS (label_name, label_value)")
        .filter("label_value != ''")
        .distinct()
    )
