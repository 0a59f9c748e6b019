"""JVM heap usage and garbage collection (GC) metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.numbers import is_above
from wickwork.monitoring.samples import (
    compute_counter_increases,
    get_latest_per_minute,
    select_valid_samples,
)

HEAP_LIMIT_PERCENT = 85
GC_LIMIT_SHARE = 0.1

# Filters for JVM memory metrics, and per-tick aggregates over the heap readings.
HEAP_FILTER = (
    "metric IN ('jvm_memory_bytes_used', 'jvm_memory_bytes_max') AND area = 'heap'"
)
GC_SECONDS_FILTER = "metric = 'jvm_gc_collection_seconds_sum'"
HEAP_USED = "sum(reading) FILTER (WHERE metric = 'jvm_memory_bytes_used')"
HEAP_MAX = "sum(reading) FILTER (WHERE metric = 'jvm_memory_bytes_max')"
HEAP_PERCENT = f"IF({HEAP_MAX} > 0, 100 * {HEAP_USED} / {HEAP_MAX}, NULL)"


def memory_health(samples: DataFrame) -> DataFrame:
    """Compute heap usage and the fraction of time spent in GC, per process and minute."""
    group_keys = ["site", "instance", "tick"]
    heap_usage = (
        get_latest_per_minute(select_valid_samples(samples, HEAP_FILTER))
        .groupBy(group_keys)
        .agg(
            F.expr(f"{HEAP_USED} AS heap_used"),
            F.expr(f"{HEAP_MAX} AS heap_max"),
            F.expr(f"{HEAP_PERCENT} AS heap_percent"),
        )
        .filter("heap_used IS NOT NULL")
    )
    gc_overhead = (
        compute_counter_increases(select_valid_samples(samples, GC_SECONDS_FILTER))
        .groupBy(group_keys)
        .agg(F.expr("sum(increase) / 60 AS gc_share"))
    )
    return heap_usage.join(gc_overhead, group_keys, "left").withColumns(
        {
            "heap_warning": is_above("heap_percent", HEAP_LIMIT_PERCENT),
            "gc_warning": is_above("gc_share", GC_LIMIT_SHARE),
        }
    )
