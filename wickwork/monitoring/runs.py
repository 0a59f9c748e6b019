"""Dashboard panels for streaming job runs: status, backlog, watermark and state size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import intervals_between
from wickwork.functions.numbers import safe_divide
from wickwork.monitoring.samples import (
    LATEST_SAMPLE_EXPR,
    get_latest_per_minute,
    select_valid_samples,
)
from wickwork.operators.chunks import with_run_start

METRIC_PREFIX = "spark_streaming_"
# A run is active if its latest sample is within this many seconds of its site's latest sample.
ACTIVE_SECONDS = 60

_RUN_KEYS = ("site", "run_id")


def stream_metric_filter(name: str) -> str:
    """Return the SQL predicate that selects the given streaming metric."""
    return f"metric = '{METRIC_PREFIX}{name}'"


def list_runs(samples: DataFrame) -> DataFrame:
    """Return each run with its first and last sample times, status and latest metric values."""
    metric_names = ("input_rate", "processing_rate", "latency", "state_rows_total")
    runs = (
        select_valid_samples(
            samples, f"startswith(metric, '{METRIC_PREFIX}') AND run_id IS NOT NULL"
        )
        .groupBy("run_id", "site")
        .agg(
            F.expr("min(ts) AS first_seen"),
            F.expr("max(ts) AS last_seen"),
            *[
                F.expr(
                    f"({LATEST_SAMPLE_EXPR} FILTER (WHERE {stream_metric_filter(name)})).reading AS {name}"
                )
                for name in metric_names
            ],
        )
    )
    sites = (
        select_valid_samples(samples)
        .groupBy("site")
        .agg(F.expr("max(ts) AS site_seen"))
    )
    is_active = f"last_seen >= site_seen - INTERVAL {ACTIVE_SECONDS} SECONDS"
    return runs.join(sites, "site").selectExpr(
        *_RUN_KEYS,
        "first_seen",
        "last_seen",
        f"IF({is_active}, 'active', 'stopped') AS run_status",
        *metric_names,
    )


def compare_input_and_processing_rates(samples: DataFrame) -> DataFrame:
    """Return input and processing rates per run and minute, with consecutive minutes of lag."""
    rates = _pivot_run_metrics(
        samples,
        input_rate=stream_metric_filter("input_rate"),
        processing_rate=stream_metric_filter("processing_rate"),
        latency=stream_metric_filter("latency"),
    ).selectExpr("*", "input_rate > processing_rate AS is_behind")
    streaks = with_run_start(
        rates.filter("is_behind IS NOT NULL"),
        _RUN_KEYS,
        "tick",
        lambda previous: previous("is_behind"),
    )
    minutes_behind = F.when(
        F.col("is_behind"), intervals_between("run_start", "tick") + 1
    ).otherwise(0)
    return streaks.withColumn("minutes_behind", minutes_behind).drop("run_start")


def state_growth(samples: DataFrame) -> DataFrame:
    """Return state rows and bytes per run and minute, with consecutive minutes both have grown."""
    state_sizes = _pivot_run_metrics(
        samples,
        state_rows=stream_metric_filter("state_rows_total"),
        state_bytes=stream_metric_filter("state_used_bytes"),
    ).dropna()
    streaks = with_run_start(
        state_sizes,
        _RUN_KEYS,
        "tick",
        lambda previous: (F.col("state_rows") > previous("state_rows"))
        & (F.col("state_bytes") > previous("state_bytes")),
    )
    return streaks.select(
        *state_sizes.columns,
        safe_divide("state_bytes", "state_rows").alias("bytes_per_row"),
        intervals_between("run_start", "tick").alias("rising_minutes"),
    )


def find_watermark_stalls(samples: DataFrame) -> DataFrame:
    """Find periods of two or more consecutive minutes in which a run's watermark was unchanged."""
    is_watermark = (
        f"{stream_metric_filter('other')} AND label_metric = 'eventTime-watermark'"
    )
    streaks = with_run_start(
        _pivot_run_metrics(samples, watermark_ms=is_watermark),
        _RUN_KEYS,
        "tick",
        lambda previous: F.col("watermark_ms") == previous("watermark_ms"),
    )
    return (
        streaks.filter("tick > run_start")
        .groupBy(*_RUN_KEYS, F.expr("run_start AS stall_start"))
        .agg(
            F.expr("max(tick) AS stall_end"),
            F.expr("count(*) AS stalled_minutes"),
            F.expr("max(watermark_ms) AS watermark_ms"),
        )
    )


def _pivot_run_metrics(samples: DataFrame, **metric_filters: str) -> DataFrame:
    """Pivot to one row per run and tick, with the maximum reading for each filter as a column."""
    combined_filter = " OR ".join(metric_filters.values())
    max_exprs = [
        F.expr(f"max(reading) FILTER (WHERE {predicate}) AS {name}")
        for name, predicate in metric_filters.items()
    ]
    readings = get_latest_per_minute(
        select_valid_samples(samples, f"run_id IS NOT NULL AND ({combined_filter})")
    )
    return readings.groupBy(*_RUN_KEYS, "tick").agg(*max_exprs)
