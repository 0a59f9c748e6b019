"""Extract metrics from the JSON progress reports that streaming jobs log after each batch.

Reports are parsed before deduplication, so only a digest and the extracted metrics are shuffled
rather than the raw JSON.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions import json
from wickwork.functions.clock import MILLISECOND, to_epoch
from wickwork.operators.rows import evaluate_once, repartition_if_small

# Metrics summed across a report's state operators, mapped to their JSON keys.
STATE_METRICS = {
    "state_rows_total": "numRowsTotal",
    "state_used_bytes": "memoryUsedBytes",
    "dropped_rows": "numRowsDroppedByWatermark",
}

_REPORT_KEYS = ("digest", "site", "run_id", "ts")


def extract_progress_samples(progress: DataFrame) -> DataFrame:
    """Return one sample for each non-null metric in each distinct progress report."""
    keys = ("inputRowsPerSecond", "processedRowsPerSecond", "durationMs", "eventTime")
    reports = _parse_reports(progress, *keys, "stateOperators")
    reports = evaluate_once(reports, "operators", json.as_array("stateOperators"))
    watermark = json.as_utc_timestamp(json.get_field("eventTime", "watermark"))
    readings = {
        "input_rate": json.as_number("inputRowsPerSecond"),
        "processing_rate": json.as_number("processedRowsPerSecond"),
        "latency": json.as_number(json.get_field("durationMs", "triggerExecution")),
        "watermark_ms": to_epoch(watermark, MILLISECOND).cast("double"),
        **{
            metric: _sum_field("operators", key)
            for metric, key in STATE_METRICS.items()
        },
    }
    return (
        reports.select(
            *_REPORT_KEYS, *[value.alias(metric) for metric, value in readings.items()]
        )
        .distinct()
        .unpivot(["site", "run_id", "ts"], list(readings), "metric", "reading")
        .filter("reading IS NOT NULL")
    )


def compute_stream_lag(progress: DataFrame) -> DataFrame:
    """Compute the job's offset lag (unread records) per report and topic.

    Streaming jobs store their offsets in checkpoints, so the broker can't report this lag.
    """
    lags = F.flatten(
        F.array_compact(F.transform(json.as_array("sources"), _compute_source_lags))
    )
    return (
        _parse_reports(progress, "sources")
        .select(*_REPORT_KEYS, lags.alias("lags"))
        .dropDuplicates(list(_REPORT_KEYS))
        .select(*_REPORT_KEYS, F.inline("lags"))
        .filter("lag IS NOT NULL")
        .groupBy(*_REPORT_KEYS, "topic")
        .agg(
            F.expr("sum(greatest(lag, 0)) AS total_lag"),
            F.expr("max(greatest(lag, 0)) AS worst_lag"),
            F.expr("count(*) AS partition_count"),
        )
        .drop("digest")
    )


def _parse_reports(progress: DataFrame, *keys: str) -> DataFrame:
    """Extract ``keys`` from reports, dropping any that are malformed or lack a run id or time."""
    field_map = {key: key for key in ("runId", "timestamp", *keys)}
    parsed = json.with_parsed_object(
        repartition_if_small(progress), "fields", F.col("report"), field_map
    )
    identity = F.struct(
        json.as_string("fields.runId").alias("run_id"),
        json.as_utc_timestamp("fields.timestamp").alias("ts"),
    )
    return (
        evaluate_once(parsed, "identity", identity)
        .selectExpr(
            "unhex(sha2(report, 256)) AS digest", "site", "identity.*", "fields.*"
        )
        .filter("run_id IS NOT NULL AND ts IS NOT NULL")
    )


def _sum_field(array_col: str, key: str) -> Column:
    def add(total: Column, item: Column) -> Column:
        return total + F.coalesce(json.as_number(json.get_field(item, key)), F.lit(0.0))

    return F.aggregate(array_col, F.lit(0.0), add)


def _compute_source_lags(source: Column) -> Column:
    """Return ``(topic, lag)`` for each source partition; null if either offset is missing."""
    end_offsets = json.as_map(json.get_field(source, "endOffset"))
    latest_offsets = json.as_map(json.get_field(source, "latestOffset"))

    def compute_topic_lags(
        topic: Column, topic_end: Column, topic_latest: Column
    ) -> Column:
        def compute_partition_lag(
            _: Column, end_offset: Column, latest_offset: Column
        ) -> Column:
            lag = F.try_subtract(
                json.as_integer(latest_offset), json.as_integer(end_offset)
            )
            return F.struct(topic.alias("topic"), lag.alias("lag"))

        partition_offsets = json.as_map(topic_end), json.as_map(topic_latest)
        return F.map_values(F.map_zip_with(*partition_offsets, compute_partition_lag))

    return F.flatten(
        F.array_compact(
            F.map_values(
                F.map_zip_with(end_offsets, latest_offsets, compute_topic_lags)
            )
        )
    )
