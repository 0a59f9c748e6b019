"""Clean metric samples and compute per-minute gauge and counter values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.clock import HOUR, MINUTE, explode_time_sequence, with_ceiling
from wickwork.functions.numbers import is_finite
from wickwork.operators.chunks import Chunking

# Maps each field of the ``labels`` struct to its flattened column name.
LABEL_COLUMNS = {
    "topic": "topic",
    "partition_no": "partition_no",
    "consumergroup": "consumergroup",
    "run_id": "run_id",
    "area": "area",
    "gc": "gc",
    "metric": "label_metric",
}
SERIES_KEYS = ("site", "job", "instance", "metric", *LABEL_COLUMNS.values())
# Timestamp ties are broken by the highest reading.
LATEST_SAMPLE_EXPR = "max(struct(ts, reading))"

# A counter sample is compared with the previous one only if they are at most a minute apart.
_COUNTER_CHUNKING = Chunking(SERIES_KEYS, "ts", length=HOUR, before=MINUTE)


def select_valid_samples(samples: DataFrame, predicate: str = "true") -> DataFrame:
    """Return finite samples that match the SQL predicate, with labels flattened into columns.

    ``tick`` is the sample timestamp rounded up to a whole minute. Duplicates are preserved.
    """
    label_exprs = [f"labels.{field} AS {name}" for field, name in LABEL_COLUMNS.items()]
    flattened = samples.selectExpr(
        "site", "job", "instance", "metric", *label_exprs, "ts", "reading"
    )
    return with_ceiling(
        flattened.filter(is_finite("reading")).filter(predicate), "tick", "ts", MINUTE
    )


def get_latest_per_minute(valid_samples: DataFrame) -> DataFrame:
    """Return the latest sample per series and tick, in the :func:`select_valid_samples` schema."""
    latest = valid_samples.groupBy("tick", *SERIES_KEYS).agg(
        F.expr(f"{LATEST_SAMPLE_EXPR} AS newest")
    )
    return latest.select(*SERIES_KEYS, "newest.*", "tick")


def get_latest_per_minute_with_counts(valid_samples: DataFrame) -> DataFrame:
    """Return the latest reading and the number of distinct sample times per series and tick.

    ``collect_set`` holds only one minute of timestamps and avoids shuffling every sample.
    """
    readings = valid_samples.groupBy("tick", *SERIES_KEYS).agg(
        F.expr(f"{LATEST_SAMPLE_EXPR}.reading AS reading"),
        F.expr("bigint(size(collect_set(ts))) AS samples"),
    )
    return readings.select(*SERIES_KEYS, "tick", "reading", "samples")


def compute_counter_increases(valid_samples: DataFrame) -> DataFrame:
    """Compute each counter sample's ``increase``, treating a decrease as a reset to zero."""
    # Partial aggregation deduplicates before the shuffle, so duplicates can't skew a window.
    deduplicated = valid_samples.groupBy("ts", "tick", *SERIES_KEYS).agg(
        F.expr("max(reading) AS reading")
    )
    chunk_window = _COUNTER_CHUNKING.window()
    lagged = _COUNTER_CHUNKING.spread(deduplicated).withColumns(
        {
            "earlier_ts": F.lag("ts").over(chunk_window),
            "earlier": F.lag("reading").over(chunk_window),
        }
    )
    return (
        _COUNTER_CHUNKING.own_rows(lagged)
        .filter("earlier_ts >= ts - INTERVAL 1 MINUTE")
        .selectExpr(
            *SERIES_KEYS,
            "tick",
            "IF(reading < earlier, reading, reading - earlier) AS increase",
        )
    )


def compute_sliding_deltas(valid_samples: DataFrame, window_minutes: int) -> DataFrame:
    """Compute the first-to-last sample ``change`` over a sliding window, per series and tick.

    Each minute is first reduced to its earliest and latest samples, so only those are exploded.
    """
    minute_endpoints = valid_samples.groupBy("tick", *SERIES_KEYS).agg(
        F.expr("min(struct(ts, -reading AS negated)) AS oldest"),
        F.expr(f"{LATEST_SAMPLE_EXPR} AS newest"),
    )
    return (
        minute_endpoints.withColumn(
            "tick",
            explode_time_sequence(
                MINUTE, "tick", f"tick + INTERVAL {window_minutes - 1} MINUTES"
            ),
        )
        .groupBy("tick", *SERIES_KEYS)
        .agg(F.expr("min(oldest) AS oldest"), F.expr("max(newest) AS newest"))
        .filter("oldest.ts < newest.ts")
        .selectExpr(*SERIES_KEYS, "tick", "newest.reading + oldest.negated AS change")
    )
