"""Map JMX MBean readings from streaming jobs to named metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.monitoring.runs import METRIC_PREFIX

# A streaming gauge's MBean name has the form {BEAN_PREFIX}{run_id}.{gauge}{BEAN_SUFFIX}.
BEAN_PREFIX = "metrics<name=spark.driver.spark.streaming."
BEAN_SUFFIX = "><>Value"
# Maps Spark gauge names to metric names. Unlisted gauges map to ``other``.
GAUGE_METRICS = {
    "inputRate-total": "input_rate",
    "processingRate-total": "processing_rate",
    "latency": "latency",
    "states-rowsTotal": "state_rows_total",
    "states-usedBytes": "state_used_bytes",
}


def relabel_beans(readings: DataFrame) -> DataFrame:
    """Convert each streaming gauge reading to a metric sample labelled with its run id."""
    affix_length = len(BEAN_PREFIX) + len(BEAN_SUFFIX)
    when_clauses = " ".join(
        f"WHEN startswith(gauge, '{gauge}') THEN '{metric}'"
        for gauge, metric in GAUGE_METRICS.items()
    )
    return (
        readings.filter(
            f"startswith(bean, '{BEAN_PREFIX}') AND endswith(bean, '{BEAN_SUFFIX}')"
        )
        .selectExpr(
            "*",
            f"substring(bean, {len(BEAN_PREFIX) + 1}, length(bean) - {affix_length}) AS name",
        )
        .filter(F.col("name").rlike(r"\A[^.]++\.[^,]"))
        .selectExpr("*", "substring(name, instr(name, '.') + 1) AS gauge")
        .selectExpr("*", f"CASE {when_clauses} END AS known")
        .selectExpr(
            "site",
            "instance",
            "ts",
            f"concat('{METRIC_PREFIX}', coalesce(known, 'other')) AS metric",
            "substring_index(name, '.', 1) AS run_id",
            "IF(known IS NULL, substring_index(gauge, ',', 1), NULL) AS label_metric",
            "reading",
        )
    )
