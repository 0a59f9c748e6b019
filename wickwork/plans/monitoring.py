"""Broker panels, stream health and alerts."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.monitoring import alerts, beans, broker, memory, progress, runs, samples
from wickwork.session import new_scratch_dir
from wickwork.sources.dataset import read_table
from wickwork.sources.tables import ParquetTable


def metric_minute_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each metric series to its latest valid sample per minute."""
    return samples.get_latest_per_minute_with_counts(
        samples.select_valid_samples(_read_samples(spark, data_dir))
    )


def topic_message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incoming messages per second by topic, handling offset counter resets."""
    return broker.topic_message_rate(_read_samples(spark, data_dir))


def topic_messages_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incoming messages per minute by topic over a five-minute sliding window."""
    return broker.topic_messages_per_minute(_read_samples(spark, data_dir))


def group_consumed_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messages consumed per minute by consumer group over a five-minute sliding window."""
    return broker.group_consumed_per_minute(_read_samples(spark, data_dir))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per group, topic and minute."""
    return broker.consumer_group_lag(_read_samples(spark, data_dir))


def topic_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current partition count for each topic."""
    return broker.topic_partition_counts(_read_samples(spark, data_dir))


def metric_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the job, instance and topic label values available for each site."""
    return broker.label_values(_read_samples(spark, data_dir))


def bean_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert JMX MBean readings from streaming jobs to metric samples labelled by run."""
    return beans.relabel_beans(read_table(spark, data_dir, "bean_readings"))


def progress_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert JSON progress reports from streaming jobs to metric samples."""
    return progress.extract_progress_samples(
        read_table(spark, data_dir, "stream_progress")
    )


def stream_true_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each streaming job's lag per topic from the offsets in its progress reports."""
    return progress.compute_stream_lag(read_table(spark, data_dir, "stream_progress"))


def run_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List streaming runs with their status and latest rates, latency and state size."""
    return runs.list_runs(_read_samples(spark, data_dir))


def load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare input and processing rates per run and report how long the backlog has grown."""
    return runs.compare_input_and_processing_rates(_read_samples(spark, data_dir))


def watermark_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a run's event-time watermark did not advance."""
    return runs.find_watermark_stalls(_read_samples(spark, data_dir))


def state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track state rows and bytes per run, including sustained growth that may indicate a leak."""
    return runs.state_growth(_read_samples(spark, data_dir))


def memory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report heap usage and GC time per JVM and minute."""
    return memory.memory_health(_read_samples(spark, data_dir))


def alert_job_stopped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the critical alert for a site ingesting under one row/second for five minutes."""
    return _evaluate_alert(spark, data_dir, alerts.JOB_STOPPED)


def alert_latency_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the warning for a site's mean batch latency above ten seconds for two minutes."""
    return _evaluate_alert(spark, data_dir, alerts.LATENCY_HIGH)


def alert_heap_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the warning for a site's heap usage above 85% for five minutes."""
    return _evaluate_alert(spark, data_dir, alerts.HEAP_HIGH)


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write firing, reminder and resolved notifications for the production alert rules."""
    notifications = alerts.build_notifications(
        alerts.compute_alert_states(_read_samples(spark, data_dir))
    )
    return (
        ParquetTable(new_scratch_dir(spark, "notices")).overwrite(notifications).read()
    )


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def _evaluate_alert(
    spark: SparkSession, data_dir: str, rule: alerts.AlertRule
) -> DataFrame:
    states = alerts.compute_alert_states(_read_samples(spark, data_dir), [rule])
    return states.select("site", "tick", "alert_value", "alert_state")
