"""Start, monitor and stop the streaming queries that make up a job."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial
from typing import Self

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from wickwork.functions.clock import format_duration
from wickwork.session import SHUFFLE_PARTITIONS_CONF, settings, get_shuffle_partitions
from wickwork.sources.files import Location

# The processing-time trigger interval, or None to process all available data and then stop.
TriggerInterval = timedelta | None
AVAILABLE_NOW = None

ProgressCallback = Callable[[StreamingQueryProgress], None]

# Use RocksDB for per-trade state to keep it on disk rather than on the JVM heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MONITOR_POLL_SECONDS = 1
_STOP_POLL_SECONDS = 0.02


@dataclass
class Job:
    """A group of streaming queries that run and stop together."""

    queries: list[StreamingQuery] = field(default_factory=list)
    reporters: list[ProgressCallback] = field(default_factory=list)
    _reported: dict[str, int] = field(default_factory=dict, repr=False)
    _stop_requested: bool = False

    def reporting(self, callback: ProgressCallback) -> Self:
        """Register ``callback`` to receive each completed batch's progress during :meth:`wait`."""
        self.reporters.append(callback)
        return self

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            terminated = False
            while not terminated and not self._stop_requested:
                terminated = all(
                    [
                        query.awaitTermination(_MONITOR_POLL_SECONDS)
                        for query in self.queries
                    ]
                )
                for progress in self._new_reports() if self.reporters else ():
                    for callback in self.reporters:
                        callback(progress)
        finally:
            self.stop()

    def request_stop(self) -> None:
        """Ask :meth:`wait` to stop the job. Safe to call from a signal handler."""
        self._stop_requested = True

    def stop(self) -> None:
        """Stop each query gracefully, after its current micro-batch completes."""
        for query in self.queries:
            if query.isActive:
                initial_marker = _get_last_progress_marker(query)
                while (
                    _is_busy(query)
                    and _get_last_progress_marker(query) == initial_marker
                ):
                    time.sleep(_STOP_POLL_SECONDS)
                query.stop()

    def _new_reports(self) -> Iterator[StreamingQueryProgress]:
        for query in self.queries:
            for progress in query.recentProgress:
                if _is_batch_progress(
                    progress
                ) and progress.batchId > self._reported.get(query.runId, -1):
                    self._reported[query.runId] = progress.batchId
                    yield progress


def start_job(
    checkpoint: Location, interval: TriggerInterval, **writers: DataStreamWriter
) -> Job:
    """Start each writer with its own checkpoint directory, named after its keyword argument.

    ``AVAILABLE_NOW`` disables no-data micro-batches, deferring state eviction to the next run.
    """
    spark = checkpoint.spark
    default_conf = {SHUFFLE_PARTITIONS_CONF: str(get_shuffle_partitions(spark))}
    if interval is AVAILABLE_NOW:
        trigger_options = {"availableNow": True}
        default_conf["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    else:
        trigger_options = {"processingTime": format_duration(interval)}

    def start_query(name: str, writer: DataStreamWriter) -> Job:
        writer = writer.option("checkpointLocation", (checkpoint / name).path)
        return Job([writer.trigger(**trigger_options).start()])

    with settings(spark, default_conf):
        return start_job_group(
            *[partial(start_query, name, writer) for name, writer in writers.items()]
        )


def start_job_group(*start_fns: Callable[[], Job]) -> Job:
    """Start several jobs as one. If any fails to start, stop those already running."""
    combined_job = Job()
    try:
        for start_fn in start_fns:
            job = start_fn()
            combined_job.queries += job.queries
            combined_job.reporters += job.reporters
    except Exception:
        combined_job.stop()
        raise
    return combined_job


def _is_busy(query: StreamingQuery) -> bool:
    """Return whether an active query is processing a batch or has yet to complete its first."""
    return query.isActive and (
        query.status["isTriggerActive"] or query.lastProgress is None
    )


def _get_last_progress_marker(query: StreamingQuery) -> tuple[int, str] | None:
    progress = query.lastProgress
    return progress and (progress.batchId, progress.timestamp)


def _is_batch_progress(progress: StreamingQueryProgress) -> bool:
    """Return whether a batch ran. Idle queries also report progress, under the next batch ID."""
    return "addBatch" in progress.durationMs
