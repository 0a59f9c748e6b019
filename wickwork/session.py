"""Spark session setup and scratch space in the cluster's shared directory."""

import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wickwork.sources.files import Location

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 4

# The last two settings reduce planning overhead, which matters for jobs with many short steps.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference counts, across all threads, for each config key set by :func:`settings`.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = threading.Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the CLI session. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("wickwork")
    return builder.config(map={**_SESSION_DEFAULTS, **(overrides or {})}).getOrCreate()


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_shared_dir(spark: SparkSession) -> Location:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickwork-"))
        shared_dir = sc.getCheckpointDir()
    return Location(spark, shared_dir)


def new_scratch_dir(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the shared directory."""
    return get_shared_dir(spark) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back.

    This truncates the lineage, survives executor loss and gives the planner accurate size
    statistics. The scratch directory is deleted when the application exits. The ``partition_by``
    columns move to the end of the schema, and filters on them benefit from partition pruning.
    """
    scratch_dir = new_scratch_dir(rows.sparkSession, prefix)
    rows.write.parquet(scratch_dir.path, partitionBy=list(partition_by) or None)
    scratch_dir.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark config values, without overriding any that the user has set.

    If contexts overlap across threads, a key stays set until the last one using it exits.
    """
    with _conf_lock:
        unset_keys = [key for key in values if spark.conf.get(key, None) is None]
        refs = [
            (spark, key)
            for key in values
            if key in unset_keys or _conf_ref_counts[spark, key]
        ]
        _conf_ref_counts.update(refs)
        for key in unset_keys:
            spark.conf.set(key, values[key])
    try:
        yield
    finally:
        with _conf_lock:
            _conf_ref_counts.subtract(refs)
            for _, key in refs:
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that is not coalesced at runtime.

    An explicit session setting takes precedence. Otherwise, use one partition per core. On a
    cluster, which may still be scaling up, Spark's default is the minimum.
    """
    configured = spark.conf.get(SHUFFLE_PARTITIONS_CONF, None)
    min_partitions = (
        1 if is_local_mode(spark) else int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))
    )
    return int(configured or max(min_partitions, spark.sparkContext.defaultParallelism))


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently to improve core utilization."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, work: Callable[[], object]) -> Iterator[None]:
    """Run an independent Spark job in a background thread and wait for it on context exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work))
        yield
        future.result()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
