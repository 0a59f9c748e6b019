"""Join a large, skewed table to a derived lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
NUM_SALTS = 64
_ROW_OVERHEAD_BYTES = 64


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized or cached table if its estimated size is small."""
    return (
        F.broadcast(lookup)
        if _estimate_size_bytes(lookup) <= BROADCAST_LIMIT_BYTES
        else lookup
    )


def prefilter(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``facts`` to the materialized ``keys``, unless they are too large to broadcast."""
    if _estimate_size_bytes(keys) > BROADCAST_LIMIT_BYTES:
        return facts
    return facts.join(F.broadcast(keys), keys.columns, "semi").select(facts.columns)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left-join ``lookup``, which must have one row per join key, while avoiding skew.

    The lookup is scanned first to estimate its size, so it should be materialized. A small lookup
    is broadcast and ``facts`` is not shuffled. Otherwise the keys are salted by input partition
    ID, which distributes even identical rows and is deterministic across task retries.
    """
    if _estimate_size_bytes(lookup) <= broadcast_limit:
        return facts.join(F.broadcast(lookup), list(keys), "left")
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % NUM_SALTS)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], "left"
    ).drop("_salt")


def _estimate_size_bytes(rows: DataFrame) -> int:
    row_bytes = F.octet_length(F.concat_ws("", *rows.columns)) + _ROW_OVERHEAD_BYTES
    return rows.agg(F.sum(row_bytes)).first()[0] or 0
