"""Corpus table schemas, plus read and join helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators.rows import repartition_if_small
from wickwork.session import get_shuffle_partitions
from wickwork.sources.dataset import get_table_location

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
ROW_KEY = ("doc_id", "text_hash")
MAX_BROADCAST_KEYS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        get_table_location(spark, data_dir, name).path
    )


def null_to_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids. Part of ``ROW_KEY``."""
    return F.xxhash64(null_to_empty())


def prepare_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, non-null ``text`` and ``extra_cols``, partitioned to use all cores."""
    base_cols = F.col("doc_id").cast("long"), null_to_empty().alias("text")
    return repartition_if_small(documents.select(*base_cols, *extra_cols))


def is_held_out(num_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string maps to fold 0. Null ids are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(0)


def filter_by_row_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``documents`` with a materialized table of ``ROW_KEY`` values.

    The keys are counted first. Up to ``MAX_BROADCAST_KEYS`` are broadcast to avoid shuffling text.
    """
    lookup = keys.select(
        F.struct(*ROW_KEY).alias(key_col := unique_column_name(documents, "key"))
    )
    lookup = (
        F.broadcast(lookup)
        if keys.count() <= MAX_BROADCAST_KEYS
        else lookup.hint("merge")
    )
    return documents.join(lookup, row_key() == F.col(key_col), how)


def row_key() -> Column:
    """Return a document's ``ROW_KEY`` as a struct, which makes id comparisons null-safe."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has one row per join key, using salting to handle skew.

    The ``salt_by`` columns are hashed into as many salts as there are shuffle partitions. A lookup
    row is replicated only for the salts that its key uses, so rare keys add no overhead. ``df`` is
    scanned twice.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(salt_col, F.pmod(F.xxhash64(*salt_by), F.lit(num_salts)))
    salted_lookup = (
        salted.select(*join_keys, salt_col).distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, salt_col], how).drop(salt_col)
