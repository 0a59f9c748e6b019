"""Synthetic text and DataFrame helpers for testing the corpus operators."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key KEY_ salt row found spans score fingerprint sketch text_hash leaf path size epoch count "
    "document digest block end offset system content payload refers_to legal known dotted.name"
).split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "Ünïcode İ ß 𝔘 é 中文\x00nul \x1c <s> </s> <|endoftext|> ▁ end. ",
    "same same same same same same same same same",
    "x" * 5000,
    generate_text(1, 250_000),
]


def tokenize_lowercase(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_ASCII))


def make_shingles(text: str | None, width: int) -> list[str]:
    words = tokenize_lowercase(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return [" ".join(words[start : start + width]) for start in starts]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, clashing=False
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    extra_columns = [
        F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES if clashing
    ]
    return df.select("*", *extra_columns)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing=False
) -> DataFrame:
    return table(
        spark, rows, "doc_id long, text string, lang string, source string", clashing
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns into a Counter of rows for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*columns).collect())
