"""Document fingerprinting with bottom-k sketches of hashed word shingles.

A sketch holds the ``k`` smallest distinct hashes (non-negative longs) in ascending order. It is a
uniform sample of a text's shingles. With fewer than ``k`` shingles, the sketch contains them all
and estimates are exact. See Broder, "On the resemblance and containment of documents" (1997), and
Beyer et al., "On synopses for distinct-value estimation under multiset operations" (2007).

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size has
one shingle. Null, empty or blank text has an empty sketch, which is similar only to empty sketches.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wickwork.llm.batches import (
    CHUNK_BYTES,
    mix64,
    iter_shingle_chunks,
    iter_utf8_texts,
)
from wickwork.llm.tables import prepare_texts, unique_column_name

_HASH_RANGE = float(2**63)
_ROLLING_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class BottomKSketcher:
    """Build, merge and compare sketches. Sketches are compatible only if their settings match."""

    k: int = 128
    shingle_words: int = 5
    part_bytes: int = CHUNK_BYTES

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1 or self.part_bytes < 1:
            raise ValueError(
                "k must be at least 2, and shingles and parts must not be empty"
            )

    def fingerprints(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, sketch, n_shingles)`` per row, without deduplicating or shuffling."""
        sketches_df = prepare_texts(documents).select(
            "doc_id", self.sketch("text").alias("sketch")
        )
        return sketches_df.withColumn(
            "n_shingles", self.distinct_shingles(F.col("sketch"))
        )

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a full text. Long texts are sketched in chunks and merged."""
        sketch_text = partial(_sketch_text, **asdict(self))

        @F.arrow_udf("array<long>")
        def bottom_k(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(sketch_text, iter_utf8_texts(texts)), pa.list_(pa.int64())
            )

        return bottom_k(text)

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into a sketch of the union of their shingle sets."""
        return F.slice(F.sort_array(F.array_distinct(F.concat(*sketches))), 1, self.k)

    def merge_groups(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge the ``sketch`` column grouped by ``keys``, for example per book or source.

        Each group's hashes are distributed across tasks, and each task emits only its ``k``
        smallest.
        """
        hash_col = unique_column_name(df, "hash")
        rank_col = unique_column_name(df, "place")
        window_spec = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(hash_col))
        hashes_df = df.select(
            *keys, F.explode_outer("sketch").alias(hash_col)
        ).distinct()
        ranked_df = hashes_df.withColumn(rank_col, F.row_number().over(window_spec))
        bottom_k_df = ranked_df.filter(F.col(rank_col) <= self.k)
        return bottom_k_df.groupBy(*keys).agg(
            F.sort_array(F.collect_list(hash_col)).alias("sketch")
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Return an unbiased estimate of the number of distinct shingles."""
        sampling_rate = (F.get(sketch, self.k - 1) + 1.0) / _HASH_RANGE
        return F.coalesce((self.k - 1) / sampling_rate, F.size(sketch).cast("double"))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets, from 0 to 1."""
        intersection_size = F.size(F.array_intersect(left, right))
        union_size = (
            self._decided(left, right) + self._decided(right, left) - intersection_size
        )
        return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

        Returns 1 for an empty query. Returns null if the reference is so much larger that none
        of the query's hashes fall within the range its sketch covers.
        """
        intersection_size = F.size(F.array_intersect(query, reference))
        ratio = F.try_divide(intersection_size, self._decided(query, reference))
        return F.when(F.size(query) == 0, 1.0).otherwise(ratio)

    def _decided(self, sketch: Column, other: Column) -> Column:
        """Count the hashes in ``sketch`` that fall within the hash range covered by ``other``."""
        threshold = F.coalesce(F.get(other, self.k - 1), F.lit(2**63 - 1))
        return F.size(F.filter(sketch, lambda value: value <= threshold))


def serialize_sketch(sketch: Column) -> Column:
    """Serialize a sketch as dot-separated hex hashes, for stores without array support."""
    return F.array_join(F.transform(sketch, lambda value: F.hex(value)), ".")


def deserialize_sketch(fingerprint: Column) -> Column:
    """Parse a string produced by :func:`serialize_sketch` back into a sketch."""
    hashes = F.array_remove(F.split(fingerprint, r"\."), "")
    return F.transform(hashes, lambda hex_hash: F.conv(hex_hash, 16, 10).cast("long"))


def _sketch_text(
    text: bytes, k: int, shingle_words: int, part_bytes: int
) -> np.ndarray:
    sketch = np.empty(0, np.int64)
    for words in iter_shingle_chunks(text, shingle_words, part_bytes):
        merged = np.sort(np.concatenate([sketch, _hash_shingles(words, shingle_words)]))
        sketch = merged[np.concatenate([[True], merged[1:] != merged[:-1]])][:k].copy()
    return sketch


def _hash_shingles(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Hash each word once, then compute a polynomial hash per shingle and mix its bits."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    hashes = word_hashes[:n_shingles]
    for offset in range(1, width):
        hashes = (
            hashes * _ROLLING_HASH_MULTIPLIER
            + word_hashes[offset : offset + n_shingles]
        )
    return (mix64(hashes) >> 1).view(np.int64)
