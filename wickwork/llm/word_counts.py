"""Corpus-wide word counts and smoothed unigram scoring.

Texts are tokenized by lowercasing A-Z and splitting on ASCII whitespace. Each text ends with one
end-of-text token, represented by the empty string.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.llm.batches import slice_batches, lengths_to_offsets
from wickwork.session import materialize

SMOOTHING = 0.1
MAX_FREQUENT_WORDS = 1 << 19
BLOCK_BYTES = 8 << 20

_MAX_FREQUENT_WORD_BYTES = 64


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens: indices into the distinct ``words``, and token counts per text."""

    words: pa.Array
    indices: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        # Append a space so the split ends with an empty token, as it already does for empty text.
        padded = pc.binary_join_element_wise(trimmed, *pa.array(["", " "], texts.type))
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), trimmed, padded)
        )
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            tokens.value_lengths().to_numpy(),
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct word, over the tokens of each text."""
        return np.add.reduceat(
            values[self.indices], np.cumsum(self.lengths) - self.lengths
        )


@dataclass(frozen=True)
class WordCounts:
    """A corpus's materialized ``(word, count)`` table, total token count and vocabulary size."""

    table: DataFrame
    n_tokens: int
    n_words: int

    @classmethod
    def of(cls, texts: DataFrame) -> "WordCounts":
        """Count the words in the ``text`` column, pre-aggregating each batch before the shuffle."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", BLOCK_BYTES):
                tokens = Tokens.of(batch["text"])
                yield pa.record_batch(
                    {"word": tokens.words, "count": np.bincount(tokens.indices)}
                )

        partial_counts = texts.select("text").mapInArrow(
            count_words, "word string, count long"
        )
        table = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
        )
        n_tokens, n_words = table.agg(F.sum("count"), F.count("*")).first()
        return cls(table, n_tokens or 0, n_words)

    def frequent(self, limit: int = MAX_FREQUENT_WORDS) -> "FrequentWords":
        """Select short words using the lowest power-of-two count threshold that fits ``limit``."""
        short_words = self.table.filter(
            F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
        )
        log2_bucket = F.length(F.bin("count"))
        histogram = short_words.groupBy(log2_bucket).count().collect()
        excluded_buckets = [
            bucket
            for bucket, _ in histogram
            if sum(n for b, n in histogram if b >= bucket) > limit
        ]
        selected = short_words.filter(
            log2_bucket > max(excluded_buckets, default=0)
        ).toArrow()
        return FrequentWords(
            selected["word"].combine_chunks(), selected["count"].to_numpy()
        )

    def complete(self, partial_sums: DataFrame, rare_words: DataFrame) -> DataFrame:
        """Compute unigram scores from the output of :meth:`FrequentWords.partial_sums`.

        Both DataFrames identify a text by ``row``. Rare words are looked up with a join, which
        has no hot keys because frequent words have already been resolved map-side.
        """
        rare_tokens = rare_words.select("row", F.explode("rare_words").alias("word"))
        matches_by_row = rare_tokens.join(
            self.table.hint("shuffle_hash"), "word"
        ).groupBy("row")
        rare_sums = matches_by_row.agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + SMOOTHING)).alias("rare_log_counts"),
        )
        smoothed_total = F.lit(self.n_tokens + SMOOTHING * (self.n_words + 1))
        n_known = F.col("n_known") + F.zeroifnull("rare_known")
        oov_log_counts = (F.col("n_tokens") - n_known) * F.log10(F.lit(SMOOTHING))
        log_counts = (
            F.col("log_counts") + F.zeroifnull("rare_log_counts") + oov_log_counts
        )
        joined = partial_sums.join(rare_sums, "row", "left")
        return joined.withColumns(
            {
                "n_known": n_known,
                "train_tokens": F.lit(self.n_tokens).cast("long"),
                "base_score": log_counts - F.col("n_tokens") * F.log10(smoothed_total),
            }
        ).drop("log_counts", "rare_known", "rare_log_counts")


@dataclass(frozen=True)
class FrequentWords:
    """A size-limited lookup table of frequent word counts that is sent to every task."""

    words: pa.Array
    counts: np.ndarray

    SCHEMA = "n_tokens long, n_known long, log_counts double, rare_words array<string>"

    def places_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in this table, or -1 if absent. ``words`` must be distinct."""
        matches = pc.index_in(self.words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        return indices

    def partial_sums(
        self, tokens: Tokens, lookup_indices: np.ndarray
    ) -> dict[str, object]:
        """Return, for each text, the sums over its frequent tokens and a list of its rare ones."""
        counts = np.append(self.counts, 0)[lookup_indices]
        is_frequent = lookup_indices >= 0
        n_known = tokens.sum_per_text(is_frequent.astype(np.int64))
        rare_tokens = tokens.words.take(tokens.indices[~is_frequent[tokens.indices]])
        return {
            "n_tokens": tokens.lengths.astype(np.int64),
            "n_known": n_known,
            "log_counts": tokens.sum_per_text(
                is_frequent * np.log10(counts + SMOOTHING)
            ),
            "rare_words": pa.ListArray.from_arrays(
                lengths_to_offsets(tokens.lengths - n_known), rare_tokens
            ),
        }
