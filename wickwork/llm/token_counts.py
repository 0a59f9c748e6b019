"""Exact token counts for texts of any length, using overlap resynchronisation.

A text that fits in one chunk is encoded within its partition. Longer texts are split into
overlapping chunks, which are distributed across the cluster and encoded with offsets. Tokens near
a chunk boundary can be wrong, so adjacent chunks are spliced only at an anchor they share within
the overlap, which guarantees correctness (see :mod:`wickwork.llm.subwords`). If a boundary has no
shared anchor, as in a long run of one character, the text is retried with a larger overlap.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickwork.llm.batches import CHUNK_BYTES, slice_batches
from wickwork.llm.subwords import Encoder, TokenizerFile
from wickwork.llm.tables import salted_join, prepare_texts
from wickwork.operators.rows import union_by_name
from wickwork.session import materialize

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
OVERLAP_GROWTH_FACTOR = 4

# Ignore anchors this close to a chunk boundary, which may split a special token or accented letter.
_GUARD_CHARS = 32
_ANCHORS_TYPE = pa.map_(pa.string(), pa.int64())
_ENCODED_CHUNK_SCHEMA = pa.schema(
    [
        ("digest", pa.string()),
        ("chunk_no", pa.int64()),
        ("n_tokens", pa.int64()),
        ("head", _ANCHORS_TYPE),
        ("tail", _ANCHORS_TYPE),
    ]
)


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, overlap)`` for every row, including duplicates.

    A null or empty text has zero tokens. ``overlap`` is the overlap size at which all of a text's
    chunks were spliced, or null if it was not chunked. Chunk and overlap sizes affect only
    performance, and long texts are deduplicated before encoding.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps must not be empty")

    def count_unchunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.load()
        for batch in slice_batches(batches, "text", CHUNK_BYTES):
            counts = pa.array(
                map(len, encoder.ids(batch["text"].to_pylist())), pa.int64()
            )
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    texts = prepare_texts(documents).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    is_short = F.col("n_bytes") <= chunk_chars
    short_counts = texts.where(is_short).mapInArrow(
        count_unchunked, "doc_id long, n_bytes long, n_tokens long"
    )
    long_texts = texts.where(~is_short).withColumn("digest", F.sha2("text", 256))
    counts_by_digest = _count_tokens_chunked(
        long_texts.select("digest", "text"), tokenizer, chunk_chars, overlap_chars
    )
    doc_digests = materialize(long_texts.drop("text"), "long-texts")
    long_counts = salted_join(
        doc_digests, counts_by_digest, ["digest"], ["doc_id"], "inner"
    )
    return union_by_name([short_counts, long_counts.drop("digest")])


def _count_tokens_chunked(
    texts: DataFrame, tokenizer: TokenizerFile, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return ``(digest, n_tokens, overlap)``, retrying failed splices with a larger overlap.

    The loop always terminates because every text eventually fits in a single chunk.
    """
    results, pending = [], texts
    while True:
        stride = max(chunk_chars, overlap)
        encoded = _encode_chunks(
            _split_into_chunks(pending, stride, overlap).distinct(),
            tokenizer,
            stride,
            overlap,
        )
        counts = _merge_chunk_counts(encoded).withColumn(
            "overlap", F.lit(overlap).cast("long")
        )
        counts = materialize(counts, "token-counts")
        results.append(counts.where("closed").drop("closed"))
        if (failed := counts.where("NOT closed")).isEmpty():
            return union_by_name(results)
        pending = texts.join(failed, "digest", "left_semi")
        overlap = overlap * OVERLAP_GROWTH_FACTOR


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks.

    Runs in Python because Spark's ``substring`` would rescan from the start for each chunk.
    """

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", CHUNK_BYTES):
            chunks = [
                row
                | {
                    "text": row["text"][start : start + stride + overlap],
                    "chunk_no": index,
                }
                for row in batch.to_pylist()
                for index, start in enumerate(
                    range(0, max(len(row["text"]) - overlap, 1), stride)
                )
            ]
            yield pa.RecordBatch.from_pylist(chunks)

    return texts.mapInArrow(split_texts, "digest string, text string, chunk_no long")


def _encode_chunks(
    chunks: DataFrame, tokenizer: TokenizerFile, stride: int, overlap: int
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.load()
        for batch in slice_batches(batches, "text", CHUNK_BYTES):
            rows = [
                r | _find_overlap_anchors(encoder, r["text"], stride, overlap)
                for r in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _ENCODED_CHUNK_SCHEMA)

    return chunks.mapInArrow(encode, from_arrow_schema(_ENCODED_CHUNK_SCHEMA))


def _find_overlap_anchors(
    encoder: Encoder, chunk: str, stride: int, overlap: int
) -> dict:
    """Count a chunk's tokens and map each overlap anchor to how many a splice there would drop."""
    n_tokens, anchors = encoder.anchors(chunk)

    def iter_anchors(overlap_start: int) -> Iterator[tuple[str, int]]:
        low = overlap_start + _GUARD_CHARS
        high = overlap_start + overlap - _GUARD_CHARS
        for start, end, last_id, cumulative_tokens in anchors:
            if low <= start < end <= high:
                yield f"{start - overlap_start}:{end - overlap_start}:{last_id}", cumulative_tokens

    tail = {
        key: n_tokens - cumulative_tokens
        for key, cumulative_tokens in iter_anchors(stride)
    }
    return {"n_tokens": n_tokens, "head": dict(iter_anchors(0)), "tail": tail}


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum chunk counts per text, aligning adjacent chunks to subtract double-counted tokens."""
    stacked = encoded.selectExpr(
        "digest",
        "stack(2, chunk_no, n_tokens, head, NULL, chunk_no + 1, NULL, NULL, tail)"
        " AS (chunk_no, n_tokens, head, tail_before)",
    )
    boundaries = stacked.groupBy("digest", "chunk_no").agg(
        *(
            F.any_value(name, True).alias(name)
            for name in ("n_tokens", "head", "tail_before")
        )
    )
    anchor = F.array_min(
        F.array_intersect(F.map_keys("tail_before"), F.map_keys("head"))
    )
    double_counted = F.try_element_at("tail_before", anchor) + F.try_element_at(
        "head", anchor
    )
    net_tokens = F.col("n_tokens") - F.when(F.col("chunk_no") == 0, 0).otherwise(
        double_counted
    )
    chunks = boundaries.where("n_tokens IS NOT NULL").select(
        "digest", net_tokens.alias("added")
    )
    return chunks.groupBy("digest").agg(
        F.sum("added").alias("n_tokens"), F.every(F.isnotnull("added")).alias("closed")
    )
