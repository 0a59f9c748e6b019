"""Executor-side helpers that keep a task's working memory independent of text length."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_WHITESPACE_PATTERN = re.compile(rb"\s")


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes. Nulls become empty bytes."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_text_chunks(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Split a text at the first ASCII whitespace after every ``chunk_bytes`` bytes.

    An empty text yields one empty chunk.
    """
    start = 0
    while boundary := _WHITESPACE_PATTERN.search(text, start + chunk_bytes):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def iter_shingle_chunks(
    text: bytes, shingle_size: int, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield overlapping lists of ASCII-lowercased words that cover each shingle exactly once.

    A text with fewer than ``shingle_size`` words yields one short list, or nothing if it has none.
    """
    words, has_yielded = [], False
    for chunk in iter_text_chunks(text, chunk_bytes):
        words += chunk.lower().split()
        if len(words) >= shingle_size:
            yield words
            words = words[len(words) - shingle_size + 1 :]
            has_yielded = True
    if words and not has_yielded:
        yield words


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``column``, and at least one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        _, starts = np.unique(
            (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer to distribute them uniformly."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
