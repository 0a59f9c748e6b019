"""Detect and remove benchmark contamination in training data.

Each text is streamed through a suffix automaton built from the ``(item_id, text)`` benchmark items.
Matching runs within each partition, so no text is shuffled. A benchmark too large for one automaton
is split into size-bounded shards, with one pass over the corpus per shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
an n-gram of ``window`` words from an item, or the whole item if it is shorter. Items without words
have no windows. A document word is a hit if it falls inside a matching window.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wickwork.llm.batches import iter_text_chunks, iter_utf8_texts
from wickwork.llm.suffix_automaton import SuffixAutomaton
from wickwork.llm.tables import (
    ROW_KEY,
    bind_once,
    filter_by_row_keys,
    null_to_empty,
    row_key,
    text_hash,
    prepare_texts,
    unique_column_name,
)
from wickwork.operators.rows import union_by_name
from wickwork.session import materialize

SHARD_BYTES = 2 << 20

_ITEM_OVERHEAD_BYTES = 16
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or bytes([code]).isalnum() else ord(" ") for code in range(256)
).lower()
_WORD_PATTERN = re.compile(rb"[^ ]+")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_MATCHES_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("longest_match", pa.int64()),
        ("spans", _SPANS_TYPE),
        ("item_ids", pa.list_(pa.string())),
    ]
)


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for flagging documents and removing matched spans.

    A document is contaminated when the fraction of matched words reaches ``coverage``. In other
    documents, :func:`remove_spans` only removes spans longer than ``span_words`` words.
    """

    window: int = 13
    coverage: Fraction = Fraction(1, 20)
    span_words: int = 25

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("a window needs at least one word")


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return a contamination report with one row per distinct document ID and text.

    In addition to ``doc_id`` and ``text_hash``, the report contains:

    * ``n_words``: the document's word count.
    * ``spans``: runs of matched words, as zero-based word offsets with an exclusive end.
    * ``n_hit``: the number of matched words.
    * ``longest_match``: the most consecutive words shared with a single item, counting only
      matches that contain a window.
    * ``item_ids``: the non-null IDs of items with a matching window, as sorted strings.
    * ``contaminated``: whether the document has matches and reaches the coverage threshold.
    """
    texts = prepare_texts(documents)
    shard_dfs = []
    for items in _iter_benchmark_shards(benchmark, shard_bytes):
        matches = _find_matches(SuffixAutomaton(items, thresholds.window))
        scanned_df = texts.select(
            "doc_id", text_hash().alias("text_hash"), matches.alias("found")
        )
        matches_df = scanned_df.select(*ROW_KEY, "found.*")
        shard_dfs.append(
            materialize(
                matches_df.where("longest_match > 0") if shard_dfs else matches_df,
                "matches",
            )
        )
    merged_df = (
        union_by_name(shard_dfs)
        .groupBy(*ROW_KEY)
        .agg(
            F.max("n_words").alias("n_words"),
            F.max("longest_match").alias("longest_match"),
            _merge_spans(F.flatten(F.collect_set("spans"))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    hit_count = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    min_coverage = Fraction(thresholds.coverage).limit_denominator()
    n_hit = F.col("n_hit")
    meets_threshold = (
        n_hit * min_coverage.denominator >= F.col("n_words") * min_coverage.numerator
    )
    return merged_df.withColumn("n_hit", hit_count).withColumn(
        "contaminated", (n_hit > 0) & meets_threshold
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Drop contaminated documents and return the remaining rows unchanged."""
    contaminated_df = detect_contamination(documents, benchmark, thresholds).where(
        "contaminated"
    )
    keys_df = materialize(contaminated_df.select(*ROW_KEY), "contaminated")
    return filter_by_row_keys(documents, keys_df, "left_anti")


def remove_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Remove matched spans that exceed a threshold from ``text``, keeping every row.

    All spans are removed from contaminated documents, and only long spans from the rest.
    Surrounding characters are preserved. Other columns, such as a stored length, are not updated.
    """
    report_df = detect_contamination(documents, benchmark, thresholds)
    spans_to_remove = F.filter(
        "spans",
        lambda span: F.col("contaminated")
        | (span.end - span.start > thresholds.span_words),
    )
    spans_df = report_df.select(*ROW_KEY, spans_to_remove.alias("spans")).where(
        F.size("spans") > 0
    )
    spans_df = materialize(spans_df, "benchmark-spans")

    @F.arrow_udf("string")
    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_text_spans, iter_utf8_texts(texts), spans.to_pylist()),
            pa.string(),
        )

    key_col = unique_column_name(documents, "key")
    spans_col = unique_column_name(documents, "spans")
    lookup_df = spans_df.select(
        F.struct(*ROW_KEY).alias(key_col), F.col("spans").alias(spans_col)
    )
    matched_df = filter_by_row_keys(documents, spans_df, "left_semi").join(
        lookup_df, row_key() == F.col(key_col)
    )
    cleaned_df = matched_df.withColumn("text", strip_spans("text", spans_col)).drop(
        key_col, spans_col
    )
    return filter_by_row_keys(documents, spans_df, "left_anti").union(cleaned_df)


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Yield shards of ``(item_id, words)`` pairs, each at most ``shard_bytes`` plus one item."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), null_to_empty().alias("text")
    ).distinct()
    item_size = F.octet_length("text") + _ITEM_OVERHEAD_BYTES
    n_shards = 1
    while True:
        shard_key = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        sizes_df = items_df.groupBy(shard_key).agg(
            (F.sum(item_size) - F.max(item_size)).alias("load")
        )
        max_size = sizes_df.agg(F.max("load")).first()[0] or 0
        if max_size <= shard_bytes:
            break
        n_shards = n_shards * max_size // shard_bytes + 1
    for shard_id in range(n_shards):
        rows = items_df.where(shard_key == shard_id).collect()
        yield [
            (item_id, text.encode().translate(_NORMALIZATION_TABLE).split())
            for item_id, text in rows
        ]


def _find_matches(automaton: SuffixAutomaton) -> Column:
    """Return a column of benchmark matches for ``text``.

    The UDF is marked non-deterministic only to prevent a downstream filter from re-evaluating it.
    """

    @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def benchmark_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_match_text(automaton, text) for text in iter_utf8_texts(texts)),
            _MATCHES_TYPE,
        )

    return benchmark_matches.asNondeterministic()("text")


def _match_text(automaton: SuffixAutomaton, text: bytes) -> tuple:
    n_words, longest_match, spans, windows = 0, 0, [], set()

    def split_and_count(chunk: bytes) -> list[bytes]:
        nonlocal n_words
        n_words += len(words := chunk.split())
        return words

    words = chain.from_iterable(
        map(split_and_count, iter_text_chunks(text.translate(_NORMALIZATION_TABLE)))
    )
    for start, end, window, match_length in automaton.occurrences(words):
        while spans and spans[-1][1] >= start:
            start = min(start, spans.pop()[0])
        spans.append((start, end))
        windows.add(window)
        longest_match = max(longest_match, match_length)
    item_ids = set().union(*(automaton.items_of[window] for window in windows)) - {None}
    return n_words, longest_match, spans, sorted(item_ids)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently, and only the boundaries next to a gap are kept.
    """

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds.starts, bounds.ends
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.nvl(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return bind_once(bounds, merge_bounds)


def _remove_text_spans(text: bytes, spans: list[dict]) -> str:
    words = _WORD_PATTERN.finditer(text.translate(_NORMALIZATION_TABLE))
    segments, byte_offset, word_offset = [], 0, 0
    for span in spans:
        span_words = islice(
            words, span["start"] - word_offset, span["end"] - word_offset
        )
        first_word = next(span_words)
        segments.append(text[byte_offset : first_word.start()])
        byte_offset = max(word.end() for word in chain([first_word], span_words))
        word_offset = span["end"]
    return b"".join([*segments, text[byte_offset:]]).decode()
