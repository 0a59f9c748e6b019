"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs by at most one bit. Each segment is therefore indexed both exactly and with
each bit as a wildcard. A join on signature yields candidate pairs, which are verified against the
full distance. See Charikar, "Similarity estimation techniques from rounding algorithms" (2002),
and Zhang et al., "HmSearch" (2013).

Fingerprints are deduplicated before indexing. Hot signatures, shared by many distinct
fingerprints, are excluded from the join, and their fingerprints are split and re-indexed on the
remaining bits. This bounds the work per signature without missing any pairs.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wickwork.llm.batches import iter_shingle_chunks, iter_utf8_texts
from wickwork.llm.tables import (
    ROW_KEY,
    filter_by_row_keys,
    row_key,
    salted_join,
    text_hash,
    prepare_texts,
    unique_column_name,
)
from wickwork.operators.components import connected_components
from wickwork.operators.rows import union_by_name
from wickwork.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_BUCKET_THRESHOLD = 1024
FINGERPRINT_BITS = 64
HASH_SEED = 42

_SIGNATURE_COLUMNS = ["value", "known"]


def compute_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash as a long: the strict bitwise majority of its shingles' XXH64.

    Words are split on ASCII whitespace with A-Z lowercased, and duplicate shingles all count.
    A text with too few words forms one shingle. A null text, or one with no words, hashes to zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text, shingle_words) for text in iter_utf8_texts(texts)),
            pa.int64(),
        )

    return simhash(text)


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, text_hash, fingerprint, component_id)`` per row, including duplicates.

    ``component_id`` is the minimum id in the row's connected component. Rows with a null id are
    clustered like any other; ``component_id`` is null only if all ids in the component are null.
    """
    clustered = _assign_representatives(documents, shingle_words, max_distance)
    return clustered.select(
        *ROW_KEY, "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum id per component, dropping its exact duplicates too."""
    clustered = _assign_representatives(documents, shingle_words, max_distance)
    is_representative = F.col("leader").dropFields("unnamed") == F.struct(*ROW_KEY)
    key_counts = clustered.groupBy(*ROW_KEY, is_representative.alias("leads")).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT leads OR count > 1"), "simhash-duplicates"
    )
    unique_rows = filter_by_row_keys(documents, duplicate_keys, "left_anti")
    keys_to_deduplicate = duplicate_keys.filter("leads")
    if keys_to_deduplicate.isEmpty():
        return unique_rows
    key_col = unique_column_name(documents, "key")
    exact_duplicates = filter_by_row_keys(
        documents, keys_to_deduplicate, "left_semi"
    ).withColumn(key_col, row_key())
    return unique_rows.union(exact_duplicates.dropDuplicates([key_col]).drop(key_col))


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return all ``(node, other)`` pairs of distinct fingerprints within ``max_distance`` bits.

    A pair may appear more than once. When more than ``hot_threshold`` fingerprints share a segment
    value, they are re-indexed. The threshold affects only performance.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    # Each row tracks the bits fixed by its signature, the unused bits and the remaining distance.
    pending = fingerprints.select(
        "fingerprint",
        _mask_literal(0).alias("known"),
        _mask_literal(2**FINGERPRINT_BITS - 1).alias("unused"),
        F.lit(max_distance).alias("slack"),
    )
    states, pair_dfs = {(2**FINGERPRINT_BITS - 1, max_distance)}, []
    while True:
        segments = _explode_segments(pending, states)
        signatures = _generate_signatures(segments)
        hot_keys = _find_hot_signatures(segments, hot_threshold)
        if hot_keys.isEmpty():
            return union_by_name(
                [*pair_dfs, _find_verified_pairs(signatures, max_distance)]
            )
        cold_rows = signatures.join(hot_keys, hot_keys.columns, "left_anti")
        pair_dfs.append(_find_verified_pairs(cold_rows, max_distance))
        hot_rows = signatures.join(hot_keys, hot_keys.columns, "left_semi")
        pending = materialize(
            hot_rows.select(*pending.columns).distinct(), "simhash-crowds"
        )
        states = {
            (unused_mask & ~segment_mask, next_slack)
            for unused_mask, slack in states
            for segment_mask in _build_segment_masks(unused_mask, slack)
            for next_slack in (slack, max(slack - 1, 0))
        }


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for words in iter_shingle_chunks(text, shingle_words):
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _assign_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its component's minimum key as ``leader``."""
    hashed = prepare_texts(documents).select(
        "doc_id",
        text_hash().alias("text_hash"),
        compute_fingerprint("text", shingle_words).alias("fingerprint"),
    )
    rows = materialize(hashed, "simhash-rows")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("least")),
        "simhash-fingerprints",
    )
    components = connected_components(find_similar_pairs(fingerprints, max_distance))
    clustered = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered = clustered.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    representatives = clustered.groupBy("component").agg(F.min("least").alias("leader"))
    assignments = salted_join(
        clustered, representatives, ["component"], ["fingerprint"], "inner"
    )
    return salted_join(
        rows,
        assignments.select("fingerprint", "leader"),
        ["fingerprint"],
        ROW_KEY,
        "inner",
    )


def _mask_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)).cast(
        "long"
    )


def _build_segment_masks(unused_mask: int, slack: int) -> list[int]:
    """Split the unused bits into the fewest masks where one has at most 1 of ``slack`` bit flips."""
    positions = [bit for bit in range(FINGERPRINT_BITS) if unused_mask >> bit & 1]
    return [
        sum(1 << int(bit) for bit in segment)
        for segment in np.array_split(positions, slack // 2 + 1)
    ]


def _explode_segments(pending: DataFrame, states: set[tuple[int, int]]) -> DataFrame:
    """Explode each row's unused bits into one row per segment, marking that segment as known."""
    cases = [
        F.when(
            (F.col("unused") == _mask_literal(unused_mask)) & (F.col("slack") == slack),
            F.array(*map(_mask_literal, _build_segment_masks(unused_mask, slack))),
        )
        for unused_mask, slack in sorted(states)
    ]
    return pending.withColumn("segment", F.explode(F.coalesce(*cases))).withColumns(
        {"known": F.expr("known | segment"), "unused": F.expr("unused & ~segment")}
    )


def _generate_signatures(segments: DataFrame) -> DataFrame:
    """Generate each segment's exact signature (wildcard 0) and its one-bit deletion variants."""
    wildcards = F.array(
        _mask_literal(0), *(_mask_literal(1 << bit) for bit in range(FINGERPRINT_BITS))
    )
    return (
        segments.withColumn("wildcard", F.explode(wildcards))
        .filter("wildcard = 0 OR slack > 0 AND wildcard & segment != 0")
        .selectExpr(
            "fingerprint & known & ~wildcard AS value",
            "known & ~wildcard AS known",
            "slack - bit_count(wildcard) AS slack",
            "wildcard",
            "unused",
            "fingerprint",
        )
    )


def _find_hot_signatures(segments: DataFrame, hot_threshold: int) -> DataFrame:
    """Return the signatures of hot segments. Any other has at most ``2 * hot_threshold`` rows.

    Segments with no more unused bits than the remaining distance are skipped: their fingerprints
    all match each other and cannot be split further.
    """
    masked = segments.withColumn("fingerprint", F.expr("fingerprint & known"))
    bucket_sizes = (
        masked.filter("bit_count(unused) > slack").groupBy(*segments.columns).count()
    )
    hot_signatures = _generate_signatures(
        bucket_sizes.filter(F.col("count") > hot_threshold)
    )
    return materialize(
        hot_signatures.select(*_SIGNATURE_COLUMNS, "unused"), "simhash-crowded"
    )


def _find_verified_pairs(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on signature and keep the pairs within ``max_distance`` bits.

    Rows with the wildcard bit set are joined to rows with it clear, so equal segments match once
    rather than once per bit.
    """
    bit_set = signatures.filter("fingerprint & wildcard = wildcard")
    bit_clear = signatures.filter("fingerprint & wildcard = 0")
    candidates = bit_set.selectExpr(
        *_SIGNATURE_COLUMNS, "fingerprint AS node", "wildcard = 0 AS whole"
    ).join(
        bit_clear.selectExpr(*_SIGNATURE_COLUMNS, "fingerprint AS other").hint("merge"),
        _SIGNATURE_COLUMNS,
    )
    within_distance = F.expr("bit_count(node ^ other)") <= max_distance
    is_canonical_pair = F.expr("IF(whole, node > other, node != other)")
    return candidates.filter(within_distance & is_canonical_pair).select(
        "node", "other"
    )
