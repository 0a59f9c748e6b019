import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.support import (
    to_multiset,
    create_documents_df,
    generate_text,
    make_shingles,
    table,
)
from wickwork.llm import queries, simhash
from wickwork.llm.tables import read_corpus_table


def reference_simhash(text):
    hashes = np.array(
        [xxh64_intdigest(s.encode(), 42) for s in make_shingles(text, 3)], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_components(rows):
    """Return (doc_id, fingerprint, component_id) for each row, using all-pairs comparison."""
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = {value: {value} for _, value in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    member_id
                    for member_id, value in rows_with_id
                    if value in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def test_query_matches_all_pairs_reference(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_components(rows)
    ]
    assert sorted(queries.simhash_components(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_single_shingle_fingerprint_matches_xxhash64(spark):
    docs_df = create_documents_df(spark, [(0, " Été  B\tc\n")])
    assert docs_df.select(
        simhash.compute_fingerprint("text") == F.xxhash64(F.lit("Été b c"))
    ).first()[0]


def generate_clustered_fingerprints():
    """Generate clusters varying in a few bits (including the sign), plus values sharing a half."""
    rng, fingerprints = random.Random(5), set()
    for _ in range(3):
        center, bits = rng.getrandbits(64), [63, *rng.sample(range(63), 11)]
        for _ in range(120):
            fingerprints.add(
                center ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
            )
    return fingerprints | {rng.getrandbits(10) for _ in range(80)} | {0, 2**64 - 1}


@pytest.mark.parametrize(
    ("distance", "crowd"),
    [(0, 1024), (1, 1024), (2, 1024), (5, 1024), (2, 20), (2, 1), (3, 12)],
)
def test_similar_pairs_match_brute_force_for_any_bucket_size(spark, distance, crowd):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = table(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    actual_pairs = (
        simhash.find_similar_pairs(fingerprints_df, distance, crowd)
        .distinct()
        .collect()
    )
    assert set(map(frozenset, actual_pairs)) == {
        frozenset(map(signed, pair)) for pair in expected_pairs
    }


def test_near_duplicates_are_clustered_transitively(spark):
    words = generate_text(7, 1500).split()
    rows = [
        (200 - offset, " ".join(words[offset : offset + 1200])) for offset in range(200)
    ]
    expected = reference_components(rows)
    assert any(
        left[2] == right[2] and (left[1] ^ right[1]).bit_count() > 4
        for left, right in combinations(expected, 2)
    )
    actual = to_multiset(
        simhash.cluster_near_duplicates(create_documents_df(spark, rows)),
        "doc_id",
        "component_id",
    )
    assert actual == Counter(
        (doc_id, component_id) for doc_id, _, component_id in expected
    )


def test_handles_edge_cases_and_empty_input(odd_documents, odd_rows, no_documents):
    actual = to_multiset(
        simhash.cluster_near_duplicates(odd_documents),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    expected = reference_components(odd_rows)
    assert actual == Counter(
        (doc_id, signed(value), component_id)
        for doc_id, value, component_id in expected
    )
    assert simhash.cluster_near_duplicates(no_documents).isEmpty()
    assert simhash.drop_near_duplicates(no_documents).isEmpty()


def test_deduplication_keeps_one_row_per_component(odd_documents, odd_rows):
    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        {row for row in odd_rows if row[0] not in (1, 2)}
    )
