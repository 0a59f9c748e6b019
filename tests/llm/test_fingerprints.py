import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    to_multiset,
    create_documents_df,
    generate_text,
    make_shingles,
    table,
)
from tests.support.compare import get_physical_plan
from wickwork.llm.fingerprints import (
    BottomKSketcher,
    serialize_sketch,
    deserialize_sketch,
)


def estimate_similarity(spark, sketcher, pairs):
    pairs_df = table(spark, pairs, "one string, other string")
    sketches_df = pairs_df.select(
        sketcher.sketch("one").alias("a"), sketcher.sketch("other").alias("b")
    )
    return sketches_df.select(
        sketcher.resemblance(sketches_df.a, sketches_df.b).alias("resemblance"),
        sketcher.containment(sketches_df.a, sketches_df.b).alias("containment"),
        sketcher.distinct_shingles(sketches_df.a).alias("distinct"),
    ).collect()


def compute_exact_similarity(left, right):
    left = set(make_shingles(left, 5))
    right = set(make_shingles(right, 5))
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def generate_overlapping_pairs(length):
    for seed in range(40):
        overlap = generate_text(seed, length * seed // 40 + 5)
        yield f"{overlap} {generate_text(100 + seed, length // 4)}", f"{generate_text(200 + seed, length)} {overlap}"


def test_estimates_are_exact_for_texts_smaller_than_sketch(spark):
    pairs = list(generate_overlapping_pairs(50))
    for estimate, pair in zip(
        estimate_similarity(spark, BottomKSketcher(), pairs), pairs
    ):
        assert tuple(estimate) == pytest.approx(compute_exact_similarity(*pair))


def test_estimates_for_long_texts_are_accurate_and_unbiased(spark):
    pairs = list(generate_overlapping_pairs(4000))
    errors = [
        (
            estimate.resemblance - jaccard,
            estimate.containment - containment,
            estimate.distinct / n_shingles - 1,
        )
        for estimate, pair in zip(
            estimate_similarity(spark, BottomKSketcher(k=256), pairs), pairs
        )
        for jaccard, containment, n_shingles in [compute_exact_similarity(*pair)]
    ]
    for metric_errors in zip(*errors):
        assert max(map(abs, metric_errors)) < 0.22
        assert abs(sum(metric_errors) / len(metric_errors)) < 0.025


def test_null_and_blank_texts_are_similar_only_to_each_other(spark):
    pairs = [(None, ""), (" \n", "a b"), ("a b", None), ("A  b", "a b")]
    actual = [
        tuple(row) for row in estimate_similarity(spark, BottomKSketcher(), pairs)
    ]
    assert actual == [(1, 1, 0), (0, 1, 0), (0, 0, 1), (1, 1, 1)]


def test_containment_in_much_larger_text_is_null(spark):
    assert (
        estimate_similarity(
            spark, BottomKSketcher(k=2), [("a b c", generate_text(0, 50_000))]
        )[0].containment
        is None
    )


@pytest.mark.parametrize("part_bytes", [1, 7, 300])
def test_sketch_is_independent_of_chunk_size(spark, part_bytes):
    docs_df = create_documents_df(
        spark, enumerate([generate_text(0, 900), "a b c", "  a b  c d e ", None])
    )
    sketches_differ = BottomKSketcher().sketch("text") != BottomKSketcher(
        part_bytes=part_bytes
    ).sketch("text")
    assert docs_df.filter(sketches_differ).isEmpty()


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    sketcher = BottomKSketcher(k=32)
    words = generate_text(3, 1000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 1000, 100)
    ]
    chunks += [chunks[0], (2, " ".join(words)), (3, "")]
    sketches_df = sketcher.fingerprints(create_documents_df(spark, chunks))
    merged = dict(sketcher.merge_groups(sketches_df, ["doc_id"]).collect())
    assert merged[1] == merged[2] and len(merged[1]) == 32 and merged[3] == []

    halves_df = table(
        spark, [(" ".join(words[:504]), " ".join(words[500:]))], "a string, b string"
    )
    merged_halves_df = halves_df.select(
        sketcher.merge(sketcher.sketch("a"), sketcher.sketch("b"))
    )
    assert merged_halves_df.first()[0] == merged[2]


def test_edge_case_sketches_round_trip_through_serialization(
    odd_documents, no_documents
):
    sketches_df = BottomKSketcher().fingerprints(odd_documents)
    assert to_multiset(sketches_df, "doc_id") == to_multiset(odd_documents, "doc_id")
    assert sketches_df.filter(
        ~deserialize_sketch(serialize_sketch(sketches_df.sketch)).eqNullSafe(
            sketches_df.sketch
        )
    ).isEmpty()
    assert sketches_df.filter("doc_id = 8").first().n_shingles == pytest.approx(
        250_000, rel=0.3
    )
    assert BottomKSketcher().fingerprints(no_documents).isEmpty()


def test_fingerprints_need_no_shuffle(spark):
    docs_df = spark.range(100).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("text")
    )
    assert "Exchange" not in get_physical_plan(BottomKSketcher().fingerprints(docs_df))
