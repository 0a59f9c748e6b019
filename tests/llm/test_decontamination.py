import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    to_multiset,
    create_documents_df,
    tokenize_lowercase,
    generate_text,
    table,
)
from tests.support.compare import assert_same_rows, run_sql
from wickwork.llm import queries
from wickwork.llm.decontamination import (
    ContaminationThresholds,
    detect_contamination,
    drop_contaminated,
    remove_spans,
)
from wickwork.llm.suffix_automaton import SuffixAutomaton
from wickwork.llm.tables import SCHEMAS, read_corpus_table
from wickwork.sql import statement

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_occurrences(items, words, ngram_size):
    """Return (start, end, item_id) for every benchmark n-gram match, using brute force."""
    matches = set()
    for item_id, item in items:
        width = min(ngram_size, len(item))
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in range(len(words) - width + 1 if item else 0):
            if tuple(words[start : start + width]) in ngrams:
                matches.add((start, start + width, item_id))
    return matches


short_word_lists = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(short_word_lists, max_size=5), short_word_lists, st.integers(1, 5))
def test_automaton_finds_all_ngrams_and_longest_match(items, words, ngram_size):
    items = list(enumerate(items))
    automaton = SuffixAutomaton(items, ngram_size)
    matches = list(automaton.occurrences(words))
    item_matches = {
        (start, end, item_id)
        for start, end, key, _ in matches
        for item_id in automaton.items_of[key]
    }
    assert item_matches == reference_occurrences(items, words, ngram_size)
    for _, end, _, match_length in matches:
        suffixes = [b"".join(words[start:end]) for start in range(end)]
        assert match_length == max(
            len(s) for s in suffixes for _, item in items if s in b"".join(item)
        )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 250])
def test_report_matches_brute_force_for_any_shard_size(spark, shard_bytes):
    rng = random.Random(2)

    def make_text(length):
        words = rng.choices(["a", "A", "b", "É", "é", "7"], k=length)
        return "".join(
            word + rng.choice([" ", "_", ", ", "\n", "\x00"]) for word in words
        )

    items = [(n, make_text(rng.choice([3, 6, 12]))) for n in range(14)]
    items += [items[0], (20, items[1][1]), (21, None), (22, "?!")]
    texts = [make_text(rng.randrange(60)) for _ in range(80)]
    benchmark_df = table(spark, items, SCHEMAS["benchmark"], clashing=True)
    report_df = detect_contamination(
        create_documents_df(spark, enumerate(texts)),
        benchmark_df,
        ContaminationThresholds(4),
        shard_bytes,
    )
    rows = sorted(report_df.collect())
    assert len(rows) == len(texts)
    for row, words in zip(
        rows, (tokenize_lowercase(text, WORD_PATTERN) for text in texts)
    ):
        matches = reference_occurrences(
            [(n, tokenize_lowercase(item, WORD_PATTERN)) for n, item in items], words, 4
        )
        matched_positions = sorted(
            {pos for start, end, _ in matches for pos in range(start, end)}
        )
        assert [pos for span in row.spans for pos in range(*span)] == matched_positions
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
        assert (row.n_words, row.n_hit) == (len(words), len(matched_positions))
        assert row.item_ids == sorted({str(item_id) for *_, item_id in matches})
        assert row.contaminated == (
            bool(matched_positions) and 20 * len(matched_positions) >= len(words)
        )


def test_query_matches_reference_sql(spark, sample_dir):
    table_names = ("documents", "benchmark")
    tables = {
        name: read_corpus_table(spark, sample_dir, name).toArrow()
        for name in table_names
    }
    report_df = queries.benchmark_contamination(spark, sample_dir)
    assert_same_rows(report_df, run_sql(statement("benchmark_contamination"), **tables))
    assert not report_df.filter("contaminated").isEmpty()


def test_removes_spans_by_length_or_coverage_threshold(spark):
    short_item = "What is Ünïcode for"
    long_item = generate_text(50, 30)
    benchmark_df = table(spark, [(1, short_item), (2, long_item)], SCHEMAS["benchmark"])
    texts = [
        f"é {generate_text(1, 75)} “x” (WHAT is, Ünïcode for?)",
        f"é {generate_text(1, 74)} “x” (WHAT is, Ünïcode for?)",
        f"{short_item}: {generate_text(2, 300_000)} [{long_item}] end",
    ]
    docs_df = create_documents_df(spark, enumerate(texts), clashing=True)
    assert sorted(to_multiset(drop_contaminated(docs_df, benchmark_df), "doc_id")) == [
        (0,),
        (2,),
    ]
    cleaned_df = remove_spans(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    assert [row.text for row in cleaned_df.orderBy("doc_id").collect()] == [
        texts[0],
        f"é {generate_text(1, 74)} “x” (?)",
        texts[2].replace(long_item, ""),
    ]


def test_handles_edge_cases_and_empty_input(spark, odd_documents, no_documents):
    benchmark_df = table(spark, [(None, "used id"), (1, "no id")], SCHEMAS["benchmark"])
    expected_df = odd_documents.filter("text IS NULL OR text NOT LIKE '% id'")
    assert to_multiset(
        drop_contaminated(odd_documents, benchmark_df), "*"
    ) == to_multiset(expected_df, "*")
    assert (
        detect_contamination(odd_documents, benchmark_df).count()
        == odd_documents.count() - 1
    )
    assert detect_contamination(no_documents, benchmark_df).isEmpty()
    assert to_multiset(
        remove_spans(odd_documents, benchmark_df.limit(0)), "*"
    ) == to_multiset(odd_documents, "*")
