import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from tests.llm.support import to_multiset, create_documents_df, generate_text
from wickwork.llm import queries
from wickwork.llm.subwords import TokenizerFile
from wickwork.llm.tables import read_corpus_table
from wickwork.llm.token_counts import count_tokens


def make_reference_token_counter(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def treacherous_text(seed):
    """Generate text sensitive to chunk boundaries: repeats, special tokens, multi-byte characters."""
    rng = random.Random(seed)
    fragments = [" ", "\n", "a", "ab", "=", "0", "'s", "𝔘", "中", "é", "▁", "<s>"]
    fragments += [
        "<|endoftext|>",
        "e\u0301",
        "the ",
        " international",
        "ing",
        "\t",
        "\x00",
        ". ",
    ]
    return "".join(
        rng.choice(fragments) * rng.choice([1, 1, 1, 2, 3, 150]) for _ in range(120)
    )


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    texts = [
        *map(treacherous_text, range(60)),
        generate_text(0, 900),
        " " * 3001,
        "ab" * 2000,
    ]
    documents_df = create_documents_df(spark, enumerate(texts))
    counts_df = count_tokens(
        documents_df, TokenizerFile.read(name), chunk_chars=101, overlap_chars=90
    )
    actual = sorted(counts_df.collect())
    assert [row.n_tokens for row in actual] == list(
        map(make_reference_token_counter(name), texts)
    )
    assert actual[60].overlap == 90, "ordinary prose aligns at once"
    assert len({row.overlap for row in actual}) > 1, "long runs need wider overlaps"


def test_count_tokens_handles_edge_cases(
    odd_documents, odd_rows, no_documents, tokenizer
):
    reference_count = make_reference_token_counter("piece_bpe_32k.model")
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text))
        for doc_id, text in odd_rows
    ]
    counts_df = count_tokens(odd_documents.union(odd_documents), tokenizer)
    assert to_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        2 * expected
    )
    assert count_tokens(no_documents, tokenizer).isEmpty()


def test_query_flags_documents_over_token_limit(spark, sample_dir):
    reference_count = make_reference_token_counter("piece_bpe_32k.model")
    rows = read_corpus_table(spark, sample_dir, "documents").collect()
    expected = Counter(
        (row.doc_id, n := reference_count(row.text), n > 4096) for row in rows
    )
    actual_df = queries.token_counts(spark, sample_dir)
    assert to_multiset(actual_df, "doc_id", "n_tokens", "over_limit") == expected


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        TokenizerFile.read("byte_bpe_50k.tiktoken")
