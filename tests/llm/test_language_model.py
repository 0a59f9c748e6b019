import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import to_multiset, create_documents_df, tokenize_lowercase
from tests.support.compare import assert_same_rows, run_sql
from wickwork.llm import language_model, queries
from wickwork.llm.attention import Network, ModelConfig, Workspace
from wickwork.llm.tables import read_corpus_table
from wickwork.sql import statement

MODEL_CONFIG = ModelConfig(width=6, hidden=5, stride=3)
VOCAB_SIZE = 30


@pytest.fixture
def network():
    """Return a network with random float64 weights."""
    initial = Network.initial(MODEL_CONFIG, 1 / np.arange(1.0, VOCAB_SIZE + 1), seed=0)
    sample_normal = np.random.default_rng(1).normal
    weights = {
        name: sample_normal(0, 0.5, values.shape)
        for name, values in initial.weights.items()
    }
    return replace(initial, weights=weights)


def score_tokens(network, texts, batch_size=1000):
    lengths = np.array([len(text) for text in texts])
    stream, starts = network.lay_out(np.concatenate(texts), lengths)
    batches = network.slices(stream, repeat(batch_size))
    scores = np.concatenate([network.log_probabilities(tokens) for tokens in batches])
    assert np.count_nonzero(scores) == lengths.sum()
    return [
        scores[start - starts[0] :][:length] for start, length in zip(starts, lengths)
    ]


def reference_log_prob(network, tokens, pos):
    """Compute one token's log probability directly from the model definition."""
    weights = network.weights
    stride = MODEL_CONFIG.stride
    context = ([0] * (stride + 1) + list(tokens[:pos]))[pos // stride * stride :]
    keys = weights["embedding"][context]
    position_bias = weights["distance"][: len(keys)][::-1]
    attention = np.exp(keys @ (keys[-1] @ weights["query"]) + position_bias)
    state = keys[-1] + attention / attention.sum() @ keys @ weights["value"]
    state = state + np.maximum(state @ weights["expand"], 0) @ weights["contract"]
    class_id = np.searchsorted(network.class_starts, tokens[pos], "right") - 1
    class_scores = np.exp(weights["classes"] @ state + weights["class_bias"])
    token_scores = np.exp(weights["members"] @ state + weights["member_bias"])
    prob_given_class = (
        token_scores[tokens[pos]]
        / token_scores[slice(*network.class_starts[class_id : class_id + 2])].sum()
    )
    return math.log(class_scores[class_id] / class_scores.sum() * prob_given_class)


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_batched_scores_match_causal_reference(network, size):
    texts = [
        np.random.default_rng(n).integers(1, VOCAB_SIZE + 1, n)
        for n in (1, 3, 4, 6, 23)
    ]
    for text, scores in zip(texts, score_tokens(network, texts, size)):
        assert scores == pytest.approx(
            [reference_log_prob(network, text, n) for n in range(len(text))]
        )


def test_next_token_probabilities_sum_to_one(network):
    sequences = [
        np.array([5, 2, 9, 9, next_token]) for next_token in range(1, VOCAB_SIZE + 1)
    ]
    total = sum(math.exp(scores[-1]) for scores in score_tokens(network, sequences))
    assert total == pytest.approx(1)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    tokens, _ = network.lay_out(rng.integers(1, VOCAB_SIZE + 1, 40), np.array([29, 11]))
    for name, gradient in network.gradients(tokens).items():
        step = 1e-6 * rng.normal(size=gradient.shape)

        def compute_loss(sign):
            perturbed_weights = network.weights | {
                name: network.weights[name] + sign * step
            }
            return (
                -replace(network, weights=perturbed_weights)
                .log_probabilities(tokens)
                .sum()
            )

        assert (gradient * step).sum() == pytest.approx(
            (compute_loss(1) - compute_loss(-1)) / 2, rel=1e-4
        ), name


def test_float32_scores_are_numerically_stable_for_large_logits(network):
    scaled_weights = {
        name: 60 * network.weights[name] for name in ("classes", "members")
    }
    float64_network = replace(network, weights=network.weights | scaled_weights)
    float32_weights = {
        name: values.astype(np.float32)
        for name, values in float64_network.weights.items()
    }
    text = np.random.default_rng(3).integers(1, VOCAB_SIZE + 1, 40)
    tokens, _ = float64_network.lay_out(text, np.array([40]))
    scores = replace(float64_network, weights=float32_weights).log_probabilities(
        tokens
    )[:40]
    assert min(scores) < -100
    assert scores == pytest.approx(
        [reference_log_prob(float64_network, text, n) for n in range(40)], abs=1e-3
    )


def test_workspace_reuse_does_not_affect_results(network):
    workspace = Workspace()
    rng = np.random.default_rng(4)
    stream, _ = network.lay_out(
        rng.integers(1, VOCAB_SIZE + 1, 90), np.array([3, 1, 50, 36])
    )
    for tokens in network.slices(stream, [3, 3, 3, 60, 6, 1000]):
        scores = network.log_probabilities(tokens, workspace)
        expected_gradients = network.gradients(tokens)
        assert np.array_equal(scores, network.log_probabilities(tokens))
        for name, gradient in network.gradients(tokens, workspace).items():
            assert np.array_equal(gradient, expected_gradients[name]), name


def test_model_learns_dependency_that_requires_attention(spark, tokenizer):
    """The last word of each phrase is determined by the first, three positions earlier."""
    sounds = {"dog": "bark", "bird": "sing", "wolf": "cry", "man": "talk"}
    rng = random.Random(0)

    def make_text(sound_by_noun):
        return " ".join(
            f"{noun} can often {sound_by_noun[noun]}"
            for noun in rng.choices(list(sounds), k=300)
        )

    train_df = create_documents_df(
        spark, [(doc_id, make_text(sounds)) for doc_id in range(800)]
    )
    model = language_model.train(train_df, tokenizer)
    mismatched_sounds = dict(zip(sounds, ["talk", "bark", "sing", "cry"]))
    eval_df = create_documents_df(
        spark, [(0, make_text(sounds)), (1, make_text(mismatched_sounds))]
    )
    matched, mismatched = sorted(model.score(eval_df).collect())
    assert matched.base_score == pytest.approx(mismatched.base_score, rel=0.01)
    assert matched.score > 1.2 * 300 * math.log10(1 / 4)
    assert mismatched.score < 2 * matched.score


@pytest.mark.parametrize("frequent_words", [0, 3, 100_000])
def test_token_counts_are_exact_for_edge_cases(
    odd_documents, odd_rows, tokenizer, frequent_words
):
    train_df = odd_documents.filter("doc_id != 3")
    model = language_model.train(train_df, tokenizer, frequent_words=frequent_words)
    tokenized_docs = [
        (doc_id, [*tokenize_lowercase(text), None]) for doc_id, text in odd_rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id not in (3, None)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = Counter(
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            round(
                math.fsum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                ),
                3,
            ),
        )
        for doc_id, tokens in tokenized_docs
    )
    rows = model.score(odd_documents).collect()
    assert Counter((*row[:3], round(row.base_score, 3)) for row in rows) == expected
    assert all(-6 * row.n_subwords * 3 < row.score < 0 for row in rows)


def test_held_out_rows_are_scored_but_excluded_from_training(
    odd_documents, odd_rows, tokenizer
):
    model = language_model.train(
        odd_documents, tokenizer, held_out=F.col("doc_id") % 2 == 1
    )
    train_texts = [
        text for doc_id, text in odd_rows if doc_id is None or doc_id % 2 == 0
    ]
    assert model.words.n_tokens == sum(
        len(tokenize_lowercase(text)) + 1 for text in train_texts
    )
    corpus_rows, rescored_rows = (
        scored_df.orderBy("doc_id", "n_subwords", "score").collect()
        for scored_df in (model.score_corpus(), model.score(odd_documents))
    )
    assert len(corpus_rows) == len(odd_rows)
    assert [row.doc_id for row in corpus_rows] == [row.doc_id for row in rescored_rows]
    assert [row[1:] for row in corpus_rows] == [
        pytest.approx(row[1:], rel=1e-5) for row in rescored_rows
    ]


def test_empty_training_set_gives_uniform_subword_distribution(
    spark, no_documents, tokenizer
):
    model = language_model.train(no_documents, tokenizer)
    (row,) = model.score(create_documents_df(spark, [(0, "the end")])).collect()
    assert row.score == pytest.approx(3 * math.log10(1 / 32_001))
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert to_multiset(model.score(no_documents), "*") == Counter()


def test_query_unigram_scores_match_reference_sql(spark, sample_dir):
    docs_table = read_corpus_table(spark, sample_dir, "documents").toArrow()
    held_out = [
        zlib.crc32(b"%d" % doc_id) % 10 == 0
        for doc_id in docs_table["doc_id"].to_pylist()
    ]
    split_table = docs_table.append_column("held_out", pa.array(held_out))
    expected = run_sql(statement("unigram_scores"), split_documents=split_table)
    scored_df = queries.language_model_scores(spark, sample_dir)
    assert_same_rows(scored_df.drop("score", "n_subwords"), expected)
