import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from tests.llm.support import to_multiset, create_documents_df, generate_text, table
from tests.support.compare import get_physical_plan
from wickwork.llm import queries, toxicity
from wickwork.llm.crf import Words, forward_backward
from wickwork.llm.tables import read_corpus_table
from wickwork.llm.toxic_labels import extract_cue_terms, sample_labelled_examples

# Insults made up for the tests.
INSULTS = ["blorf", "snargle", "grumpox", "zib"]
LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed, n_words=80):
    rng = random.Random(seed)
    words = generate_text(seed, n_words, 800).split()
    for index in rng.sample(range(n_words), 3):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels: every fifth text is toxic, plus many toxic near-duplicates."""
    texts = [generate_text(n, 80, 800) if n % 5 else insulting(n) for n in range(400)]
    texts += [f"{insulting(1000)} innocent bystander {n}" for n in range(60)]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(460)]
    dirty_labels = [*labels, labels[0], (1, None), (None, 1), (9999, 1)]
    return create_documents_df(spark, enumerate(texts), clashing=True), table(
        spark, dirty_labels, LABELS_SCHEMA, True
    )


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.fit(*corpus)


@pytest.mark.parametrize("length", [1, 2, 5, 8, 11])
def test_forward_backward_matches_brute_force_marginals(length):
    potentials = np.exp(np.random.default_rng(length).normal(0, 3, length))
    potentials[length // 2] *= length < 8
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = (potentials**tag_sequences).prod(1) * 3.5 ** pairs.sum(1)
    token_marginals, pair_marginals = forward_backward(potentials, 3.5)
    assert token_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pair_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_features_are_independent_of_other_texts_in_batch():
    single = Words.of(["“Été” 𝔘x—b2"])
    batch = Words.of(["before", "", "“éTÉ” 𝔘X—B2", "after"])
    assert list(zip(single.starts, single.ends)) == [(1, 4), (6, 8), (9, 11)]
    assert (batch.features[:, batch.text_no == 2] == single.features).all()


def test_tagger_learns_multi_word_spans_from_token_labels(spark):
    """Neither word of the made-up insult is toxic without the other."""
    sequences = []
    for seed in range(300):
        words = generate_text(seed, 8, 50).split()
        inserted = [["soggy", "turnip"], ["soggy"], ["turnip"]][seed % 3]
        tags = [False] * 4 + [len(inserted) == 2] * len(inserted) + [False] * 4
        sequences.append((words[:4] + inserted + words[4:], tags))
    sequences += [
        (None, None),
        ([], []),
        ([None, "a b"], [None, False]),
        (["uneven"], []),
    ]
    labelled_df = table(spark, sequences, "tokens array<string>, tags array<boolean>")
    tagger = toxicity.fit_tagger(labelled_df)
    texts = ["w1 Soggy turnip w2", "w1 soggy w3 turnip w2"]
    scored_df = toxicity.ToxicityModel(tagger).score(
        create_documents_df(spark, enumerate(texts))
    )
    assert [row.spans for row in sorted(scored_df.collect())] == [[(3, 15)], []]


def test_near_duplicates_do_not_create_spurious_cue_terms(corpus):
    cue_terms = {
        row.term
        for row in extract_cue_terms(sample_labelled_examples(*corpus, 1000)).collect()
    }
    assert {term for term in cue_terms if not term.endswith("*")} == set(INSULTS)


def test_classifies_unseen_texts_and_locates_toxic_spans(spark, model):
    texts = [
        f"Ünï 𝔘 {insulting(n)}!" if n % 2 else generate_text(n, 300)
        for n in range(2000, 2100)
    ]
    for row in model.score(create_documents_df(spark, enumerate(texts))).collect():
        assert (row.score >= 0.5) == bool(row.doc_id % 2)
        span_words = " ".join(
            texts[row.doc_id][start:end] for start, end in row.spans
        ).split()
        assert span_words == [
            word for word in texts[row.doc_id].rstrip("!").split() if word in INSULTS
        ]


def test_detects_toxic_spans_at_end_of_long_text(spark, model):
    text = f"é {generate_text(1, 300_000)} Blorf, snargle and a zib."
    (row,) = model.score(create_documents_df(spark, [(0, text)])).collect()
    assert row.score > 0.5
    assert [text[start:end] for start, end in row.spans] == ["Blorf, snargle", "zib"]


def test_edge_case_rows_are_scored_and_retained(model, odd_documents, no_documents):
    scored_df = model.score(odd_documents)
    assert to_multiset(
        scored_df.filter("score >= 0 AND score < 0.5"), "doc_id"
    ) == to_multiset(odd_documents, "doc_id")
    filtered_df = model.drop_toxic(odd_documents)
    assert to_multiset(filtered_df, "*") == to_multiset(odd_documents, "*")
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1
    assert model.score(no_documents).isEmpty()


@pytest.mark.parametrize("labels", [[], [(3, 0), (4, 0)], [(3, None)]])
def test_predicts_no_toxicity_without_positive_labels(spark, odd_documents, labels):
    model = toxicity.fit(odd_documents, table(spark, labels, LABELS_SCHEMA))
    assert (
        model.score(odd_documents).filter("score >= 0.5 OR size(spans) > 0").isEmpty()
    )


def test_held_out_precision_and_recall(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    confusion_matrix = to_multiset(
        scored_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
