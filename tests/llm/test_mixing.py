import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.support import to_multiset, table
from tests.support.compare import get_physical_plan
from wickwork.llm import queries
from wickwork.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    allocate_quotas,
    sample_mixture,
)
from wickwork.llm.tables import read_corpus_table, text_hash

SCHEMA = (
    "doc_id long, domain string, lang string, source string, tokens long, text string"
)
LEVELS = (
    MixtureLevel("domain", {"web": 5, "books": 3, "spam": 0}),
    MixtureLevel("lang", {"en": 0.7, None: 0.05}, default_weight=0.25),
    MixtureLevel("source", {"s0": 4}),
)
RECIPE = MixtureConfig(LEVELS, max_epochs=2, tokens_column="tokens")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (
            doc_id,
            *rng.choices(["web", "books", "spam", None], [80, 8, 6, 6]),
            *rng.choices(["en", "de", "fr", None], [70, 20, 3, 7]),
            *rng.choices(["s0", "s1", 's"2'], [5, 80, 15]),
            rng.randrange(1, 400),
        )
        for doc_id in range(3000)
    ]


def reference_quotas(rows, budget, path=()):
    """Allocate the budget by weight in exact fractions, redistributing any excess over capacity."""
    if len(path) == len(LEVELS):
        return {path: budget}
    level, capacity = LEVELS[len(path)], Counter()
    for _, *names, tokens in rows:
        if tuple(names[: len(path)]) == path and names[0] != "spam":
            capacity[names[len(path)]] += RECIPE.max_epochs * tokens
    allocated = dict.fromkeys(capacity, Fraction(0))
    while (remaining := budget - sum(allocated.values())) and allocated != capacity:
        below_capacity = [
            name for name in allocated if allocated[name] < capacity[name]
        ]
        weights = {
            name: Fraction(level.weights.get(name, level.default_weight))
            for name in below_capacity
        }
        for name in below_capacity:
            share = remaining * weights[name] / sum(weights.values())
            allocated[name] = min(capacity[name], allocated[name] + share)
    child_quotas = (
        reference_quotas(rows, quota, (*path, name))
        for name, quota in allocated.items()
    )
    return {leaf: quota for quotas in child_quotas for leaf, quota in quotas.items()}


@pytest.mark.parametrize("budget", [0, 20_001, 500_000, 10**12])
def test_quotas_match_iterative_redistribution(spark, rows, budget):
    actual = allocate_quotas(
        table(spark, rows, SCHEMA), replace(RECIPE, tokens=budget)
    ).collect()
    expected = reference_quotas(rows, budget)
    assert sum(leaf.quota for leaf in actual) == sum(expected.values())
    for leaf in actual:
        assert abs(leaf.quota - expected.get(tuple(leaf.path), 0)) <= len(LEVELS)


def test_unused_quota_is_redistributed_to_siblings_first(spark):
    sizes = [("en", "small", 10), ("en", "large", 100), ("de", "other", 1000)]
    docs_df = table(spark, [(n, "web", *leaf) for n, leaf in enumerate(sizes)], SCHEMA)
    uniform_levels = [MixtureLevel("lang"), MixtureLevel("source")]

    def get_quotas(budget):
        config = replace(RECIPE, levels=uniform_levels, tokens=budget, max_epochs=1)
        return {
            leaf.path[1]: leaf.quota
            for leaf in allocate_quotas(docs_df, config).collect()
        }

    assert get_quotas(200) == {"small": 10, "large": 90, "other": 100}
    assert get_quotas(400) == {"small": 10, "large": 100, "other": 290}


def test_each_leaf_samples_seeded_prefix_closest_to_quota(spark, rows):
    docs_df, expected = table(spark, rows, SCHEMA), []
    epochs_df = docs_df.withColumn("epoch", F.explode(F.lit([0, 1])))
    sort_key = RECIPE.order(F.xxhash64("doc_id", text_hash()), F.col("epoch"))
    remaining = {
        tuple(leaf.path): leaf.quota
        for leaf in allocate_quotas(docs_df, RECIPE).collect()
    }
    for row in epochs_df.orderBy("epoch", sort_key).collect():
        if 2 * remaining[row[1:4]] >= row.tokens:
            expected.append((row.doc_id, row.epoch))
        remaining[row[1:4]] -= row.tokens
    assert to_multiset(
        sample_mixture(docs_df.repartition(5), RECIPE), "doc_id", "epoch"
    ) == Counter(expected)
    assert {epoch for _, epoch in expected} == {0, 1}
    assert to_multiset(
        sample_mixture(docs_df, replace(RECIPE, seed=1)), "doc_id", "epoch"
    ) != Counter(expected)


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    config = MixtureConfig(
        [MixtureLevel("lang"), MixtureLevel("source")], corpus_share=2.0
    )
    mixture_df = sample_mixture(odd_documents, config)
    assert mixture_df.columns == [*odd_documents.drop("epoch").columns, "epoch"]
    expected_df = odd_documents.drop("epoch").withColumn(
        "epoch", F.explode(F.lit([0, 1]))
    )
    assert to_multiset(mixture_df, "*") == to_multiset(expected_df, "*")
    assert sample_mixture(no_documents, config).isEmpty()


def test_query_matches_domain_weights_without_python_udfs(spark, sample_dir):
    mixture_df = queries.source_mixture(spark, sample_dir)
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    budget = docs_df.agg(F.sum(queries.MIXTURE_CONFIG.size())).first()[0]
    shares = dict(
        mixture_df.groupBy("domain").agg(F.sum("n_tokens") / budget).collect()
    )
    assert shares == pytest.approx({"web": 0.6, "news": 0.2, "books": 0.2}, abs=0.04)
    assert not any(
        keyword in get_physical_plan(mixture_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})
