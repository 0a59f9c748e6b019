import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import to_multiset, generate_text, table
from tests.llm.test_toxicity import insulting
from wickwork.llm.tables import SCHEMAS, read_corpus_table, salted_join
from wickwork.session import materialize

CLEAN, TOXIC = range(200), range(200, 250)
EXACT_COPY, NEAR_COPY, LEAK = 250, 251, 252


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    benchmark_text = generate_text(900, 40)
    texts = [*(generate_text(n, 80, 800) for n in CLEAN), *map(insulting, TOXIC)]
    texts[1] = generate_text(1, 6000)
    texts += [
        texts[0].upper(),
        texts[1] + " more",
        f"{generate_text(901, 200)} {benchmark_text}",
    ]
    ids = list(range(len(texts)))
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": [("en", "de")[n % 2] for n in ids],
            "source": [f"src{n % 5}" for n in ids],
            "n_chars": list(map(len, texts)),
        },
        "labels": {
            "doc_id": ids,
            "toxic": pa.array([int(n in TOXIC) for n in ids], pa.int32()),
        },
        "benchmark": {"item_id": [0], "text": [benchmark_text]},
    }
    output_dir = tmp_path_factory.mktemp("planted")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_filter_drops_exactly_the_expected_documents(spark, planted_dir):
    docs_df = read_corpus_table(spark, planted_dir, "documents")
    dropped_ids_by_stage = [set(TOXIC), {EXACT_COPY, NEAR_COPY}, {LEAK}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        filtered_df = materialize(stage(spark, docs_df, planted_dir), name)
        assert filtered_df.schema == docs_df.schema
        assert to_multiset(filtered_df, "*") == to_multiset(
            docs_df.filter(~F.col("doc_id").isin(dropped_ids)), "*"
        ), name
        docs_df = filtered_df


def test_mixture_contains_only_clean_documents(spark, planted_dir):
    row_counts = to_multiset(corpus_pipeline.run(spark, planted_dir), "doc_id", "epoch")
    assert len(row_counts) > 100 and set(row_counts.values()) == {1}
    assert {doc_id for doc_id, _ in row_counts} <= set(CLEAN)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, planted_dir, odd_documents, stage
):
    result_df = stage(spark, odd_documents, planted_dir)
    assert set(result_df.columns) == set(odd_documents.columns)
    assert {(0,), (8,), (None,)} <= set(to_multiset(result_df, "doc_id"))
    assert stage(spark, table(spark, [], SCHEMAS["documents"]), planted_dir).isEmpty()


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(600).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 50, 7)) AS salt"
    )
    lookup_df = spark.range(40).selectExpr("id AS salt", "id * 2 AS value")
    for how in ("inner", "left"):
        joined_df = salted_join(skewed_df, lookup_df, ["salt"], ["id"], how)
        assert to_multiset(joined_df, "*") == to_multiset(
            skewed_df.join(lookup_df, "salt", how), "*"
        )
