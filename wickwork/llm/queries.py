"""Queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.llm import (
    decontamination,
    language_model,
    mixing,
    simhash,
    toxicity,
    warc,
)
from wickwork.llm.licenses import scan_licenses
from wickwork.llm.mixing import MixtureLevel, MixtureConfig
from wickwork.llm.subwords import TokenizerFile
from wickwork.llm.tables import is_held_out, read_corpus_table
from wickwork.llm.token_counts import count_tokens
from wickwork.session import new_scratch_dir

TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

# Map curated sources to their domains. All other sources are treated as web text.
SOURCE_DOMAIN_EXPR = """CASE
    WHEN source IN ('src1', 'src2', 'src3') THEN 'books'
    WHEN source IN ('src4', 'src5', 'src6', 'src7') THEN 'news'
    ELSE 'web' END"""
MIXTURE_CONFIG = MixtureConfig(
    levels=(
        MixtureLevel(
            "domain",
            {"web": 60, "news": 20, "books": 20},
            expression=SOURCE_DOMAIN_EXPR,
        ),
        MixtureLevel(
            "lang", {"en": 46, "de": 18, "fr": 18, "es": 18}, default_weight=2
        ),
        MixtureLevel("source"),
    ),
    max_epochs=3,
)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, and read them back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, new_scratch_dir(spark, "warc").path)
    return warc.read_archives(archives, with_payload=False).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact token count and whether it exceeds the context limit."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(documents, TokenizerFile.read(TOKENIZER))
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "overlap")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return toxicity.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a fifth of the labels."""
    scored = toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "expected_words",
        "spans",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate cluster."""
    components = simhash.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    report = decontamination.detect_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and how restrictive they are."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mixture the size of the corpus, with one row per document and epoch."""
    mixture = mixing.sample_mixture(
        read_corpus_table(spark, data_dir, "documents"), MIXTURE_CONFIG
    )
    level_cols = (level.node().alias(level.name) for level in MIXTURE_CONFIG.levels)
    return mixture.select(
        "doc_id", "epoch", *level_cols, MIXTURE_CONFIG.size().alias("n_tokens")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = language_model.train(
        documents, TokenizerFile.read(TOKENIZER), held_out=held_out
    )
    scored = model.score_corpus()
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
