"""Token-level labels for the toxic-span tagger, derived from document-level labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.crf import PREFIX_LENGTHS
from wickwork.llm.fingerprints import BottomKSketcher
from wickwork.llm.tables import null_to_empty, salted_join
from wickwork.operators.rows import evaluate_once, get_top_row_per_key, union_by_name
from wickwork.session import materialize

MAX_CUES = 10_000
MIN_LOG_LIKELIHOOD_RATIO = 9.0
MIN_ENRICHMENT = 8.0
PASSAGE_WORDS = 24

_NEAR_DUPLICATE_SKETCHER = BottomKSketcher(k=16)
_MAX_WORD_LENGTH = 64


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize a ``(toxic, weight, text)`` sample of at most ``max_examples`` texts per class.

    Ids are sampled by hash, and ``weight`` restores the original class proportions. Each id yields
    one text, which is toxic if any of its labels is. Near duplicates are reduced to one text,
    since otherwise all of their words would appear significant.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
    doc_labels = valid_labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    sampled_labels = union_by_name(
        doc_labels.filter(F.col("toxic") == is_toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        .withColumn(
            "weight", F.lit(max(1.0, class_counts.get(is_toxic, 0) / max_examples))
        )
        for is_toxic in (True, False)
    )
    texts = documents.select("doc_id", null_to_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    key = F.xxhash64("doc_id").alias("key")
    sample = materialize(
        texts.select(key, "toxic", "weight", "text"), "toxicity-sample"
    )
    deduplicated = sample.join(_find_near_duplicates(sample), "key", "left_anti")
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    examples = get_top_row_per_key(
        deduplicated.repartition(num_partitions, "key"), ["key"], ["text"]
    )
    return materialize(examples.drop("key"), "toxicity-examples")


def extract_cue_terms(examples: DataFrame) -> DataFrame:
    """Find words and stems (``stem*``) strongly and significantly enriched in toxic texts.

    Returns ``(term, toxic_texts, clean_texts, evidence)``. ``evidence`` is the log-likelihood
    ratio against the null hypothesis that the term follows the class distribution of all terms.
    """
    words = examples.select("toxic", F.array_distinct(_extract_words()).alias("words"))
    terms = F.array_distinct(
        F.flatten(F.transform("words", lambda word: F.array(*_expand_with_stems(word))))
    )
    counts = words.select("toxic", F.explode(terms).alias("term")).groupBy("term")
    counts = materialize(
        counts.agg(
            F.count_if("toxic").alias("toxic_texts"),
            F.count_if(~F.col("toxic")).alias("clean_texts"),
        ),
        "toxicity-terms",
    )
    totals = counts.agg(F.sum("toxic_texts"), F.sum("clean_texts")).first()
    toxic_total, clean_total = ((total or 0) + 1 for total in totals)
    toxic_count = F.col("toxic_texts")
    clean_count = F.col("clean_texts")

    def compute_llr_term(observed: Column, class_total: int) -> Column:
        expected = (toxic_count + clean_count) * (
            class_total / (toxic_total + clean_total)
        )
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    enriched = counts.filter(
        toxic_count / toxic_total >= MIN_ENRICHMENT * (clean_count + 0.5) / clean_total
    )
    scored = enriched.withColumn(
        "evidence",
        compute_llr_term(toxic_count, toxic_total)
        + compute_llr_term(clean_count, clean_total),
    )
    return scored.filter(F.col("evidence") >= MIN_LOG_LIKELIHOOD_RATIO)


def build_tagged_passages(examples: DataFrame) -> DataFrame:
    """Split examples into ``(tokens, tags, hard)`` passages, tagged with the top ``MAX_CUES`` cues.

    A word is tagged if it matches a cue and its text is toxic. ``hard`` flags every passage with
    a match, so that the tagger also learns which cues occur in clean texts.
    """
    top_cues = (
        extract_cue_terms(examples).orderBy(F.desc("evidence"), "term").limit(MAX_CUES)
    )
    cues = [row.term for row in top_cues.collect()]

    def is_cue(word: Column) -> Column:
        return F.greatest(*(term.isin(cues) for term in _expand_with_stems(word)))

    words = evaluate_once(examples, "words", _extract_words()).filter(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(PASSAGE_WORDS))
    slices = F.transform(starts, lambda start: F.slice("words", start, PASSAGE_WORDS))
    passages = words.select("toxic", F.explode(slices).alias("tokens"))
    matched = evaluate_once(passages, "matches", F.transform("tokens", is_cue))
    tags = F.transform("matches", lambda match: match & F.col("toxic"))
    tagged = matched.select(
        "tokens", tags.alias("tags"), F.array_contains("matches", True).alias("hard")
    )
    return materialize(tagged, "toxicity-passages")


def _find_near_duplicates(sample: DataFrame) -> DataFrame:
    """Return keys of texts sharing over half their sketch with smaller keys in the same class."""
    sketch = _NEAR_DUPLICATE_SKETCHER.sketch("text")
    hashes = materialize(
        sample.select("key", "toxic", F.explode(sketch).alias("hash")), "sketches"
    )
    min_keys = hashes.groupBy("toxic", "hash").agg(F.min("key").alias("first_key"))
    joined = salted_join(hashes, min_keys, ["toxic", "hash"], ["key"], "inner")
    overlap_ratios = joined.groupBy("key").agg(
        F.avg(F.expr("int(first_key < key)")).alias("seen")
    )
    return overlap_ratios.filter("seen > 0.5")


def _extract_words() -> Column:
    word_pattern = rf"[\p{{L}}\p{{N}}\p{{M}}]{{1,{_MAX_WORD_LENGTH}}}"
    return F.regexp_extract_all(F.lower("text"), F.lit(word_pattern), 0)


def _expand_with_stems(word: Column) -> list[Column]:
    """Return a word and its prefix stems, falling back to the word where it is too short."""
    stems = (
        F.when(
            F.length(word) >= length, F.concat(F.left(word, F.lit(length)), F.lit("*"))
        )
        for length in PREFIX_LENGTHS
    )
    return [word, *(stem.otherwise(word) for stem in stems)]
