"""Rule-based license detection using sentence matching.

Each text is split into sentences. Sentences containing a legal keyword are normalised and mapped to
known license sentence IDs, and the resulting ID sequence is matched against ordered rules.
See German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files" (2010). All processing is per row and requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.license_rules import (
    CATEGORIES,
    NEGATION_PATTERN,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from wickwork.llm.tables import bind_once, null_to_empty
from wickwork.operators.rows import evaluate_once

MAX_SENTENCE_GAP = 3
DENIED = "denied"

# Split at sentence-ending punctuation (except periods after initials or abbreviations), or at a
# line with no words.
_SENTENCE_END = (
    r"[.!?](?<!\b(?i:[a-z]|ver|inc|ltd|no)\.)[\"')]*+\s|\n[^\p{L}\p{N}\n]*+\n"
)
_NORMALISATION_RULES = (
    (r"licenc", "licens"),
    (r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++", " "),
    (r"\b(?:version|ver|v) ?(?=\d)", ""),
    (r"(?<=gpl)v?(?=\d)", " "),
)
_FINDINGS_TYPE = (
    "array<struct<first_sentence: int, last_sentence: int, license: string, rank: int>>"
)


def scan_licenses(
    documents: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Scan each full text for licenses and return one row per input row, including duplicates.

    * ``licenses``: the sorted, distinct licenses found, as SPDX identifiers where available.
    * ``category``: the most restrictive category found. "All rights reserved" applies only if no
      license is granted. With no findings, this is ``unknown`` if a sentence matches a pattern or
      mentions a license, and ``none`` otherwise, including for null or empty text.
    * ``findings``: each rule match with the zero-based indices of its first and last sentences.
    * ``sentence_ids``: the IDs of the matched sentence patterns, in document order.

    A rule's sentences must appear in order, with no other recognised sentence and at most
    ``MAX_SENTENCE_GAP`` unrecognised sentences between consecutive ones.
    """
    df = documents.select("doc_id", null_to_empty().alias("text"))
    df = evaluate_once(
        df, "legal", _extract_keyword_sentences(F.col("text"), keywords)
    ).drop("text")
    sentence_matches = F.transform(
        "legal", lambda sentence: _match_sentence_patterns(sentence, patterns)
    )
    df = evaluate_once(df, "known", F.flatten(sentence_matches))
    df = evaluate_once(df, "findings", _apply_rules(F.col("known"), rules))

    ranks = F.col("findings.rank")
    granted_ranks = F.array_remove(ranks, CATEGORIES.index("reserved"))
    mentions_license = F.exists(
        "legal", lambda sentence: sentence.text.contains("licens")
    )
    category = F.coalesce(
        F.get(
            F.lit(list(CATEGORIES)),
            F.coalesce(F.array_max(granted_ranks), F.array_max(ranks)),
        ),
        F.when(mentions_license | (F.size("known") > 0), "unknown"),
        F.lit("none"),
    )
    return df.select(
        "doc_id",
        F.sort_array(F.array_distinct("findings.license")).alias("licenses"),
        category.alias("category"),
        F.transform("findings", lambda finding: finding.dropFields("rank")).alias(
            "findings"
        ),
        F.col("known.id").alias("sentence_ids"),
    )


def normalise(sentence: Column) -> Column:
    text = F.lower(sentence)
    for pattern, replacement in _NORMALISATION_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)


def _extract_keyword_sentences(text: Column, keywords: Sequence[str]) -> Column:
    """Return ``(number, text)`` structs for the sentences that contain a keyword.

    Texts with no keywords skip sentence splitting.
    """

    def contains_keyword(passage: Column) -> Column:
        return bind_once(
            F.lower(passage),
            lambda lowered: reduce(or_, map(lowered.contains, keywords)),
        )

    def build_entry(sentence: Column, index: Column) -> Column:
        entry = F.struct(index.alias("number"), normalise(sentence).alias("text"))
        return F.when(contains_keyword(sentence), entry)

    candidate_text = F.when(contains_keyword(text), text).otherwise("")
    return F.array_compact(
        F.transform(F.split(candidate_text, _SENTENCE_END), build_entry)
    )


def _match_sentence_patterns(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the pattern matches in a sentence, ordered by position.

    Lists and headings can combine several clauses into one sentence, producing multiple matches.
    """

    def find_matches(named_patterns: Mapping[str, str]) -> Column:
        entries = (
            F.struct(
                F.regexp_instr(
                    sentence.text, F.lit(f"(?<![^ ])(?:{pattern})(?![^ ])")
                ).alias("at"),
                F.lit(name).alias("id"),
                sentence.number.alias("number"),
            )
            for name, pattern in named_patterns.items()
        )
        return F.sort_array(F.filter(F.array(*entries), lambda entry: entry.at > 0))

    negations = find_matches({DENIED: NEGATION_PATTERN})
    return F.when(F.size(negations) > 0, negations).otherwise(find_matches(patterns))


def _apply_rules(matches: Column, rules: Sequence[LicenseRule]) -> Column:
    """Scan sentence IDs in order. The first rule to match at a position consumes its sentences."""
    rule_array = F.array(
        *(
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(CATEGORIES.index(rule.category)).alias("rank"),
                F.lit(list(rule.sentences)).alias("ids"),
            )
            for rule in rules
        )
    )

    def rule_matches_at(rule: Column, index: Column) -> Column:
        def sentence_matches_at(sentence_id: Column, offset: Column) -> Column:
            current = F.get(matches, index + offset)
            previous = F.get(matches, index + offset - 1)
            within_gap = (offset == 0) | (
                current.number - previous.number <= MAX_SENTENCE_GAP + 1
            )
            return current.id.eqNullSafe(sentence_id) & within_gap

        return F.forall(
            F.transform(rule.ids, sentence_matches_at), lambda is_match: is_match
        )

    def find_first_rule(_: Column, index: Column) -> Column:
        return F.get(F.filter(rule_array, lambda rule: rule_matches_at(rule, index)), 0)

    def advance_scan(state: Column, rule: Column) -> Column:
        end = state.place + F.size(rule.ids)
        finding = F.struct(
            matches[state.place].number.alias("first_sentence"),
            matches[end - 1].number.alias("last_sentence"),
            rule.license.alias("license"),
            rule.rank.alias("rank"),
        )
        matched_state = _build_scan_state(
            state.place + 1, end, F.concat(state.findings, F.array(finding))
        )
        skipped_state = _build_scan_state(state.place + 1, state.free, state.findings)
        return F.when(
            rule.isNotNull() & (state.place >= state.free), matched_state
        ).otherwise(skipped_state)

    initial_state = _build_scan_state(
        F.lit(0), F.lit(0), F.array().cast(_FINDINGS_TYPE)
    )
    return F.aggregate(
        F.transform(matches, find_first_rule), initial_state, advance_scan
    ).findings


def _build_scan_state(
    index: Column, next_unconsumed: Column, findings: Column
) -> Column:
    return F.struct(
        index.alias("place"), next_unconsumed.alias("free"), findings.alias("findings")
    )
