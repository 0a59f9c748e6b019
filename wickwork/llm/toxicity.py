"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The tagger is trained on labelled tokens (:func:`fit_tagger`). When only document labels are
available, :func:`fit` derives token labels first: a word in a toxic document is labelled toxic if
it, or its stem, is far more frequent in toxic documents than in clean ones.

Forward-backward marginals are summed to get the expected number of toxic words, both in a text's
most toxic window and overall. A logistic regression fitted to the document labels calibrates these
into a score, so a toxic passage is not diluted by a long clean text around it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wickwork.llm.batches import lengths_to_offsets, iter_text_chunks, iter_utf8_texts
from wickwork.llm.crf import Tagger, Words
from wickwork.llm.tables import prepare_texts, unique_column_name
from wickwork.llm.toxic_labels import sample_labelled_examples, build_tagged_passages
from wickwork.operators.rows import union_by_name

MAX_EXAMPLES = 8_000
MAX_SEQUENCES = 12_000
THRESHOLD = 0.5
SEQUENCE_WORDS = 256

_BLOCK_CHARS = 1 << 18
_BATCH_SEQUENCES = 256
# Calibration prior for when labels are scarce: roughly one toxic word makes a text toxic.
_PRIOR_COEFFICIENTS = np.array([-3.0, 5.0, 1.0])
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_ASSESSMENT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("expected", pa.float64()),
        ("peak", pa.float64()),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic coefficients (intercept first) that calibrate its scores."""

    tagger: Tagger
    curve: tuple[float, ...] = tuple(_PRIOR_COEFFICIENTS.tolist())

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, spans, expected_words)`` for each row, based only on its text.

        ``spans`` holds the character offsets (zero-based, end exclusive) of consecutive words with
        a toxic probability of at least 0.5. Texts that are null or have no words get no spans and
        the lowest score. Very long texts are tagged in full, as one sequence per megabyte.
        """
        assessed = prepare_texts(documents).select(
            "doc_id", _assess(self.tagger).alias("found")
        )
        return assessed.select(
            "doc_id",
            self._probability(F.col("found")).alias("score"),
            "found.spans",
            F.col("found.expected").alias("expected_words"),
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold, unchanged and without a shuffle."""
        temp_col = unique_column_name(documents, "found")
        assessed = documents.withColumn(temp_col, _assess(self.tagger))
        return assessed.where(self._probability(F.col(temp_col)) < threshold).drop(
            temp_col
        )

    def _probability(self, assessment: Column) -> Column:
        logit = sum(
            weight * value
            for weight, value in zip(
                self.curve, _build_calibration_features(assessment)
            )
        )
        return 1 / (1 + F.exp(-logit))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_sequences: int = MAX_SEQUENCES,
) -> ToxicityModel:
    """Train a model on ``(doc_id, toxic)`` labels, using at most ``max_examples`` per class.

    Null labels are ignored. With no toxic examples the model finds no spans, and with no labels
    at all every text gets the same low score.
    """
    examples = sample_labelled_examples(documents, labels, max_examples)
    tagger = fit_tagger(build_tagged_passages(examples), max_sequences)
    assessed = examples.select("toxic", "weight", _assess(tagger).alias("found"))
    rows = assessed.select(
        "toxic", "weight", *_build_calibration_features(F.col("found"))
    ).collect()
    matrix = np.array(sorted(rows), np.float64).reshape(
        -1, 2 + len(_PRIOR_COEFFICIENTS)
    )
    return ToxicityModel(
        tagger, _fit_calibration(matrix[:, 2:], matrix[:, 0], matrix[:, 1])
    )


def fit_tagger(sequences: DataFrame, max_sequences: int = MAX_SEQUENCES) -> Tagger:
    """Train a tagger on sentence-like rows of ``tokens`` (strings) and ``tags`` (true if toxic).

    Samples, by hash, up to ``max_sequences`` rows with a toxic token and up to as many without.
    Hard negatives, flagged by the optional ``hard`` column, take priority.
    """
    is_hard = F.col("hard") if "hard" in sequences.columns else F.lit(False)
    sort_keys = [is_hard.desc(), F.xxhash64("tokens", "tags")]
    is_toxic = F.array_contains("tags", True).eqNullSafe(True)
    valid = sequences.where(F.size("tokens") == F.size("tags"))
    samples = [
        valid.where(condition).orderBy(*sort_keys).limit(max_sequences)
        for condition in (is_toxic, ~is_toxic)
    ]
    table = (
        union_by_name(samples)
        .select("tokens", "tags", F.hash("tokens", "tags").alias("key"))
        .toArrow()
    )
    batches = table.sort_by("key").combine_chunks().to_batches(_BATCH_SEQUENCES)
    return Tagger.fit([_align_tags_to_words(batch) for batch in batches if len(batch)])


def _align_tags_to_words(sequences: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Retokenize the input into the tagger's words, giving each the tag of its source token."""
    rows = [
        [token or "" for token in tokens] for tokens in sequences["tokens"].to_pylist()
    ]
    texts = ["".join(f"{token} " for token in tokens) for tokens in rows]
    words = Words.of(texts)
    token_starts = lengths_to_offsets(
        np.array([len(token) + 1 for row in rows for token in row], int)
    )
    word_starts = (
        lengths_to_offsets(np.array([len(text) for text in texts]))[words.text_no]
        + words.starts
    )
    tags = sequences["tags"].flatten().fill_null(False).to_numpy(zero_copy_only=False)
    return words, tags[np.searchsorted(token_starts, word_starts, "right") - 1].astype(
        float
    )


def _build_calibration_features(assessment: Column) -> list[Column]:
    toxic_percent = 100 * assessment.expected / F.greatest(assessment.n_words, F.lit(1))
    return [F.lit(1.0), F.log1p(assessment.peak), F.log1p(toxic_percent)]


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a ridge logistic regression with non-negative slopes, using damped Newton steps."""
    coefs = _PRIOR_COEFFICIENTS.copy()
    for _ in range(100):
        predicted = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        gradient = features.T @ (weights * (labels - predicted)) - (
            coefs - _PRIOR_COEFFICIENTS
        )
        is_free = np.append(True, (coefs[1:] > 0) | (gradient[1:] > 0))
        free_features = features[:, is_free]
        hessian = (
            free_features.T * weights * predicted * (1 - predicted)
        ) @ free_features + np.eye(is_free.sum())
        step = np.linalg.solve(hessian, gradient[is_free])
        coefs[is_free] += step / max(1.0, np.abs(step).max())
        coefs[1:] = np.maximum(coefs[1:], 0)
    return tuple(coefs.tolist())


def _assess(tagger: Tagger) -> Column:
    """Tag ``text`` with a UDF, marked non-deterministic only so filters don't re-evaluate it."""

    @F.arrow_udf(from_arrow_type(_ASSESSMENT_TYPE))
    def toxic_spans(texts: pa.Array) -> pa.Array:
        rows = [
            {"n_words": 0, "expected": 0.0, "peak": 0.0, "spans": []} for _ in texts
        ]
        for batch in _batch_text_parts(texts):
            row_indices, offsets, parts = zip(*batch)
            _tag_parts(tagger, parts, offsets, [rows[index] for index in row_indices])
        return pa.array(rows, _ASSESSMENT_TYPE)

    return toxic_spans.asNondeterministic()("text")


def _batch_text_parts(texts: pa.Array) -> Iterator[list[tuple[int, int, str]]]:
    """Yield bounded batches of ``(row_index, offset, part)``, splitting texts over a megabyte."""
    batch, size = [], 0
    for row_index, text in enumerate(iter_utf8_texts(texts)):
        offset = 0
        for part in map(bytes.decode, iter_text_chunks(text)):
            batch.append((row_index, offset, part))
            offset = offset + len(part)
            size = size + len(part) + 1
            if size >= _BLOCK_CHARS:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch


def _tag_parts(
    tagger: Tagger, parts: Sequence[str], offsets: Sequence[int], rows: Sequence[dict]
) -> None:
    """Tag each text part and accumulate its statistics and spans into its row, in place."""
    words = Words.of(parts)
    marginals = tagger.marginals(words)
    bounds = np.searchsorted(words.text_no, np.arange(len(rows) + 1))
    for row, lower, upper in zip(rows, bounds, bounds[1:]):
        totals = np.cumsum(marginals[lower:upper])
        row["n_words"] += len(totals)
        row["expected"] += totals.max(initial=0.0)
        totals[SEQUENCE_WORDS:] -= totals[:-SEQUENCE_WORDS].copy()
        row["peak"] = totals.max(initial=row["peak"])
    positions, previous = words.places, -1
    for index in np.flatnonzero(marginals >= 0.5):
        spans = rows[words.text_no[index]]["spans"]
        offset = offsets[words.text_no[index]]
        start = (
            spans.pop()[0]
            if positions[index] == previous + 1
            else offset + words.starts[index]
        )
        spans.append((start, offset + words.ends[index]))
        previous = positions[index]
