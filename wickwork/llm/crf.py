"""A linear-chain conditional random field that tags words as inside or outside a span.

See Lafferty, McCallum and Pereira, "Conditional random fields" (2001). With two tags and chains
that start and end outside, the transition weights reduce to a bias and one inside-to-inside
weight, and the forward and backward messages reduce to odds. Texts are batched into a single
chain, with separator positions between them that are always tagged outside.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wickwork.llm.batches import lengths_to_offsets, mix64

PREFIX_LENGTHS = (4, 5, 6, 7)
SUFFIX_LENGTH = 4
FEATURE_BITS = 20

_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_SCORE = 30.0
_BIAS, _STAY = -2, -1


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words: lowercased runs of letters, digits and marks.

    Stores each word's text index, character offsets within that text, and hashed features: the
    word itself, its prefixes, its suffix and its bigrams with the previous and next word.
    """

    text_no: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        code_points = _normalize_code_points(f" {' '.join(texts)} ")
        starts, ends = (np.flatnonzero(np.diff(code_points > 0)) + 1).reshape(-1, 2).T
        text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
            + 1
        )
        text_no = np.searchsorted(text_starts, starts, "right") - 1

        # Prefix sums of a polynomial hash give any substring's hash with one subtraction.
        sums = np.cumsum(code_points * _powers(_HASH_BASE, len(code_points)))
        inv_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(code_points))
        ranges = [(starts, ends), (np.maximum(starts, ends - SUFFIX_LENGTH), ends)]
        ranges += [
            (starts, np.minimum(ends, starts + length)) for length in PREFIX_LENGTHS
        ]
        hashes = [
            (sums[end - 1] - sums[start - 1]) * inv_powers[start]
            for start, end in ranges
        ]
        word_hash = hashes[0]
        for shift in (1, -1):
            adjacent_hash = np.where(
                np.roll(text_no, shift) == text_no, np.roll(word_hash, shift), 0
            )
            adjacent_hash[::shift][:1] = 0
            hashes.append(word_hash + mix64(adjacent_hash))
        buckets = [
            mix64(values + salt) >> (64 - FEATURE_BITS)
            for salt, values in enumerate(hashes)
        ]
        text_offsets = text_starts[text_no]
        return cls(
            text_no,
            starts - text_offsets,
            ends - text_offsets,
            np.array(buckets, np.int32),
        )

    @property
    def places(self) -> np.ndarray:
        """Each word's position in the chain, which has a separator before every text."""
        return np.arange(len(self.text_no)) + self.text_no + 1

    def chained(self, values: np.ndarray) -> np.ndarray:
        """Scatter per-word values into the chain, with zeros at the separators and at the end."""
        positions = self.places
        chain = np.zeros(positions.max(initial=0) + 2)
        chain[positions] = values
        return chain


@dataclass(frozen=True)
class Tagger:
    """A binary CRF span tagger.

    ``weights`` has one entry per feature hash bucket, then the bias and the transition weight.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Words, np.ndarray]],
        steps: int = 400,
        learning_rate: float = 0.5,
    ) -> "Tagger":
        """Fit by maximum likelihood using AdaGrad. With no batches, the model tags nothing."""
        tagger = cls(np.zeros((1 << FEATURE_BITS) + 2, np.float32))
        tagger.weights[_BIAS] = -8.0
        sum_squared_grads = np.ones_like(tagger.weights)
        for step in range(max(steps, len(batches)) if batches else 0):
            words, tags = batches[step % len(batches)]
            indices, inverse = np.unique(words.features, return_inverse=True)
            errors, transition_error = tagger.errors(words, tags)
            feature_grads = np.bincount(
                inverse.ravel(), np.tile(errors, len(words.features))
            )
            grads = np.append(feature_grads, [errors.sum(), transition_error])
            indices = np.append(indices, [_BIAS, _STAY])
            sum_squared_grads[indices] += grads**2
            tagger.weights[indices] += (
                learning_rate * grads / np.sqrt(sum_squared_grads[indices])
            )
        return tagger

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of being inside a span."""
        return self._infer(words)[0][words.places]

    def errors(self, words: Words, tags: np.ndarray) -> tuple[np.ndarray, float]:
        """Return observed minus expected counts, per word and for inside-to-inside transitions."""
        unary_probs, pairwise_probs = self._infer(words)
        observed = words.chained(tags)
        return (
            tags - unary_probs[words.places],
            observed[:-1] @ observed[1:] - pairwise_probs.sum(),
        )

    def _infer(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        scores = self.weights[words.features].sum(0) + self.weights[_BIAS]
        potentials = words.chained(np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE)))
        return forward_backward(potentials, float(np.exp(self.weights[_STAY])))


def forward_backward(
    potentials: np.ndarray, transition: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each position, and each adjacent pair, is inside.

    A tag sequence's unnormalized weight is the product of ``potentials`` over its inside
    positions, times ``transition`` for each adjacent pair of inside positions.
    """
    ones = np.ones_like(potentials)
    forward = _solve_recurrence(transition * potentials, potentials, ones)
    backward = _solve_recurrence(transition * potentials[::-1], potentials[::-1], ones)[
        ::-1
    ]
    next_backward = np.append(backward[1:], 0.0)
    both_inside = transition * forward * next_backward
    normalizer = 1 + forward + next_backward + both_inside
    return (forward + both_inside) / normalizer, (both_inside / normalizer)[:-1]


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` from zero with a vectorized scan.

    Two steps compose into one of the same form, so each recursion level halves the chain.
    """
    if len(a) <= 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty_like(a)
    x[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    x_prev = np.append(0.0, x[1:-1:2])
    x[::2] = (a[::2] * x_prev + b[::2]) / (c[::2] * x_prev + 1)
    return x


def _normalize_code_points(text: str) -> np.ndarray:
    """Return a text's lowercased code points, with non-word characters mapped to zero."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.zeros(code_points.max() + 1, np.uint64)
    lookup[code_points] = 1
    for code_point in np.flatnonzero(lookup):
        is_word_char = unicodedata.category(chr(code_point))[0] in "LNM"
        lookup[code_point] = ord(chr(code_point).lower()[0]) if is_word_char else 0
    return lookup[code_points]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
