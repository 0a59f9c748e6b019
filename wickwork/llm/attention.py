"""A small causal self-attention language model in NumPy.

It has one block: single-head attention with a learned relative position bias, then a feed-forward
layer, both with residual connections (Vaswani et al., "Attention is all you need", 2017). With one
head, the query and key projections are fused into one matrix, and the value and output projections
into another. The output is an exact two-level hierarchical softmax: first over classes, then over
the tokens in a class (Goodman, "Classes for fast maximum entropy training", 2001).

Texts are packed into rows of ``stride`` tokens. A window is two adjacent rows, of which only the
second is predicted. Windows therefore overlap by half, and every token is scored once with more
than ``stride`` tokens of context.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import as_strided

from wickwork.llm.batches import lengths_to_offsets

Weights = dict[str, np.ndarray]

PADDING_ID = 0
SCORING_BATCH_TOKENS = 1 << 13

# Attention scores and logits are computed in base 2, since exp2 is twice as fast as exp.
_BITS_PER_NAT = math.log2(math.e)
_MAX_ATTENTION_SCORE = 30 * _BITS_PER_NAT
# Within this bound, logits can be exponentiated and summed in float32 without subtracting the max.
_MAX_SAFE_LOGIT = 40 * _BITS_PER_NAT
_DECAY_STEPS = 100
_TILE_ROWS = 512
_TILE_WINDOWS = 16
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions: embedding width, feed-forward width and stride (half the window length)."""

    width: int = 16
    hidden: int = 32
    stride: int = 16


class Workspace:
    """Scratch buffers reused across passes, since page faults cost more than the arithmetic."""

    def __init__(self):
        self._blocks: dict[str, np.ndarray] = {}

    def array(self, name: str, shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
        """Return an uninitialized array, reusing the named buffer if it is large enough."""
        nbytes = math.prod(shape) * dtype.itemsize
        if name not in self._blocks or len(self._blocks[name]) < nbytes:
            buffer = np.empty(nbytes + _CACHE_LINE_BYTES, np.uint8)
            self._blocks[name] = buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :]
        return np.ndarray(shape, dtype, self._blocks[name])


@dataclass(frozen=True)
class Network:
    """The language model's configuration, vocabulary classes and weights.

    Token IDs start at 1. Class ``c`` covers the IDs in ``[class_starts[c], class_starts[c + 1])``.
    """

    shape: ModelConfig
    class_starts: np.ndarray
    weights: Weights

    @classmethod
    def initial(cls, config: ModelConfig, counts: np.ndarray, seed: int) -> "Network":
        """Initialize a network that predicts the unigram distribution given by ``counts``.

        ``counts`` must be positive and sorted in descending order. Classes are balanced by their
        sums of square-root probabilities, which minimizes the softmax cost (Zweig and
        Makarychev, "Speed regularization and optimality in word classing", 2013).
        """
        sqrt_probs = np.sqrt(counts / counts.sum())
        _, class_offsets = np.unique(
            np.floor(np.cumsum(sqrt_probs) - sqrt_probs), return_index=True
        )
        rng = np.random.default_rng(seed)
        width, vocab_size = config.width, len(counts) + 1

        def sample_normal(n_rows: int, n_columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (n_rows, n_columns))

        weights = {
            "embedding": sample_normal(vocab_size, width, 0.5),
            "query": sample_normal(width, width, 0.5 / width),
            "distance": -0.05 * np.arange(2 * config.stride),
            "value": sample_normal(width, width, width**-0.5),
            "expand": sample_normal(width, config.hidden, width**-0.5),
            "contract": sample_normal(config.hidden, width, 0.5 * config.hidden**-0.5),
            "classes": np.zeros((len(class_offsets), width)),
            "class_bias": np.log(np.add.reduceat(counts, class_offsets) / counts.sum()),
            "members": np.zeros((vocab_size, width)),
            "member_bias": np.log(np.append(1, counts) / counts.sum()),
        }
        weights = {name: values.astype(np.float32) for name, values in weights.items()}
        return cls(config, np.append(class_offsets + 1, vocab_size), weights)

    def lay_out(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pack consecutive texts into one token stream and return it with their start offsets.

        Each text is left-padded to fill its first window, so it cannot attend to another text.
        """
        stride = self.shape.stride
        offsets = lengths_to_offsets((-(-lengths // stride) + 2) * stride)
        starts = offsets[:-1] + stride + 1
        stream = np.full(offsets[-1] + 1, PADDING_ID, ids.dtype)
        bounds = np.concatenate(
            [[0], np.c_[starts, starts + lengths].ravel(), [len(stream)]]
        )
        stream[np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))] = ids
        return stream, starts

    def slices(
        self, stream: np.ndarray, batch_sizes: Iterable[int]
    ) -> Iterator[np.ndarray]:
        """Yield consecutive slices of about ``batch_sizes`` targets, each with its left context."""
        stride = self.shape.stride
        start = 0
        batch_sizes = iter(batch_sizes)
        while start + stride + 1 < len(stream):
            batch_size = -(-next(batch_sizes) // stride) * stride
            yield stream[start : start + stride + 1 + batch_size]
            start += batch_size

    def log_probabilities(
        self, tokens: np.ndarray, workspace: Workspace | None = None
    ) -> np.ndarray:
        """Return the natural log probability of each target in a slice, or zero for padding."""
        return _ForwardPass(self, tokens, workspace or Workspace()).log_probabilities()

    def gradients(
        self, tokens: np.ndarray, workspace: Workspace | None = None
    ) -> Weights:
        """Return the gradients of the slice's total negative log-likelihood."""
        return _ForwardPass(self, tokens, workspace or Workspace()).gradients()


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with learning rate decay. Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._ends = np.cumsum([param.size for param in weights.values()]).tolist()
        self._mean, self._square, self._work = np.zeros((3, self._ends[-1]), np.float32)

    def step(self, grads: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        learning_rate /= (1 + self._steps / _DECAY_STEPS) ** 0.5
        first_moment = self._mean
        second_moment = self._square
        buffer = np.concatenate(
            [grads[name].ravel() for name in self._weights], out=self._work
        )
        # Add an epsilon so the moments of rare tokens do not decay into slow subnormal floats.
        buffer += 1e-12
        first_moment *= 0.9
        first_moment += buffer
        second_moment *= 0.99
        second_moment += np.square(buffer, out=buffer)
        np.sqrt(second_moment, out=buffer)
        buffer += 0.1
        np.divide(first_moment, buffer, out=buffer)
        buffer *= learning_rate
        for param, end in zip(self._weights.values(), self._ends):
            param -= buffer[end - param.size : end].reshape(param.shape)


class _Softmax:
    """One level of the hierarchical softmax, computed in blocks of (token range, ID range).

    Each block's logits have one column per token, so reductions run over contiguous rows, and all
    blocks share one buffer. Rather than being added to the logits, the bias is exponentiated and
    applied as a prior weight in those reductions.
    """

    def __init__(
        self,
        weight: np.ndarray,
        bias: np.ndarray,
        states_t: np.ndarray,
        targets: np.ndarray,
        blocks: np.ndarray,
        workspace: Workspace,
    ):
        self._layer = weight
        self._bias = bias
        self._priors = np.exp(bias)
        self._picks = targets
        token_starts, token_ends, id_starts, id_ends = blocks
        lengths = token_ends - token_starts
        offsets = lengths_to_offsets(lengths * (id_ends - id_starts))
        self._values = values = workspace.array("wide", (offsets[-1],), weight.dtype)
        self._parts = []
        weight_base2 = weight * _BITS_PER_NAT
        for (start, end, id_start, id_end), offset in zip(
            blocks.T.tolist(), offsets.tolist()
        ):
            if start < end:
                logits = values[offset : offset + (id_end - id_start) * (end - start)]
                tokens = slice(start, end)
                ids = slice(id_start, id_end)
                logits = logits.reshape(id_end - id_start, -1)
                np.matmul(weight_base2[ids], states_t[:, tokens], out=logits)
                self._parts.append((tokens, ids, logits))
        if max(values.max(initial=0), -values.min(initial=0)) > _MAX_SAFE_LOGIT:
            for _, _, logits in self._parts:
                logits -= logits.max(0)

        base_offsets = offsets[:-1] - id_starts * lengths - token_starts
        self._picked = targets * lengths.repeat(lengths) + base_offsets.repeat(lengths)
        self._picked += np.arange(len(targets))
        self._chosen = values.take(self._picked)
        self._totals = np.empty(len(targets), weight.dtype)
        np.exp2(values, out=values)
        for tokens, ids, exp_logits in self._parts:
            self._priors[ids].dot(exp_logits, self._totals[tokens])

    def log_probabilities(self) -> np.ndarray:
        return (
            self._chosen / _BITS_PER_NAT
            + self._bias.take(self._picks)
            - np.log(self._totals)
        )

    def gradients(
        self, states: np.ndarray, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and bias gradients, and write the state gradient to ``d_states``.

        This overwrites the cached activations, so it can only be called once.
        """
        priors = self._priors[:, None].repeat(states.shape[1], 1)
        inv_totals = 1 / self._totals
        for tokens, _, exp_logits in self._parts:
            exp_logits *= inv_totals[tokens]
        self._values[self._picked] -= (1 / self._priors).take(self._picks)
        scaled_weight = self._layer * priors
        ones = np.ones_like(inv_totals)
        d_weight = np.zeros_like(self._layer)
        d_bias = np.zeros_like(self._bias)
        for tokens, ids, errors in self._parts:
            d_weight[ids] += errors.dot(states[tokens])
            d_bias[ids] += errors.dot(ones[tokens])
            np.matmul(errors.T, scaled_weight[ids], out=d_states[tokens])
        return np.multiply(d_weight, priors, out=d_weight), d_bias * self._priors


class _ForwardPass:
    """The forward pass over all windows of a slice, with activations cached for backpropagation.

    The workspace buffers ``narrow`` and ``wide`` hold temporaries that are consumed immediately.
    """

    def __init__(self, network: Network, tokens: np.ndarray, workspace: Workspace):
        self._network = network
        self._space = workspace
        weights = network.weights
        stride = network.shape.stride
        width = network.shape.width

        embedded = self._rows("embedded", weights["embedding"], tokens[:-1])
        self._own = embedded[stride:]
        self._keys = _window_views(embedded.T, stride).mT
        self._key_columns = _window_views(
            self._columns("key_columns", embedded), stride
        )
        queries = self._product("queries", self._own, weights["query"] * _BITS_PER_NAT)
        self._queries = queries.reshape(-1, stride, width)
        self._distances = stride + np.arange(stride)[:, None] - np.arange(2 * stride)
        masked_prior = (self._distances >= 0) * np.exp(
            weights["distance"][self._distances]
        )
        self._attention = attention = self._batched(
            "attention", self._queries, self._key_columns
        )
        np.exp2(
            attention.clip(-_MAX_ATTENTION_SCORE, _MAX_ATTENTION_SCORE, out=attention),
            out=attention,
        )
        tiles = attention.reshape(
            -1, math.gcd(len(attention), _TILE_WINDOWS) * masked_prior.size
        )
        tiles *= masked_prior[None].repeat(len(attention) // len(tiles), 0).ravel()
        attention *= 1 / _row_sums(attention)
        self._mixed = self._batched("mixed", attention, self._keys).reshape(-1, width)
        self._attended = self._product("attended", self._mixed, weights["value"])
        self._attended += self._own
        self._active = self._product("active", self._attended, weights["expand"])
        tiles = _split_into_tiles(self._active)
        np.maximum(tiles, np.zeros_like(tiles[0]), out=tiles)
        states = self._product("narrow", self._active, weights["contract"])
        states += self._attended

        # Sort by target ID so that the tokens of each class are contiguous.
        self._by_id = np.argsort(tokens, kind="stable")
        self._sorted_ids = tokens.take(self._by_id)
        is_target = (self._by_id > stride) & (self._sorted_ids != PADDING_ID)
        self._order = self._by_id[is_target] - (stride + 1)
        self._targets = self._sorted_ids[is_target].astype(np.intp)
        self._states = self._rows("states", states, self._order)

    def log_probabilities(self) -> np.ndarray:
        log_probs = np.zeros(len(self._own), self._own.dtype)
        log_probs[self._order] = sum(
            level.log_probabilities() for level in self._levels()
        )
        return log_probs

    def gradients(self) -> Weights:
        weights = self._network.weights
        attention = self._attention
        keys = self._keys
        _, stride, width = self._queries.shape
        grads = {}
        d_states = self._through_output(grads)

        grads["contract"] = _sum_outer_products(d_states, self._active).T
        d_hidden = self._product("wide", d_states, weights["contract"].T)
        d_hidden *= self._active > 0
        grads["expand"] = _sum_outer_products(self._attended, d_hidden)
        d_states += self._product("narrow", d_hidden, weights["expand"].T)
        grads["value"] = _sum_outer_products(self._mixed, d_states)

        d_context = self._product("narrow", d_states, weights["value"].T)
        self._mixed *= d_context
        d_context = d_context.reshape(-1, stride, width)
        d_scores = self._batched("wide", d_context, self._key_columns)
        d_scores -= _row_sums(self._mixed.reshape(d_context.shape))
        d_scores *= attention
        d_position_bias = np.ones(len(keys), keys.dtype) @ d_scores.reshape(
            len(keys), -1
        )
        d_distance = np.bincount(
            np.maximum(self._distances, 0).ravel(), d_position_bias
        )
        grads["distance"] = d_distance.astype(attention.dtype)
        d_queries = self._batched("mixed", d_scores, keys).reshape(-1, width)
        grads["query"] = _sum_outer_products(self._own, d_queries)
        d_states += self._product("attended", d_queries, weights["query"].T)

        # A row of tokens serves as keys and values in its own window and in the next one.
        self._queries *= 1 / _BITS_PER_NAT
        d_keys = self._batched("active", d_scores.mT, self._queries)
        d_keys += self._batched("wide", attention.mT, d_context)
        d_embedded = self._space.array("narrow", (len(self._by_id), width), keys.dtype)
        d_embedded[:stride] = d_embedded[-1] = 0
        d_rows = d_embedded[:-1].reshape(-1, stride, width)
        np.add(d_keys[:, stride:], d_states.reshape(-1, stride, width), out=d_rows[1:])
        d_rows[:-1] += d_keys[:, :stride]
        sorted_grads = self._rows("attended", d_embedded, self._by_id)
        grads["embedding"] = _sum_by_id(
            sorted_grads, self._sorted_ids, len(weights["embedding"])
        )
        return grads

    def _levels(self) -> Iterator[_Softmax]:
        """Yield the class softmax, then the within-class softmax, which overwrites its buffer."""
        weights = self._network.weights
        starts = self._network.class_starts
        workspace = self._space
        states_t = self._columns("narrow", self._states)
        targets = self._targets
        bounds = np.searchsorted(targets, starts)
        n_classes = len(starts) - 1
        classes = np.repeat(np.arange(n_classes), np.diff(bounds))
        tile_bounds = [
            0,
            *range(4 * _TILE_ROWS, len(targets), 4 * _TILE_ROWS),
            len(targets),
        ]
        tiles = np.array(
            [(start, end, 0, n_classes) for start, end in pairwise(tile_bounds)]
        ).T
        yield _Softmax(
            weights["classes"],
            weights["class_bias"],
            states_t,
            classes,
            tiles,
            workspace,
        )
        blocks = np.array([bounds[:-1], bounds[1:], starts[:-1], starts[1:]])
        yield _Softmax(
            weights["members"],
            weights["member_bias"],
            states_t,
            targets,
            blocks,
            workspace,
        )

    def _through_output(self, grads: Weights) -> np.ndarray:
        """Add the output layer's gradients to ``grads`` and return every token's state gradient."""
        states, levels = self._states, self._levels()
        (n_targets, width), dtype = states.shape, states.dtype
        d_states = self._space.array("by_target", (n_targets + 1, width), dtype)
        grads["classes"], grads["class_bias"] = next(levels).gradients(
            states, d_states[:-1]
        )
        member_softmax = next(levels)
        d_within_class = self._space.array("narrow", states.shape, dtype)
        grads["members"], grads["member_bias"] = member_softmax.gradients(
            states, d_within_class
        )
        d_states[:-1] += d_within_class
        d_states[-1] = 0
        indices = np.full(len(self._own), n_targets)
        indices[self._order] = np.arange(n_targets)
        return self._rows("states", d_states, indices)

    def _rows(self, name: str, matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Gather rows into a buffer. Clip mode avoids the copy that ``take`` makes by default."""
        rows = self._space.array(name, (len(indices), matrix.shape[1]), matrix.dtype)
        return matrix.take(indices, 0, rows, "clip")

    def _columns(self, name: str, rows: np.ndarray) -> np.ndarray:
        transposed = self._space.array(name, rows.shape[::-1], rows.dtype)
        for start in range(0, len(rows), _TILE_ROWS):
            transposed[:, start : start + _TILE_ROWS] = rows[
                start : start + _TILE_ROWS
            ].T
        return transposed

    def _batched(self, name: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shape = (*left.shape[:-1], right.shape[-1])
        return np.matmul(left, right, out=self._space.array(name, shape, left.dtype))

    def _product(self, name: str, rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        tiles = self._batched(
            name, _split_into_tiles(rows), np.ascontiguousarray(matrix)
        )
        return tiles.reshape(len(rows), -1)


def _window_views(columns: np.ndarray, stride: int) -> np.ndarray:
    """Return read-only sliding window views of a matrix with one column per token."""
    (width, length), (row_step, col_step) = columns.shape, columns.strides
    shape = (length // stride - 1, width, 2 * stride)
    return as_strided(
        columns, shape, (stride * col_step, row_step, col_step), writeable=False
    )


def _split_into_tiles(rows: np.ndarray) -> np.ndarray:
    """Reshape a tall matrix into a batch of row tiles.

    BLAS multiplies small matrices in place, twice as fast as tall ones, which it copies.
    """
    return rows.reshape(-1, math.gcd(len(rows), _TILE_ROWS), rows.shape[1])


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_split_into_tiles(left).mT @ _split_into_tiles(right)).sum(0)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over a short last axis using a matrix product, which is much faster than ``sum``."""
    length = values.shape[-1]
    sums = values.reshape(-1, length) @ np.ones(length, values.dtype)
    return sums.reshape(*values.shape[:-1], 1)


def _sum_by_id(rows: np.ndarray, sorted_ids: np.ndarray, vocab_size: int) -> np.ndarray:
    group_starts = np.flatnonzero(np.append(True, sorted_ids[1:] != sorted_ids[:-1]))
    sums = np.zeros((vocab_size, rows.shape[1]), rows.dtype)
    sums[sorted_ids[group_starts]] = np.add.reduceat(rows, group_starts)
    return sums
