"""Train a causal self-attention model on a full corpus and use it to score texts.

Training runs for one epoch using local SGD (Stich, "Local SGD converges fast and communicates
little", 2019). Documents are assigned by hash to phases of increasing size. In each phase, every
task trains a model replica on its partition, and Spark averages the replicas weighted by token
count. A failed task is retried from the phase's initial weights.

Each text is tokenized into the subwords of its lowercased words, followed by an end token. A
unigram model over the same words provides a baseline score. Texts are encoded once and
materialized in a table partitioned by phase, which both training and scoring read.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.attention import (
    SCORING_BATCH_TOKENS,
    Adam,
    Network,
    ModelConfig,
    Workspace,
)
from wickwork.llm.batches import slice_batches, lengths_to_offsets
from wickwork.llm.subwords import Encoder, TokenizerFile
from wickwork.llm.tables import prepare_texts
from wickwork.llm.word_counts import (
    BLOCK_BYTES,
    MAX_FREQUENT_WORDS,
    FrequentWords,
    Tokens,
    WordCounts,
)
from wickwork.session import materialize

# Cumulative fraction of documents trained on by the end of each phase. Early phases are short
# because replicas diverge less when they start from a partially trained model.
PHASE_ENDS = (1 / 32, 1 / 4, 1.0)
LEARNING_RATE = 0.02
BATCH_TOKENS = 1 << 13

_HELD_OUT_PHASE = -1
_FIRST_BATCH_TOKENS = 256
_WEIGHT_SLICE_SIZE = 64
_ENCODE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """Map tokenizer IDs, followed by the end token, to network IDs in descending frequency order.

    Subwords unseen in training share the last ID and split its probability equally.
    ``spellings`` caches the subword IDs of the ``frequent`` words so tasks do not re-encode them.
    ID sequences are packed as bytes so Spark can transfer them without per-element processing.
    """

    tokenizer: TokenizerFile
    network_ids: np.ndarray
    counts: np.ndarray
    frequent: FrequentWords
    spellings: pa.LargeBinaryArray

    def encode(
        self, encoder: Encoder, tokens: Tokens, word_indices: np.ndarray
    ) -> pa.LargeBinaryArray:
        """Encode each text in a block as packed network IDs.

        ``word_indices`` gives each word's index in ``frequent``, and is negative for rare words.
        """
        is_rare = word_indices < 0
        rare_ids = _encode_packed_words(
            encoder, tokens.words.filter(is_rare), self.network_ids
        )
        word_indices = np.where(
            is_rare, len(self.spellings) + np.cumsum(is_rare) - 1, word_indices
        )
        encoded_words = (
            pa.concat_arrays([self.spellings, rare_ids])
            .take(word_indices)
            .take(tokens.indices)
        )
        ids, offsets = _unpack_ids(encoded_words, self.network_ids.dtype)
        return _pack_ids(ids, offsets[lengths_to_offsets(tokens.lengths)])


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its unigram baseline.

    ``corpus`` holds the encoded rows passed to :func:`train`, including held-out rows.
    """

    words: WordCounts
    vocabulary: Vocabulary
    network: Network
    corpus: DataFrame

    def score(self, documents: DataFrame) -> DataFrame:
        """Score every row, including duplicates. Null or blank text is just the end token.

        ``score`` is the model's log10 probability of the text's ``n_subwords`` subwords.
        ``base_score`` is the unigram log10 probability of its ``n_tokens`` words, of which
        ``n_known`` occur among the ``train_tokens`` training tokens.
        """
        texts = prepare_texts(documents, F.lit(_HELD_OUT_PHASE).alias("phase"))
        return self._score_encoded(_encode(self.vocabulary, texts))

    def score_corpus(self) -> DataFrame:
        """Score ``corpus`` as :meth:`score` would, without re-encoding it."""
        return self._score_encoded(self.corpus)

    def _score_encoded(self, encoded_df: DataFrame) -> DataFrame:
        network = self.network
        id_dtype = self.vocabulary.network_ids.dtype
        n_unseen = int(
            (self.vocabulary.network_ids == len(self.vocabulary.counts)).sum()
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            workspace = Workspace()
            for block in slice_batches(batches, "ids", BLOCK_BYTES):
                ids, offsets = _unpack_ids(block["ids"], id_dtype)
                scores = _compute_log_probabilities(
                    network, workspace, ids, offsets, n_unseen
                ) / np.log(10)
                scored = block.drop_columns("ids").append_column(
                    "score", pa.array(scores)
                )
                yield scored.append_column("n_subwords", pa.array(np.diff(offsets)))

        input_df = encoded_df.drop("phase", "rare_words")
        schema = f"{input_df.drop('ids').schema.toDDL()}, score double, n_subwords long"
        return self.words.complete(
            input_df.mapInArrow(score_batches, schema), encoded_df
        ).select(
            "doc_id",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "n_subwords",
        )


def train(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    config: ModelConfig = ModelConfig(),
    seed: int = 0,
    frequent_words: int = MAX_FREQUENT_WORDS,
    held_out: Column | None = None,
) -> LanguageModel:
    """Train a model on every token, excluding rows where ``held_out`` is true.

    With no training rows, all subwords are equally likely. ``frequent_words`` limits the number of
    words sent to every task and only affects performance.
    """
    hash_fraction = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 11)
        / 2**53
    )
    phase = sum((hash_fraction >= end).cast("int") for end in PHASE_ENDS)
    if held_out is not None:
        phase = F.when(held_out, _HELD_OUT_PHASE).otherwise(phase)
    texts = prepare_texts(documents, phase.alias("phase"))
    word_counts = WordCounts.of(texts.filter(F.col("phase") != _HELD_OUT_PHASE))
    vocabulary = _build_vocabulary(word_counts, tokenizer, frequent_words)
    corpus = _encode(vocabulary, texts)
    network = Network.initial(config, vocabulary.counts, seed)
    for phase_index in range(len(PHASE_ENDS)):
        encoded_df = corpus.filter(F.col("phase") == phase_index).select("ids")
        network = _train_phase(network, encoded_df, vocabulary.network_ids.dtype)
    return LanguageModel(word_counts, vocabulary, network, corpus)


def _build_vocabulary(
    word_counts: WordCounts, tokenizer: TokenizerFile, frequent_words: int
) -> Vocabulary:
    """Build a subword vocabulary from word counts, collecting at most one row per subword."""

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.load()
        for batch in batches:
            ids, lengths = _tokenize_words(encoder, batch["word"])
            counts = np.bincount(ids, np.repeat(batch["count"].to_numpy(), lengths))
            yield pa.record_batch(
                {"id": (seen_ids := np.flatnonzero(counts)), "n": counts[seen_ids]}
            )

    totals_df = (
        word_counts.table.mapInArrow(count_subwords, "id long, n double")
        .groupBy("id")
        .sum("n")
    )
    subword_counts = sorted(totals_df.collect(), key=lambda row: (-row[1], row[0]))
    unknown_id = len(subword_counts) + 1
    encoder = tokenizer.load()
    network_ids = np.full(encoder.size + 1, unknown_id, np.min_scalar_type(unknown_id))
    network_ids[[row[0] for row in subword_counts]] = np.arange(1, unknown_id)
    counts = np.array([*(row[1] for row in subword_counts), 1.0])
    frequent = word_counts.frequent(frequent_words)
    frequent_ids = _encode_packed_words(encoder, frequent.words, network_ids)
    return Vocabulary(tokenizer, network_ids, counts, frequent, frequent_ids)


def _encode(vocabulary: Vocabulary, texts: DataFrame) -> DataFrame:
    """Encode ``(doc_id, text, phase)`` rows and materialize them, partitioned by phase.

    Each output row has a unique ``row`` ID, packed ``ids`` and partial sums for unigram scoring.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.tokenizer.load()
        for block in slice_batches(batches, "text", BLOCK_BYTES):
            tokens = Tokens.of(block["text"])
            word_indices = vocabulary.frequent.places_of(tokens.words)
            ids = vocabulary.encode(encoder, tokens, word_indices).cast(pa.binary())
            columns = {"doc_id": block["doc_id"], "phase": block["phase"], "ids": ids}
            yield pa.record_batch(
                columns | vocabulary.frequent.partial_sums(tokens, word_indices)
            )

    schema = f"doc_id long, phase int, ids binary, {FrequentWords.SCHEMA}"
    encoded_df = texts.mapInArrow(encode_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    return materialize(encoded_df, "subword-ids", partition_by=["phase"])


def _train_phase(
    network: Network, encoded_df: DataFrame, id_dtype: np.dtype
) -> Network:
    """Run one phase of local SGD and return the averaged network.

    Tasks emit slices of weight deltas scaled by token count. Only per-slice sums are collected.
    """

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = _with_weights(network, _values(network))
        optimiser = Adam(replica.weights)
        workspace = Workspace()
        n_tokens = 0
        batch_sizes = chain(
            range(_FIRST_BATCH_TOKENS, BATCH_TOKENS, 32), repeat(BATCH_TOKENS)
        )
        for block in slice_batches(batches, "ids", BLOCK_BYTES):
            ids, offsets = _unpack_ids(block["ids"], id_dtype)
            for batch in replica.slices(
                replica.lay_out(ids, np.diff(offsets))[0], batch_sizes
            ):
                optimiser.step(replica.gradients(batch, workspace), LEARNING_RATE)
            n_tokens += len(ids)
        if n_tokens:
            deltas = (_values(replica) - _values(network)).reshape(
                -1, _WEIGHT_SLICE_SIZE
            ) * float(n_tokens)
            slice_ids = np.arange(len(deltas))
            yield pa.record_batch(
                [slice_ids, np.full(len(deltas), n_tokens), *deltas.T], names=columns
            )

    columns = ["slice", "tokens", *(f"change_{i}" for i in range(_WEIGHT_SLICE_SIZE))]
    schema = ", ".join(
        ["slice long, tokens long", *(f"{name} float" for name in columns[2:])]
    )
    sums = (
        encoded_df.mapInArrow(train_replica, schema)
        .groupBy("slice")
        .sum(*columns[1:])
        .toArrow()
    )
    if not len(sums):
        return network
    _, token_counts, *deltas = (
        column.to_numpy() for column in sums.sort_by("slice").columns
    )
    return _with_weights(
        network, _values(network) + (np.array(deltas) / token_counts).T.ravel()
    )


def _values(network: Network) -> np.ndarray:
    """Flatten all weights into a new array, padded to a multiple of the slice size."""
    flat_weights = np.concatenate(
        [weights.ravel() for weights in network.weights.values()]
    )
    return np.pad(flat_weights, (0, -len(flat_weights) % _WEIGHT_SLICE_SIZE))


def _with_weights(network: Network, flat_weights: np.ndarray) -> Network:
    chunks = np.split(
        flat_weights, np.cumsum([param.size for param in network.weights.values()])
    )
    weights = {
        name: chunk.reshape(param.shape).astype(param.dtype)
        for (name, param), chunk in zip(network.weights.items(), chunks)
    }
    return replace(network, weights=weights)


def _tokenize_words(encoder: Encoder, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokenizer IDs of all words and the number of IDs per word."""
    ids = [np.empty(0, np.int32)]
    lengths = [np.empty(0, np.int64)]
    for start in range(0, len(words), _ENCODE_BATCH_SIZE):
        batch = (
            words.slice(start, _ENCODE_BATCH_SIZE)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        batch_ids = [
            subword_ids if word else [encoder.size]
            for word, subword_ids in zip(batch, encoder.ids(batch))
        ]
        ids.append(np.fromiter(chain.from_iterable(batch_ids), np.int32))
        lengths.append(np.fromiter(map(len, batch_ids), np.int64))
    return np.concatenate(ids), np.concatenate(lengths)


def _encode_packed_words(
    encoder: Encoder, words: pa.Array, network_ids: np.ndarray
) -> pa.LargeBinaryArray:
    ids, lengths = _tokenize_words(encoder, words)
    return _pack_ids(network_ids[ids], lengths_to_offsets(lengths))


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack the IDs between each pair of consecutive offsets into one binary value."""
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _unpack_ids(packed: pa.Array, id_dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values produced by :func:`_pack_ids` into IDs and offsets."""
    packed = packed.cast(pa.large_binary())
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, packed.offset + len(packed) + 1
    )[packed.offset :]
    offsets = (byte_offsets - byte_offsets[0]) // id_dtype.itemsize
    return np.frombuffer(data, id_dtype, offsets[-1], byte_offsets[0]), offsets


def _compute_log_probabilities(
    network: Network,
    workspace: Workspace,
    ids: np.ndarray,
    offsets: np.ndarray,
    n_unseen: int,
) -> np.ndarray:
    """Return each text's natural log probability. ``n_unseen`` subwords share the last ID."""
    stream, starts = network.lay_out(ids, np.diff(offsets))
    batches = network.slices(stream, repeat(SCORING_BATCH_TOKENS))
    token_log_probs = np.concatenate(
        [network.log_probabilities(tokens, workspace) for tokens in batches]
    )
    token_log_probs[stream[starts[0] :] == network.class_starts[-1] - 1] -= math.log(
        max(1, n_unseen)
    )
    return np.add.reduceat(token_log_probs, starts - starts[0], dtype=np.float64)
