"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Each text is a sparse vector with four feature blocks: unigrams, bigrams, word shapes and n-gram
repetition. Training follows McMahan et al., "Ad Click Prediction" (2013), running on shards in
parallel and averaging their states after each epoch. The weights have a fixed size and are
serialized with the tasks, so scoring is one sparse dot product per text and needs no shuffle.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from lanegauge.cluster import scratch_tables
from lanegauge.llm import ragged
from lanegauge.llm.batches import map_text, slice_by_bytes
from lanegauge.llm.words import (
    Words,
    hash_windows,
    splitmix64_finalize,
    split_words,
    window_starts,
)

_NGRAM_SIZES = (1, 2)
_NGRAM_HASH_BITS = 17
_SHAPE_HASH_BITS = 14
_REPETITION_NGRAM_SIZES = (1, 2, 5)
_REPETITION_THRESHOLDS = np.linspace(0.1, 0.9, 9)
_NUM_DENSE_FEATURES = 1 + len(_REPETITION_NGRAM_SIZES) * len(_REPETITION_THRESHOLDS)
NUM_FEATURES = (
    (len(_NGRAM_SIZES) << _NGRAM_HASH_BITS)
    + (1 << _SHAPE_HASH_BITS)
    + _NUM_DENSE_FEATURES
)

# Word shapes map A-Z to "A", digits to "0", and a-z and non-ASCII bytes to "a".
_BYTE_SHAPES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(0x80, 0x100)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 0x80),
    ),
    np.uint8,
)


class SparseRows(NamedTuple):
    """A sparse matrix in COO format, with one row per text and one column per feature."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FtrlRules:
    """FTRL hyperparameters: learning-rate schedule, regularisation and sharding."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.1
    epochs: int = 4
    shard_examples: int = 2_500

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from linear terms ``z`` and summed squared gradients ``n``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` (rows ``z`` and ``n``) in place with one training example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        sigma = (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha
        state[:, features] = z + gradient - sigma * weights, updated_n


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature."""

    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text has label 1, based only on its full content.

        Null texts and texts with no words are scored by the bias term alone. Identical texts get
        identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, features, values = featurize(texts)
            margins = np.bincount(rows, self.weights[features] * values, len(texts))
            return pa.array(_sigmoid(margins))

        return map_text(text, score_batch, "double")


def train_quality_model(
    examples: DataFrame, rules: FtrlRules = FtrlRules()
) -> QualityModel:
    """Fit a model to the output of :func:`lanegauge.llm.labels.build_training_examples`.

    That function handles nulls, duplicates and extra columns. Shard assignment and the order within
    each shard are derived from id hashes, so the result is independent of partitioning and retries.
    With no examples, the model scores every text 0.5.
    """
    state = np.zeros((2, NUM_FEATURES))
    with scratch_tables(examples.sparkSession) as store:
        training_data = store(examples.select("doc_id", "text", "label"))
        num_shards = -(-training_data.count() // rules.shard_examples)
        for epoch in range(rules.epochs if num_shards else 0):
            sharded = training_data.withColumn(
                "shard", pmod(F.hash("doc_id"), lit(num_shards))
            )
            shuffled = sharded.repartition(num_shards, "shard").sortWithinPartitions(
                xxhash64(lit(epoch), "doc_id")
            )
            state = _train_epoch(shuffled, state, rules)
    return QualityModel(rules.weights(*state).astype(np.float32))


def featurize(texts: pa.Array) -> SparseRows:
    """Extract sparse features. Each hashed block has unit L2 norm regardless of text length."""
    words = split_words(texts)
    hashes, ngrams = words.hashes(), {}
    for width in {*_NGRAM_SIZES, *_REPETITION_NGRAM_SIZES}:
        starts = window_starts(words.offsets, width)
        ngrams[width] = words.owners[starts], hash_windows(hashes, starts, width)

    ngram_inputs = [(*ngrams[width], _NGRAM_HASH_BITS) for width in _NGRAM_SIZES]
    blocks, feature_offset = [], 0
    for row_ids, term_hashes, bits in [
        *ngram_inputs,
        (words.owners, _hash_word_shapes(words), _SHAPE_HASH_BITS),
    ]:
        rows, buckets, counts = _count_buckets(row_ids, term_hashes, bits)
        frequencies = counts / np.bincount(row_ids)[rows]
        blocks.append((rows, feature_offset + buckets, np.sqrt(frequencies)))
        feature_offset += 1 << bits

    repetition_ratios = [
        _repetition_ratio(*ngrams[width], len(texts))
        for width in _REPETITION_NGRAM_SIZES
    ]
    indicators = [
        ratio[:, None] >= _REPETITION_THRESHOLDS for ratio in repetition_ratios
    ]
    rows, columns = np.nonzero(
        np.column_stack([np.ones(len(texts), bool), *indicators])
    )
    blocks.append((rows, feature_offset + columns, np.ones(len(rows))))
    return SparseRows(*map(np.concatenate, zip(*blocks, strict=True)))


def _train_epoch(
    examples: DataFrame, initial_state: np.ndarray, rules: FtrlRules
) -> np.ndarray:
    """Train each shard for one epoch from the same initial state and average the results."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {}
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            rows, features, values = featurize(chunk["text"])
            order = np.argsort(rows, kind="stable")
            row_ranges = pairwise(ragged.lengths_to_offsets(np.bincount(rows)))
            shards = chunk["shard"].to_pylist()
            labels = chunk["label"].to_pylist()
            for shard, label, (start, end) in zip(
                shards, labels, row_ranges, strict=True
            ):
                if shard not in states:
                    states[shard] = initial_state.copy()
                indices = order[start:end]
                rules.learn(states[shard], features[indices], values[indices], label)
        for shard, state in states.items():
            yield pa.record_batch(
                {"shard": [shard], "state": [state.astype(np.float32).tobytes()]}
            )

    shard_results = sorted(
        examples.mapInArrow(train_partition, "shard long, state binary").collect()
    )
    states = [
        np.frombuffer(state, np.float32).reshape(initial_state.shape)
        for _, state in shard_results
    ]
    return np.mean(states, axis=0, dtype=np.float64)


def _count_buckets(
    row_ids: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, bucket index and count of every non-empty hash bucket."""
    keys = np.sort(row_ids << bits | (hashes >> (64 - bits)).view(np.int64))
    run_starts = np.flatnonzero(ragged.is_run_start(keys))
    return (
        keys[run_starts] >> bits,
        keys[run_starts] & ((1 << bits) - 1),
        np.diff(run_starts, append=len(keys)),
    )


def _repetition_ratio(
    row_ids: np.ndarray, hashes: np.ndarray, num_texts: int
) -> np.ndarray:
    rows, _, counts = _count_buckets(row_ids, hashes, bits=40)
    return np.bincount(rows, counts - 1, num_texts) / np.maximum(
        np.bincount(rows, counts, num_texts), 1
    )


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash the character classes of each word's first two and last two bytes."""
    first, last = words.starts, words.ends - 1
    shapes = np.zeros(len(first), np.uint64)
    for position in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | _BYTE_SHAPES[words.data[position]]
    return splitmix64_finalize(shapes)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
