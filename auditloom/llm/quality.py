"""A quality classifier: logistic regression over hashed word n-grams, trained by FTRL-Proximal.

Words are runs of alphanumeric characters or of punctuation. N-grams are built from both spelling
and word shape (case, digits, punctuation, repetition of a preceding word). Shape features
generalise to out-of-vocabulary words.

Training uses iterative parameter mixing. Each learner runs follow-the-regularised-leader updates
over one partition of the examples, and Spark averages their updates after each epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, expr, xxhash64

from auditloom.llm import arrays
from auditloom.llm.documents import (
    bounded_sample,
    map_texts,
    sanitized_text,
    with_fields,
)
from auditloom.workspace import materialize

_BYTE_CLASSES = bytes(
    0 if byte in arrays.WHITESPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
_CHUNK_BYTES = 1 << 20
_EXAMPLES_PER_LEARNER = 8_192


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes n-grams of up to ``max_order`` words into sparse vectors of ``2 ** bits`` buckets."""

    bits: int = 18
    max_order: int = 2

    @property
    def size(self) -> int:
        """The feature vector length, including a trailing bias feature fixed at 1."""
        return (1 << self.bits) + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorise texts into CSR row offsets, bucket indices and values.

        Each value is the square root of the n-gram frequency (occurrences per word).
        """
        words = arrays.split_words(texts, _BYTE_CLASSES)
        vocab = words.spellings.view(pa.large_string())
        text_ids = arrays.parent_indices(words.text_offsets)
        hash_variants = arrays.hash_values(pc.ascii_lower(vocab))[
            words.ids
        ], _hash_word_shapes(words, text_ids)
        flat_indices = [np.arange(len(texts)) * self.size + self.size - 1]
        for word_hashes in hash_variants:
            for order in range(1, self.max_order + 1):
                positions, hashes = arrays.hash_ngrams(word_hashes, text_ids, order)
                buckets = (hashes >> (64 - self.bits)).view(np.int64)
                flat_indices.append(text_ids[positions] * self.size + buckets)
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, buckets = np.divmod(unique_indices, self.size)
        offsets = rows.searchsorted(np.arange(len(texts) + 1))
        values = np.sqrt(counts / np.maximum(words.per_text, 1)[rows])
        values[offsets[1:] - 1] = 1.0
        return offsets, buckets, values


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with per-coordinate rates ``alpha / (beta + sqrt(n))`` and elastic net.

    The state has two rows: ``z``, the adjusted gradient sums, and ``n``, the squared gradient sums.
    """

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative loss."""
        z, n = state
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, state: np.ndarray, values: np.ndarray, label: float) -> np.ndarray:
        """Return the updated state for one training example's active coordinates."""
        (z, n), weights = state, self.weights(state)
        gradient = (arrays.sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        return np.array([z + gradient - sigma * weights, new_n])


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash bucket, so its size is independent of the corpus."""

    features: HashedNgrams
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1, based only on each row's text.

        Null or empty text is scored by the bias term. Duplicate rows get the same score.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            offsets, buckets, values = self.features.of(texts)
            margins = np.add.reduceat(self.weights[buckets] * values, offsets[:-1])
            return arrays.make_struct_array(score=arrays.sigmoid(margins))

        return with_fields(docs, map_texts(score_batch, "score double", _CHUNK_BYTES))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 50_000,
    epochs: int = 4,
    features: HashedNgrams = HashedNgrams(),
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on the binary ``label`` column of ``labels``, joined to ``docs`` on ``doc_id``.

    At most ``max_examples`` labelled ids are sampled by hash. Null ids and labels are ignored,
    labels are averaged per id, and documents are deduplicated. With no training data, every text
    scores 0.5. The model does not depend on how the input is partitioned.
    """
    targets = labels.groupBy("doc_id").agg(
        avg(col(label).cast("double")).alias("label")
    )
    targets = materialize(bounded_sample(targets.dropna(), col("doc_id"), max_examples))
    n_learners = max(math.ceil(targets.count() / _EXAMPLES_PER_LEARNER), 1)
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    examples = texts.join(broadcast(targets), "doc_id")
    examples = examples.distinct().repartition(n_learners, "doc_id")
    examples = materialize(examples.sortWithinPartitions(xxhash64("doc_id", "text")))

    state = np.zeros((2, features.size))
    for _ in range(epochs):
        state = _train_epoch(examples, state, features, learner)
    return QualityModel(features, learner.weights(state))


def _train_epoch(
    examples: DataFrame, start: np.ndarray, features: HashedNgrams, learner: Ftrl
) -> np.ndarray:
    """Train one learner per partition from state ``start`` and average their updates.

    On each coordinate, learners are weighted by the squared gradients they accumulated.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start.copy()
        for batch in batches:
            for chunk in arrays.iter_chunks(batch["text"], _CHUNK_BYTES):
                offsets, buckets, values = features.of(batch["text"][chunk])
                for (begin, end), label in zip(
                    pairwise(offsets), batch["label"][chunk].to_numpy()
                ):
                    indices = buckets[begin:end]
                    state[:, indices] = learner.update(
                        state[:, indices], values[begin:end], label
                    )
        updated_buckets = np.flatnonzero(state[1] > start[1])
        z, n = (state - start)[:, updated_buckets]
        yield pa.record_batch({"bucket": updated_buckets, "z": z, "n": n})

    updates = examples.mapInArrow(
        train_partition, "bucket bigint, z double, n double"
    ).groupBy("bucket")
    averaged = updates.agg(
        expr("sum(z * n) / sum(n)"), expr("sum(n * n) / sum(n)")
    ).toArrow()
    buckets, *deltas = (column.to_numpy() for column in averaged.columns)
    state = start.copy()
    state[:, buckets] += deltas
    return state


def _hash_word_shapes(words: arrays.TokenizedTexts, text_ids: np.ndarray) -> np.ndarray:
    """Hash each word's shape, including whether it repeats either of the two preceding words."""
    vocab = words.spellings.view(pa.large_string())
    predicates = (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_title,
        pc.utf8_is_digit,
    )
    shape_flags = [
        predicate(vocab).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    shapes = np.packbits(shape_flags, axis=0)[0][words.ids].astype(np.uint64)
    for lag in (1, 2):
        is_repeat = (words.ids[lag:] == words.ids[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
        shapes[lag:] += is_repeat * np.uint64(lag)
    return (shapes + 1) * arrays.HASH_MULTIPLIER
