"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Features are n-grams of words and word shapes (`Aa,` for `Well,`); shapes help the model generalise
to unseen words. Training uses FTRL-Proximal (McMahan et al., 2013) with iterative parameter
mixing: in each epoch, every task runs online updates over its own partition, and Spark averages
the resulting states.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnotnull, xxhash64
from xxhash import xxh64_intdigest

from tillscope.errors import require_columns
from tillscope.llm.batches import (
    WordCache,
    apply_batch_udf,
    ngram_hashes,
    parent_indices,
    iter_slices,
    split_words,
)
from tillscope.llm.documents import sanitize_text
from tillscope.sources.scratch import materialize
from tillscope.sources.tables import create_literal_table, require_path

# Word shape symbol for a run of uppercase letters, other letters or digits, by Unicode category.
_SHAPE_MARKS = {"Lu": "A", "Ll": "a", "Lo": "a", "Mn": "a", "Mc": "a", "Nd": "0"}
# Sentinel shape hash for a word that repeats the previous word.
_ECHO = 0
_INTERCEPT = 0
_EXAMPLES_PER_TASK = 2_500
# Number of blocks the optimiser state is split into; each block is averaged by one task.
_BLOCKS = 64

SparseRows = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class HashedNgrams:
    """N-grams of up to `longest` words or word shapes, hashed into `2**bits` features."""

    longest: int = 2
    bits: int = 18

    def vectoriser(self) -> Callable[[pa.Array], SparseRows]:
        """Return a function that maps texts to sparse vectors as (indices, values, offsets).

        Each value is sqrt(n-gram count / word count), which normalises for text length.
        """
        return partial(self._vectors, WordCache(_word_and_shape_hashes, "Q"))

    def _vectors(self, cache: WordCache, texts: pa.Array) -> SparseRows:
        words, offsets = split_words(texts)
        word_hashes, shape_hashes = cache(words, offsets)[0].reshape(-1, 2).T.copy()
        shape_hashes[1:][
            (np.diff(word_hashes) == 0) & (np.diff(parent_indices(offsets)) == 0)
        ] = _ECHO
        keys = [np.arange(len(texts)) << self.bits | _INTERCEPT]
        for hashes in (word_hashes, shape_hashes):
            for ngram_size in range(1, self.longest + 1):
                ngrams, ngram_offsets = ngram_hashes(hashes, offsets, ngram_size)
                buckets = np.maximum(
                    (ngrams >> (64 - self.bits)).view(np.int64), _INTERCEPT + 1
                )
                keys.append(parent_indices(ngram_offsets) << self.bits | buckets)
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_indices = keys >> self.bits
        features = keys & ((1 << self.bits) - 1)
        values = np.sqrt(counts / np.maximum(np.diff(offsets), 1)[text_indices])
        values[features == _INTERCEPT] = 1.0
        return (
            features,
            values,
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        )


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: L1/L2 penalties and the learning rate schedule.

    The learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    alpha: float = 0.5
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from adjusted gradient sums `z` and squared gradient sums `n`."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def step(
        self, z: np.ndarray, n: np.ndarray, values: np.ndarray, label: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the updated `z` and `n` for the features of one training example."""
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradient * gradient
        return (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Trained model with one weight per hashed feature; its size depends only on `features.bits`."""

    features: HashedNgrams
    weights: np.ndarray


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1, computed from the text alone without a shuffle.

    Null or blank texts are scored with the intercept only. Identical texts get identical scores.
    Texts are never truncated, empty input gives empty output, and an existing `score` is replaced.
    """
    require_columns(docs, ["text"], "documents")
    return docs.withColumn(
        "score",
        apply_batch_udf(partial(_make_scorer, model), "double", sanitize_text()),
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    epochs: int = 4,
    features: HashedNgrams = HashedNgrams(),
    learner: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Fit a model to the documents listed in `labels` (`doc_id`, `label` between 0 and 1).

    Samples at most `max_examples` labelled documents by id hash. Null ids and null labels are
    ignored. Examples are deduplicated by id, using the mean label and the first text in sort
    order. With no training examples, the model scores every text 0.5.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    require_columns(labels, ["doc_id", "label"], "labels")
    sampled_labels = materialize(
        labels.filter(isnotnull("doc_id") & col("label").cast("double").between(0, 1))
        .groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    n_examples = sampled_labels.count()
    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(sanitize_text()).alias("text"))
        .repartition(max(math.ceil(n_examples / _EXAMPLES_PER_TASK), 1), "doc_id")
        .sortWithinPartitions(xxhash64("doc_id"))
        .select("text", "label")
    )
    state = np.zeros((2, 1 << features.bits))
    for _ in range(epochs if n_examples else 0):
        train_partition = partial(_learn, features, learner, state)
        updates = (
            examples.mapInArrow(train_partition, "block long, change array<float>")
            .groupBy("block")
            .applyInArrow(_sum_state_updates, "block long, change array<double>")
        )
        delta = pc.list_flatten(updates.toArrow().sort_by("block")["change"]).to_numpy()
        state = state + delta.reshape(state.shape) / n_examples
    return QualityModel(features, learner.weights(*state).astype(np.float32))


def save_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write a model to a new path as a single-row Parquet table."""
    row = (model.features.longest, model.features.bits, model.weights)
    create_literal_table(
        spark, [row], "longest int, bits int, weights array<float>"
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by `save_model`."""
    require_path(spark, path, "quality model")
    max_ngram_size, bits, weights = spark.read.parquet(path).first()
    return QualityModel(
        HashedNgrams(max_ngram_size, bits), np.array(weights, np.float32)
    )


def _make_scorer(model: QualityModel) -> Callable[[pa.Array], pa.Array]:
    vectorise = model.features.vectoriser()

    def score_batch(texts: pa.Array) -> pa.Array:
        features, values, offsets = vectorise(texts)
        return pa.array(
            _sigmoid(np.add.reduceat(model.weights[features] * values, offsets[:-1]))
        )

    return score_batch


def _learn(
    features: HashedNgrams,
    learner: FtrlConfig,
    shared: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition for an epoch and yield the state delta, weighted by example count."""
    vectorise = features.vectoriser()
    state = shared.copy()
    n_examples = 0
    z, n = state
    for batch in batches:
        n_examples += len(batch)
        for row_slice in iter_slices(batch["text"]):
            indices, values, offsets = vectorise(batch["text"][row_slice])
            for start, stop, label in zip(
                offsets, offsets[1:], batch["label"][row_slice].to_numpy()
            ):
                idx = indices[start:stop]
                z[idx], n[idx] = learner.step(z[idx], n[idx], values[start:stop], label)
    delta = (n_examples * (state - shared)).astype(np.float32).reshape(_BLOCKS, -1)
    yield pa.record_batch({"block": np.arange(_BLOCKS), "change": list(delta)})


def _sum_state_updates(changes: pa.Table) -> pa.Table:
    """Sum the deltas from all tasks for one block of the optimiser state."""
    values = pc.list_flatten(changes["change"]).to_numpy().reshape(len(changes), -1)
    total = values.sum(axis=0, dtype=np.float64)
    return pa.table({"block": changes["block"][:1], "change": [total]})


def _word_and_shape_hashes(words: list[str]) -> list[tuple[int, int]]:
    return [
        (xxh64_intdigest(word.encode()), xxh64_intdigest(_word_shape(word), 1))
        for word in words
    ]


def _word_shape(word: str) -> bytes:
    if word.isalpha() and word.islower():
        return b"a"
    shape = "".join([_SHAPE_MARKS.get(category(char), char) for char in word])
    return re.sub("(?<=A)A+|(?<=a)a+|(?<=0)0+", "", shape).encode()


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
