"""Score document quality with logistic regression on hashed word n-grams.

The weights are learned online with FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013), whose L1 penalty
keeps most of them at zero. Each document is an L2-normalised sparse vector, so scoring takes a single dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from featureloom.functions.columns import total
from featureloom.llm.texts import select_ids_and_texts, mix64, map_texts, encode_utf8
from featureloom.llm.training import sample_labelled_documents, sigmoid
from featureloom.sources.workspace import checkpoint, checkpoint_with_metrics

VALUES_PER_PORTION = 1 << 19

# Preserve case and treat punctuation runs and newlines as tokens, since they are strong signals of low-quality text.
_WORD = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+|\n")
_BEGIN = b" begin"
_END = b" end"
_AGAIN = b" again"


def _word_hashes(text: bytes) -> np.ndarray:
    """Hash each token. One equal to those two and four back becomes `_AGAIN`, so all repetition shares features."""
    hashes = np.fromiter(map(crc32, [_BEGIN, *_WORD.findall(text), _END]), np.uint64)
    hashes[4:][(hashes[4:] == hashes[2:-2]) & (hashes[4:] == hashes[:-4])] = crc32(
        _AGAIN
    )
    return hashes


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps word n-grams of length 1 to `longest` into `2 ** bits` slots."""

    longest: int = 2
    bits: int = 20

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return feature vectors as CSR offsets, slots and values. The begin and end tokens ensure no row is empty."""
        words = [_word_hashes(text) for text in encode_utf8(texts)]
        rows = np.repeat(
            np.arange(len(texts), dtype=np.uint64) << np.uint64(self.bits),
            [len(doc) for doc in words],
        )
        words = np.concatenate(words)
        ngrams = np.zeros(len(words) + 1, np.uint64)
        keys = []
        for shift in range(self.longest):
            ngrams = mix64(ngrams[:-1] + words[shift:])
            within_text = rows[shift:] == rows[: len(ngrams)]
            keys.append(
                (rows[shift:] | ngrams >> np.uint64(64 - self.bits))[within_text]
            )
        keys, counts = np.unique(
            np.concatenate(keys).view(np.int64), return_counts=True
        )
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << self.bits)
        norms = np.sqrt(np.add.reduceat(counts**2, offsets[:-1]))
        values = counts / np.repeat(norms, np.diff(offsets))
        return (
            offsets.astype(np.int32),
            (keys % 2**self.bits).astype(np.int32),
            values.astype(np.float32),
        )

    def as_columns(self, texts: pa.Array) -> pa.StructArray:
        """Return the feature vectors as a struct array of `slots` and `values` lists."""
        offsets, *arrays = self.vectors(texts)
        columns = [pa.ListArray.from_arrays(offsets, array) for array in arrays]
        return pa.StructArray.from_arrays(columns, ["slots", "values"])


@dataclass(frozen=True)
class QualityModel:
    """Sparse logistic regression model that stores only the non-zero weights and their slots."""

    features: HashedNgrams
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each text."""
        weights = np.zeros(2**self.features.bits, np.float32)
        weights[self.slots] = self.weights
        offsets, slots, values = self.features.vectors(texts)
        return pa.array(
            sigmoid(
                np.add.reduceat(weights[slots] * values, offsets[:-1], dtype=float)
                + self.bias
            )
        )


class FollowTheRegularisedLeader:
    """Logistic regression with per-coordinate learning rates. Weights are computed lazily from two accumulators."""

    def __init__(
        self,
        n_slots: int,
        alpha: float = 4,
        beta: float = 0.2,
        l1: float = 0.02,
        l2: float = 0.002,
    ) -> None:
        self.alpha = alpha
        self.beta = beta
        self.l1 = l1
        self.l2 = l2
        self.pull, self.squares = np.zeros((2, n_slots))

    def weights(self, slots: np.ndarray | slice) -> np.ndarray:
        """Return the weights that minimise the cumulative loss plus the regularisation terms."""
        z = self.pull[slots]
        denominator = (self.beta + np.sqrt(self.squares[slots])) / self.alpha + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator

    def learn(
        self,
        slots: np.ndarray,
        values: np.ndarray,
        label: int,
        sample_weight: float = 1.0,
    ) -> None:
        """Update the model with one training example. `slots` must not contain duplicates."""
        weights = self.weights(slots)
        sq_grad_sum = self.squares[slots]
        gradient = sample_weight * (sigmoid(weights @ values) - label) * values
        self.squares[slots] = new_sq_grad_sum = sq_grad_sum + gradient**2
        self.pull[slots] += (
            gradient
            - (np.sqrt(new_sq_grad_sum) - np.sqrt(sq_grad_sum)) / self.alpha * weights
        )


DEFAULT_FEATURES = HashedNgrams()


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_per_label: int = 4000,
    epochs: int = 4,
    features: HashedNgrams = DEFAULT_FEATURES,
) -> QualityModel:
    """Train a quality classifier on at most `max_per_label` untruncated texts per label.

    `labels` has columns `doc_id, label`, where `label` is 0, 1 or null for unknown. Rows are weighted to preserve the
    original class distribution. With no labelled rows, every score is 0.5. Updates are sequential, so the
    checkpointed sample is streamed to the driver one partition at a time.
    """
    vectors = map_texts(
        features.as_columns, "slots array<int>, values array<float>"
    ).alias("vector")
    sample = sample_labelled_documents(documents, labels, max_per_label).select(
        "draw", "label", "weight", vectors
    )
    sample, metrics = checkpoint_with_metrics(
        sample, size=total(size("vector.slots")), heaviest=F.max("weight")
    )
    partitioned = sample.repartitionByRange(
        metrics["size"] // VALUES_PER_PORTION + 1, "draw"
    )
    batches_df = checkpoint(
        partitioned.sortWithinPartitions("draw", "label").mapInArrow(
            _serialise_batches, "rows binary"
        )
    )

    bias_slot = 2**features.bits
    learner = FollowTheRegularisedLeader(bias_slot + 1)
    for _ in range(epochs):
        for slots, values, label, weight in _iter_examples(batches_df):
            learner.learn(
                np.append(slots, bias_slot),
                np.append(values, 1.0),
                label,
                weight / metrics["heaviest"],
            )
    weights = learner.weights(slice(None))
    nonzero_slots = np.flatnonzero(weights[:bias_slot])
    return QualityModel(
        features, nonzero_slots, weights[nonzero_slots], float(weights[bias_slot])
    )


def _serialise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write(batch)
        yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _iter_examples(
    batches_df: DataFrame,
) -> Iterator[tuple[np.ndarray, np.ndarray, int, float]]:
    for (serialised,) in batches_df.toLocalIterator():
        table = pa.ipc.open_stream(serialised).read_all()
        for vector, label, weight in zip(
            table["vector"], table["label"], table["weight"], strict=True
        ):
            yield vector["slots"].values.to_numpy(), vector[
                "values"
            ].values.to_numpy(), label.as_py(), weight.as_py()


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id, score` for each row, including duplicates, with scores from 0 to 1.

    Texts are never truncated, and null texts are scored as empty strings. Empty input gives empty output.
    """
    return select_ids_and_texts(documents).select(
        "doc_id", map_texts(model.scores, "double").alias("score")
    )
