"""Language identification with a byte-level convolutional network.

The network embeds the bytes of a fixed-length window, applies convolution filters of several widths, max-pools
each filter's activations, and predicts the language with a softmax layer. Each text is split into consecutive
windows covering all of its bytes, and the window predictions are averaged, weighted by length.

An extra output class represents unknown languages. It is trained on windows scrambled with a substitution cipher,
which makes it possible to reject texts that merely resemble one known language more than the others.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from featureloom.llm.texts import (
    drop_null_doc_ids,
    select_ids_and_texts,
    map_texts,
    chunk_batches,
    encode_utf8,
)
from featureloom.llm.training import sample_labelled_documents, softmax
from featureloom.operators.lookup import lookup_join
from featureloom.sources.workspace import checkpoint_with_metrics

UNDETERMINED = "und"
WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
# Small enough that one batch's activations fit in the CPU cache.
WINDOWS_PER_BATCH = 32
MIN_TRAINING_WINDOW = 12
SCRAMBLED_PER_BATCH = 16
# Rejection threshold calibration: hold out every Nth text, and weight false rejections relative to false acceptances.
HELD_OUT_EVERY, COST_OF_FALSE_REJECTION = 10, 5

# Byte classes that scrambling permutes within: vowels and consonants (keeps the text pronounceable, so it is
# sampled most often); lowercase letters; printable ASCII; and all bytes above the space character.
_VOWELS_AND_CONSONANTS = (b"aeiouy", b"bcdfghjklmnpqrstvwxz")
_SCRAMBLE_BYTE_CLASSES = (
    *[_VOWELS_AND_CONSONANTS] * 3,
    (range(97, 123),),
    (range(32, 127),),
    (range(33, 256),),
)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Filters are stored as columns of one matrix; narrower filters are zero-padded to the maximum width.
_FILTER_MASK = np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)


@dataclass(frozen=True)
class ByteNetwork:
    """A trained language classifier. If `languages` is empty, every text is classified as undetermined.

    The last output is the unknown-language class. A text's familiarity is the total probability of all other
    classes, and it must reach `min_familiarity` for the text to count as being in a known language.
    """

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    min_familiarity: float = 0.0

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte patches and the filter activations, indexed by position and window."""
        padded = np.pad(windows.T, ((0, _MAX_FILTER_WIDTH - 1), (0, 0)))
        patches = sliding_window_view(padded, _MAX_FILTER_WIDTH, axis=0)
        embedded = self.embedding.take(patches, axis=0, mode="clip").reshape(
            -1, _MAX_FILTER_WIDTH * EMBEDDING_SIZE
        )
        return patches, (embedded @ self.filters).reshape(*patches.shape[:2], -1)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return the pre-softmax scores for each window."""
        batches = np.split(
            windows, range(WINDOWS_PER_BATCH, len(windows), WINDOWS_PER_BATCH)
        )
        return (
            np.concatenate([self.responses(batch)[1].max(axis=0) for batch in batches])
            @ self.output
            + self.bias
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's class probabilities, including the unknown-language class."""
        return softmax(self.logits(windows))

    def votes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probability distribution over the known languages, and its familiarity."""
        windows, offsets = _split_into_windows(texts)
        logits = self.logits(windows)
        lengths = np.count_nonzero(windows, axis=1, keepdims=True)
        known_votes, all_votes = (
            np.add.reduceat(softmax(x) * lengths, offsets)
            for x in (logits[:, :-1], logits)
        )
        return known_votes / known_votes.sum(axis=1, keepdims=True), 1 - all_votes[
            :, -1
        ] / all_votes.sum(axis=1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred`, `score` and `familiarity` for each text."""
        language, (score, familiarity) = np.full(
            len(texts), UNDETERMINED, object
        ), np.zeros((2, len(texts)))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            probs, familiarity[has_letter] = self.votes(
                encode_utf8(pc.utf8_lower(texts.filter(has_letter)))
            )
            language[has_letter] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            score[has_letter] = probs.max(axis=1)
        columns = [pa.array(language, pa.string()), score, familiarity]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "familiarity"]
        )


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into zero-padded, fixed-length windows. Also return the index of each text's first window."""
    counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES, b"\0")
        for text, count in zip(texts, counts, strict=True)
    )
    return (
        np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES),
        np.cumsum(counts) - counts,
    )


def train_language_network(
    documents: DataFrame, labels: DataFrame, per_language: int = 2000, steps: int = 800
) -> ByteNetwork:
    """Train a language classifier on `labels` (`doc_id, label`), ignoring null labels and texts with no letters.

    At most `per_language` documents are sampled per language. Executors sample only the windows needed for `steps`
    training steps, from anywhere in each text, so the data collected to the driver does not grow with text length.
    """
    sample = sample_labelled_documents(documents, labels, per_language).filter(
        col("text").rlike(r"\p{L}")
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    sample, metrics = checkpoint_with_metrics(sample, n=F.count("*"))
    held_out_flags = sample.select(
        "label", "draw", (row_number % HELD_OUT_EVERY == 0).alias("held_out")
    )
    sample = lookup_join(sample, held_out_flags, ("label", "draw"))

    sample_windows = partial(
        training_windows,
        per_text=ceil(steps * WINDOWS_PER_BATCH / max(metrics["n"], 1)),
    )
    examples = (
        sample.filter("NOT held_out")
        .mapInArrow(sample_windows, "label string, window binary")
        .toArrow()
    )
    examples = examples.sort_by([("window", "ascending"), ("label", "ascending")])
    languages, labels = np.unique(examples["label"].to_pylist(), return_inverse=True)

    rng = np.random.default_rng(0)
    network = ByteNetwork(
        tuple(languages.tolist()),
        embedding=rng.normal(0, 0.5, (256, EMBEDDING_SIZE)).astype(np.float32),
        filters=rng.normal(0, 0.2, _FILTER_MASK.shape).astype(np.float32)
        * _FILTER_MASK,
        output=np.zeros((_FILTER_MASK.shape[1], len(languages) + 1), np.float32),
        bias=np.zeros(len(languages) + 1, np.float32),
    )
    if not network.languages:
        return network
    windows = np.frombuffer(b"".join(examples["window"].to_pylist()), np.uint8).reshape(
        -1, WINDOW_BYTES
    )
    _fit(network, windows, labels, steps, rng)
    return replace(
        network,
        min_familiarity=_calibrate_rejection_threshold(
            network, sample.filter("held_out")
        ),
    )


def training_windows(
    batches: Iterator[pa.RecordBatch], per_text: int
) -> Iterator[pa.RecordBatch]:
    """Yield `label, window` rows from random offsets in each text. Lengths vary so the model also learns short texts."""
    for batch in chunk_batches(batches, "text"):
        windows = []
        for text in encode_utf8(pc.utf8_lower(batch["text"])):
            rng = np.random.default_rng(crc32(text))
            lengths = rng.integers(MIN_TRAINING_WINDOW, WINDOW_BYTES * 1.25, per_text)
            lengths = np.minimum(lengths, min(len(text), WINDOW_BYTES))
            spans = zip(rng.integers(len(text) - lengths + 1), lengths, strict=True)
            windows += [
                text[start : start + length].ljust(WINDOW_BYTES, b"\0")
                for start, length in spans
            ]
        labels = (
            batch["label"]
            .cast(pa.string())
            .take(np.arange(len(batch)).repeat(per_text))
        )
        yield pa.record_batch(
            {"label": labels, "window": pa.array(windows, pa.binary())}
        )


def _scramble_bytes(text: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply a random substitution cipher within byte classes to simulate another language, script or encoding."""
    cipher = np.arange(256, dtype=np.uint8)
    for byte_class in _SCRAMBLE_BYTE_CLASSES[rng.integers(len(_SCRAMBLE_BYTE_CLASSES))]:
        cipher[list(byte_class)] = rng.permutation(list(byte_class))
    return cipher[text]


def _calibrate_rejection_threshold(network: ByteNetwork, held_out: DataFrame) -> float:
    """Return the familiarity threshold that best separates held-out texts from scrambled copies (median on ties).

    The threshold stays well below 0.5 because out-of-domain texts have lower familiarity, even in a known language.
    """

    def scramble_text(text: bytes) -> bytes:
        return _scramble_bytes(
            np.frombuffer(text, np.uint8), np.random.default_rng(crc32(text))
        ).tobytes()

    def score_familiarity(texts: pa.Array) -> pa.Array:
        original = encode_utf8(pc.utf8_lower(texts))
        scrambled = list(map(scramble_text, original))
        return pa.StructArray.from_arrays(
            [network.votes(batch)[1] for batch in (original, scrambled)],
            ["plain", "foreign"],
        )

    scored = held_out.select(
        map_texts(score_familiarity, "plain double, foreign double").alias("of")
    )
    scores = scored.select("of.*").toArrow()
    thresholds = np.linspace(0.05, 0.3, 6)[:, None]
    false_rejects = scores["plain"].to_numpy() < thresholds
    false_accepts = scores["foreign"].to_numpy() >= thresholds
    costs = COST_OF_FALSE_REJECTION * false_rejects.sum(axis=1) + false_accepts.sum(
        axis=1
    )
    return float(np.median(thresholds[costs == costs.min()]))


def _fit(
    network: ByteNetwork,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the network in place using Adam with linear learning rate decay."""
    params = (network.embedding, network.filters, network.output, network.bias)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    unknown_labels = np.full(SCRAMBLED_PER_BATCH, len(network.languages))
    for step, indices in enumerate(
        np.resize(rng.permutation(len(windows)), (steps, WINDOWS_PER_BATCH)), 1
    ):
        scrambled = [
            _scramble_bytes(window, rng)
            for window in windows[indices[:SCRAMBLED_PER_BATCH]]
        ]
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        grads = compute_gradients(
            network,
            np.vstack([windows[indices], scrambled]),
            np.append(labels[indices], unknown_labels),
        )
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def compute_gradients(
    network: ByteNetwork, windows: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the mean cross-entropy gradients with respect to the embedding, filters, output weights and bias."""
    patches, activations = network.responses(windows)
    pooled = activations.max(axis=0)
    rows = np.arange(len(windows))
    grad_logits = softmax(pooled @ network.output + network.bias)
    grad_logits[rows, labels] -= 1
    grad_logits /= len(windows)
    grad_pooled = grad_logits @ network.output.T

    max_patches = patches[activations.argmax(axis=0), rows[:, None]]
    embedded = network.embedding[max_patches].reshape(*pooled.shape, -1)
    grad_filters = np.einsum("wfi,wf->if", embedded, grad_pooled) * _FILTER_MASK
    grad_bytes = (grad_pooled[:, :, None] * network.filters.T).reshape(
        -1, EMBEDDING_SIZE
    )
    grad_embedding = np.column_stack(
        [np.bincount(max_patches.ravel(), grad, 256) for grad in grad_bytes.T]
    )
    return grad_embedding, grad_filters, pooled.T @ grad_logits, grad_logits.sum(axis=0)


def _prediction_column(network: ByteNetwork) -> Column:
    return map_texts(
        network.predict, "lang_pred string, score double, familiarity double"
    ).alias("prediction")


def identify_languages(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return `doc_id, lang_pred, score` for each row, including duplicates. `score` is the language's probability.

    Null texts and texts with no letters get `und` with score 0. Every other text, regardless of length, is assigned
    a known language, with ties broken alphabetically. Empty input returns an empty result.
    """
    predictions = select_ids_and_texts(documents).select(
        "doc_id", _prediction_column(network)
    )
    return predictions.select("doc_id", "prediction.lang_pred", "prediction.score")


def keep_languages(
    documents: DataFrame,
    network: ByteNetwork,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
    min_familiarity: float | None = None,
) -> DataFrame:
    """Return the rows, unchanged, classified as one of `languages` (default: all known) with at least `min_score`.

    Texts below `min_familiarity` (default: the network's threshold) are treated as an unknown language and dropped.
    """
    is_target = col("prediction.lang_pred").isin(
        list(network.languages if languages is None else languages)
    )
    is_known = col("prediction.familiarity") >= (
        network.min_familiarity if min_familiarity is None else min_familiarity
    )
    predictions = drop_null_doc_ids(documents).select(
        struct("*").alias("row"), _prediction_column(network)
    )
    return predictions.filter(
        is_target & is_known & (col("prediction.score") >= min_score)
    ).select("row.*")
