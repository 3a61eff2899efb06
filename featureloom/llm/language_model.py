"""Score texts with a hidden Markov language model and an add-one smoothed unigram baseline.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Each word that meets the
minimum count has its own emission row. The rest share the row `RARE_CODE`, whose probability is split among them
using their exact counts. Emission rows for a bounded number of the most frequent words are broadcast to tasks. The
remaining rows, none of which can be a hot key, stay in a DataFrame and are joined to the texts that need them.

Baum-Welch runs over all training texts: each task accumulates expected counts, and Spark sums them by row. A task
updates a single count matrix in place, since every executor core holds such a matrix outside the JVM heap.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from featureloom.functions.columns import total
from featureloom.llm.joins import matches
from featureloom.llm.markov import HiddenMarkovModel
from featureloom.llm.texts import drop_null_doc_ids, mix64, chunk_batches, text_or_empty
from featureloom.llm.vectors import as_matrix
from featureloom.operators.lookup import Lookup
from featureloom.sources.workspace import checkpoint, checkpoint_with_metrics, stage

END_TOKEN = " "
RARE_CODE = 0
CODE_TYPE = np.dtype("<i4")
TEXT_BYTES_AT_ONCE = 3 << 20
CODE_BYTES_AT_ONCE = 10 << 20
# Each task emits counts for every model row, so it should read many more tokens than there are rows.
TOKENS_PER_ROW = 40
ROWS_PER_BLOCK, BLOCKS_AT_ONCE = 512, 64

_JOINED_EMISSIONS_SCHEMA = "array<struct<place:int,row:long,emission:array<float>>>"


def score_texts(
    documents: DataFrame,
    learn_from: Column,
    n_states: int = 8,
    iterations: int = 5,
    min_count: int = 8,
    n_frequent: int = 1 << 20,
) -> DataFrame:
    """Train on the rows where `learn_from` is true, and score every row.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total training tokens),
    `base_score` (add-one unigram log10 probability) and `score` (HMM log10 probability). Words with at least
    `min_count` training occurrences get their own emission row. `n_frequent` caps the number of broadcast words and
    affects performance only. Each text is processed as one sequence regardless of length, and a null or empty text
    consists of just the end token. Duplicate rows are each counted and scored. Both scores are 0 if there are no
    training rows, and empty input returns an empty DataFrame.
    """
    if min(n_states, min_count) < 1 or n_frequent < 0:
        raise ValueError(
            "n_states and min_count must be positive, and n_frequent must not be negative"
        )
    texts = drop_null_doc_ids(documents).select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        learn_from.eqNullSafe(True).alias("learn"),
    )
    vocabulary = Vocabulary.of(texts.select("text", "learn"), min_count, n_frequent)
    encoded = texts.mapInArrow(
        partial(_encode, frequent=vocabulary.frequent["word"].combine_chunks()),
        "doc_id long, learn boolean, codes binary, other_words array<string>",
    )
    encoded = stage(
        encoded.withColumn("number", monotonically_increasing_id()), "codes"
    )
    uncoded = encoded.select("number", posexplode("other_words").alias("place", "word"))
    uncoded = uncoded.join(vocabulary.counts.filter("n > 0"), "word")
    positions = (
        checkpoint(uncoded.filter("has_row").select("number", "place", "row"))
        if vocabulary.n_joined
        else None
    )

    training = encoded.filter("learn").select("number", "codes")
    model = _Model.initial(vocabulary, n_states, positions)
    for _ in range(iterations):
        model = model.improved(training)

    scores = model.with_joined_rows(
        encoded.select("doc_id", "number", "codes")
    ).mapInArrow(
        partial(
            _score,
            model=model.carried,
            counts=np.append(0, vocabulary.frequent["n"].to_numpy()),
        ),
        "doc_id long, number long, n_tokens long, n_rare long, known long, log_counts double, model double",
    )
    log_count = F.log10(col("n") + 1)
    corrections = uncoded.groupBy("number").agg(
        count("*").alias("more_known"),
        count_if("has_row").alias("fewer_rare"),
        F.sum(log_count).alias("more_log_counts"),
        total(when(~col("has_row"), log_count)).alias("more_model"),
    )
    scores = Lookup.of(corrections, "number", row_level=True).attach(scores).fillna(0)
    return scores.select(
        "doc_id",
        "n_tokens",
        expr("known + more_known AS n_known"),
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (
            expr("log_counts + more_log_counts")
            - col("n_tokens") * log10(vocabulary.mass)
        ).alias("base_score"),
        (
            expr("model + more_model")
            - expr("n_rare - fewer_rare") * log10(vocabulary.rare_mass)
        ).alias("score"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Each `word` with its training count `n`, a `has_row` flag and a negative emission `row` ID.

    The `frequent` words are also collected to the driver. A word's code is its 1-based index in that table, or 0 if
    absent. Words with an emission row sort first, so their code is also their row in the broadcast emission matrix.
    """

    counts: DataFrame
    frequent: pa.Table
    least_seen: float
    n_tokens: int
    n_words: int
    n_rare_tokens: int
    n_rows: int

    @classmethod
    def of(cls, texts: DataFrame, min_count: int, n_frequent: int) -> Vocabulary:
        """Build the vocabulary. Frequent words are selected by their count over all texts, not just training texts."""
        partial_counts = texts.mapInArrow(
            _count_words, "word string, n long, seen long"
        )
        counts = partial_counts.groupBy("word").agg(
            F.sum("n").alias("n"), F.sum("seen").alias("seen")
        )
        row_columns = {
            "has_row": col("n") >= min_count,
            "row": -1 - monotonically_increasing_id(),
        }
        counts = stage(counts.withColumns(row_columns), "vocabulary")

        n_cumulative, cutoff = 0, float("inf")
        # Safe to collect: N tokens yield fewer than sqrt(2 N) distinct counts.
        for frequency, n_words in sorted(
            counts.groupBy("seen").count().collect(), reverse=True
        ):
            if (
                n_cumulative := n_cumulative + n_words
            ) <= n_frequent and frequency >= min_count:
                cutoff = frequency
        frequent = (
            counts.filter(col("seen") >= cutoff)
            .select("word", "n", "has_row", _word_hash())
            .toArrow()
        )
        stats = (
            total("n"),
            count_if(col("n") > 0),
            total(expr("if(has_row, 0, n)")),
            count_if("has_row") + 1,
        )
        sorted_frequent = frequent.sort_by([("n", "descending"), ("word", "ascending")])
        return cls(counts, sorted_frequent, cutoff, *counts.agg(*stats).first())

    @property
    def carried(self) -> pa.Table:
        """The frequent words that have their own emission row, which is broadcast."""
        return self.frequent.filter(self.frequent["has_row"])

    @property
    def joined(self) -> DataFrame:
        """The words whose emission rows are joined rather than broadcast."""
        return self.counts.filter(col("has_row") & (col("seen") < self.least_seen))

    @property
    def n_joined(self) -> int:
        """The number of `joined` words."""
        return self.n_rows - 1 - len(self.carried)

    @property
    def mass(self) -> int:
        """The sum of all add-one smoothed counts, plus 1 for unseen words."""
        return self.n_tokens + self.n_words + 1

    @property
    def rare_mass(self) -> int:
        """The part of `mass` that belongs to words without their own emission row."""
        return self.n_rare_tokens + self.n_words - (self.n_rows - 1) + 1


def _word_hash() -> Column:
    return xxhash64("word").alias("hash")


@dataclass(frozen=True)
class _Model:
    """A broadcast HMM (`carried`), plus the `row, emission` table and text positions (`places`) of any joined words."""

    vocabulary: Vocabulary
    places: DataFrame | None
    states: tuple[str, ...]
    carried: HiddenMarkovModel | None = None
    joined: DataFrame | None = None

    @classmethod
    def initial(
        cls, vocab: Vocabulary, n_states: int, positions: DataFrame | None
    ) -> _Model:
        """Initialise with perturbed unigrams and sticky transitions, which quickly separate languages and topics."""
        model = cls(
            vocab,
            positions,
            states := tuple(f"state_{state}" for state in range(n_states)),
        )

        def perturb_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = _perturb_counts(
                    batch["n"].to_numpy(), batch["hash"].to_numpy(), n_states
                )
                yield _counts_to_batch(batch["row"], counts, states)

        emissions = _perturb_counts(
            model._unigram_counts(),
            np.append(0, vocab.carried["hash"].to_numpy()),
            n_states,
        )
        joined = vocab.joined.select("row", "n", _word_hash()).mapInArrow(
            perturb_batches, model._schema
        )
        return model._normalised(
            np.ones(n_states), 1 + 9 * n_states * np.eye(n_states), emissions, joined
        )

    def improved(self, sequences: DataFrame) -> _Model:
        """Run one Baum-Welch iteration, smoothing with the unigram distribution so no word has zero probability."""
        n_states = len(self.states)
        n_broadcast = len(self.carried.emissions)
        vocab = self.vocabulary
        float32_params = [
            param.astype(np.float32, copy=False)
            for param in vars(self.carried).values()
        ]
        # If captured in a closure, the model would be held twice per worker, and executors would keep every iteration.
        broadcast_params = sequences.sparkSession.sparkContext.broadcast(float32_params)
        states = self.states

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _compute_expected_counts(
                batches, HiddenMarkovModel(*broadcast_params.value), states
            )

        inputs = self.with_joined_rows(sequences).coalesce(
            ceil((vocab.n_tokens + 1) / TOKENS_PER_ROW / n_broadcast)
        )
        partial_counts = inputs.mapInArrow(run_e_step, f"{self._schema}, block binary")
        partial_counts = (
            checkpoint(partial_counts) if vocab.n_joined else partial_counts
        )

        blocks = (
            partial_counts.filter("row >= 0").select("row", "block").repartition("row")
        )
        counts = np.zeros((1 + n_states + n_broadcast, n_states))
        block_sums = blocks.mapInArrow(_sum_blocks, blocks.schema).toArrow()
        broadcast_params.destroy()
        for row, block in zip(
            block_sums["row"].to_pylist(), block_sums["block"], strict=True
        ):
            counts[row : row + ROWS_PER_BLOCK] = np.frombuffer(
                block.as_buffer(), np.float32
            ).reshape(-1, n_states)
        initial, transitions, emissions = np.split(counts, [1, 1 + n_states])

        smoothing = vocab.n_rows / (vocab.n_tokens + vocab.n_rows) / n_states
        emissions += (self._unigram_counts()[:, None] + 1) * smoothing
        pseudocounts = vocab.joined.select(
            "row", *[(col("n") + 1) * smoothing] * n_states
        )
        joined = (
            partial_counts.filter("row < 0")
            .drop("block")
            .union(pseudocounts)
            .groupBy("row")
            .sum(*self.states)
        )
        return self._normalised(
            initial[0] + 1, transitions + 1, emissions, joined.toDF("row", *self.states)
        )

    def with_joined_rows(self, sequences: DataFrame) -> DataFrame:
        """Add `joined`: each joined word's `place` (index among the text's code-0 tokens), `row` and `emission`."""
        if self.joined is None:
            return sequences.withColumn(
                "joined", lit(None).cast(_JOINED_EMISSIONS_SCHEMA)
            )
        emissions = matches(self.places, self.joined, "row").groupBy("number")
        emissions = emissions.agg(
            collect_list(struct("place", "row", "emission")).alias("joined")
        )
        return Lookup.of(emissions, "number", row_level=True).attach(sequences)

    @property
    def _schema(self) -> str:
        return ", ".join(["row long", *(f"{state} float" for state in self.states)])

    def _unigram_counts(self) -> np.ndarray:
        return np.append(
            self.vocabulary.n_rare_tokens, self.vocabulary.carried["n"].to_numpy()
        )

    def _normalised(
        self,
        initial: np.ndarray,
        trans: np.ndarray,
        emissions: np.ndarray,
        joined: DataFrame,
    ) -> _Model:
        totals, joined_emissions = emissions.sum(axis=0), None
        if self.vocabulary.n_joined:
            joined, metrics = checkpoint_with_metrics(
                joined, **{state: F.sum(state) for state in self.states}
            )
            totals += [metrics[state] for state in self.states]
            probs = (
                col(state) / state_sum
                for state, state_sum in zip(self.states, totals.tolist(), strict=True)
            )
            joined_emissions = joined.select(
                "row", array(*probs).cast("array<float>").alias("emission")
            )
        trans_probs = trans / trans.sum(axis=1, keepdims=True)
        hmm = HiddenMarkovModel(
            initial / initial.sum(),
            trans_probs,
            (emissions / totals).astype(np.float32),
        )
        return replace(self, carried=hmm, joined=joined_emissions)


def _perturb_counts(
    counts: np.ndarray, hashes: np.ndarray, n_states: int
) -> np.ndarray:
    """Multiply each add-one count by per-state exponential noise, seeded only by the word's hash."""
    bits = mix64(
        hashes.view(np.uint64)[:, None] + np.arange(1, n_states + 1, dtype=np.uint64)
    ) >> np.uint64(12)
    return -np.log((bits + 0.5) / 2**52) * (counts[:, None] + 1)


def _counts_to_batch(
    row_ids: np.ndarray | pa.Array, counts: np.ndarray, states: tuple[str, ...]
) -> pa.RecordBatch:
    return pa.record_batch(
        [row_ids, *counts.T.astype(np.float32)], names=["row", *states]
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the end offset of each text."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(parts.values, "")
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    ends = parts.offsets.to_numpy()[1:]
    return parts.values.filter(is_word), ends - np.searchsorted(empty_indices, ends)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text", TEXT_BYTES_AT_ONCE):
        (words, ends), is_train = _tokenize(batch["text"]), batch["learn"].to_numpy(
            zero_copy_only=False
        )
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        n_distinct = len(encoded.dictionary)
        train_word_ids = word_ids[np.repeat(is_train, np.diff(ends, prepend=0))]
        yield pa.record_batch(
            {
                "word": pa.concat_arrays(
                    [encoded.dictionary, pa.array([END_TOKEN], words.type)]
                ),
                "n": np.append(
                    np.bincount(train_word_ids, minlength=n_distinct), is_train.sum()
                ),
                "seen": np.append(
                    np.bincount(word_ids, minlength=n_distinct), len(is_train)
                ),
            }
        )


def _lookup_codes(words: pa.Array, frequent: pa.Array) -> np.ndarray:
    """Return each word's code. The hash table is built on the batch's words, a far smaller set than `frequent`."""
    encoded = words.dictionary_encode()
    indices = pc.index_in(frequent, encoded.dictionary)
    codes = np.zeros(len(encoded.dictionary), CODE_TYPE)
    codes[indices.drop_null().to_numpy()] = (
        np.flatnonzero(indices.is_valid().to_numpy(zero_copy_only=False)) + 1
    )
    return codes[encoded.indices.to_numpy()]


def _encode(
    batches: Iterator[pa.RecordBatch], frequent: pa.Array
) -> Iterator[pa.RecordBatch]:
    end_code = pc.index(frequent, END_TOKEN).as_py() + 1
    for batch in chunk_batches(batches, "text", TEXT_BYTES_AT_ONCE):
        words, ends = _tokenize(batch["text"])
        codes = np.insert(_lookup_codes(words, frequent), ends, end_code)
        offsets = np.append(0, ends + np.arange(1, len(ends) + 1))
        packed = [text_codes.tobytes() for text_codes in np.split(codes, offsets[1:-1])]

        uncoded = np.flatnonzero(codes == 0)
        word_indices = np.insert(np.arange(len(words)), ends, len(words))
        other_words = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)]).take(
            word_indices[uncoded]
        )
        other_words = pa.ListArray.from_arrays(
            np.searchsorted(uncoded, offsets).astype(np.int32), other_words
        )
        columns = [
            batch["doc_id"],
            batch["learn"],
            pa.array(packed, pa.binary()),
            other_words,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "learn", "codes", "other_words"]
        )


class _EncodedBatch:
    """Encoded texts as `symbols` for a `model` with the batch's joined `rows` appended to the broadcast emissions."""

    def __init__(self, batch: pa.RecordBatch, model: HiddenMarkovModel) -> None:
        packed = batch["codes"].cast(pa.large_binary())
        n_broadcast = len(model.emissions)
        _, offsets, data = packed.buffers()
        offsets = np.frombuffer(offsets, np.int64, packed.offset + len(packed) + 1)[
            packed.offset :
        ]
        self.codes = np.frombuffer(data[offsets[0] : offsets[-1]], CODE_TYPE)
        self.lengths = np.diff(offsets) // CODE_TYPE.itemsize
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.symbols = np.where(self.codes < n_broadcast, self.codes, RARE_CODE)
        self.model = model

        joined = batch["joined"].flatten()
        self.rows, indices, inverse = np.unique(
            joined.field("row").to_numpy(), return_index=True, return_inverse=True
        )
        if len(joined):
            uncoded = np.flatnonzero(self.codes == 0)
            text_starts = np.repeat(
                np.searchsorted(uncoded, self.starts),
                batch["joined"].value_lengths().fill_null(0),
            )
            self.symbols[uncoded[text_starts + joined.field("place").to_numpy()]] = (
                n_broadcast + inverse
            )
            emissions = as_matrix(joined.field("emission"), len(model.initial))[indices]
            self.model = replace(
                model, emissions=np.vstack([model.emissions, emissions])
            )


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel, states: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's expected counts: by `row` for joined words, otherwise as a `block` starting at `row`."""
    counts = np.zeros((1 + len(states) + len(model.emissions), len(states)))
    for batch in chunk_batches(batches, "codes", CODE_BYTES_AT_ONCE):
        encoded = _EncodedBatch(batch, model)
        joined = encoded.model.add_expected_counts(
            encoded.symbols, encoded.lengths, counts
        )
        yield _counts_to_batch(encoded.rows, joined, states).append_column(
            "block", pa.nulls(len(joined), pa.binary())
        )
        del batch, encoded, joined
    for starts in batched(range(0, len(counts), ROWS_PER_BLOCK), BLOCKS_AT_ONCE):
        blocks = pa.array(
            [
                counts[start : start + ROWS_PER_BLOCK].astype(np.float32).tobytes()
                for start in starts
            ]
        )
        yield _counts_to_batch(
            np.array(starts), np.zeros((len(starts), len(states))), states
        ).append_column("block", blocks)


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(float)
    for batch in batches:
        for row, block in zip(batch["row"].to_pylist(), batch["block"], strict=True):
            sums[row] += np.frombuffer(block.as_buffer(), np.float32).astype(float)
    for row, block in sums.items():
        yield pa.record_batch(
            {"row": [row], "block": [block.astype(np.float32).tobytes()]}
        )


def _score(
    batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial scores from the per-code `counts`, treating words with code 0 as unseen."""
    log_counts = np.log10(counts + 1)
    codes = np.arange(len(counts))
    is_rare = (codes == 0) | (codes >= len(model.emissions))
    code_stats = {
        "n_rare": is_rare.astype(int),
        "known": np.sign(counts),
        "log_counts": log_counts,
    }
    code_stats["model"] = log_counts * is_rare
    for batch in chunk_batches(batches, "codes", CODE_BYTES_AT_ONCE):
        encoded = _EncodedBatch(batch, model)
        sums = {
            name: np.add.reduceat(values[encoded.codes], encoded.starts)
            for name, values in code_stats.items()
        }
        sums["model"] += encoded.model.log10_likelihoods(
            encoded.symbols, encoded.lengths
        )
        ids = {name: batch[name] for name in ("doc_id", "number")}
        yield pa.record_batch(ids | {"n_tokens": encoded.lengths} | sums)
