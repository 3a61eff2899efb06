"""Toxicity scoring with a string-kernel SVM that is robust to gaps and inserted characters.

A document is a bag of sentences, and a sentence takes the score of its most toxic phrase. The kernel matches across
spaces and punctuation, so it detects an insult even when it is split, dotted or padded with other letters.

Labels apply to whole sentences or documents, which makes this multiple-instance learning. The positive examples
are the words that best explain the toxic labels; well-supported words also get an obfuscated variant with a character
inserted between letters. Every phrase of a clean text is a negative example. Hard negative mining collects each
text's top-scoring phrase and retrains the SVM with those that violate the margin, until no new ones are found.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from featureloom.llm.string_kernel import (
    SEPARATOR,
    KernelMachine,
    SubsequenceKernel,
    code_points,
    fit_kernel_machine,
)
from featureloom.llm.texts import select_ids_and_texts, map_texts, concat_ranges
from featureloom.llm.training import sample_labelled_documents, sigmoid
from featureloom.sources.workspace import checkpoint

# Maximum characters in a phrase of whole words. Long runs of letters are split into words of half this length.
PHRASE_LENGTH = 16
# Margins are clipped to this lower bound. Training stops when no new phrase from a clean text exceeds it.
CLEAN_MARGIN = -0.6
ATTRIBUTION_PASSES = 3
# Minimum number of toxic texts attributed to a word to use it as a positive example, and to add an obfuscated variant.
MIN_BLAME, MIN_BLAME_IN_DISGUISE = 0.3, 2.5
DEFAULT_KERNEL = SubsequenceKernel()

_WORD = rf"\p{{L}}{{1,{PHRASE_LENGTH + PHRASE_LENGTH // 2}}}"
_TOP_PHRASE_SCHEMA = "margin double, phrase string, continued string"
_SENTENCE_END = r"[.!?]\s|[\n。！？]"
_SPACE = ord(" ")


def encode_sentences(
    texts: pa.Array, kernel: SubsequenceKernel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the start offset of each text.

    Letters are lowercased, runs of other characters collapse to one space, and `kernel.barrier` separates sentences.
    """
    delimiter = f" {kernel.barrier} "
    delimited = pc.replace_substring_regex(
        pc.replace_substring(pc.utf8_lower(texts), SEPARATOR, " "),
        _SENTENCE_END,
        delimiter,
    )
    characters = code_points(
        "".join(delimiter + text for text in delimited.to_pylist()) + delimiter
    )
    sizes = pc.utf8_length(delimited).to_numpy() + len(delimiter)
    is_space = ~np.strings.isalpha(characters.view("U1")) & (
        characters != ord(SEPARATOR)
    )
    keep_idx = np.flatnonzero(~(is_space & np.append(False, is_space[:-1])))
    return np.where(is_space, _SPACE, characters)[keep_idx], np.searchsorted(
        keep_idx, np.cumsum(sizes) - sizes + 1
    )


def worst_phrases(machine: KernelMachine, texts: pa.Array) -> pa.StructArray:
    """Return each text's highest `margin`, its `phrase`, and `continued`, the phrase extended by `kernel.reach`."""
    characters, text_offsets = encode_sentences(texts, machine.kernel)
    boundaries = np.flatnonzero(characters <= _SPACE)
    n_words = -(-np.diff(boundaries, append=len(characters)) // (PHRASE_LENGTH // 2))
    starts = np.repeat(boundaries, n_words) + concat_ranges(n_words) * (
        PHRASE_LENGTH // 2
    )
    ends = np.append(starts[1:], len(characters))
    is_break = characters[starts] == ord(SEPARATOR)

    def score_phrases(char_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _top_phrase_per_word(
            np.where(is_break, -np.inf, np.add.reduceat(char_scores, starts)),
            starts,
            ends,
        )

    # Prefilter with the upper bound, so the full model only runs on the few phrases that might be toxic.
    is_candidate = (
        machine.bias + score_phrases(machine.accusing.evidence(characters))[0]
        > CLEAN_MARGIN
    )
    positions = np.unique(
        starts[is_candidate, None] + np.arange(PHRASE_LENGTH + machine.kernel.reach)
    )
    positions = positions[positions < len(characters)]
    char_scores = np.zeros(len(characters), np.float32)
    char_scores[positions] = machine.evidence(characters[positions])
    scores, stops = score_phrases(char_scores)
    scores[~is_candidate] = -np.inf

    word_offsets = np.searchsorted(starts, text_offsets)
    top_idx = [
        offset + text_scores.argmax()
        for offset, text_scores in zip(
            word_offsets, np.split(scores, word_offsets)[1:], strict=True
        )
    ]

    def extract_phrases(n_following: int) -> pa.Array:
        slices = (characters[starts[i] : stops[i] + n_following] for i in top_idx)
        return pa.array(
            [phrase.tobytes().decode("utf-32-le") for phrase in slices], pa.string()
        )

    margins = np.maximum(machine.bias + scores[top_idx].astype(float), CLEAN_MARGIN)
    columns = [margins, extract_phrases(1), extract_phrases(machine.kernel.reach)]
    return pa.StructArray.from_arrays(columns, ["margin", "phrase", "continued"])


def _top_phrase_per_word(
    word_scores: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and end offset of the top-scoring phrase starting at each word."""
    max_scores = word_scores.copy()
    stops = ends.copy()
    totals = word_scores
    active = np.arange(len(starts))
    for offset in range(1, PHRASE_LENGTH // 2):
        last = np.minimum(active + offset, len(starts) - 1)
        # Prune phrases with a non-positive prefix score: they cannot outscore their own suffix.
        can_extend = (totals > 0) & (ends[last] - starts[active] <= PHRASE_LENGTH)
        active = active[can_extend]
        totals = totals[can_extend] + word_scores[last[can_extend]]
        is_higher = totals > max_scores[active]
        max_scores[active[is_higher]], stops[active[is_higher]] = (
            totals[is_higher],
            ends[active[is_higher] + offset],
        )
    return max_scores, stops


@dataclass(frozen=True)
class ToxicityModel:
    """A phrase-level SVM with a logistic calibration that maps a text's highest margin to its score."""

    machine: KernelMachine
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        margins = worst_phrases(self.machine, texts).field("margin").to_numpy()
        return pa.array(sigmoid(self.slope * margins + self.intercept))


def train_toxicity_model(
    texts: DataFrame,
    labels: DataFrame,
    max_per_label: int = 4000,
    n_landmarks: int = 768,
    cost: float = 10.0,
    kernel: SubsequenceKernel = DEFAULT_KERNEL,
) -> ToxicityModel:
    """Train on `labels` (`doc_id, label`: 0, 1 or null for unknown) with up to `max_per_label` whole texts per label.

    The texts may be sentences or documents and are deduplicated. Every example in them is used, regardless of
    `n_landmarks`. Only a few words and one phrase per text are collected at a time, whatever the text's length.
    If there are no toxic examples, the model classifies everything as clean.
    """
    sample = sample_labelled_documents(texts, labels, max_per_label).groupBy(
        "text", "label", "weight"
    )
    sample = checkpoint(sample.agg(F.min("draw").alias("draw")))
    # The empty phrase is a heavily weighted negative, so texts without matching features score as clean.
    positives = _positive_examples(sample)
    negatives = Counter({"": 100 * max_per_label})
    while True:
        targets = np.repeat([1, -1], [len(positives), len(negatives)])
        counts = [*positives.values(), *negatives.values()]
        machine = fit_kernel_machine(
            kernel,
            [*positives, *negatives],
            targets,
            cost * np.array(counts),
            n_landmarks,
        )
        top_phrases = sample.withColumn(
            "worst", map_texts(partial(worst_phrases, machine), _TOP_PHRASE_SCHEMA)
        )
        top_phrases = (
            top_phrases.select("draw", "label", "weight", "worst.*")
            .toArrow()
            .sort_by("draw")
        )
        if not (
            new_negatives := [
                phrase
                for phrase in _mine_hard_negatives(top_phrases, machine)
                if phrase not in negatives
            ]
        ):
            return ToxicityModel(machine, *_calibrate(top_phrases))
        negatives.update(new_negatives)


def _positive_examples(sample: DataFrame) -> dict[str, float]:
    """Map words and their obfuscated variants to the number of toxic texts they explain, assuming one insult suffices.

    Each pass distributes a toxic text's label across its words, in proportion to their association with toxicity.
    """
    exploded_words = explode(
        array_distinct(regexp_extract_all(lower("text"), lit(_WORD), 0))
    )
    words = sample.select("draw", "label", exploded_words.alias("word"))
    is_toxic = col("label") == 1
    counts = words.groupBy("word").agg(
        count_if(is_toxic).alias("blame"), count_if(~is_toxic).alias("n_clean")
    )
    candidates = words.filter(is_toxic).join(
        counts.filter("blame > n_clean").hint("merge"), "word"
    )
    association = col("blame") / (1 + col("n_clean")) ** 2
    for _ in range(ATTRIBUTION_PASSES):
        with_shares = candidates.withColumn(
            "share", association / F.sum(association).over(Window.partitionBy("draw"))
        )
        candidates = with_shares.withColumn(
            "blame", F.round(F.sum("share").over(Window.partitionBy("word")), 9) + 1e-9
        )
    toxic_words = sorted(
        candidates.filter(col("blame") >= MIN_BLAME)
        .select("word", "blame")
        .distinct()
        .collect()
    )
    # Any character could be inserted, so use the separator as a placeholder: no subsequence contains it.
    obfuscated = [
        (SEPARATOR.join(word), weight)
        for word, weight in toxic_words
        if weight >= MIN_BLAME_IN_DISGUISE
    ]
    return {f" {word} ": weight for word, weight in toxic_words + obfuscated}


def _mine_hard_negatives(top_phrases: pa.Table, machine: KernelMachine) -> list[str]:
    """Return clean-text phrases above `CLEAN_MARGIN`, with trailing context only where it causes the high score."""
    violations = top_phrases.filter(
        (pc.field("label") != 1) & (pc.field("margin") > CLEAN_MARGIN)
    )
    violates_without_context = (
        machine.margins(violations["phrase"].to_pylist()) > CLEAN_MARGIN
    )
    return pc.if_else(
        violates_without_context, violations["phrase"], violations["continued"]
    ).to_pylist()


def _calibrate(top_phrases: pa.Table) -> tuple[float, float]:
    """Grid-search the logistic slope and intercept that minimise the weighted log loss.

    Unseen clean texts score closer to the decision boundary than training ones, so the midpoint is set above it.
    """
    margins, labels, weights = (
        top_phrases[name].to_numpy() for name in ("margin", "label", "weight")
    )

    def log_loss(params: tuple[float, float]) -> float:
        return weights @ np.logaddexp(
            0, np.where(labels == 1, -1, 1) * (params[0] * margins + params[1])
        )

    return min(
        (
            (slope, -slope * midpoint)
            for slope in (4, 6, 8)
            for midpoint in np.linspace(0.2, 0.6, 9)
        ),
        key=log_loss,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id, score` (0 to 1) for each row, including duplicates. Texts without letters get the lowest score.

    An insult scores the same regardless of its position or the text's length. Empty input gives empty output.
    """
    return select_ids_and_texts(documents).select(
        "doc_id", map_texts(model.scores, "double").alias("score")
    )
