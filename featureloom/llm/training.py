"""Shared classifier utilities: bounded, deterministic sampling of labelled rows, and activation functions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, pmod, row_number, xxhash64

from featureloom.llm.joins import matches
from featureloom.llm.texts import select_ids_and_texts
from featureloom.operators.lookup import lookup_join

_HASH_RANGE = 1 << 40


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Return a stratified sample (`draw, label, weight, text`) of up to `max_per_label` documents per non-null label.

    Ids are sampled by hash, so row order and partitioning do not matter. `draw` gives a reproducible pseudo-random
    ordering, and `weight` is the number of labelled documents each row represents. Duplicates count once.
    Only the sampled texts are shuffled.
    """
    uniform_hash = pmod(xxhash64("doc_id"), lit(_HASH_RANGE)) / _HASH_RANGE
    labels = labels.select(
        col("doc_id").cast("long"), "label", uniform_hash.alias("draw")
    ).dropna()
    weights = labels.groupBy("label").agg(
        greatest(count("*") / max_per_label, lit(1.0)).alias("weight")
    )
    sampled = (
        lookup_join(labels, weights, "label").filter("draw * weight < 1").distinct()
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    sampled = sampled.withColumn("rank", rank).filter(col("rank") <= max_per_label)
    texts = matches(select_ids_and_texts(documents), sampled, "doc_id")
    return texts.groupBy("draw", "label", "weight").agg(F.min("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using `tanh` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
