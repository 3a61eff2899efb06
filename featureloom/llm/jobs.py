"""Jobs that run the corpus operators on a directory containing `documents`, `labels`, `benchmark` and `embeddings`.

Jobs that train a model hold out a subset of the documents by the CRC-32 of `doc_id` and flag it in their output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from featureloom.llm.decontamination import contamination_report
from featureloom.llm.language import identify_languages, train_language_network
from featureloom.llm.language_model import score_texts
from featureloom.llm.neighbours import ForestSettings, build_index, nearest_neighbours
from featureloom.llm.packing import pack_pieces
from featureloom.llm.personal_data import DEFAULT_MIN_SCORE, find_personal_data
from featureloom.llm.quality import score_quality, train_quality_model
from featureloom.llm.secrets import PATTERNS, find_secrets
from featureloom.llm.simhash import simhash_components
from featureloom.llm.substring_dedup import remove_repeated_passages
from featureloom.llm.tokens import tokenize
from featureloom.llm.toxicity import score_toxicity, train_toxicity_model
from featureloom.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# PII types that are counted and reported regardless of context.
COMMON_PERSONAL_DATA = ("email", "ip", "card", "phone")


def held_out(n_folds: int, fold: int) -> Column:
    """Return a boolean column that is true when `doc_id` hashes to `fold` out of `n_folds` folds."""
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its connected component at Hamming distance <= 2."""
    groups = simhash_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a confidence score, training on two thirds of the documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(3, 1)
    network = train_language_network(
        documents, documents.filter(~is_held_out).selectExpr("doc_id", "lang AS label")
    )
    return identify_languages(documents, network).select(
        "doc_id", is_held_out, "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every twentieth id, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings, ForestSettings(k=20)),
        embeddings.filter("vec_id % 20 = 0"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share 11 of 13 consecutive words with a benchmark item, and count the matching items."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by pattern, a digest of their spans, and all spans as `kind:start:end`."""
    return _build_span_report(
        find_secrets(read_table(spark, data_dir, "documents")),
        col("secrets"),
        tuple(PATTERNS),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts of the four common PII types, a digest of their spans, and all likely PII spans."""
    findings = find_personal_data(
        read_table(spark, data_dir, "documents"), min_score=0.0
    )
    reported_spans = F.filter(
        "spans",
        lambda span: span.kind.isin(*COMMON_PERSONAL_DATA)
        | (span.score >= DEFAULT_MIN_SCORE),
    )
    return _build_span_report(findings, reported_spans, COMMON_PERSONAL_DATA)


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of token ids. `tokenizer_dir` defaults to the `TOKENIZER_DIR` env variable."""
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    return tokenize(
        documents, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_words=True
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in packed 4,096-token sequences, with a checksum instead of its ids."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(3, 1)
    model = train_quality_model(
        documents, _read_labels(spark, data_dir, "quality").filter(~is_held_out)
    )
    return _apply_threshold(score_quality(documents, model), is_held_out, threshold=0.5)


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that have an exact or near duplicate in a document with a smaller id."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on three quarters of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(4, 2)
    model = train_toxicity_model(
        documents, _read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    return _apply_threshold(
        score_toxicity(documents, model), is_held_out, threshold=0.3
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under HMM and unigram models trained on six sevenths of the corpus."""
    is_held_out = held_out(7, 2)
    scores = score_texts(
        read_table(spark, data_dir, "documents"), learn_from=~is_held_out
    )
    return scores.select("doc_id", is_held_out, *scores.columns[1:])


def _build_span_report(
    findings: DataFrame, spans: Column, counted_kinds: tuple[str, ...]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in counted_kinds
        ),
        sha2(format_spans(filter_spans(*counted_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def _apply_threshold(
    scores: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    return scores.select(
        "doc_id",
        is_held_out,
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )
