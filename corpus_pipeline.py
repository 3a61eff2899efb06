"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared working directory
and read back, so executor loss never recomputes an earlier stage. All stages but the last preserve the document
schema. Every stage drops rows with a null `doc_id`, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from featureloom.llm.decontamination import decontaminate
from featureloom.llm.jobs import SEQUENCE_TOKENS, tokenize_documents
from featureloom.llm.language import keep_languages, train_language_network
from featureloom.llm.packing import pack_pieces
from featureloom.llm.secrets import redact_secrets
from featureloom.llm.simhash import drop_near_duplicates
from featureloom.sources.tables import read_table
from featureloom.sources.workspace import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the `documents` table.

    Null texts and texts without letters are dropped. Classification uses the full text regardless of length,
    and duplicate rows are kept or dropped together.
    """
    train_df = read_table(spark, sf_dir, "documents")
    return keep_languages(
        docs,
        train_language_network(
            train_df, train_df.selectExpr("doc_id", "lang AS label")
        ),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest `doc_id` per near-duplicate cluster.

    All texts without words form a single cluster. Long texts are fingerprinted without truncation.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the `benchmark` table. Null and empty texts are kept.

    The full text is checked regardless of length, and duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars` if present.

    All rows are kept and null texts remain null. Long texts are scanned in full, and duplicate rows are
    redacted identically.
    """
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token IDs and sequence position.

    A null text becomes a single end token. Texts longer than a sequence are split into multiple chunks,
    and duplicate rows are each packed.
    """
    return pack_pieces(
        tokenize_documents(docs).withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", blank_out_secrets),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
