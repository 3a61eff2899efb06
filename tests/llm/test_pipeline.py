"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import pytest

import corpus_pipeline
from featureloom import stage
from tests.comparing import get_physical_plan
from tests.llm.conftest import collect_doc_ids, make_random_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED_TEXT = " ".join(make_random_words(99, 20))


@pytest.fixture
def data_folder(table, tmp_path):
    def write_tables(texts):
        rows = [
            (doc_id, text, "aa" if doc_id else None, None, len(text or ""))
            for doc_id, text in enumerate(texts)
        ]
        table(DOCUMENTS_SCHEMA, rows).coalesce(1).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        table("item_id long, text string", [(1, LEAKED_TEXT)]).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_produces_expected_output(spark, data_folder, odd):
    clean_text, leak_prefix, secret_prefix = (
        " ".join(make_random_words(seed, 40)) for seed in range(3)
    )
    # The password is a dummy value.
    data_dir = data_folder(
        [
            clean_text,
            "12 34 !!",
            clean_text.upper(),
            f"{leak_prefix} {LEAKED_TEXT}",
            f"{secret_prefix} password=q8xzKm2Lw",
        ]
    )
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    documents_df = documents_df.unionByName(
        odd.withColumn("doc_id", odd.doc_id + 10), allowMissingColumns=True
    )
    results = [documents_df]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], data_dir)))

    assert all(result_df.dtypes == documents_df.dtypes for result_df in results[:-1])
    assert [collect_doc_ids(result_df) for result_df in results[1:-1]] == [
        [0, 2, 3, 4, 15, 16, 16, 17],
        [0, 3, 4, 15, 16],
        [0, 4, 15, 16],
        [0, 4, 15, 16],
    ]
    redacted = results[-2].filter("doc_id = 4").first()
    assert (
        redacted.text == f"{secret_prefix} password=[REDACTED]"
        and redacted.n_chars == len(redacted.text)
    )
    assert collect_doc_ids(results[-1].filter("piece = 0")) == [0, 4, 15, 16]


def test_deduplication_does_not_shuffle_text(spark, corpus):
    texts = [" ".join(make_random_words(seed % 30, 40)) for seed in range(40)]
    deduplicated_df = corpus_pipeline.keep_one_of_each_group(spark, corpus(texts), "")
    assert " Exchange " not in get_physical_plan(deduplicated_df) and collect_doc_ids(
        deduplicated_df
    ) == list(range(30))


def test_handles_empty_input(spark, data_folder):
    assert corpus_pipeline.run(spark, data_folder([])).isEmpty()
