"""Tests comparing weighted samples with exact inclusion probabilities and set sketches with exact counts."""

from itertools import permutations
from math import inf, nan, sqrt

import pytest
from pyspark.sql.functions import col, expr, lit

from featureloom import weighted_sample
from featureloom.jobs import preparation, preparation_sql, profiling, profiling_sql
from featureloom.jobs.shared_sql import LATEST_REPORTS
from featureloom.operators.set_sketches import (
    estimate_period_overlaps,
    build_set_sketches,
)
from tests.comparing import assert_matches_sql, assert_rows


def test_inclusion_rates_match_sequential_sampling_without_replacement(spark):
    weights, n_stores = [1, 2, 3, 14], 5000
    df = spark.range(4 * n_stores).withColumns(
        {"store": expr("id div 4"), "w": lit(weights)[col("id") % 4]}
    )
    sample_df = weighted_sample(df, "id", "w", "store", size=2, seed=1)
    counts = dict(sample_df.groupBy("weight").count().collect())
    assert (
        sum(counts.values())
        == 2 * n_stores
        == sample_df.select("store", "draw_no").distinct().count()
    )
    for weight in weights:
        rate = sum(
            a / 20 * b / (20 - a)
            for a, b in permutations(weights, 2)
            if weight in (a, b)
        )
        assert counts[weight] / n_stores == pytest.approx(
            rate, abs=4 * sqrt(rate * (1 - rate) / n_stores)
        )


def test_smaller_sample_is_prefix_of_larger_regardless_of_partitioning(
    spark, as_if_large
):
    df = spark.range(4000).selectExpr(
        "id", "if(id < 3000, 0, id % 3) AS store", "1 + id % 7 AS w"
    )

    def collect_sample(n_partitions, size, seed=3):
        return set(
            weighted_sample(
                df.repartition(n_partitions), "id", "w", "store", size, seed
            ).collect()
        )

    small_sample = collect_sample(1, 5)
    large_sample = collect_sample(7, 2000)
    assert (
        small_sample
        == {row for row in large_sample if row.draw_no <= 5}
        != collect_sample(1, 5, seed=4)
    )
    assert sorted(row.draw_no for row in large_sample if row.store == 0) == list(
        range(1, 2001)
    )


def test_sample_uses_only_finite_positive_weights(table):
    weights = [
        ("a", 2.0),
        ("a", 0.5),
        ("a", -9.0),
        ("a", nan),
        ("b", 0.0),
        ("c", inf),
        ("d", None),
        (None, 1.0),
    ]
    df = table("id string, w double", weights)
    assert_rows(weighted_sample(df, "id", "w", (), 5, seed=0), [("a", 2.5, 1, 1)])
    assert_rows(weighted_sample(df, "id", "w", (), 0, seed=0), [])
    with pytest.raises(ValueError, match="negative"):
        weighted_sample(df, "id", "w", (), -1, seed=0)


def test_writes_latest_reports_for_sampled_series(spark, odd_dir, tmp_path):
    preparation.weighted_series_sample(spark, odd_dir, str(tmp_path))
    expected_sql = f"SELECT * FROM {LATEST_REPORTS} SEMI JOIN ({preparation_sql.SAMPLED_SERIES}) USING (store_id, id)"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "figures")), expected_sql, odd_dir
    )


def test_overlap_is_exact_for_small_assortments(spark, data_dir):
    result = profiling.approx_assortment_overlap(spark, data_dir)
    assert_matches_sql(result, profiling_sql.EXACT_ASSORTMENT_OVERLAP, data_dir)


def test_compact_sketches_estimate_large_sets_within_error_bounds(spark, table):
    sales_df = (
        spark.range(600_000)
        .selectExpr("id", "0 AS year")
        .union(spark.range(450_000, 10**6).selectExpr("id", "1"))
    )
    sketches = build_set_sketches(
        sales_df.withColumn("store", col("id") % 2), "id", ("store", "year")
    ).collect()
    assert max(len(row.sketch) for row in sketches) < 8 * 2**14 + 100

    sketches_df = table("store long, year int, sketch binary", sketches)
    exact_counts = [10**6, 150_000, 450_000, 400_000]
    global_overlaps = {
        row[:2]: row[2:]
        for row in estimate_period_overlaps(sketches_df, "year", [0, 1, 2]).collect()
    }
    assert global_overlaps[0, 1] == pytest.approx(exact_counts, abs=0.03 * 10**6)
    assert global_overlaps[0, 2] == pytest.approx([600_000, 0, 600_000, 0], rel=0.03)
    for row in estimate_period_overlaps(sketches_df, "year", [0, 1], "store").collect():
        assert row[3:] == pytest.approx(
            [n / 2 for n in exact_counts], abs=0.03 * 500_000
        )
    assert_rows(
        estimate_period_overlaps(sketches_df.limit(0), "year", [0, 1]),
        [(0, 1, 0, 0, 0, 0)],
    )
