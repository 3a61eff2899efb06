"""Tests for lookup joins, as-of joins and deduplication by key."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import count, count_if, expr, spark_partition_id

from featureloom import session
from featureloom.operators import lookup
from featureloom.operators.asof import asof_join
from featureloom.operators.keys import first_per_key, last_per_key, deduplicate_or_fail
from featureloom.operators.lookup import Lookup, lookup_join
from tests.comparing import assert_rows, get_physical_plan


@pytest.mark.parametrize(
    ("threshold", "join"), [("10MB", "BroadcastHashJoin"), ("20b", "ShuffledHashJoin")]
)
def test_lookup_size_determines_join_strategy_without_changing_result(
    table, setting, threshold, join
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = table("n int, k string", [(1, "a"), (1, "a"), (2, "A"), (3, None)])
    joined_df = lookup_join(
        df, table("k string, v int", [("a", 10), (None, 20), ("z", 30)]), "k"
    )
    assert get_physical_plan(joined_df).split(" [k#")[0].endswith(join)
    assert_rows(
        joined_df, [(1, "a", 10), (1, "a", 10), (2, "A", None), (3, None, None)]
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_hot_key_is_salted_when_lookup_cannot_be_broadcast(
    spark, as_if_large, setting, hot
):
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(300_000).selectExpr("id", f"if(id % 3 = 0, {hot}, id) AS k")
    joined_df = lookup_join(
        df, spark.range(300_000).selectExpr("id AS k", "-id AS v"), "k"
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count_if(expr("v <=> -k")))
        .collect()
    )
    assert (
        sum(n_rows for _, n_rows, _ in partition_counts)
        == sum(n_correct for _, _, n_correct in partition_counts)
        == 300_000
    )
    assert max(n_rows for _, n_rows, _ in partition_counts) < 75_000


@pytest.mark.parametrize("row_level", [True, False])
@pytest.mark.parametrize(
    ("most_tasks", "n_tasks", "join"),
    [(99, 24, "ShuffledHashJoin"), (16, 16, "SortMergeJoin")],
)
def test_large_lookup_scales_partitions_then_falls_back_to_sort_merge_join(
    spark, as_if_large, monkeypatch, row_level, most_tasks, n_tasks, join
):
    monkeypatch.setattr(lookup, "HASH_TABLE_BYTES_PER_TASK", 1000)
    monkeypatch.setattr(session, "MAX_CHOSEN_TASKS", most_tasks)
    joined_df = Lookup.of(
        spark.range(1000).selectExpr("id", "-id AS v"), "id", row_level
    ).attach(spark.range(2000))
    assert join in get_physical_plan(joined_df)
    assert joined_df.select(spark_partition_id()).distinct().count() == n_tasks
    assert_rows(joined_df, [(n, -n if n < 1000 else None) for n in range(2000)])


def test_row_level_lookups_are_not_salted(table, as_if_large):
    joined_df = Lookup.of(table("k int, v int", [(2, 7)]), "k", row_level=True).attach(
        table("k int", [(2,), (0,)])
    )
    assert "_lane" not in get_physical_plan(joined_df)
    assert_rows(joined_df, [(2, 7), (0, None)])


@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_join_matches_brute_force_across_blocks(table, as_if_large, inclusive):
    rng = random.Random(4)
    keys = ["hot"] * 5 + ["a", "b", None]
    rows = [(n, rng.choice(keys), rng.choice([None, *range(60)])) for n in range(200)]
    versions = [(rng.choice(keys), rng.randrange(5, 20), n) for n in range(80)]

    def get_expected_row(n, key, as_of):
        candidates = [
            (created_at, v)
            for k, created_at, v in versions
            if k == key and None not in (key, as_of)
        ]
        matches = [
            (created_at, v)
            for created_at, v in candidates
            if created_at < as_of or inclusive and created_at == as_of
        ]
        return n, key, as_of, *max(matches, default=(None, None)), len(matches)

    left_df = table("n int, k string, at int", rows)
    right_df = table("k string, made int, v int", versions)
    assert_rows(
        asof_join(left_df, right_df, "k", "at", ("made", "v"), inclusive),
        [get_expected_row(*row) for row in rows],
    )


def test_first_and_last_per_key_preserve_nulls(table):
    df = table("v int, k string, at int", [(1, "a", 1), (None, "a", 2), (3, None, 1)])
    assert_rows(first_per_key(df, "k", "at"), [(1, "a", 1), (3, None, 1)])
    assert_rows(last_per_key(df, "k", "at"), [(None, "a", 2), (3, None, 1)])


def test_deduplicate_drops_exact_duplicates_and_fails_on_conflicts(table):
    assert_rows(
        deduplicate_or_fail(table("k int, v int", [(1, None), (1, None)]), "k", "test"),
        [(1, None)],
    )
    with pytest.raises(SparkRuntimeException, match="conflicting test rows"):
        deduplicate_or_fail(
            table("k int, v int", [(1, None), (1, 2)]), "k", "test"
        ).collect()
