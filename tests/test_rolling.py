"""Tests for rolling averages, row numbering and block partitioning."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import inf, isfinite, nan

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, spark_partition_id

from featureloom import RollingAverage
from featureloom.operators import ordering, rolling
from featureloom.operators.ordering import in_blocks, number_rows
from tests.comparing import column, get_physical_plan


def brute_force_rolling_means(rows: list[tuple], window: int) -> list[float | None]:
    """Compute exact rolling means for (position, group, value) rows sorted by position."""
    means = []
    for position, group, _ in rows:
        frame = [
            value
            for pos, row_group, value in rows
            if row_group == group and pos <= position
        ][-window:]
        is_complete = (
            group is not None
            and len(frame) == window
            and all(v is not None and isfinite(v) for v in frame)
        )
        means.append(float(sum(map(Fraction, frame)) / window) if is_complete else None)
    return means


@pytest.mark.parametrize(
    ("kind", "gap"),
    [("bigint", None), ("double", None), ("double", nan), ("double", -inf)],
)
def test_frames_with_null_or_non_finite_value_return_null(table, kind, gap):
    df = table(f"at int, x {kind}", enumerate([1, 2, gap, 4, 6]))
    assert column(RollingAverage("x", 2, "at")(df), "rolling_avg_w2_x", "at") == [
        None,
        1.5,
        None,
        None,
        5.0,
    ]


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        ("boolean", [True, False, False], [None, 0.5, 0.0]),
        ("decimal(5, 2)", [Decimal("0.25"), Decimal("0.75"), None], [None, 0.5, None]),
        (
            "bigint",
            [2**63 - 1, 2**63 - 1, -(2**63), 1, 2],
            [None, 2.0**63, -0.5, -(2.0**62), 1.5],
        ),
        ("double", [1e300, 0.25, 0.5], [None, 5e299, 0.375]),
    ],
)
def test_handles_input_types_and_extreme_values(table, kind, values, expected):
    df = table(f"at int, x {kind}", enumerate(values))
    assert (
        column(RollingAverage("x", 2, "at")(df), "rolling_avg_w2_x", "at") == expected
    )


@pytest.mark.parametrize("window", [0, -3, 2.5, True])
def test_rejects_invalid_window(window):
    with pytest.raises(ValueError, match="window"):
        RollingAverage("x", window, "at")


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    pairs=st.lists(
        st.tuples(
            st.sampled_from(["a", "a", "b", None]), st.none() | st.integers(-99, 99)
        ),
        max_size=40,
    ),
    window=st.integers(1, 12),
)
def test_generated_inputs_match_brute_force(table, as_if_large, pairs, window):
    rows = [(pos, *pair) for pos, pair in enumerate(pairs)]
    feature = RollingAverage("x", window, "at", "g")
    assert column(
        feature(table("at int, g string, x bigint", rows)), feature.name, "at"
    ) == brute_force_rolling_means(rows, window)


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_frames_longer_than_a_block_match_brute_force(table, as_if_large, kind):
    rng = random.Random(1)
    rows = [
        (pos, rng.choice("aaaaab"), None if pos == 20 else rng.randint(-9, 99))
        for pos in range(400)
    ]
    features = [
        RollingAverage("x", window, "at", "g") for window in (1, 10, 11, 100, 123, 1000)
    ]
    shuffled_df = table(f"at int, g string, x {kind}", rng.sample(rows, len(rows)))
    result = RollingAverage.add_all(shuffled_df, features).orderBy("at").collect()
    for feature in features:
        assert [row[feature.name] for row in result] == brute_force_rolling_means(
            rows, feature.window
        )


@pytest.mark.parametrize(("kind", "piece_rows"), [("bigint", 3), ("double", 20)])
def test_chunked_frames_match_brute_force(
    table, as_if_large, monkeypatch, kind, piece_rows
):
    monkeypatch.setattr(rolling, "PIECE_ROWS", piece_rows)
    rng = random.Random(6)
    rows = [
        (
            pos,
            rng.choice([*"aaaaaab", None]),
            None if pos == 20 else rng.randint(-9, 99),
        )
        for pos in range(400)
    ]
    features = [
        RollingAverage("x", window, "at", "g")
        for window in (2, 3, 4, 21, 60, 200, 5000)
    ]
    shuffled_df = table(f"at int, g string, x {kind}", rng.sample(rows, len(rows)))
    result = RollingAverage.add_all(shuffled_df, features).orderBy("at").collect()
    for feature in features:
        expected = [
            mean if mean is None else pytest.approx(mean, rel=1e-14)
            for mean in brute_force_rolling_means(rows, feature.window)
        ]
        assert [row[feature.name] for row in result] == expected


def test_window_near_table_size_is_distributed_across_tasks(spark):
    feature = RollingAverage("id", 250_001, "id")
    is_correct = col(feature.name).eqNullSafe(
        expr("if(id >= 250000, id - 125000, NULL)")
    )
    partition_counts = (
        feature(spark.range(300_000))
        .groupBy(spark_partition_id())
        .agg(count_if(is_correct).alias("n"))
        .collect()
    )
    assert (
        sum(row.n for row in partition_counts) == 300_000
        and max(row.n for row in partition_counts) < 200_000
    )


def test_floating_point_means_do_not_depend_on_partitioning(
    table, as_if_large, setting
):
    rng = random.Random(2)
    df = table(
        "at int, x double", [(pos, rng.lognormvariate(0, 8)) for pos in range(300)]
    )
    feature = RollingAverage("x", 37, "at")
    baseline_means = column(feature(df), feature.name, "at")
    setting("spark.sql.shuffle.partitions", "3")
    assert column(feature(df.repartition(5)), feature.name, "at") == baseline_means


@pytest.mark.parametrize("places", [(1, 2, 2), (1, 3, 3), (1, None, 3)])
def test_duplicate_or_null_order_key_raises(table, places):
    df = table("at int, x int", [(pos, 1) for pos in places])
    with pytest.raises(SparkRuntimeException, match="null or not unique"):
        RollingAverage("x", 2, "at")(df).collect()


@pytest.mark.parametrize(("stride", "is_stored_first"), [(1, False), (3, True)])
def test_consecutive_positions_skip_range_boundary_search(
    spark, as_if_large, stride, is_stored_first
):
    result = RollingAverage("id", 21, "id")(
        spark.range(-50 * stride, 50 * stride, stride)
    )
    assert ("ExistingRDD" in get_physical_plan(result)) == is_stored_first
    assert column(result, "rolling_avg_w21_id", "id") == [None] * 20 + [
        n * stride for n in range(-40, 40)
    ]


def test_null_group_allows_duplicate_order_keys_and_returns_null(table):
    day = date(2020, 1, 1)
    df = table(
        "g string, day date, x int", [(None, day, 1), (None, day, 2), ("a", day, 3)]
    )
    assert column(RollingAverage("x", 1, "day", "g")(df), "rolling_avg_w1_x", "x") == [
        None,
        None,
        3.0,
    ]


def test_handles_special_characters_in_names_and_overwrites_output_column(table):
    df = table(
        "`a.t` int, `x y` double, `rolling_avg_w1_x y` string", [(1, 2.0, "old")]
    )
    assert RollingAverage("x y", 1, "a.t")(df).collect() == [(1, 2.0, 2.0)]


def test_skewed_group_is_distributed_evenly_across_tasks(spark):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, -1, id % 1000) AS g")
    partition_sizes = (
        in_blocks(df, "g", "id", reach=99).rows.groupBy(spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] == 90_000 // 8 + 99


def test_block_size_stays_bounded_when_blocks_exceed_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 5000)
    partition_sizes = (
        in_blocks(spark.range(200_000), (), "id", reach=99)
        .rows.groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(count("*"), F.max("count")).first() == (40, 5099)


def test_small_groups_are_not_split(spark):
    assert not in_blocks(
        spark.range(90_000).selectExpr("id", "id % 1000 AS g"), "g", "id", reach=99
    ).is_split


def test_positions_are_dense_and_ordered(table):
    keys = [None, *sorted(f"k{n}" for n in range(500))]
    df = table(
        "key string", [(key,) for key in random.Random(3).sample(keys, len(keys))]
    )
    assert column(number_rows(df, "key", "position").rows, "position", "key") == list(
        range(len(keys))
    )
