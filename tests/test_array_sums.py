"""Tests for element-wise array sums over overlapping groups."""

from pyspark.sql.functions import col, expr

from featureloom.operators.array_sums import reduce_sums
from tests.comparing import assert_rows, get_physical_plan


def test_mixed_magnitude_sums_are_exact_across_batches_with_one_shuffle(table, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [
        ("a", [1, None]),
        ("a", [127, 300]),
        (None, [2.0**40 + 1, 0.5]),
        ("b", [70000, -3]),
        ("a", [0, 1]),
    ]
    groups = expr(
        "array(struct('one' AS level, key), struct('all' AS level, string(NULL) AS key))"
    )
    df = table("key string, cells array<double>", rows)
    sums_df = reduce_sums(df, groups, col("cells"), tuple, "x double, y double", 2)
    expected_per_key = [
        ("one", "a", 128.0, 301.0),
        ("one", "b", 70000.0, -3.0),
        ("one", None, 2.0**40 + 1, 0.5),
    ]
    assert get_physical_plan(sums_df).count("Exchange") == 1
    assert {tuple(row) for row in sums_df.collect()} == {
        *expected_per_key,
        ("all", None, 2.0**40 + 70129, 298.5),
    }
    assert_rows(sums_df.groupBy("level").count(), [("one", 3), ("all", 1)])
