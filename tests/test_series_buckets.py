"""Tests for features computed on a table bucketed by series."""

from featureloom import RollingAverage, add_features
from featureloom.operators.lagged import GroupAverageToDate, Previous
from featureloom.plans.runner import run_features
from featureloom.sources.tables import BucketSpec
from featureloom.sources.workspace import store
from tests.comparing import assert_rows, get_physical_plan


def test_series_features_avoid_shuffle_and_other_features_join_by_group(
    spark, registry, as_if_large
):
    df = spark.range(90).selectExpr(
        "nullif(string(id % 5), '4') AS series",
        "nullif(string(id % 3), '2') AS item",
        "DATE '2020-01-01' + int(id div 4) AS date",
        "nullif(id % 11, 3) AS sales",
    )
    key = ("series", "date")
    bucketed_df = store(df, buckets=BucketSpec("series", 8), sort_by=key)
    series_feature = Previous(RollingAverage("sales", 2, "date", "series"))
    features = [series_feature, Previous(GroupAverageToDate("item", "date", "sales"))]
    assert " Exchange " not in get_physical_plan(
        run_features(bucketed_df, [series_feature], registry, key).data
    )
    assert_rows(
        run_features(bucketed_df, features, registry, key).data,
        add_features(df, features).collect(),
    )
