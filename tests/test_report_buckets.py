"""Tests for features on a table bucketed by report ID."""

from featureloom import RollingAverage
from featureloom.plans.runner import run_features
from featureloom.sources.tables import BucketSpec
from featureloom.sources.workspace import store
from tests.comparing import assert_rows, get_physical_plan


def test_feature_ordered_by_date_and_report_joins_without_shuffle_or_extra_copy(
    spark, registry, as_if_large
):
    date_expr = "DATE '2020-01-01' + int(id div 7) AS date"
    df = spark.range(60).selectExpr("id % 50 AS report_id", date_expr, "id AS sales")
    bucketed = store(df, buckets=BucketSpec("report_id", 8))
    feature = RollingAverage("sales", 3, ("date", "report_id"))
    for method in ("calculated", "loaded"):
        run = run_features(bucketed, [feature], registry, "report_id")
        assert run.count(method) == 1 and " Exchange " not in get_physical_plan(
            run.data
        )
    assert_rows(run.data, feature(df).collect())
    assert registry.layouts.saves().isEmpty()
