"""Tests that aggregations and merges on large tables increase task count rather than task size."""

import pytest

from featureloom.operators import keys, ordering, upsert
from featureloom.operators.reports import current_figures, deduplicate_reports
from featureloom.operators.time_spans import TimeSpanAverage
from featureloom.sources.versioned import VersionedTable
from tests.comparing import assert_rows, get_physical_plan


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 50)


def test_merge_task_count_scales_with_source_and_target_size(spark, tmp_path):
    prices = VersionedTable(spark, str(tmp_path))
    upsert.load(prices, spark.range(600).selectExpr("id", "1 AS price"))
    merged_df = upsert.upsert(
        prices, spark.range(400, 1000).selectExpr("id", "2 AS price"), "id"
    )
    assert len(merged_df.inputFiles()) == 24
    expected = [("kept", 1, 400), ("updated", 2, 200), ("inserted", 2, 400)]
    assert_rows(merged_df.groupBy("action", "price").count(), expected)


@pytest.fixture
def reports(spark):
    """Build 200 series, each with a report of 0 units and a correction to 1. Every record appears twice."""
    return spark.range(800).selectExpr(
        "id div 2 AS report_id",
        "string(id div 4) AS id",
        "DATE '2020-01-01' + int(id div 400) AS date",
        "TIMESTAMP_NTZ '2020-01-02' AS received_at",
        "id div 2 % 2 AS sales",
    )


def assert_grouped_only_after_one_shuffle(df, n_tasks):
    _, map_side_plan = get_physical_plan(df).split("Exchange")
    assert (
        f", {n_tasks})" in map_side_plan.splitlines()[0]
        and "Aggregate" not in map_side_plan
        and "Sort" not in map_side_plan
    )


def test_latest_report_selection_uses_bounded_tasks(reports):
    latest_df = current_figures(reports, "sales")
    assert_grouped_only_after_one_shuffle(latest_df, 16)
    assert_rows(
        latest_df.select("id", "sales"), [(str(series), 1) for series in range(200)]
    )


def test_report_deduplication_uses_bounded_tasks(reports):
    deduplicated_df = deduplicate_reports(reports, "sales")
    assert_grouped_only_after_one_shuffle(deduplicated_df, 16)
    assert_rows(
        deduplicated_df, [(report_id, report_id % 2) for report_id in range(400)]
    )


def test_time_span_average_shuffles_narrow_rows_to_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 50)
    timestamp_expr = (
        "TIMESTAMP_NTZ '1969-12-31 20:00:00.000001' + make_dt_interval(0, 0, id) AS at"
    )
    df = spark.range(400).selectExpr(timestamp_expr, "id AS sales")
    feature = TimeSpanAverage("sales", "at", "3min")
    means_df = feature.calculate(df)
    exchange, shuffle_input = (
        get_physical_plan(means_df).split("Exchange")[1].splitlines()[:2]
    )
    assert ", 16)" in exchange and "_echo" not in shuffle_input
    expected = [(n, (max(n - 2, 0) + n) / 2) for n in range(400)]
    assert_rows(df.join(means_df, "at").drop("at"), expected)


def test_repartitions_before_grouping_only_for_nearly_unique_key(spark):
    df = spark.range(400).selectExpr("id", "id % 3 AS store")
    assert "Exchange" in get_physical_plan(keys.repartition_if_nearly_unique(df, "id"))
    assert keys.repartition_if_nearly_unique(df, "store") is df
