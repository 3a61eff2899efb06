"""Tests for feature run logs and custom feature versioning, using hand-computed expected values."""

from datetime import date, datetime, timedelta

import pytest
from featureloom.jobs import reuse
from tests.comparing import assert_rows, column

HEADER = "id,item_id,d_1,d_2"
REPORTS_SCHEMA = "report_id long, id string, item_id string, store_id string, date date, sales long, received_at timestamp_ntz"


@pytest.fixture
def rising_sales(table, tmp_path):
    """Return a data directory containing one series with sales of 0, 1, ..., 1000 on consecutive days."""
    rows = [
        (n, "a", "tea", "s", date(2014, 1, 1) + timedelta(n), n, datetime(2017, 1, 1))
        for n in range(1001)
    ]
    table(REPORTS_SCHEMA, rows + rows[:3]).write.parquet(
        str(tmp_path / "daily_sales.parquet")
    )
    return str(tmp_path)


def test_run_log_reports_same_stats_for_calculated_and_loaded_features(
    spark, rising_sales
):
    stats_by_feature = {
        "rolling_avg_w1000_sales": (2, 500.0),
        "group_avg_item_id_sales": (1001, 500.0),
        "group_avg_store_id_sales": (1001, 500.0),
        "daily_rolling_w30_trend_grouped_store_id_date_sales": (1000, 1.0),
    }
    expected = [
        (name, method, 1001, *stats)
        for name, stats in stats_by_feature.items()
        for method in ("calculated", "loaded")
    ]
    assert_rows(reuse.feature_run_log(spark, rising_sales), expected)


def test_custom_function_versions_are_cached_separately(spark, rising_sales):
    total, tenth_latest = 500_500.0, 991
    values = [total, total, total + 99 * tenth_latest, 100.0 * tenth_latest, total]
    methods = ["calculated", "loaded", "calculated", "calculated", "loaded"]
    assert_rows(
        reuse.custom_feature_versions(spark, rising_sales),
        list(zip(range(1, 6), "aaaaa", values, methods)),
    )
