"""Tests for point-in-time training sets and distribution drift."""

import random
from datetime import date, datetime, timedelta
from math import nan, sqrt

import numpy as np
import pytest
from pyspark.sql.functions import greatest, lit

from featureloom import DailyTrend, GroupAverage, RollingAverage, add_features
from featureloom.models.point_in_time import _VersionedRecords, build_training_set
from featureloom.operators.drift import compute_drift
from featureloom.operators.keys import last_per_key
from featureloom.operators.reports import current_figures
from tests.comparing import assert_rows, get_physical_plan

REPORTS_SCHEMA = "report_id long, id string, store_id string, date date, sales long, received_at timestamp_ntz"
PRICES_SCHEMA = "item_id string, store_id string, wm_yr_wk long, sell_price double"
FEATURES = [
    RollingAverage("sales", 3, "date", "id"),
    GroupAverage("store_id", "sales"),
    DailyTrend("store_id", "date", "sales", 4),
]


def day(number):
    return date(2020, 1, 1) + timedelta(number)


def make_reports(table, rows):
    base_time = datetime(2020, 1, 1)
    return table(
        REPORTS_SCHEMA,
        [
            (n, *r[:2], day(r[2]), r[3], base_time + timedelta(r[4]))
            for n, r in enumerate(rows)
        ],
    )


def test_features_use_only_reports_available_at_each_origin(table, as_if_large):
    rng, rows = random.Random(0), []
    for _ in range(150):
        sale_day = rng.randrange(30)
        sales = rng.choice([None, *range(20)])
        ids = rng.choice("abc"), rng.choice(["x", "x", "y", None])
        rows.append((*ids, sale_day, sales, sale_day + rng.randint(-1, 20)))
    reports_df = make_reports(table, rows)
    origins = [day(9), day(20), day(38)]
    expected = []
    for origin in origins:
        snapshot_df = current_figures(
            reports_df.filter(greatest("date", "received_at") < lit(origin)),
            "store_id",
            "sales",
        )
        trends_df = last_per_key(
            FEATURES[2].calculate(snapshot_df), "store_id", "date"
        ).drop("date")
        latest_df = last_per_key(
            add_features(snapshot_df, FEATURES[:2]), "id", "date"
        ).join(trends_df, "store_id", "left")
        expected += latest_df.select(
            lit(origin), "id", "store_id", *(feature.name for feature in FEATURES)
        ).collect()
    assert_rows(
        build_training_set(reports_df, origins, FEATURES, "sales", 7).drop(
            "n_target", "target_sales"
        ),
        expected,
    )


def test_correction_updates_targets_and_later_features_only(table):
    rows = [
        ("a", "x", *report)
        for report in [(0, 1, 1), (2, 10**17, 3), (2, 5, 4), (3, 7, 99), (4, 9, 99)]
    ]
    training_df = build_training_set(
        make_reports(table, rows),
        map(day, (1, 2, 4, 5)),
        FEATURES[1:2],
        "sales",
        horizon=2,
    )
    assert_rows(
        training_df.drop("id", "store_id"),
        [(day(2), 1.0, 2, 12), (day(4), 5e16, 1, 9), (day(5), 3.0, 0, None)],
    )


def test_training_set_handles_empty_origins_and_rejects_unsupported_features(table):
    reports_df = make_reports(table, [("a", "x", 0, 1, 1)])
    assert_rows(build_training_set(reports_df, [], FEATURES, "sales", 7), [])
    with pytest.raises(ValueError, match="point-in-time"):
        build_training_set(
            reports_df, [day(5)], [RollingAverage("sales", 3, "report_id")], "sales", 7
        )


def test_drift_matches_kolmogorov_smirnov_statistic(table, as_if_large):
    rng = np.random.default_rng(0)
    baseline = rng.normal(size=600).round(2)
    values_by_month = {
        1: baseline,
        2: rng.normal(0.5, 2, 200).round(1),
        3: np.array([-50.0]),
        4: np.array([0.005, 0.005]),
    }

    def compute_ks_statistic(values):
        return float(
            max(
                abs((baseline <= threshold).mean() - (values <= threshold).mean())
                for threshold in [*baseline, *values]
            )
        )

    current_rows = [
        ("hot", month, value)
        for month, values in values_by_month.items()
        for value in [*values, None]
    ]
    drift_df = compute_drift(
        table(
            "store string, x double",
            [("hot", value) for value in [*baseline, nan]] + [("closed", 1.0)],
        ),
        table(
            "store string, month int, x double",
            [*current_rows, ("new", 1, 2.0), ("new", 2, nan), (None, 1, 2.0)],
        ),
        *("x", "store", "month"),
    )
    expected = [
        ("hot", month, "x", 600, len(values), compute_ks_statistic(values))
        for month, values in values_by_month.items()
    ]
    assert_rows(drift_df, [*expected, ("new", 1, "x", 0, 1, None)])


def test_series_features_and_targets_require_no_shuffle(table, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        (series_id, "x", sale_day, sale_day, sale_day + 0.5)
        for series_id in "ab"
        for sale_day in range(5)
    ] + [("a", "y", 3, 30, 4.5)]
    records = _VersionedRecords(
        make_reports(table, rows), [day(2), day(4), day(5)], ("store_id", "sales")
    )
    features_df = records.series(("store_id",), FEATURES[:1])
    assert "Exchange" not in get_physical_plan(features_df) + get_physical_plan(
        records.targets("sales", 7)
    )
    means = {"a": [None, 2.0, 12.0], "b": [None, 2.0, 3.0]}
    assert_rows(
        features_df,
        [
            (series_id, "x", *origin_and_mean)
            for series_id in means
            for origin_and_mean in enumerate(means[series_id])
        ],
    )
