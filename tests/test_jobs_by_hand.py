"""Job tests on small inputs with hand-computed results, covering nulls, ties, constants and empty groups."""

import json
from datetime import date, datetime, timedelta
from math import inf, nan, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from featureloom.functions.digests import feature_key
from featureloom.jobs import features, modelling, preparation, profiling, reuse
from featureloom.operators.history import ID_COLUMNS
from tests.comparing import assert_rows

N_DAYS = 1913
TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
ID_TYPES = dict.fromkeys(ID_COLUMNS, TEXT)
SCHEMAS = {
    "sales_wide": {
        "line_no": LONG,
        **ID_TYPES,
        **{f"d_{day}": LONG for day in range(1, N_DAYS + 1)},
    },
    "daily_sales": {
        "report_id": LONG,
        **ID_TYPES,
        "date": pa.date32(),
        "sales": LONG,
        "revenue": "f8",
        "received_at": TIME,
    },
    "retail_calendar": {"date": pa.date32(), "wm_yr_wk": LONG},
    "sell_prices": {
        "store_id": TEXT,
        "item_id": TEXT,
        "wm_yr_wk": LONG,
        "sell_price": "f8",
    },
    "feature_definitions": {
        "definition_id": LONG,
        "list_id": LONG,
        **dict.fromkeys(
            ("feature_name", "kind", "value_column", "group_column", "date_column"),
            TEXT,
        ),
        "window_size": pa.int32(),
    },
    "feature_saves": {
        "save_id": LONG,
        "identifier": TEXT,
        "filename": TEXT,
        "creation_timestamp": TIME,
    },
    "feature_requests": {
        "request_id": LONG,
        "identifier": TEXT,
        "force_calculation": "bool",
        "requested_at": TIME,
    },
    "feature_files": {"filename": TEXT, "size_bytes": LONG, "modified_at": TIME},
    "run_timings": {
        "run_id": LONG,
        "feature_label": TEXT,
        "time": "f8",
        "method": TEXT,
        "data_length": LONG,
    },
}
EARLY = datetime(2016, 10, 31, 23, 59)
LATE = datetime(2016, 11, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables.

    Rows are dicts or tuples. Omitted trailing tuple values default to null.
    """

    def run_job(job, **tables):
        for name, rows in tables.items():
            records = [
                row if isinstance(row, dict) else dict(zip(SCHEMAS[name], row))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])),
                tmp_path / f"{name}.parquet",
            )
        return job(spark, str(tmp_path))

    return run_job


def line(line_no, values, first_day=1, **ids):
    return {
        "line_no": line_no,
        "id": f"s{line_no}",
        **ids,
        **{f"d_{n}": value for n, value in enumerate(values, first_day)},
    }


def day(offset):
    return date(2016, 5, 1) + timedelta(offset)


def make_report(
    report_id, series_id, day_offset, sales, received_at=EARLY, **extra_fields
):
    return dict(
        report_id=report_id,
        id=series_id,
        date=day(day_offset),
        sales=sales,
        received_at=received_at,
        **extra_fields,
    )


@pytest.mark.parametrize(
    ("tea", "rice", "weekly", "by_item"),
    [
        (range(9), [1, 1], (2, 1.0), (9, 28 / sqrt(8 * 476))),
        ([0] * 9, [0] * 9, (4, None), (16, None)),
        ([3, 5], [], (0, None), (1, None)),
    ],
    ids=["one store", "all zero", "one pair"],
)
def test_correlation_with_constant_is_null(run, tea, rice, weekly, by_item):
    wide_rows = [
        line(1, tea, item_id="tea", store_id="north"),
        line(2, rice, item_id="rice", store_id="north"),
    ]
    expected = [
        ("rolling_avg_w7_sales", *weekly),
        ("rolling_avg_w28_sales", 0, None),
        ("rolling_avg_w364_sales", 0, None),
        ("group_avg_item_id_sales", *by_item),
        ("group_avg_store_id_sales", by_item[0], None),
    ]
    assert_rows(
        run(modelling.feature_target_correlation, sales_wide=wide_rows), expected
    )


def test_linear_model_fits_three_samples_exactly_and_is_null_when_collinear(run):
    wide_rows = [
        line(1, [0] * 28 + [1], dept_id="exact"),
        line(2, [4] * 21 + [0] * 7 + [10], dept_id="exact"),
        line(3, [0] * 21 + [4] * 7 + [12], dept_id="exact"),
        line(4, range(40), dept_id="collinear"),
        line(5, [1] * 20 + [None] + [1] * 20, dept_id="no example"),
        line(6, range(40)),
    ]
    expected = [
        ("exact", 3, 1.0, 2.0, 3.0, 0.0),
        ("collinear", 12, None, None, None, None),
    ]
    assert_rows(run(modelling.linear_sales_model, sales_wide=wide_rows), expected)


def test_backtest_requires_thirty_daily_means_and_one_actual(run):
    wide_rows = [
        line(1, range(31), 1828, item_id="rising"),
        line(2, [5] * 58, 1829, item_id="late"),
    ]
    wide_rows.append(line(3, [1] * 99, 1800))
    expected = [
        ("rising", 1857, 1, 15.5, 0.0),
        ("rising", 1885, 0, None, None),
        ("late", 1857, 28, None, None),
        ("late", 1885, 1, 0.0, 0.0),
    ]
    assert_rows(run(modelling.trend_forecast_backtest, sales_wide=wide_rows), expected)


def test_level_means_weight_observations_equally_and_skip_null_groups(run):
    wide_rows = [
        line(1, [0, 3, -3], item_id="tea", store_id="north"),
        line(2, [8], item_id="tea"),
    ]
    wide_rows.append(line(3, [], item_id="rice"))
    mean_columns = [
        f"group_avg_{level}_sales" for level in ("id", "item_id", "store_id")
    ]
    result = run(features.group_average_all_levels, sales_wide=wide_rows).select(
        "line_no", *mean_columns
    )
    assert_rows(
        result, [(1, 0.0, 2.0, 0.0), (2, 8.0, 2.0, None), (3, None, None, None)]
    )


def test_price_coverage_splits_week_at_year_boundary(run):
    weeks = [(date(2011, 12, 31), 7), (date(2012, 1, 1), 7), (date(2012, 1, 2), 9)]
    prices = [
        ("north", "tea", 7, 2.0),
        ("north", "tea", 7, 2.0),
        ("north", "tea", 9, nan),
    ]
    wide_rows = [
        line(1, [5, 1, 1, 3, -4], 336, item_id="tea", store_id="north"),
        line(2, [1], item_id="tea"),
    ]
    result = run(
        preparation.price_coverage_report,
        sales_wide=wide_rows,
        retail_calendar=weeks,
        sell_prices=prices,
    )
    expected = [("north", 2011, 337, 336, 1, 1, 5), ("north", 2012, 366, 364, 1, 1, 3)]
    assert_rows(result.filter("sales_year < 2013"), expected)


CHAINED_DEFINITIONS = [
    (1, 1, "a", "custom", "sales"),
    (2, 1, "b", "custom", "a"),
    (3, 1, "a", "custom", "b", "a"),
    (4, 1, "c", "custom", "A", "later"),
    (5, 1, "later", "custom", "a"),
    (6, 2, "sales", "custom", "a"),
    (7, 2, "d", "custom", "sales"),
]


def test_changed_partitions_compares_id_sales_pairs_not_totals(run):
    reports = [
        *(
            make_report(n, series_id, 0, sales, store_id="swapped")
            for n, series_id, sales in ((1, "a", 1), (2, "b", 2))
        ),
        *(
            make_report(n, series_id, 0, sales, LATE, store_id="swapped")
            for n, series_id, sales in ((3, "a", 2), (4, "b", 1))
        ),
        make_report(5, "c", 0, None),
        make_report(6, "c", 0, 9, LATE),
        make_report(7, "c", 0, None, LATE),
        make_report(8, "d", 0, 1, store_id="left"),
        make_report(9, "d", 0, 1, LATE, store_id="joined"),
    ]
    expected = [
        ("swapped", 2, 2, "changed"),
        (None, 1, 1, "same"),
        ("left", 1, 0, "removed"),
    ]
    expected.append(("joined", 0, 1, "added"))
    assert_rows(
        run(profiling.changed_partitions, daily_sales=reports).drop("date"), expected
    )


def test_backfill_skips_invalid_definitions_and_non_finite_values(run):
    measures = ((1, nan), (-5, inf), (0, 4.0))
    reports = [
        make_report(n, "a", n, sales, revenue=revenue, store_id="north")
        for n, (sales, revenue) in enumerate(measures)
    ]
    definitions = [
        (1, 1, "a", "rolling_avg", "sales", None, None, 2),
        (2, 1, "b", "group_avg", "revenue", "store_id"),
        (3, 1, "c", "group_avg", "sales", "item_id"),
        (4, 1, "d", "daily_trend", "sales", "id", None, 2),
        (5, 1, "e", "daily_trend", "sales", "id", "date", 1),
    ]
    result = run(
        reuse.defined_features_backfill,
        daily_sales=reports + reports[:1],
        feature_definitions=definitions,
    )
    assert_rows(result, [(1, 2, 2.25), (2, 3, 4.0), (3, 0, None), (4, 2, 5.5)])


def test_snapshot_uses_latest_record_per_series(run):
    reports = [
        make_report(n, "full", n, n, item_id="tea", store_id="north") for n in range(28)
    ]
    reports += [
        make_report(100, "short", 0, 99, item_id="rice"),
        make_report(101, "short", 0, None, item_id="rice"),
    ]
    expected = [
        ("full", day(27), "tea", "north", 13.5, 13.5, 1.0),
        ("short", day(0), "rice", None, None, None, None),
    ]
    assert_rows(run(features.latest_feature_snapshot, daily_sales=reports), expected)


def test_relative_price_is_null_for_non_finite_price_or_zero_mean(run):
    ratios = {
        ("a", 1, 1.0): 0.5,
        ("b", 1, 3.0): 1.5,
        ("c", 1, inf): None,
        ("d", 1, nan): None,
        ("a", 2, 0.0): None,
    }
    prices = [(store, "tea", week, price) for store, week, price in ratios]
    expected = [
        (store, "tea", week, ratio, "loaded")
        for (store, week, _), ratio in ratios.items()
    ]
    assert_rows(
        run(reuse.custom_feature_process, sell_prices=prices + prices[:1]), expected
    )


SAVES = [
    (9, "mine", "old", EARLY),
    (1, "mine", "tied", LATE),
    (2, "mine", "new", LATE),
    (2, "mine", "new", LATE),
]
REQUESTS = [
    (1, "mine", None, EARLY),
    (2, "mine", True, LATE),
    (3, "Mine ", False, EARLY),
]
