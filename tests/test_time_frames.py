"""Tests comparing time-based and expanding windows with brute-force reference implementations."""

import random
import re
from datetime import UTC, date, datetime, timedelta
from math import inf, isfinite, nan
from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from featureloom import ExpandingAverage, TimeSpanAverage, add_features, run_features
from featureloom.functions.times import from_micros, format_duration, to_micros
from featureloom.operators import scans
from featureloom.operators.baselines import decompose_seasonal, with_outlier_scores
from featureloom.operators.frame_statistics import STATISTICS
from tests.comparing import assert_rows, column, get_physical_plan

SCHEMA = "n long, store string, at timestamp_ntz, sales double"
START = datetime(1969, 12, 30)


def make_reports(n_rows, time_gaps):
    """Generate skewed reports, about half for one store, with tied timestamps, null stores and null or non-finite sales."""
    rng, ts, rows = random.Random(n_rows), START, []
    for n in range(n_rows):
        ts += rng.choice(time_gaps)
        sales = (
            rng.choice([None, nan, inf]) if rng.random() < 0.2 else rng.uniform(-5, 20)
        )
        rows.append((n, rng.choice(["hot", "hot", "hot", "a", "b", None]), ts, sales))
    return rows


def counts(row):
    return row[3] is not None and isfinite(row[3])


@pytest.mark.parametrize("span", [timedelta(hours=3), timedelta(days=9000)], ids=str)
def test_time_windows_match_brute_force_with_gaps_and_ties(table, n_blocks, span):
    rows = make_reports(
        300,
        [
            timedelta(0),
            timedelta(microseconds=1),
            *[timedelta(hours=1)] * 4,
            timedelta(days=2),
        ],
    )
    expected = []
    for n, store, ts, _ in rows:
        frame = [
            row[3]
            for row in rows
            if row[1] == store and ts - span < row[2] <= ts and counts(row)
        ]
        stats = (
            (sum(frame) / len(frame), sum(frame), len(frame))
            if frame
            else (None, None, 0)
        )
        expected.append((n, *(stats if store else [None] * 3)))
    features = [
        TimeSpanAverage("sales", "at", span, "store", statistic)
        for statistic in ("avg", "sum", "count")
    ]
    assert_rows(
        add_features(table(SCHEMA, rows), features).drop("store", "at", "sales"),
        expected,
    )


def compute_frame_statistics(frame):
    if not frame:
        return None, None, 0, None, None, None
    return (
        fmean(frame),
        sum(frame),
        len(frame),
        min(frame),
        max(frame),
        stdev(frame) if len(frame) > 1 else None,
    )


@pytest.mark.parametrize(
    "hours", [0, -1, 4, -50], ids=["trailing", "lagged", "centred", "far back"]
)
def test_shifted_window_statistics_match_brute_force(table, n_blocks, hours):
    rows = make_reports(
        200,
        [
            timedelta(0),
            timedelta(microseconds=1),
            *[timedelta(hours=1)] * 6,
            timedelta(days=1),
        ],
    )
    span = timedelta(hours=9)
    shift = timedelta(hours=hours)
    expected = []
    for n, store, ts, _ in rows:
        frame = [
            row[3]
            for row in rows
            if row[1] == store and ts - span < row[2] - shift <= ts and counts(row)
        ]
        expected.append(
            (n, *(compute_frame_statistics(frame) if store else [None] * 6))
        )
    shift_kwargs = {"lead" if hours > 0 else "lag": abs(shift) or None}
    features = [
        TimeSpanAverage("sales", "at", span, "store", statistic, **shift_kwargs)
        for statistic in STATISTICS
    ]
    assert_rows(
        add_features(table(SCHEMA, rows), features).drop("store", "at", "sales"),
        expected,
    )


def test_expanding_window_statistics_match_brute_force(table, n_blocks):
    rows = [
        (n, store, ts, None if 40 <= n < 90 else x)
        for n, store, ts, x in make_reports(200, [timedelta(seconds=1)])
    ]
    expected = []
    for n, store, _, _ in rows:
        frame = [row[3] for row in rows[: n + 1] if row[1] == store and counts(row)]
        expected.append(
            (n, *(compute_frame_statistics(frame) if store else [None] * 6))
        )
    features = [
        ExpandingAverage("sales", "at", "store", statistic=statistic)
        for statistic in STATISTICS
    ]
    assert_rows(
        ExpandingAverage.add_all(table(SCHEMA, rows), features).drop(
            "store", "at", "sales"
        ),
        expected,
    )


def test_stddev_is_numerically_stable_with_large_mean_and_after_spike(table, n_blocks):
    values = [1e9 + n % 3 for n in range(40)] + [1e100] + [0.1] * 40
    rows = [
        (n, "a", START + timedelta(days=n), x)
        for n, x in enumerate(values)
        for _ in range(3)
    ]
    stddev_df = TimeSpanAverage(
        "sales", "at", "20d", statistic="std", output="std"
    ).calculate(table(SCHEMA, rows))
    expected = [stdev(values[max(n - 19, 0) : n + 1] * 3) for n in range(len(values))]
    assert column(stddev_df, "std", "at") == pytest.approx(expected, rel=1e-6, abs=0)


def test_outlier_is_excluded_from_its_own_baseline(table):
    observations = [(0, 4.0), (1, 4.0), (2, 7.0), (3, 5.0), (3, 95.0), (3, nan)]
    df = table(
        SCHEMA,
        [
            (n, "a", START + timedelta(day), x)
            for n, (day, x) in enumerate(observations)
        ],
    )
    scored_df = with_outlier_scores(df, "sales", "at", "3d", "store").select(
        "n", "z_score", "out_of_range"
    )
    expected = [
        (None, None),
        (None, False),
        (None, True),
        (0.0, False),
        (90 / 3**0.5, True),
        (None, None),
    ]
    assert_rows(scored_df, [(n, *outcome) for n, outcome in enumerate(expected)])


@pytest.mark.parametrize("partition_by", [(), "store"], ids=["whole table", "by store"])
def test_decomposition_separates_linear_trend_and_weekly_seasonality(
    table, partition_by
):
    seasonality = [-3.0, -2.0, -1.0, 0.0, 0.0, 1.0, 5.0]
    days = [n for n in range(40) if n != 20]
    rows = [
        ("a", date(2020, 1, 1) + timedelta(n), 10 + n / 2 + seasonality[n % 7])
        for n in days
    ]
    components_df = decompose_seasonal(
        table("store string, day date, x double", rows), "x", "day", partition_by
    )
    has_full_window = {n: 3 <= n < 37 and abs(n - 20) > 3 for n in days}
    assert_rows(
        components_df.select(
            datediff("day", lit("2020-01-01")), "trend", "season", "remainder"
        ),
        [
            (
                n,
                10 + n / 2 if has_full_window[n] else None,
                seasonality[n % 7],
                0.0 if has_full_window[n] else None,
            )
            for n in days
        ],
    )


def test_shift_is_included_in_feature_name_and_parameters():
    unshifted, lagged, leading = (
        TimeSpanAverage("x", "at", "7d", **shift_kwargs)
        for shift_kwargs in ({}, {"lag": "1d"}, {"lead": "1d"})
    )
    assert (lagged.name, leading.name) == (
        "rolling_avg_7d_lag_1d_x",
        "rolling_avg_7d_lead_1d_x",
    )
    assert unshifted.parameters != lagged.parameters != leading.parameters
    for shift_kwargs in (
        {"lag": "1d", "lead": "1d"},
        {"lag": "-1d"},
        {"lead": timedelta(0)},
    ):
        with pytest.raises(ValueError):
            TimeSpanAverage("x", "at", "7d", **shift_kwargs)


def test_day_window_uses_calendar_days_and_keeps_precision_after_large_value(table):
    observations = [
        (0, 1e300),
        (27, 3.0),
        (28, 1.0),
        (28, 2.0),
        (100, None),
        (None, 5.0),
    ]
    rows = [
        (n, None if day is None else date(2020, 1, 1) + timedelta(day), x)
        for n, (day, x) in enumerate(observations)
    ]
    result = TimeSpanAverage("x", "day", "28d")(
        table("n int, day date, x double", rows)
    )
    assert column(result, "rolling_avg_28d_x", "n") == [
        1e300,
        5e299,
        2.0,
        2.0,
        None,
        None,
    ]


def test_hot_key_within_single_window_is_split_into_blocks(spark, monkeypatch):
    captured_blocks = []

    def spy_in_blocks(*args, original_in_blocks=scans.in_blocks, **kwargs):
        captured_blocks.append(original_in_blocks(*args, **kwargs))
        return captured_blocks[-1]

    monkeypatch.setattr(scans, "in_blocks", spy_in_blocks)
    skewed_df = spark.range(40_000).selectExpr(
        "id", "'hot' AS store", "timestamp_millis(id) AS at", "id AS sales"
    )
    result = TimeSpanAverage("sales", "at", "24h", "store", output="mean")(skewed_df)
    assert result.filter("mean = id / 2").count() == 40_000
    (blocks,) = captured_blocks
    assert (
        blocks.rows.groupBy(*blocks.partition_by).count().agg(F.max("count")).first()[0]
        <= 80_000 / 8 + 1
    )


def compute_reference_decayed_means(rows, half_life):
    weighted_sum = 0.0
    total_weight = 0.0
    last_ts = None
    means = {}
    for row in rows:
        if counts(row):
            decay = 0.5 ** ((row[2] - (last_ts or row[2])) / half_life)
            weighted_sum = weighted_sum * decay + row[3]
            total_weight = total_weight * decay + 1
            last_ts = row[2]
        means[row[0]] = weighted_sum / total_weight if total_weight else None
    return means


@pytest.mark.parametrize("partition_by", [(), "store"], ids=["whole table", "by store"])
def test_decayed_means_match_sequential_recurrence(table, n_blocks, partition_by):
    rows = make_reports(
        400,
        [
            timedelta(0),
            *[timedelta(seconds=7)] * 30,
            timedelta(minutes=9),
            timedelta(days=400),
        ],
    )
    rows = [
        (n, store, ts, None if 100 <= n < 160 else sales)
        for n, store, ts, sales in rows
    ]
    groups = (
        [[row for row in rows if row[1] == store] for store in ("hot", "a", "b")]
        if partition_by
        else [rows]
    )
    half_lives = [timedelta(seconds=1), timedelta(days=7), timedelta.max]
    means = [
        {
            n: mean
            for group in groups
            for n, mean in compute_reference_decayed_means(group, half_life).items()
        }
        for half_life in half_lives
    ]
    features = [
        ExpandingAverage("sales", ("at", "n"), partition_by, half_life)
        for half_life in (*half_lives[:2], None)
    ]
    result = (
        ExpandingAverage.add_all(
            table(SCHEMA, random.Random(0).sample(rows, 400)), features
        )
        .orderBy("n")
        .collect()
    )
    for feature, expected, tolerance in zip(features, means, (1e-12, 1e-12, 1e-4)):
        assert [row[feature.name] for row in result] == pytest.approx(
            list(map(expected.get, range(400))), abs=tolerance
        )


def test_decayed_mean_matches_hand_computed_values(table):
    rows = [
        (0, "a", START, None),
        (1, "a", START, 8.0),
        (2, "a", START + timedelta(hours=2), 3.0),
    ]
    result = ExpandingAverage("sales", ("at", "n"), half_life="1h")(table(SCHEMA, rows))
    assert column(result, "decayed_avg_1h_sales", "n") == pytest.approx(
        [None, 8, (8 / 4 + 3) / (1 / 4 + 1)]
    )


def test_global_window_does_not_shuffle_all_rows_to_single_partition(spark):
    df = spark.range(20_000).selectExpr(
        "id", "timestamp_seconds(id div 2) AS at", "1 AS sales"
    )
    result = ExpandingAverage("sales", ("at", "id"), statistic="count")(df)
    assert all(
        "HashAggregate" in child or "SortAggregate" in child
        for child in find_single_partition_inputs(get_physical_plan(result))
    )
    assert result.filter("expanding_count_sales = id + 1").count() == 20_000


def find_single_partition_inputs(plan):
    return re.findall(r"SinglePartition.*\n(.*)", plan)


def test_duplicate_order_key_raises_regardless_of_block_boundaries(table, n_blocks):
    with pytest.raises(Exception, match="not unique"):
        ExpandingAverage("sales", "at")(
            table(SCHEMA, [(0, "a", START, 1.0), (1, "a", START, 2.0)])
        ).collect()


def test_time_span_and_expanding_features_are_saved_and_loaded(table, registry):
    df = table(SCHEMA, make_reports(30, [timedelta(hours=5)]))

    def run(duration):
        features = [
            TimeSpanAverage("sales", "at", duration, "store"),
            ExpandingAverage("sales", "at", (), duration),
        ]
        return run_features(df, features, registry, "n")

    first_run = run("1d")
    cached_run = run(timedelta(hours=24))
    changed_run = run("2d")
    assert [
        step.method
        for result in (first_run, cached_run, changed_run)
        for step in result.steps
    ] == [method for method in ("calculated", "loaded", "calculated") for _ in range(2)]
    assert_rows(cached_run.data.drop("sales"), first_run.data.drop("sales").collect())


def test_empty_input_returns_no_rows(table):
    assert (
        TimeSpanAverage("sales", "at", "1h", "store")(table(SCHEMA, [])).collect() == []
    )
    assert (
        ExpandingAverage("sales", "at", half_life="1h")(table(SCHEMA, [])).collect()
        == []
    )


@pytest.mark.parametrize("duration", ["0d", "-1h", timedelta(0), "1.5h", "week", 7])
def test_rejects_non_positive_or_malformed_duration(duration):
    with pytest.raises(ValueError):
        TimeSpanAverage("sales", "at", duration)
    with pytest.raises(ValueError):
        ExpandingAverage("sales", "at", half_life=duration)


def test_microsecond_conversion_is_exact_regardless_of_session_time_zone(
    table, setting
):
    setting("spark.sql.session.timeZone", "America/New_York")
    dst_gap_ts = datetime(2016, 3, 13, 2, 30, 0, 1)
    row = (date(1969, 12, 31), dst_gap_ts, dst_gap_ts.replace(tzinfo=UTC))
    df = table("day date, plain timestamp_ntz, zoned timestamp", [row])
    micros_cols = [to_micros(df, name) for name in df.columns]
    assert df.select(micros_cols).first() == (
        -86_400_000_000,
        1_457_836_200_000_001,
        1_457_836_200_000_001,
    )
    round_trip_checks = [
        from_micros(micros, field.dataType) == col(field.name)
        for micros, field in zip(micros_cols, df.schema)
    ]
    assert (
        all(df.select(round_trip_checks).first())
        and format_duration(timedelta(minutes=90)) == "90min"
    )
