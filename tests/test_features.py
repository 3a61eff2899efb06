"""Tests for group averages, daily trends and features built from user-defined functions."""

from datetime import date, datetime, timedelta
from fractions import Fraction
from math import inf, nan

import numpy as np
import pytest

from featureloom import (
    DailyTrend,
    FrameFunction,
    GroupAverage,
    GroupAverageToDate,
    Previous,
    RollingAverage,
    SeriesFunction,
    add_features,
    on_arrays,
    run_features,
)
from featureloom.jobs.features import exponential_smoothing, median_step
from tests.comparing import assert_rows, column


def day(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(offset)


def make_single_series(table, values, dtype="double"):
    return table(
        f"g string, day date, x {dtype}",
        [("a", day(n), value) for n, value in enumerate(values)],
    )


def trend(df, window):
    feature = DailyTrend("g", "day", "x", window)
    return column(feature(df), feature.name, "day", "x")


def test_group_average_ignores_missing_values_and_null_keys(table):
    rows = [
        ("a", 1),
        ("a", None),
        ("a", 3),
        ("a", nan),
        ("A", None),
        (None, 9),
        ("i", inf),
        ("j", inf),
        ("j", -inf),
    ]
    df = table("at int, g string, x double", [(i, *row) for i, row in enumerate(rows)])
    assert column(GroupAverage("g", "x")(df), "group_avg_g_x", "at") == [
        2,
        2,
        2,
        2,
        None,
        None,
        inf,
        None,
        None,
    ]


def test_feature_preserves_column_order_and_can_be_applied_twice(table):
    df = (
        table("x int, g string", [(1, "a")])
        .transform(GroupAverage("g", "x"))
        .transform(GroupAverage("g", "x"))
    )
    assert df.columns == ["x", "g", "group_avg_g_x"]


def test_features_can_be_joined_to_another_dataframe(table):
    source_df = table("g string, h int, x int", [("a", 1, 2), ("a", 2, 4), ("b", 2, 9)])
    target_df = table("g string, h int", [("a", 2), ("new", 1), (None, None)])
    result = add_features(
        source_df, [GroupAverage("g", "x"), GroupAverage("h", "x")], to=target_df
    )
    assert_rows(
        result, [("a", 2, 3.0, 6.5), ("new", 1, None, 2.0), (None, None, None, None)]
    )


def test_trend_ignores_date_gaps_and_weights_dates_equally(table):
    df = table(
        "g string, day date, x int",
        [("a", day(n), x) for n, x in ((1, 1), (2, 0), (2, 4), (10, 3))],
    )
    assert trend(df, 3) == pytest.approx([None, 1.0, 1.0, 1.0])


@pytest.mark.parametrize("gap", [None, nan, inf])
def test_trend_is_null_when_frame_contains_null_or_non_finite_mean(table, gap):
    assert trend(make_single_series(table, [1, 3, gap, 4, 6, 10]), 3) == pytest.approx(
        [None, 2.0, None, None, None, 3.0]
    )


def test_trend_of_large_constant_is_exactly_zero(table):
    assert (
        trend(make_single_series(table, [1e12 + 1 / 3] * 40), 30) == [None] + [0.0] * 39
    )


def test_trend_error_is_bounded_relative_to_largest_value_in_frame(table):
    values = [0.3, 1.1, 1e14, 0.7, 2.9, 0.2, 1.3, 0.4, 5.0, 0.1]
    for end, slope in enumerate(
        trend(make_single_series(table, values), 5)[1:], start=2
    ):
        frame = values[max(end - 5, 0) : end]
        n = len(frame)
        exact_slope = (
            sum((x - Fraction(n - 1, 2)) * Fraction(y) for x, y in enumerate(frame))
            * 12
            / (n**3 - n)
        )
        assert slope == pytest.approx(float(exact_slope), rel=0, abs=1e-15 * max(frame))


def test_trend_over_timestamps_is_correct_across_blocks(table, as_if_large):
    rows = [
        ("a", datetime(2020, 1, 1) + timedelta(seconds=n), n * n) for n in range(60)
    ]
    expected = [None, 1.0, *(2.0 * n for n in range(1, 59))]
    assert trend(table("g string, day timestamp_ntz, x int", rows), 3) == pytest.approx(
        expected
    )


def test_rejects_window_smaller_than_two():
    with pytest.raises(ValueError, match="at least 2"):
        DailyTrend("g", "day", "x", 1)
    with pytest.raises(ValueError, match="at least 2"):
        FrameFunction("out", "g", "day", "x", median_step, window=1)


@pytest.mark.parametrize("in_numpy", [False, True])
def test_frame_function(table, in_numpy):
    function = (
        on_arrays(lambda frame: np.median(np.diff(frame))) if in_numpy else median_step
    )
    feature = FrameFunction("step", "g", "day", "x", function, window=4)
    result = feature(make_single_series(table, [1, 2, 100, 4, 6, None, 7]))
    assert column(result, "step", "day") == [None, 1.0, 49.5, 1.0, 2.0, None, None]


def test_series_function_receives_full_series_across_arrow_batches(table, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        (f"s{length:02}", day(n), 1) for length in range(1, 25) for n in range(length)
    ]
    feature = SeriesFunction(
        "share", "g", "day", "x", lambda values: values.cumsum() / len(values)
    )
    expected = [(n + 1) / length for length in range(1, 25) for n in range(length)]
    assert (
        column(
            feature(table("g string, day date, x int", rows[::-1])), "share", "g", "day"
        )
        == expected
    )


def test_smoothing_starts_at_first_value_and_forward_fills_nulls(table):
    feature = SeriesFunction("smooth", "g", "day", "x", exponential_smoothing)
    result = feature(make_single_series(table, [None, 10, None, 20]))
    assert column(result, "smooth", "day") == pytest.approx([None, 10.0, 10.0, 11.0])


def test_explicit_output_name_avoids_default_name_collision(table, registry):
    df = table("k int, g string, x int", [(1, "a", 2), (2, "b", 4), (3, "a", 8)])
    features = [
        RollingAverage("x", 2, "k"),
        RollingAverage("x", 2, "k", "g", output="within_g"),
    ]
    result = run_features(df, features, registry, "k").data.drop("g", "x")
    assert result.columns == ["k", "rolling_avg_w2_x", "within_g"]
    assert_rows(result, [(1, None, None), (2, 3.0, None), (3, 6.0, 5.0)])


def test_previous_excludes_current_date(table):
    df = table(
        "g string, day date, x int",
        [("a", day(n), x) for n, x in ((0, 2), (0, 4), (5, 9), (6, 1000))],
    )
    feature = Previous(GroupAverageToDate("g", "day", "x"))
    assert column(feature(df), feature.name, "day") == [None, None, 3.0, 5.0]
    with pytest.raises(TypeError, match="g is string, not date"):
        Previous(GroupAverage("g", "x"))(df)


def test_series_function_rejects_non_date_order_column(table):
    df = table("g string, day bigint, x int", [("a", 1, 1)])
    with pytest.raises(TypeError, match="DATE"):
        SeriesFunction("out", "g", "day", "x", exponential_smoothing)(df)
