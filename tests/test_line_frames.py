"""Tests for rolling means and trends over array-packed series, checked against exact arithmetic."""

import random
from fractions import Fraction
from math import inf, isfinite, nan

import pytest

from featureloom import History
from featureloom.operators.history import mean_line_per_series
from featureloom.operators.line_frames import with_line_means, with_line_trend
from tests.comparing import assert_rows, column, get_physical_plan

N_DAYS = 150


def exact_mean(frame, window):
    return float(sum(map(Fraction, frame)) / window) if len(frame) == window else None


def exact_slope(frame, _):
    centered_x = [x - Fraction(len(frame) - 1, 2) for x in range(len(frame))]
    sum_of_squares = sum(x * x for x in centered_x)
    return (
        float(sum(x * Fraction(y) for x, y in zip(centered_x, frame)) / sum_of_squares)
        if sum_of_squares
        else None
    )


def brute_force_rolling(series, window, reference_fn):
    frames = [values[: day + 1][-window:] for values in series for day in range(N_DAYS)]
    results = [
        (
            reference_fn(frame, window)
            if all(value is not None and isfinite(value) for value in frame)
            else None
        )
        for frame in frames
    ]
    return [
        None if result is None else pytest.approx(result, rel=1e-12)
        for result in results
    ]


@pytest.fixture(params=["bigint", "double"])
def lines_and_history(request, table):
    """Return test series and their `History`: a typical one, all nulls, a large constant, and one per edge value."""
    rng = random.Random(5)
    base_values = [rng.randint(-5, 50) for _ in range(N_DAYS)]
    edge_values = (
        [None, 2**62]
        if request.param == "bigint"
        else [None, 1e200, nan, inf, -inf, 0.1]
    )
    series = [
        base_values,
        [None] * N_DAYS,
        [10**15] * N_DAYS,
        *([*base_values[:9], value, *base_values[10:]] for value in edge_values),
    ]
    packed_df = table(f"line_no int, cells array<{request.param}>", enumerate(series))
    return series, History(packed_df, tuple(range(1, N_DAYS + 1)))


def test_means_match_brute_force(lines_and_history):
    series, history = lines_and_history
    windows = {
        f"mean_{window}": window for window in (1, 7, 16, 17, 139, N_DAYS, N_DAYS + 1)
    }
    result = (
        with_line_means(history, windows)
        .orderBy("line_no", "date")
        .toArrow()
        .to_pydict()
    )
    assert list(result) == ["line_no", "day_index", "sales", "date", *windows]
    for name, window in windows.items():
        assert result[name] == brute_force_rolling(series, window, exact_mean)


@pytest.mark.parametrize("window", [2, 3, 32, 33, 200])
def test_trends_match_brute_force(lines_and_history, window):
    series, history = lines_and_history
    slopes = column(
        with_line_trend(history, window, "trend"), "trend", "line_no", "date"
    )
    assert slopes == brute_force_rolling(series, window, exact_slope)


def test_rolling_features_avoid_window_operator_and_validate_window_size(
    lines_and_history,
):
    _, history = lines_and_history
    assert "Window" not in get_physical_plan(
        with_line_means(history, {"mean": 99})
    ) + get_physical_plan(with_line_trend(history, 9, "up"))
    with pytest.raises(ValueError, match="at least 1"):
        with_line_means(history, {"mean": 0})
    with pytest.raises(ValueError, match="at least 2"):
        with_line_trend(history, 1, "trend")


def test_rows_with_same_series_id_are_averaged_per_day(table, as_if_large):
    rows = [
        (4, "a", [1, None, None]),
        (2, "a", [2, 5, None]),
        (3, "A", [7, None, 9]),
        (1, None, [1, 1, 1]),
    ]
    history = History(
        table("line_no int, id string, cells array<int>", rows), (1, 2, 3)
    )
    assert_rows(
        mean_line_per_series(history).lines,
        [(2, "a", [1.5, 5.0, None]), (3, "A", [7.0, None, 9.0])],
    )
