"""Test interval joins, totals and merges against sets of covered hours, and promotions against hand-computed values."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from featureloom import Period, merge_overlaps, overlap_join, with_overlap_totals
from featureloom.operators.promotions import (
    find_campaigns,
    join_promotion_prices,
    find_promotions,
    with_competition,
)
from tests.comparing import assert_rows, get_physical_plan

KEYS = ["hot", "hot", "hot", "a", "b", None]
# Sentinel hours outside the range of all interval endpoints, representing an unbounded start or end.
LONG_AGO, FAR_OFF = -100, 900


def timestamp_at_hour(hour):
    return (
        None
        if hour in (None, LONG_AGO, FAR_OFF)
        else datetime(1969, 12, 25) + timedelta(hours=hour)
    )


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


def make_intervals(n_rows):
    """Generate short and long intervals, including empty, unbounded and duplicate ones."""
    rng = random.Random(n_rows)
    starts = [rng.randrange(300) for _ in range(n_rows)]
    rows = [
        (rng.choice(KEYS), n, start, start + rng.choice([-1, 0, 1, 2, 3, 3, 25]))
        for n, start in enumerate(starts)
    ]
    return [
        *rows,
        ("a", -1, None, 20),
        ("a", -2, 280, None),
        ("b", -3, None, None),
        ("hot", -4, None, -30),
        rows[0],
    ]


def get_covered_hours(row, include_end):
    _, _, start, end = row
    return set(
        range(
            LONG_AGO if start is None else start,
            (FAR_OFF if end is None else end) + include_end,
        )
    )


def intervals_overlap(left, right, key, include_end):
    same_key = not key or (left[0] is not None and left[0] == right[0])
    return same_key and not get_covered_hours(left, include_end).isdisjoint(
        get_covered_hours(right, include_end)
    )


@pytest.fixture
def side(table):
    def build(label, rows, include_end=True):
        schema = f"k string, {label} int, {label}_from timestamp_ntz, {label}_to timestamp_ntz"
        df = table(
            schema,
            [
                (k, n, timestamp_at_hour(start), timestamp_at_hour(end))
                for k, n, start, end in rows
            ],
        )
        return df, Period(f"{label}_from", f"{label}_to", include_end)

    return build


@pytest.mark.parametrize(
    ("key", "include_end", "large"),
    [("k", True, False), ("k", False, True), ((), False, False)],
)
def test_overlap_join_returns_each_pair_once(side, request, key, include_end, large):
    if large:
        request.getfixturevalue("as_if_large")
    left_rows = make_intervals(90)
    right_rows = make_intervals(70)
    (left_df, left_period), (right_df, right_period) = side(
        "l", left_rows, include_end
    ), side("r", right_rows, include_end)
    pairs_df = overlap_join(
        left_df, right_df if key else right_df.drop("k"), key, left_period, right_period
    )
    expected = [
        (left[1], right[1])
        for left in left_rows
        for right in right_rows
        if intervals_overlap(left, right, key, include_end)
    ]
    assert_rows(pairs_df.select("l", "r"), expected)
    assert "NestedLoop" not in get_physical_plan(
        pairs_df
    ) and "Cartesian" not in get_physical_plan(pairs_df)


@pytest.mark.parametrize(("key", "include_end"), [("k", True), ((), False)])
def test_overlap_totals_match_pairwise_sums(side, n_blocks, key, include_end):
    left_rows = make_intervals(90)
    right_rows = make_intervals(70)
    (left_df, left_period), (right_df, right_period) = side(
        "l", left_rows, include_end
    ), side("r", right_rows, include_end)
    totals_df = with_overlap_totals(
        left_df,
        right_df,
        key,
        left_period,
        right_period,
        {"n": lit(1), "sum": col("r")},
    )
    expected = []
    for left in left_rows:
        matches = [
            right[1]
            for right in right_rows
            if intervals_overlap(left, right, key, include_end)
        ]
        expected.append(
            (left[1], len(matches), sum(matches))
            if intervals_overlap(left, left, key, include_end)
            else (left[1], None, None)
        )
    assert_rows(totals_df.select("l", "n", "sum"), expected)


@pytest.mark.parametrize(("gap", "include_end"), [(0, True), (2, False)])
def test_merge_overlaps_matches_sequential_merge(side, n_blocks, gap, include_end):
    rows, expected = make_intervals(90), []
    for k in ("hot", "a", "b"):
        islands = []
        for hours in sorted(
            filter(
                None,
                (get_covered_hours(row, include_end) for row in rows if row[0] == k),
            ),
            key=min,
        ):
            if (
                not islands
                or min(hours) > max(map(max, islands[-1])) + (not include_end) + gap
            ):
                islands.append([])
            islands[-1].append(hours)
        for island in islands:
            coverage = Counter(hour for hours in island for hour in hours)
            expected.append(
                (
                    k,
                    timestamp_at_hour(min(coverage)),
                    timestamp_at_hour(max(coverage) + (not include_end)),
                    len(island),
                    max(coverage.values()),
                )
            )
    df, period = side("l", rows, include_end)
    assert_rows(merge_overlaps(df, "k", period, f"{gap}h"), expected)


def test_point_in_time_periods_on_either_side(table, side):
    intervals_df, period = side("l", [("a", 1, 0, 5), ("a", 2, 5, None)])
    sales_df = table(
        "k string, at timestamp_ntz, units long",
        [("a", timestamp_at_hour(hour), 10) for hour in (-1, 0, 5, 6, None)],
    )
    totals_df = with_overlap_totals(
        intervals_df, sales_df, "k", period, Period("at"), {"units": col("units")}
    )
    assert_rows(totals_df.select("l", "units"), [(1, 20), (2, 20)])
    counts_df = with_overlap_totals(
        sales_df, intervals_df, "k", Period("at"), period, {"n": lit(1)}
    )
    assert_rows(
        counts_df.select("at", "n"),
        [
            (timestamp_at_hour(-1), 0),
            (timestamp_at_hour(0), 1),
            (timestamp_at_hour(5), 2),
            (timestamp_at_hour(6), 1),
            (None, None),
        ],
    )
    assert overlap_join(sales_df, intervals_df, "k", Period("at"), period).count() == 4


def test_counts_ten_billion_overlaps_on_one_key_without_materializing_pairs(spark):
    bounds = "timestamp_seconds(id) AS since", "timestamp_seconds(id + 100000) AS until"
    df = spark.range(100_000).selectExpr("'hot' AS k", *bounds)
    period = Period("since", "until")
    assert (
        with_overlap_totals(df, df, "k", period, period, {"n": lit(1)})
        .filter("n = 100000")
        .count()
        == 100_000
    )
    assert_rows(
        merge_overlaps(df, "k", period).select("n_intervals", "peak"),
        [(100_000, 100_000)],
    )


def test_empty_inputs_and_invalid_arguments(side):
    (left_df, left_period), (right_df, right_period) = side(
        "l", [("a", 1, 0, 5)]
    ), side("r", [])
    assert_rows(overlap_join(left_df, right_df, "k", left_period, right_period), [])
    assert_rows(
        with_overlap_totals(
            left_df, right_df, "k", left_period, right_period, {"n": lit(1)}
        ).select("n"),
        [(0,)],
    )
    assert_rows(merge_overlaps(right_df, "k", right_period), [])
    with pytest.raises(ValueError, match="both sides"):
        overlap_join(left_df, left_df, "k", left_period, left_period)
    with pytest.raises(TypeError, match="integers or decimals"):
        with_overlap_totals(
            left_df, right_df, "k", left_period, right_period, {"n": lit(0.1)}
        )
    with pytest.raises(ValueError, match="with an end"):
        merge_overlaps(left_df, "k", Period("l_from"))


def test_promotions_match_hand_computed_values(table):
    promo_days = {
        ("x", "s", "i"): (0, 1, 2, 6),
        ("y", "s", "j"): (2, 3),
        ("z", "t", "i"): (3, 4),
    }
    rows = [
        (*series, day(n), n in days, 3 if n in days else 1)
        for series, days in promo_days.items()
        for n in range(8)
    ]
    sales_df = table(
        "id string, store_id string, item_id string, date date, on_promo boolean, sales long",
        rows,
    )
    promotions_df = find_promotions(sales_df)
    assert_rows(
        with_competition(promotions_df, sales_df).select(
            "id", "promo_start", "n_rivals", "store_units", "share"
        ),
        [
            ("x", day(0), 1, 14, 9 / 14),
            ("x", day(6), 0, 4, 0.75),
            ("y", day(2), 1, 10, 0.6),
            ("z", day(3), 0, 6, 1.0),
        ],
    )
    assert_rows(
        find_campaigns(promotions_df, "item_id"),
        [
            ("i", day(0), day(4), 2, 1),
            ("i", day(6), day(6), 1, 1),
            ("j", day(2), day(3), 1, 1),
        ],
    )
    prices_df = table(
        "store_id string, item_id string, spell_start date, spell_end date, sell_price double, previous_price double",
        [("s", "i", day(-9), day(0), 4.0, None), ("s", "i", day(1), day(5), 3.0, 4.0)],
    )
    assert_rows(
        join_promotion_prices(promotions_df, prices_df).select(
            "id", "shared_days", "discount"
        ),
        [("x", 1, None), ("x", 2, 0.25)],
    )
