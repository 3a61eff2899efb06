"""Tests for interval joins (against brute force), price spells and promotion lifts (against hand-computed values)."""

import random
from datetime import date, datetime, timedelta
from math import inf

import pytest

from featureloom import interval_join
from featureloom.operators import intervals
from featureloom.operators.lookup import Lookup
from featureloom.operators.spells import (
    compute_price_spells,
    compute_promotion_lifts,
    with_price_spells,
)
from tests.comparing import assert_rows, get_physical_plan

ROWS = "n int, k string, at timestamp_ntz"
INTERVALS = "k string, name int, since timestamp_ntz, until timestamp_ntz"
PRICES_SCHEMA = "store_id string, item_id string, wm_yr_wk long, sell_price double"


def timestamp_at_hour(hour):
    return None if hour is None else datetime(1969, 12, 25) + timedelta(hours=hour)


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


@pytest.mark.parametrize(
    ("key", "include_end", "large"),
    [("k", True, False), ("k", False, True), ((), True, True)],
)
def test_interval_join_returns_each_matching_pair_once(
    table, request, monkeypatch, key, include_end, large
):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(intervals, "CROWDED_FROM", 20)
    rng = random.Random(0)
    keys = ["hot", "hot", "hot", "a", "b", None]
    rows = [
        (n, rng.choice(keys), rng.choice([None, 7, 7, *rng.sample(range(400), 9)]))
        for n in range(500)
    ]
    starts = [rng.randrange(-50, 450) for _ in range(80)]
    interval_rows = [
        (rng.choice(keys), n, start, start + rng.choice([-1, 0, 1, 3, 3, 200]))
        for n, start in enumerate(starts)
    ]
    interval_rows += [("a", 100, None, 20), ("a", 101, 380, None), interval_rows[0]]

    def matches(interval, k, hour):
        start = -inf if interval[2] is None else interval[2]
        end = inf if interval[3] is None else interval[3]
        return (
            (not key or (k is not None and k == interval[0]))
            and hour is not None
            and start <= hour < end + include_end
        )

    expected = [
        (n, name)
        for n, k, hour in rows
        for name in [
            interval[1] for interval in interval_rows if matches(interval, k, hour)
        ]
        or [None]
    ]
    joined_df = interval_join(
        table(ROWS, [(n, k, timestamp_at_hour(hour)) for n, k, hour in rows]),
        table(
            INTERVALS,
            [
                (k, name, timestamp_at_hour(start), timestamp_at_hour(end))
                for k, name, start, end in interval_rows
            ],
        ),
        *(key, "at", "since", "until", include_end),
    )
    assert_rows(joined_df.select("n", "name"), expected)
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)


def test_short_intervals_use_small_bins_when_other_keys_have_long_intervals(
    spark, monkeypatch
):
    captured_lookups = []
    original_attach = Lookup.attach
    monkeypatch.setattr(
        Lookup,
        "attach",
        lambda self, *args, **kwargs: captured_lookups.append(self)
        or original_attach(self, *args, **kwargs),
    )
    short_intervals_df = spark.range(5000).selectExpr(
        "-1L AS k", "id * 10 AS since", "id * 10 + 5 AS until"
    )
    intervals_df = short_intervals_df.union(
        spark.range(5000).selectExpr("id", "0", "50000")
    )
    intervals_df = intervals_df.selectExpr(
        "k", "timestamp_seconds(since) AS since", "timestamp_seconds(until) AS until"
    )
    df = spark.range(50_000).selectExpr("-1L AS k", "timestamp_seconds(id) AS at")
    assert (
        interval_join(df, intervals_df, "k", "at", "since", "until").dropna().count()
        == 30_000
    )
    bin_counts_df = (
        captured_lookups[-1].table.groupBy(*captured_lookups[-1].keys).count()
    )
    assert bin_counts_df.selectExpr("max(count) <= 2 AND sum(count) <= 30000").first()[
        0
    ]


def test_interval_join_handles_empty_inputs(table):
    df = table(ROWS, [(1, "a", timestamp_at_hour(1))])
    intervals_df = table(INTERVALS, [("a", 1, None, None)])
    assert_rows(
        interval_join(df, intervals_df.limit(0), "k", "at", "since", "until").select(
            "n", "name"
        ),
        [(1, None)],
    )
    assert_rows(
        interval_join(df.limit(0), intervals_df, "k", "at", "since", "until"), []
    )


def test_price_spells_match_hand_computed_values(table):
    week_ids = [51, 52, 101, 102, 103, 104, 105]
    calendar_df = table(
        "date date, wm_yr_wk long",
        [(day(n), week_ids[n // 7]) for n in range(49) if n not in (0, 10)],
    )
    weekly_prices = [
        (51, 2.0),
        (52, 2.0),
        (52, 2.0),
        (77, 9.0),
        (101, 2.0),
        (102, 0.0),
        (103, 2.0),
        (104, 3.0),
        (105, inf),
    ]
    prices_df = table(PRICES_SCHEMA, [("s", "i", *row) for row in weekly_prices])
    assert_rows(
        compute_price_spells(prices_df, calendar_df).drop("store_id", "item_id"),
        [
            (51, day(1), day(20), 2.0, None),
            (103, day(28), day(34), 2.0, 2.0),
            (104, day(35), day(41), 3.0, 2.0),
        ],
    )
    sales_df = table(
        "store_id string, item_id string, date date",
        [("s", "i", day(n)) for n in (0, 10, 20, 21, 35)],
    )
    joined_df = with_price_spells(sales_df, prices_df, calendar_df).select(
        "date", "days_at_price"
    )
    assert_rows(
        joined_df,
        [(day(0), None), (day(10), 9), (day(20), 19), (day(21), None), (day(35), 0)],
    )


def test_non_promo_day_counts_toward_every_overlapping_baseline_window(table):
    rows = [
        (0, False, 100),
        (1, False, 2),
        (2, None, 50),
        (3, True, 6),
        (4, True, None),
        (6, True, 3),
        (20, True, 1),
    ]
    sales_df = table(
        "id string, date date, on_promo boolean, sales long",
        [("a", day(n), *rest) for n, *rest in rows],
    )
    assert_rows(
        compute_promotion_lifts(sales_df, days_before=5).drop("id"),
        [
            (day(3), day(4), 1, 6.0, 2, 51.0, 6 / 51),
            (day(6), day(6), 1, 3.0, 1, 2.0, 1.5),
            (day(20), day(20), 1, 1.0, 0, None, None),
        ],
    )
