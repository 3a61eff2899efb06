"""Tests for upserting long-format sales into the wide history and converting between the two formats."""

from datetime import date, timedelta

import pytest

from featureloom import History
from featureloom.functions.days import FIRST_DAY
from featureloom.jobs import ingestion, inputs
from featureloom.operators.history import ID_COLUMNS, deduplicate_series
from featureloom.operators.widening import merge_figures, to_wide
from tests.comparing import assert_rows, assert_same_table, get_physical_plan

WIDE = "line_no long, id string, item_id string"
FIGURES = "id string, item_id string, date date, sales long"


def date_at_day(day_number):
    return FIRST_DAY + timedelta(day_number - 1)


def test_merge_upserts_sales_in_one_shuffle(table):
    rows = [
        (1, "a", "old", 9, 9, 9),
        (5, "a", None, 1, 2, 3),
        (2, "b", "tea", 4, None, 6),
        (3, None, "x", 0, 0, 0),
    ]
    history = History.from_wide(table(f"{WIDE}, d_1 long, d_2 long, d_3 long", rows))
    updates = [
        ("a", "x", 1, 10),
        ("a", "x", 2, None),
        ("a", "x", 5, 50),
        ("b", "x", 0, 7),
        ("early", "x", -3, 7),
    ]
    updates += [("new", "first", 2, 20), ("new", "latest", 4, 40)]
    wide_df = to_wide(
        merge_figures(
            history,
            table(
                FIGURES, [(*ids, date_at_day(n), sales) for *ids, n, sales in updates]
            ),
        )
    )
    assert wide_df.columns == [
        "line_no",
        "id",
        "item_id",
        "d_1",
        "d_2",
        "d_3",
        "d_4",
        "d_5",
    ]
    assert get_physical_plan(wide_df).count(" Exchange ") == 1
    assert_rows(
        wide_df,
        [
            (5, "a", None, 10, None, 3, None, 50),
            (2, "b", "tea", 4, None, 6, None, None),
            (None, "new", "latest", None, 20, None, 40, None),
        ],
    )


def test_merge_fills_missing_day_columns_and_rejects_out_of_range_date(table):
    history = History.from_wide(
        table(f"{WIDE}, d_4 long, d_2 long", [(1, "a", "tea", 4, 2)])
    )
    assert_rows(
        to_wide(merge_figures(history, table(FIGURES, []))),
        [(1, "a", "tea", None, 2, None, 4)],
    )
    with pytest.raises(ValueError, match="no column"):
        merge_figures(history, table(FIGURES, [("a", "tea", date(9999, 1, 1), 1)]))


def test_history_round_trips_through_long_format(spark, odd_dir):
    history = deduplicate_series(inputs.history(spark, odd_dir)).stored()
    rebuilt = merge_figures(
        history.with_lines(history.lines.limit(0)), history.to_long()
    )
    assert sorted(rebuilt.lines.drop("line_no").collect()) == sorted(
        history.lines.drop("line_no").collect()
    )


def test_published_wide_table_matches_upserted_sales(spark, odd_dir, tmp_path):
    ingestion.republish_wide_history(spark, odd_dir, str(tmp_path))
    published_df = spark.read.parquet(str(tmp_path / "sales_wide"))
    assert published_df.columns == [
        *ID_COLUMNS,
        *(f"d_{day}" for day in range(1, len(published_df.columns) - 5)),
    ]
    long_dfs = History.from_wide(published_df).unpacked(), ingestion.upsert_daily_sales(
        spark, odd_dir
    )
    assert_same_table(
        *(df.select("id", "date", "sales").dropna().toArrow() for df in long_dfs)
    )
