"""Tests for transforming wide CSV files into the prepared feature table."""

import os
import re
import runpy
from datetime import date
from pathlib import Path

import pytest

from featureloom import (
    History,
)
from featureloom.operators import history as history_module
from featureloom.operators.history import FirstItems
from featureloom.operators.quality import run_source_checks
from featureloom.sources.csv_files import (
    export_csv,
    read_lines,
    read_text_columns,
    cast_columns,
)
from featureloom.sources.tables import read_table
from tests.comparing import assert_rows, column

# Item B comes first so that file order differs from sort order. Day 4 is missing from the calendar.
HISTORY_CSV = """id,item_id,dept_id,cat_id,store_id,state_id,d_1,d_2,d_3,d_4
B_S1,B,DEPT,CAT,S1,CA,1,2,3,4
A_S1,A,DEPT,CAT,S1,CA,3,4,7,4
B_S2,B,DEPT,CAT,S2,TX,0,0,2,6
A_S2,A,DEPT,CAT,S2,TX,8,4,2,0
"""
CALENDAR_CSV = """date,wm_yr_wk,d,is_open,rain,remark
2011-01-29,11101,d_1,1,0.5,NA
2011-01-30,11101,d_2,0,NA,calm
2011-01-31,11102,d_3,1,2,7
"""
PRICES_CSV = """store_id,item_id,wm_yr_wk,sell_price
S1,A,11101,2.0
S1,A,11102,2.5
S1,B,11101,1.0
S2,A,11102,3.0
"""
SORT_COLUMNS = ("date", "line_no")


def test_csv_round_trip_preserves_strings(spark, table, tmp_path):
    # Synthetic edge cases for CSV quoting and escaping.
    texts = [
        "a\rb",
        "a\r\nb",
        "a\n",
        " ",
        "\t",
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        "#",
        "\ufeffa",
        "a\x00b",
        "\x00",
        "None",
    ]
    path = export_csv(
        table("text string, n int", zip(texts, range(99))), str(tmp_path / "csv")
    )
    loaded_df = cast_columns(
        read_text_columns(spark, path, multiline=True), {"n": "int"}, path
    )
    assert column(loaded_df, "text", "n") == texts


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "300")
    lines = [f"line {n * 7919 % 400}" for n in range(400)]
    (tmp_path / "a.csv").write_text("\n".join(lines[:100]))
    (tmp_path / "b.csv").write_text("\n".join(lines[100:]))
    numbered_df = read_lines(spark, str(tmp_path)).select("line_id", "line")
    assert_rows(numbered_df, list(enumerate(lines)))


@pytest.mark.parametrize("most_in_one_task", [100, 0])
def test_first_items_follow_file_order_and_count_null_once(
    table, monkeypatch, most_in_one_task
):
    monkeypatch.setattr(history_module, "MAX_TOP_ITEMS", most_in_one_task)
    df = table(
        "line_no bigint, item_id string",
        [(9, None), (5, "a"), (2, None), (7, "z"), (1, "z")],
    )
    assert_rows(
        FirstItems(df, 2).keep(df),
        [(1, "z", 1), (2, None, 2), (7, "z", 1), (9, None, 2)],
    )


def test_history_rejects_missing_and_ambiguous_day_columns(table):
    with pytest.raises(ValueError, match="d_2"):
        History.from_wide(table("line_no int, d_1 int", []), [1, 2])
    with pytest.raises(ValueError, match="same day"):
        History.from_wide(table("line_no int, d_1 int, d_01 int", []))


def test_source_checks_validate_schema_first(spark, odd_dir):
    wide, calendar, prices = (
        read_table(spark, odd_dir, n)
        for n in ("sales_wide", "retail_calendar", "sell_prices")
    )
    with pytest.raises(ValueError, match="wm_yr_wk"):
        run_source_checks(wide, calendar.drop("wm_yr_wk"), prices)
    with pytest.raises(TypeError, match="sell_price is string"):
        run_source_checks(
            wide,
            calendar,
            prices.withColumn("sell_price", prices.sell_price.cast("string")),
        )
