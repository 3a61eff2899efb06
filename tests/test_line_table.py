"""Tests for the file layout of prepared tables clustered by source line number."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import input_file_name
from featureloom.jobs import preparation

N_DAYS = 9
ID_SCHEMA = "id string, item_id string, dept_id string, cat_id string, store_id string, state_id string"


@pytest.fixture
def shop(table, tmp_path):
    """Return a function that writes a data directory whose five wide sales rows have the given line numbers."""

    def write_dataset(*line_numbers):
        data_dir = tmp_path / "-".join(map(str, line_numbers))
        item_store_pairs = [
            ("tea", "north"),
            ("jam", "north"),
            ("tea", "south"),
            (None, "south"),
            ("jam", None),
        ]
        wide_rows = [
            (
                line_no,
                f"s{-n % 5}",
                item,
                "d",
                "c",
                store,
                "x",
                *((n * day + 1) % 17 or None for day in range(N_DAYS)),
            )
            for n, (line_no, (item, store)) in enumerate(
                zip(line_numbers, item_store_pairs, strict=True)
            )
        ]
        day_schema = ", ".join(f"d_{day + 1} long" for day in range(N_DAYS))
        calendar_rows = [
            (date(2011, 1, 29) + timedelta(day), day // 4) for day in range(N_DAYS - 1)
        ]
        prices = [("north", "tea", 1, 2.5)]
        tables = {
            "sales_wide": table(f"line_no long, {ID_SCHEMA}, {day_schema}", wide_rows),
            "retail_calendar": table("date date, wm_yr_wk long", calendar_rows),
            "sell_prices": table(
                "store_id string, item_id string, wm_yr_wk long, sell_price double",
                prices,
            ),
        }
        for name, df in tables.items():
            df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
        return str(data_dir)

    return write_dataset


def test_prepared_table_keeps_each_source_line_in_one_file(spark, shop):
    df = preparation.prepare_sales_table(spark, shop(1, 2, 3, 4, 5))
    assert df.count() == 5 * N_DAYS
    assert df.select("line_no", input_file_name()).distinct().count() == 5
