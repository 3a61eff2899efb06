"""DuckDB reference queries for the expected output of the preparation jobs."""

from featureloom.jobs.shared_sql import LATEST_REPORTS, LONG_SALES, PREPARED

_RANKED_ITEMS = """(
  SELECT line_no, id, item_id, store_id, dense_rank() OVER (ORDER BY first_line)::INT AS item_rank
  FROM (SELECT line_no, id, item_id, store_id, min(line_no) OVER (PARTITION BY item_id) AS first_line
        FROM sales_wide))"""

FIRST_500_ITEMS = f"SELECT line_no FROM {_RANKED_ITEMS} WHERE item_rank <= 500"


def _csv_round_trip_cte(table: str, *string_columns: str) -> str:
    """Build a CTE that shadows `table`, replacing CSV missing-value markers with null in `string_columns`."""
    replacements = (
        f"if({col} IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, {col}) AS {col}"
        for col in string_columns
    )
    return (
        f"{table} AS (SELECT * REPLACE ({', '.join(replacements)}) FROM main.{table})"
    )


PREPARED_SALES = f"""
WITH {_csv_round_trip_cte("sales_wide", "id", "item_id", "dept_id", "cat_id", "store_id", "state_id")},
     {_csv_round_trip_cte("retail_calendar", "weekday", "event_name")},
     {_csv_round_trip_cte("sell_prices", "item_id", "store_id")}
SELECT * FROM {PREPARED}
"""

PREPARED_SAMPLE = f"SELECT * FROM {PREPARED} WHERE date < DATE '2011-01-29' + 38 AND line_no IN ({FIRST_500_ITEMS})"

FIRST_ITEMS = f"SELECT * FROM {_RANKED_ITEMS} WHERE item_rank <= 3"

NUMBERED_DAYS = f"""
SELECT row_number() OVER (ORDER BY date, line_no) - 1 AS row_pos, line_no, id, date, sales FROM {LONG_SALES}
"""

SOURCE_VALIDATION_ERRORS = f"""
WITH cells AS MATERIALIZED (SELECT sales FROM {LONG_SALES}),
days AS (
  SELECT DATE '2011-01-29' + (column_name[3:]::INT - 1) AS date
  FROM (DESCRIBE sales_wide) WHERE regexp_full_match(column_name, 'd_[0-9]+'))
SELECT 'null_series_key' AS check_name, count(*) AS n_bad FROM sales_wide WHERE item_id IS NULL OR store_id IS NULL
UNION ALL SELECT 'repeated_series', count(*) - count(DISTINCT (item_id, store_id))
  FROM sales_wide WHERE item_id IS NOT NULL AND store_id IS NOT NULL
UNION ALL SELECT 'null_cell', count(*) FROM cells WHERE sales IS NULL
UNION ALL SELECT 'negative_cell', count(*) FROM cells WHERE sales < 0
UNION ALL SELECT 'day_not_in_calendar', count(*) FROM days ANTI JOIN retail_calendar USING (date)
UNION ALL SELECT 'repeated_price_key', count(*) - count(DISTINCT (store_id, item_id, wm_yr_wk)) FROM sell_prices
UNION ALL SELECT 'bad_price', count(*) FROM sell_prices WHERE (isfinite(sell_price) AND sell_price > 0) IS NOT TRUE
UNION ALL SELECT 'week_not_in_calendar', count(*) FROM sell_prices ANTI JOIN retail_calendar USING (wm_yr_wk)
UNION ALL SELECT 'price_without_series', count(*) FROM sell_prices ANTI JOIN sales_wide USING (item_id, store_id)
"""

PRICE_COVERAGE = f"""
SELECT store_id, year(date)::INT AS sales_year, count(*) AS n_rows, count(*) - count(wm_yr_wk) AS n_no_calendar,
       count(sell_price_per_week) AS n_priced, count(unpriced) AS n_sold_unpriced,
       coalesce(sum(unpriced), 0)::BIGINT AS units_unpriced
FROM (SELECT *, if(sales > 0 AND sell_price_per_week IS NULL, sales, NULL) AS unpriced FROM {PREPARED})
WHERE store_id IS NOT NULL GROUP BY ALL
"""

SAMPLED_SERIES = f"""
SELECT store_id, id, weight,
       (row_number() OVER (PARTITION BY store_id ORDER BY -ln(chance) / weight, id))::INT AS draw_no,
       count(*) OVER (PARTITION BY store_id) AS n_candidates
FROM (SELECT store_id, id, sum(revenue) AS weight,
             (('0x' || md5('42:' || id)[:13])::BIGINT + 0.5::DOUBLE) / pow(2, 52) AS chance
      FROM {LATEST_REPORTS} WHERE store_id IS NOT NULL AND isfinite(revenue) AND revenue > 0 GROUP BY store_id, id)
QUALIFY draw_no <= 5"""
