"""DuckDB reference queries for the expected output of the exact profiling jobs."""

from featureloom.jobs.shared_sql import (
    LATEST_REPORTS,
    LONG_SALES,
    SNAPSHOT_REPORTS,
    nan_to_null,
    rolling_mean,
    summary_aggregates,
)


def _value_counts(**value_exprs: str) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS column_name, {expr} AS value, count(*) AS value_count,
                   (SELECT count(*) FROM daily_sales) AS n_rows
            FROM daily_sales WHERE {name} IS NOT NULL GROUP BY {name}"""
        for name, expr in value_exprs.items()
    )


NUMERIC_STATISTICS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, {summary_aggregates("x")}
        FROM (SELECT {nan_to_null(f"{name}::DOUBLE")} AS x FROM daily_sales)"""
    for name in ("sales", "revenue", "on_promo")
)

TEXT_COUNTS = _value_counts(
    id="id", item_id="item_id", store_id="store_id", note="note"
)

DATETIME_COUNTS = _value_counts(
    date="strftime(date, '%Y-%m-%d')",
    received_at="strftime(received_at, '%Y-%m-%d %H:%M:%S.%f')",
)

DAY_STATISTICS = f"""
SELECT column_name, count(day) AS n_rows, count(day) - count(sales) AS n_null, {summary_aggregates("sales::DOUBLE")}
FROM (DESCRIBE sales_wide) LEFT JOIN {LONG_SALES} ON column_name = 'd_' || day
WHERE regexp_full_match(column_name, 'd_[0-9]+') GROUP BY column_name
"""

LONG_TABLE_PROFILE = f"""
WITH cells AS MATERIALIZED (SELECT * FROM {LONG_SALES})
SELECT 'sales' AS column_name, 'numeric' AS kind, count(*) AS n_rows, {summary_aggregates("sales::DOUBLE")},
       NULL::BIGINT AS n_distinct, NULL::BIGINT AS top_count
FROM cells
""" + "\n".join(
    f"""UNION ALL
        SELECT '{name}', '{kind}', (SELECT count(*) FROM cells), NULL, NULL, NULL, NULL, count(*), coalesce(max(n), 0)
        FROM (SELECT count(*) AS n FROM cells WHERE {name} IS NOT NULL GROUP BY {name})"""
    for name, kind in (
        ("date", "datetime"),
        ("item_id", "string"),
        ("store_id", "string"),
    )
)

STATISTICS_BY_ARRIVAL = f"""
SELECT arrival_day, count(*) OVER so_far AS n_rows, {summary_aggregates("sales::DOUBLE", "OVER so_far")}
FROM (SELECT received_at::DATE AS arrival_day, sales FROM daily_sales)
WINDOW so_far AS (ORDER BY arrival_day)
QUALIFY row_number() OVER (PARTITION BY arrival_day) = 1
"""

STORE_DAY_CHANGES = f"""
WITH earlier AS (SELECT store_id, date, list((id, sales) ORDER BY id) AS pairs FROM {SNAPSHOT_REPORTS} GROUP BY ALL),
now AS (SELECT store_id, date, list((id, sales) ORDER BY id) AS pairs FROM {LATEST_REPORTS} GROUP BY ALL)
SELECT coalesce(earlier.store_id, now.store_id) AS store_id, coalesce(earlier.date, now.date) AS date,
       coalesce(len(earlier.pairs), 0) AS n_old, coalesce(len(now.pairs), 0) AS n_new,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed'
            WHEN earlier.pairs IS NOT DISTINCT FROM now.pairs THEN 'same' ELSE 'changed' END AS status
FROM earlier FULL JOIN now ON earlier.store_id IS NOT DISTINCT FROM now.store_id AND earlier.date = now.date
"""


def _feature_values(relation: str) -> str:
    return f"""(
  UNPIVOT (SELECT store_id, date, sales::DOUBLE AS sales,
                  {rolling_mean("sales::DOUBLE", 28, "PARTITION BY id ORDER BY date")} AS rolling_avg_w28_sales
           FROM {relation})
  ON sales, rolling_avg_w28_sales INTO NAME feature_name VALUE value)"""


_LATEST_LINES = f"(SELECT * FROM {LONG_SALES} QUALIFY line_no = max(line_no) OVER (PARTITION BY id))"

MONTHLY_DRIFT = f"""
WITH past AS (SELECT store_id, feature_name, value, count(*) AS n FROM {_feature_values(_LATEST_LINES)} GROUP BY ALL),
recent AS (
  SELECT store_id, date_trunc('month', date)::DATE AS month_start, feature_name, value, count(*) AS n
  FROM {_feature_values(LATEST_REPORTS)} WHERE store_id IS NOT NULL GROUP BY ALL),
counts AS (
  SELECT store_id, month_start, feature_name, value, 0 AS before, n AS now FROM recent UNION ALL
  SELECT store_id, month_start, feature_name, value, n, 0
  FROM past JOIN (SELECT DISTINCT store_id, month_start, feature_name FROM recent) USING (store_id, feature_name)),
gaps AS (
  SELECT *, abs(sum(before) OVER up_to / nullif(sum(before) OVER whole, 0) - sum(now) OVER up_to / sum(now) OVER whole)
            AS gap
  FROM counts WINDOW whole AS (PARTITION BY store_id, month_start, feature_name), up_to AS (whole ORDER BY value))
SELECT store_id, month_start, feature_name, sum(before)::BIGINT AS n_history, sum(now)::BIGINT AS n_current,
       max(gap) AS distance
FROM gaps GROUP BY ALL"""

# Exact counts. The sketch estimates match these as long as the sketches retain every item.
EXACT_ASSORTMENT_OVERLAP = f"""
WITH sold AS (SELECT DISTINCT store_id, item_id, year(date) AS year FROM {LONG_SALES} WHERE sales > 0),
units AS (
  SELECT DISTINCT 'store' AS level, store_id FROM sales_wide WHERE store_id IS NOT NULL UNION ALL SELECT 'chain', NULL),
sizes AS (
  SELECT level, u.store_id, earlier_year::INT AS earlier_year, later_year::INT AS later_year,
         count(DISTINCT item_id) AS either, count(DISTINCT item_id) FILTER (year = earlier_year) AS earlier,
         count(DISTINCT item_id) FILTER (year = later_year) AS later
  FROM units u CROSS JOIN range(2011, 2017) a(earlier_year) JOIN range(2011, 2017) b(later_year)
       ON earlier_year < later_year
  LEFT JOIN sold s ON (level = 'chain' OR s.store_id = u.store_id) AND year IN (earlier_year, later_year)
  GROUP BY 1, 2, 3, 4)
SELECT level, store_id, earlier_year, later_year, either AS approx_either, earlier + later - either AS approx_kept,
       either - later AS approx_dropped, either - earlier AS approx_added
FROM sizes"""
