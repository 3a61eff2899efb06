"""DuckDB reference queries for the expected output of the modelling jobs that have an exact result."""

from featureloom.jobs.shared_sql import (
    LATEST_REPORTS,
    LONG_SALES,
    PREPARED,
    group_mean,
    rolling_mean,
    snap_to_zero,
)

_LINE_WINDOW = "PARTITION BY line_no ORDER BY date"

NEXT_DAY_CORRELATIONS = f"""
WITH examples AS (
  SELECT lead(sales) OVER ({_LINE_WINDOW}) AS target,
         {rolling_mean("sales", 7, _LINE_WINDOW)} AS rolling_avg_w7_sales,
         {rolling_mean("sales", 28, _LINE_WINDOW)} AS rolling_avg_w28_sales,
         {rolling_mean("sales", 364, _LINE_WINDOW)} AS rolling_avg_w364_sales,
         {group_mean("item_id", "sales")} AS group_avg_item_id_sales,
         {group_mean("store_id", "sales")} AS group_avg_store_id_sales
  FROM {LONG_SALES}
  UNION ALL BY NAME SELECT NULL AS target)
SELECT feature_name, count(x + target) AS n_pairs,
       if(min(x + 0 * target) < max(x + 0 * target) AND min(target + 0 * x) < max(target + 0 * x),
          corr(x, target), NULL) AS correlation
FROM examples UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS('_sales$'))) GROUP BY ALL
"""

TREND_BACKTEST = f"""
WITH daily AS (
  SELECT *, day - cutoff_day AS x
  FROM (SELECT *, unnest([1857, 1885]) AS cutoff_day
        FROM (SELECT item_id, day, avg(sales) AS y FROM {LONG_SALES} WHERE item_id IS NOT NULL GROUP BY ALL))),
fits AS (
  SELECT item_id, cutoff_day, avg(y) AS flat, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
  FROM daily WHERE x BETWEEN -29 AND 0 GROUP BY ALL HAVING count(y) = 30)
SELECT item_id, cutoff_day, count(y)::INT AS n_days, {snap_to_zero("sqrt(avg((y - flat) ** 2))")} AS rmse_flat,
       {snap_to_zero("sqrt(avg((y - intercept - slope * x) ** 2))")} AS rmse_trend
FROM daily LEFT JOIN fits USING (item_id, cutoff_day) WHERE x BETWEEN 1 AND 28 GROUP BY item_id, cutoff_day
"""

NEXT_DAY_REGRESSION = f"""
WITH examples AS MATERIALIZED (
  SELECT dept_id, sales::HUGEINT AS y, sum(sales) OVER ({_LINE_WINDOW} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS a,
         sum(sales) OVER four_weeks AS b
  FROM {LONG_SALES} WHERE dept_id IS NOT NULL
  WINDOW four_weeks AS ({_LINE_WINDOW} ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
  QUALIFY count(sales) OVER four_weeks = 28 AND sales IS NOT NULL),
moments AS (
  SELECT dept_id, count(*) AS n, avg(a) AS mean_a, avg(b) AS mean_b, avg(y) AS mean_y,
         (n * sum(a * a) - sum(a) * sum(a))::DOUBLE AS aa, (n * sum(a * b) - sum(a) * sum(b))::DOUBLE AS ab,
         (n * sum(b * b) - sum(b) * sum(b))::DOUBLE AS bb, (n * sum(y * a) - sum(y) * sum(a))::DOUBLE AS ya,
         (n * sum(y * b) - sum(y) * sum(b))::DOUBLE AS yb
  FROM examples GROUP BY dept_id),
fits AS (
  SELECT dept_id, nullif(aa * bb - ab * ab, 0) AS determinant, (ya * bb - yb * ab) / determinant AS wa,
         (yb * aa - ya * ab) / determinant AS wb, mean_y - wa * mean_a - wb * mean_b AS intercept
  FROM moments)
SELECT dept_id, count(*) AS n_examples, intercept, wa * 7 AS weight_w7, wb * 28 AS weight_w28,
       sqrt(avg((y - intercept - wa * a - wb * b) ** 2)) AS rmse
FROM examples JOIN fits USING (dept_id) GROUP BY ALL
"""

POINT_IN_TIME_ROWS = f"""
WITH origins AS (SELECT DISTINCT received_at::DATE AS origin FROM daily_sales WHERE isodow(received_at) = 1),
known AS (
  SELECT origin, id, item_id, store_id, date, sales
  FROM daily_sales JOIN origins ON greatest(date, received_at) < origin
  QUALIFY row_number() OVER (PARTITION BY origin, id, date ORDER BY received_at DESC, report_id DESC) = 1),
newest AS (
  SELECT origin, id, item_id, store_id,
         {rolling_mean("sales", 28, "PARTITION BY origin, id ORDER BY date")} AS rolling_avg_w28_sales,
         if(item_id IS NULL, NULL, avg(sales) OVER (PARTITION BY origin, item_id)) AS group_avg_item_id_sales
  FROM known QUALIFY date = max(date) OVER (PARTITION BY origin, id)),
slopes AS (
  SELECT origin, store_id, if(count(*) > 1 AND count(y) = count(*), {snap_to_zero("regr_slope(y, -age)")}, NULL) AS slope
  FROM (SELECT origin, store_id, avg(sales) AS y,
               row_number() OVER (PARTITION BY origin, store_id ORDER BY date DESC) AS age
        FROM known GROUP BY origin, store_id, date)
  WHERE age <= 30 GROUP BY origin, store_id),
targets AS (
  SELECT origin, id, count(sales) AS n, sum(sales)::BIGINT AS target_sales
  FROM {LATEST_REPORTS} JOIN origins ON date BETWEEN origin AND origin + 27 GROUP BY origin, id)
SELECT newest.*, slope AS daily_rolling_w30_trend_grouped_store_id_date_sales, coalesce(n, 0)::INT AS n_target,
       target_sales
FROM newest LEFT JOIN slopes USING (origin, store_id) LEFT JOIN targets USING (origin, id)"""

_HIERARCHY = ("state", "store", "cat", "dept", "item")
_LEVELS = (
    "total",
    *_HIERARCHY,
    "state_cat",
    "state_dept",
    "store_cat",
    "store_dept",
    "state_item",
    "store_item",
)


def _aggregate_daily(level: str) -> str:
    group_cols = [f"{dim}_id" for dim in _HIERARCHY if dim in level.split("_")]
    id_exprs = ", ".join(
        f"{dim}_id" if f"{dim}_id" in group_cols else f"NULL::VARCHAR AS {dim}_id"
        for dim in _HIERARCHY
    )
    return f"""
  SELECT '{level}' AS level, {id_exprs}, day, sum(units) AS units, sum(forecast) AS forecast, sum(revenue) AS revenue
  FROM cells WHERE {" AND ".join(["true", *(f"{column} IS NOT NULL" for column in group_cols)])}
  GROUP BY {", ".join([*group_cols, "day"])}"""


SCALED_ERRORS_BY_LEVEL = f"""
WITH cells AS (
  SELECT *, avg(units) FILTER (day BETWEEN 1858 AND 1885) OVER (PARTITION BY line_no) AS forecast,
         if(day BETWEEN 1858 AND 1885 AND units > 0 AND isfinite(price) AND price > 0, units * price, 0) AS revenue
  FROM (SELECT *, date - DATE '2011-01-28' AS day, coalesce(sales, 0)::DOUBLE AS units, sell_price_per_week AS price
        FROM {PREPARED})),
days AS (
  SELECT *, if(day <= 1885 AND day > min(day) FILTER (units != 0) OVER along, units - lag(units) OVER along, NULL)
            AS change
  FROM ({" UNION ALL ".join(map(_aggregate_daily, _LEVELS))})
  WINDOW along AS (PARTITION BY level, state_id, store_id, cat_id, dept_id, item_id ORDER BY day)),
scores AS (
  SELECT level, state_id, store_id, cat_id, dept_id, item_id, sum(revenue) AS revenue,
         sqrt(avg(pow(units - forecast, 2)) FILTER (day > 1885) / nullif(avg(change * change), 0)) AS ratio
  FROM days GROUP BY ALL)
SELECT * EXCLUDE (revenue, ratio), {snap_to_zero("ratio")} AS scaled_error,
       revenue / nullif(sum(revenue) OVER (PARTITION BY level), 0) AS weight
FROM scores"""
