"""DuckDB reference queries for the expected output of the feature reuse jobs."""

from featureloom.jobs.shared_sql import (
    LATEST_REPORTS,
    LONG_SALES,
    PREPARED,
    PRICES,
    REPORTS,
    SNAPSHOT_REPORTS,
    group_mean,
    nan_to_null,
    finite_or_null,
    rolling_mean,
    snap_to_zero,
    daily_trends,
)

_ROLLING_MEAN_28 = rolling_mean("sales", 28, "PARTITION BY id ORDER BY date")

_ORIGINAL_REPORTS = """(
  SELECT * FROM daily_sales QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY received_at, report_id) = 1)"""

RETAIL_FEATURES = f"""
WITH prepared AS MATERIALIZED (SELECT * FROM {PREPARED})
SELECT line_no, id, item_id, store_id, date, sales, sell_price_per_week,
       {rolling_mean("sales", 1000, "ORDER BY date, line_no")} AS rolling_avg_w1000_sales,
       {group_mean("item_id", "sales")} AS group_avg_item_id_sales,
       {group_mean("store_id", "sales")} AS group_avg_store_id_sales,
       trend AS daily_rolling_w30_trend_grouped_store_id_date_sales
FROM prepared LEFT JOIN {daily_trends("prepared", "store_id", "sales")} USING (store_id, date)
"""

LOADED_ROLLING_AVERAGE = f"""
SELECT report_id, sales, {rolling_mean("sales", 1000)} AS rolling_avg_w1000_sales, 'loaded' AS method FROM {REPORTS}
"""

PARTLY_LOADED_FEATURES = f"""
SELECT report_id, 'group_avg_item_id_sales' AS feature_name, {group_mean("item_id", "sales")} AS value,
       'loaded' AS method FROM {REPORTS}
UNION ALL SELECT report_id, 'group_avg_store_id_sales', {group_mean("store_id", "sales")}, 'calculated' FROM {REPORTS}
UNION ALL SELECT report_id, 'rolling_avg_w7_sales', {rolling_mean("sales", 7)}, 'loaded' FROM {REPORTS}
UNION ALL SELECT report_id, 'rolling_avg_w28_sales', {rolling_mean("sales", 28)}, 'calculated' FROM {REPORTS}
"""

REFRESHED_STORE_MEANS = f"""
SELECT unnest([1, 2, 3]) AS run_no, store_id, mean AS group_avg_store_id_sales,
       unnest(['calculated', 'calculated', 'loaded']) AS method, unnest([1, 2, 2]) AS saved_by_run
FROM (SELECT store_id, avg(sales) AS mean FROM {REPORTS} WHERE store_id IS NOT NULL GROUP BY ALL)
"""

FEATURES_AFTER_CORRECTIONS = f"""
WITH original AS {_ORIGINAL_REPORTS},
compared AS (
  SELECT b.*, a.item_id IS DISTINCT FROM b.item_id OR a.sales IS DISTINCT FROM b.sales AS sales_changed,
         a.store_id IS DISTINCT FROM b.store_id OR a.on_promo IS DISTINCT FROM b.on_promo AS promo_changed
  FROM {LATEST_REPORTS} b JOIN original a USING (id, date))
SELECT id, date, {group_mean("item_id", "sales")} AS group_avg_item_id_sales,
       {group_mean("store_id", "on_promo::INT")} AS group_avg_store_id_on_promo,
       if(bool_or(sales_changed) OVER (), 'calculated', 'loaded') AS sales_method,
       if(bool_or(promo_changed) OVER (), 'calculated', 'loaded') AS promo_method
FROM compared
"""

RUN_PREVIEW = f"""
WITH cells AS (
  SELECT id, date, side, unnest(['item_id', 'sales', 'store_id', 'on_promo']) AS input,
         unnest([item_id, sales::TEXT, store_id, on_promo::TEXT]) AS value
  FROM (SELECT *, -1 AS side FROM {_ORIGINAL_REPORTS} UNION ALL SELECT *, 1 FROM {LATEST_REPORTS})),
inputs(place, feature_name, position, input) AS (
  VALUES (1, 'group_avg_item_id_sales', 1, 'item_id'), (1, 'group_avg_item_id_sales', 2, 'sales'),
         (2, 'group_avg_store_id_on_promo', 1, 'store_id'), (2, 'group_avg_store_id_on_promo', 2, 'on_promo')),
compared AS (
  SELECT *, input IN (SELECT input FROM cells GROUP BY input, value HAVING sum(side) != 0) AS recounted,
         input IN (SELECT input FROM cells GROUP BY input, value, id, date HAVING sum(side) != 0) AS differs
  FROM inputs)
SELECT place, feature_name, if(bool_or(differs), 'calculated', 'loaded') AS method,
       CASE WHEN bool_or(recounted) THEN 'other_values' WHEN bool_or(differs) THEN 'other_rows'
            ELSE 'unchanged' END AS reason,
       string_agg(input, ',' ORDER BY position) FILTER (recounted) AS changed_inputs
FROM compared GROUP BY place, feature_name
UNION ALL SELECT 3, 'group_avg_dept_id_sales', 'calculated', 'new', NULL
"""

UPDATED_ROLLING_AVERAGE = f"""
SELECT id, date, now.mean AS rolling_avg_w28_sales,
       CASE WHEN known IS NULL THEN 'inserted' WHEN now.mean IS DISTINCT FROM earlier.mean THEN 'updated'
            ELSE 'kept' END AS action
FROM (SELECT id, date, {_ROLLING_MEAN_28} AS mean FROM {LATEST_REPORTS}) now
LEFT JOIN (SELECT id, date, {_ROLLING_MEAN_28} AS mean, true AS known FROM {SNAPSHOT_REPORTS}) earlier USING (id, date)
"""

CHAINED_FEATURES = f"""
SELECT report_id, item_mean AS group_avg_item_id_sales,
       {group_mean("store_id", "item_mean")} AS group_avg_store_id_group_avg_item_id_sales,
       {rolling_mean("item_mean", 7)} AS rolling_avg_w7_group_avg_item_id_sales
FROM (SELECT *, {group_mean("item_id", "sales")} AS item_mean FROM {REPORTS})
"""

PREVIOUS_DAY_FEATURES = f"""
SELECT id, figure.date, sales,
       if(count(sales) OVER week = 7, avg(sales) OVER week, NULL) AS previous_rolling_avg_w7_sales,
       if(item_id IS NULL, NULL, avg(sales) OVER earlier) AS previous_group_avg_to_date_item_id_sales,
       trend AS previous_daily_rolling_w30_trend_grouped_store_id_date_sales
FROM {LATEST_REPORTS} figure
ASOF LEFT JOIN {daily_trends(LATEST_REPORTS, "store_id", "sales")} day ON day.store_id = figure.store_id AND day.date < figure.date
WINDOW week AS (PARTITION BY id ORDER BY figure.date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       earlier AS (PARTITION BY item_id ORDER BY figure.date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

SHARED_GROUP_MEANS = f"""
SELECT report_id, {group_mean("item_id", "sales")} AS group_avg_item_id_sales,
       {group_mean("store_id", "sales")} AS group_avg_store_id_sales,
       {group_mean("dept_id", "sales")} AS group_avg_dept_id_sales, 3 AS n_loaded
FROM {REPORTS}
"""

RELATIVE_PRICES = f"""
SELECT store_id, item_id, wm_yr_wk,
       price / nullif(avg(price) OVER (PARTITION BY item_id, wm_yr_wk), 0) AS relative_price, 'loaded' AS method
FROM (SELECT *, {finite_or_null("sell_price")} AS price FROM {PRICES})
"""

DEFINED_FEATURE_SUMMARIES = f"""
WITH valid AS (
  SELECT definition_id, kind, value_column, if(kind = 'rolling_avg', '', group_column) AS grouping,
         if(kind = 'group_avg', 0, window_size) AS size
  FROM feature_definitions
  WHERE value_column IN ('sales', 'revenue') AND CASE kind
    WHEN 'rolling_avg' THEN window_size > 0
    ELSE group_column IN ('id', 'item_id', 'dept_id', 'cat_id', 'store_id', 'state_id')
         AND (kind = 'group_avg' OR kind = 'daily_trend' AND window_size > 1) END),
numbered AS MATERIALIZED (SELECT *, dense_rank() OVER (ORDER BY kind, value_column, grouping, size) AS f FROM valid),
inputs AS MATERIALIZED (
  SELECT f, kind, size, report_id, date, if(value_column = 'sales', sales, {finite_or_null("revenue")}) AS v,
         CASE grouping WHEN 'id' THEN id WHEN 'item_id' THEN item_id WHEN 'dept_id' THEN dept_id
              WHEN 'cat_id' THEN cat_id WHEN 'store_id' THEN store_id WHEN 'state_id' THEN state_id END AS g
  FROM (SELECT *, unnest((SELECT list(each) FROM (SELECT DISTINCT * EXCLUDE (definition_id) FROM numbered) each),
                         recursive := true)
        FROM {REPORTS})),
daily AS (
  SELECT *, row_number() OVER (PARTITION BY f, g ORDER BY date) AS x
  FROM (SELECT f, size, g, date, avg(v) AS y, count(*) AS n FROM inputs
        WHERE kind = 'daily_trend' AND g IS NOT NULL GROUP BY ALL)),
results AS (
  SELECT f, 1 AS n, if(count(v) OVER frame = size, avg(v) OVER frame, NULL) AS result
  FROM inputs WHERE kind = 'rolling_avg'
  WINDOW frame AS (PARTITION BY f ORDER BY date, report_id ROWS size - 1 PRECEDING)
  UNION ALL
  SELECT f, count(*), avg(v) FROM inputs WHERE kind = 'group_avg' AND g IS NOT NULL GROUP BY f, g
  UNION ALL
  SELECT f, n, if(x > 1 AND count(y) OVER days = count(*) OVER days, {snap_to_zero("regr_slope(y, x) OVER days")}, NULL)
  FROM daily WINDOW days AS (PARTITION BY f, g ORDER BY date ROWS size - 1 PRECEDING))
SELECT definition_id, coalesce(n_values, 0) AS n_values, mean_abs
FROM numbered LEFT JOIN (
  SELECT f, sum(n)::BIGINT AS n_values, sum(n * abs(result)) / sum(n) AS mean_abs
  FROM results WHERE result IS NOT NULL GROUP BY f) USING (f)
"""

REFRESHED_RETAIL_FEATURES = f"""
WITH history AS (
  SELECT id, date, item_id, store_id, sales FROM {LONG_SALES}
  WHERE line_no IN (SELECT max(line_no) FROM sales_wide GROUP BY id)),
reported AS (SELECT id, date, item_id, store_id, sales FROM {LATEST_REPORTS}),
merged AS MATERIALIZED (FROM reported UNION ALL FROM history ANTI JOIN reported USING (id, date))
SELECT id, date, item_id, store_id, sales, {nan_to_null("sell_price")} AS sell_price_per_week,
       {rolling_mean("sales", 1000, "ORDER BY date, id")} AS rolling_avg_w1000_sales,
       {group_mean("item_id", "sales")} AS group_avg_item_id_sales,
       {group_mean("store_id", "sales")} AS group_avg_store_id_sales,
       trend AS daily_rolling_w30_trend_grouped_store_id_date_sales
FROM merged LEFT JOIN retail_calendar USING (date) LEFT JOIN {PRICES} USING (item_id, store_id, wm_yr_wk)
LEFT JOIN {daily_trends("merged", "store_id", "sales")} USING (store_id, date)
"""

FEATURE_VALUES_BY_RUN = f"""
WITH featured AS (
  SELECT {rolling_mean("sales", 1000)} AS rolling_avg_w1000_sales,
         {group_mean("item_id", "sales")} AS group_avg_item_id_sales,
         {group_mean("store_id", "sales")} AS group_avg_store_id_sales,
         trend AS daily_rolling_w30_trend_grouped_store_id_date_sales
  FROM {REPORTS} LEFT JOIN {daily_trends(REPORTS, "store_id", "sales")} USING (store_id, date))
SELECT feature_label, method, count(*) AS data_length, count(value) AS n_values, avg(abs(value)) AS mean_abs
FROM (FROM featured UNPIVOT INCLUDE NULLS (value FOR feature_label IN (COLUMNS(*)))),
     (VALUES ('calculated'), ('loaded')) methods(method)
GROUP BY ALL
"""

WEIGHTED_SALES_BY_RUN = f"""
WITH aged AS (SELECT id, sales, row_number() OVER (PARTITION BY id ORDER BY date DESC) AS k FROM {LATEST_REPORTS}),
runs(run_no, tenth, method) AS (
  VALUES (1, 1, 'calculated'), (2, 1, 'loaded'), (3, 100, 'calculated'), (4, 100, 'calculated'), (5, 1, 'loaded'))
SELECT run_no, id, if(run_no = 4, max(product), sum(product)) AS weighted_sales, method
FROM (SELECT *, sales::DOUBLE * if(k % 2000 = 10, tenth, 1) AS product FROM aged, runs)
GROUP BY run_no, id, method
"""

COPIES_AFTER_REFRESHES = """
SELECT feature_name, run::INT AS saved_by_run, n_groups, if(run = n_saves, 'current', 'superseded') AS status,
       run < n_saves AS removable
FROM (SELECT 'group_avg_item_id_sales' AS feature_name, 3 AS n_saves, count(DISTINCT item_id) AS n_groups
      FROM daily_sales
      UNION ALL SELECT 'group_avg_store_id_sales', 2, count(DISTINCT store_id) FROM daily_sales
      UNION ALL SELECT 'group_avg_dept_id_sales', 1, count(DISTINCT dept_id) FROM daily_sales)
JOIN range(1, 4) runs(run) ON run <= n_saves"""
