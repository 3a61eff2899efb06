"""DuckDB reference queries for the expected output of the streaming jobs after all input is processed."""

from featureloom.jobs.shared_sql import (
    LATEST_REPORTS,
    PRICES,
    REPORTS,
    nan_to_null,
    rolling_mean,
    summary_aggregates,
    daily_trends,
)

PREPARED_REPORTS = f"""
SELECT report_id, id, item_id, store_id, date, sales, wm_yr_wk, weekday, event_name,
       {nan_to_null("sell_price")} AS sell_price_per_week
FROM {REPORTS} LEFT JOIN retail_calendar USING (date) LEFT JOIN {PRICES} USING (item_id, store_id, wm_yr_wk)
"""

CURRENT_SALES = f"SELECT id, date, report_id, sales, received_at FROM {LATEST_REPORTS}"

CURRENT_ITEM_MEANS = f"""
SELECT item_id, count(sales) AS n_values, avg(sales) AS group_avg_item_id_sales
FROM {LATEST_REPORTS} WHERE item_id IS NOT NULL GROUP BY ALL
"""

ON_TIME_DAILY_MEANS = f"""
SELECT store_id, date, count(*) AS n_reports, avg(sales) AS mean_sales
FROM {REPORTS} WHERE store_id IS NOT NULL AND received_at::DATE - date <= 7 GROUP BY ALL
"""

DAILY_STORE_TRENDS = f"""
SELECT store_id, date, mean AS mean_sales, trend AS daily_rolling_w30_trend_grouped_store_id_date_sales
FROM {daily_trends("daily_sales", "store_id", "sales")}
"""

ROLLING_BY_ARRIVAL = f"""
SELECT report_id, id,
       {rolling_mean("sales", 7, "PARTITION BY id ORDER BY received_at, report_id")} AS rolling_avg_w7_sales
FROM {REPORTS}
"""

STORE_REVENUE_STATISTICS = f"""
SELECT store_id, count(*) AS n_rows, {summary_aggregates("x")}
FROM (SELECT store_id, {nan_to_null("revenue")} AS x FROM daily_sales) WHERE store_id IS NOT NULL GROUP BY store_id
"""

DAILY_HITS = """
SELECT requested_at::DATE AS request_day, count(*) FILTER (forced) AS n_forced,
       count(*) FILTER (NOT forced AND registered) AS n_hits,
       count(*) FILTER (NOT forced AND NOT registered) AS n_misses
FROM (SELECT *, force_calculation IS TRUE AS forced, identifier IN (SELECT identifier FROM feature_saves) AS registered
      FROM feature_requests)
GROUP BY ALL
"""

SLIDING_WINDOW_MEANS = """
WITH counted AS (SELECT *, date_trunc('month', received_at) AS batch FROM daily_sales WHERE store_id IS NOT NULL),
batches AS (
  SELECT batch, max(max(date)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM counted GROUP BY batch),
placed AS (
  SELECT store_id, sales, date - back::INT AS window_start, coalesce(latest - (window_start + 6) > 3, false) AS late
  FROM counted JOIN batches USING (batch) CROSS JOIN range(7) t(back))
SELECT store_id, window_start, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       avg(sales) FILTER (NOT late) AS mean_sales
FROM placed GROUP BY ALL"""

REPORTING_GAPS = """
SELECT *, if(resumed_at IS NULL, 'silent', 'resumed') AS status
FROM (SELECT id, received_at AS silent_since,
             lead(received_at) OVER (PARTITION BY id ORDER BY received_at) AS resumed_at
      FROM (SELECT DISTINCT id, received_at FROM daily_sales))
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM daily_sales)) > silent_since + INTERVAL 72 HOUR"""

USER_SESSIONS = """
WITH marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS begins
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM (SELECT *, count_if(begins) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM marked)
GROUP BY user_id, session_no"""
