"""DuckDB reference queries for the expected output of the feature jobs."""

from featureloom.jobs.shared_sql import (
    LATEST_REPORTS,
    LONG_SALES,
    REPORTS,
    group_mean,
    nan_to_null,
    finite_or_null,
    rolling_mean,
    snap_to_zero,
    daily_trends,
)

_LINE_WINDOW = "PARTITION BY line_no ORDER BY date"
_LEVELS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")

ROLLING_OVER_ALL_REPORTS = f"""
SELECT report_id, date, sales, {rolling_mean("sales", 1000)} AS rolling_avg_w1000_sales FROM {REPORTS}
"""

ROLLING_BY_LINE = f"""
SELECT line_no, date, sales, {rolling_mean("sales", 7, _LINE_WINDOW)} AS rolling_avg_w7_sales,
       {rolling_mean("sales", 28, _LINE_WINDOW)} AS rolling_avg_w28_sales,
       {rolling_mean("sales", 364, _LINE_WINDOW)} AS rolling_avg_w364_sales
FROM {LONG_SALES}
"""

ROLLING_BY_STORE = f"""
SELECT report_id, store_id, if(store_id IS NULL, NULL, {snap_to_zero("mean")}) AS rolling_avg_w100_revenue
FROM (SELECT *, {rolling_mean(finite_or_null("revenue"), 100, "PARTITION BY store_id ORDER BY date, report_id")} AS mean
      FROM {REPORTS})
"""

ITEM_MEANS = f"""
SELECT report_id, item_id, sales, {group_mean("item_id", "sales")} AS group_avg_item_id_sales FROM daily_sales
"""

LEVEL_MEANS = f"""
WITH cells AS MATERIALIZED (SELECT * FROM {LONG_SALES})
SELECT line_no, {", ".join(f"group_avg_{level}_sales" for level in _LEVELS)} FROM sales_wide
""" + "\n".join(
    f"LEFT JOIN (SELECT {level}, avg(sales) AS group_avg_{level}_sales FROM cells GROUP BY ALL) USING ({level})"
    for level in _LEVELS
)

CALENDAR_MEANS = f"""
SELECT report_id, weekday, event_name,
       {nan_to_null(group_mean("weekday", nan_to_null("revenue")))} AS group_avg_weekday_revenue,
       {nan_to_null(group_mean("event_name", nan_to_null("revenue")))} AS group_avg_event_name_revenue
FROM {REPORTS} LEFT JOIN retail_calendar USING (date)
"""

STORE_TRENDS = f"""
SELECT report_id, store_id, date, trend AS daily_rolling_w30_trend_grouped_store_id_date_sales
FROM {REPORTS} LEFT JOIN {daily_trends(REPORTS, "store_id", "sales")} USING (store_id, date)
"""

SERIES_TRENDS = f"""
SELECT id, date, trend AS daily_rolling_w30_trend_grouped_id_date_sales FROM {daily_trends(LONG_SALES, "id", "sales")}
"""

EVENT_MEANS_AND_TRENDS = f"""
WITH dated AS (SELECT event_id, user_id, event_type, ts::DATE AS date, {nan_to_null("value")} AS amount FROM events)
SELECT event_id, user_id, event_type, date, {nan_to_null(group_mean("user_id", "amount"))} AS group_avg_user_id_value,
       trend AS daily_rolling_w30_trend_grouped_event_type_date_value
FROM dated LEFT JOIN {daily_trends("dated", "event_type", "amount")} USING (event_type, date)
"""

MEDIAN_STEPS = f"""
WITH steps AS (
  SELECT item_id, date, row_number() OVER by_date AS place, mean - lag(mean) OVER by_date AS step
  FROM (SELECT item_id, date, avg(sales) AS mean FROM {REPORTS} WHERE item_id IS NOT NULL GROUP BY ALL)
  WINDOW by_date AS (PARTITION BY item_id ORDER BY date))
SELECT item_id, date,
       if(count(step) OVER frame = least(place, 30) - 1, {snap_to_zero("median(step) OVER frame")}, NULL) AS median_step_w30
FROM steps WINDOW frame AS (PARTITION BY item_id ORDER BY date ROWS 28 PRECEDING)
"""

SMOOTHED_SALES = f"""
SELECT id, date, sales,
       list_reduce(so_far, lambda smoothed, figure: 0.1 * figure + 0.9 * smoothed) AS smoothed_sales
FROM (SELECT *, list(sales::DOUBLE) FILTER (sales IS NOT NULL) OVER (PARTITION BY id ORDER BY date) AS so_far
      FROM {LATEST_REPORTS})
"""

LATEST_FEATURES = f"""
SELECT id, date, item_id, store_id,
       {rolling_mean("sales", 28, "PARTITION BY id ORDER BY date")} AS rolling_avg_w28_sales,
       {group_mean("item_id", "sales")} AS group_avg_item_id_sales,
       trend AS daily_rolling_w30_trend_grouped_store_id_date_sales
FROM {LATEST_REPORTS} LEFT JOIN {daily_trends(LATEST_REPORTS, "store_id", "sales")} USING (store_id, date)
QUALIFY date = max(date) OVER (PARTITION BY id)
"""

MEANS_OVER_TIME_SPANS = f"""
SELECT report_id, store_id, date,
       count(counted) OVER by_date AS n_values_28d, avg(counted) OVER by_date AS rolling_avg_28d_sales,
       count(counted) OVER by_arrival AS n_values_24h, avg(counted) OVER by_arrival AS rolling_avg_24h_sales
FROM (SELECT *, if(store_id IS NULL, NULL, sales) AS counted FROM {REPORTS})
WINDOW by_date AS (PARTITION BY store_id ORDER BY date RANGE INTERVAL 27 DAY PRECEDING),
       by_arrival AS (PARTITION BY store_id ORDER BY epoch_us(received_at) RANGE 86399999999 PRECEDING)"""


def _decayed_means(half_life_hours: int) -> str:
    """Build a subquery for exponentially decayed mean sales.

    Reports are weighted relative to midnight of their arrival day, and earlier days are decayed through a self-join.
    """
    return f"""(
  WITH weighed AS (
    SELECT report_id, received_at, received_at::DATE AS day, sales,
           pow(2, epoch_us(received_at - received_at::DATE) / 3600e6 / {half_life_hours}) AS weight
    FROM {REPORTS} WHERE sales IS NOT NULL),
  days AS (SELECT day, sum(weight) AS weight, sum(weight * sales) AS units FROM weighed GROUP BY day),
  earlier AS (
    SELECT a.day, sum(b.weight * pow(2, (b.day - a.day) * 24 / {half_life_hours})) AS old_weight,
           sum(b.units * pow(2, (b.day - a.day) * 24 / {half_life_hours})) AS old_units
    FROM days a JOIN days b ON b.day < a.day GROUP BY a.day)
  SELECT report_id, (coalesce(old_units, 0) + sum(weight * sales) OVER today)
                    / (coalesce(old_weight, 0) + sum(weight) OVER today) AS mean_{half_life_hours}
  FROM weighed LEFT JOIN earlier USING (day) WINDOW today AS (PARTITION BY day ORDER BY received_at, report_id))"""


EXPANDING_AND_DECAYED_MEANS = f"""
SELECT report_id, count(sales) OVER so_far AS n_values, {snap_to_zero("avg(sales) OVER so_far")} AS expanding_avg_sales,
       {snap_to_zero("last_value(mean_1 IGNORE NULLS) OVER so_far")} AS decayed_avg_1h_sales,
       {snap_to_zero("last_value(mean_168 IGNORE NULLS) OVER so_far")} AS decayed_avg_7d_sales
FROM {REPORTS} LEFT JOIN {_decayed_means(1)} USING (report_id) LEFT JOIN {_decayed_means(168)} USING (report_id)
WINDOW so_far AS (ORDER BY received_at, report_id)"""

_WITH_PRICE_SPELLS = """
WITH weeks AS (
  SELECT wm_yr_wk, min(date) AS first_day, max(date) AS last_day, row_number() OVER (ORDER BY wm_yr_wk) AS week_no
  FROM retail_calendar GROUP BY wm_yr_wk),
islands AS (
  SELECT *, week_no - row_number() OVER (PARTITION BY store_id, item_id, sell_price ORDER BY week_no) AS island
  FROM (SELECT DISTINCT * FROM sell_prices) JOIN weeks USING (wm_yr_wk) WHERE isfinite(sell_price) AND sell_price > 0),
spells AS (
  SELECT store_id, item_id, sell_price, min(wm_yr_wk) AS first_week, min(first_day) AS spell_start,
         max(last_day) AS spell_end,
         lag(sell_price) OVER (PARTITION BY store_id, item_id ORDER BY min(wm_yr_wk)) AS previous_price
  FROM islands GROUP BY store_id, item_id, sell_price, island)"""

REPORTS_IN_PRICE_SPELLS = f"""{_WITH_PRICE_SPELLS}
SELECT report_id, date, first_week, spell_start, spell_end, sell_price, (date - spell_start)::INT AS days_at_price,
       previous_price
FROM {REPORTS} r
LEFT JOIN spells s ON r.store_id = s.store_id AND r.item_id = s.item_id AND date BETWEEN spell_start AND spell_end"""

PROMOTION_LIFTS = f"""
WITH spells AS (
  SELECT id, min(date) AS spell_start, max(date) AS spell_end
  FROM (SELECT id, date, date - (row_number() OVER (PARTITION BY id ORDER BY date))::INT AS island
        FROM {LATEST_REPORTS} WHERE on_promo)
  GROUP BY id, island)
SELECT id, spell_start, spell_end,
       count(sales) FILTER (date >= spell_start) AS n_during, avg(sales) FILTER (date >= spell_start) AS mean_during,
       count(sales) FILTER (NOT on_promo) AS n_before, avg(sales) FILTER (NOT on_promo) AS mean_before,
       if(mean_before > 0, mean_during / mean_before, NULL) AS lift
FROM spells JOIN {LATEST_REPORTS} USING (id) WHERE date BETWEEN spell_start - 28 AND spell_end
GROUP BY id, spell_start, spell_end"""

REVENUE_OUTLIER_SCORES = f"""
SELECT report_id, store_id, date,
       if(store_id IS NULL, NULL, count(x) OVER earlier) AS usual_count, avg(x) OVER earlier AS usual_avg,
       stddev_samp(x) OVER earlier AS usual_std, min(x) OVER earlier AS usual_min, max(x) OVER earlier AS usual_max,
       if(usual_min < usual_max, (x - usual_avg) / usual_std, NULL) AS z_score,
       x NOT BETWEEN usual_min AND usual_max AS out_of_range
FROM (SELECT *, if(store_id IS NULL, NULL, {finite_or_null("revenue")}) AS x FROM {REPORTS})
WINDOW earlier AS (
  PARTITION BY store_id ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

WEEKLY_TRENDS_AND_SEASONS = f"""
WITH trends AS (
  SELECT *, dayofweek(date) AS weekday,
         if(count(daily_mean) OVER around = 7, avg(daily_mean) OVER around, NULL) AS trend
  FROM (SELECT item_id, date, avg(sales) AS daily_mean FROM {LATEST_REPORTS} WHERE item_id IS NOT NULL GROUP BY ALL)
  WINDOW around AS (
    PARTITION BY item_id ORDER BY date RANGE BETWEEN INTERVAL 3 DAY PRECEDING AND INTERVAL 3 DAY FOLLOWING)),
seasons AS (
  SELECT item_id, weekday, distance - avg(distance) OVER (PARTITION BY item_id) AS season
  FROM (SELECT item_id, weekday, avg(daily_mean - trend) AS distance FROM trends GROUP BY ALL))
SELECT item_id, date, daily_mean, trend, season, daily_mean - trend - season AS remainder
FROM trends JOIN seasons USING (item_id, weekday)"""

RUNNING_REVENUE_RANGES = f"""
SELECT report_id, store_id, min(x) OVER so_far AS expanding_min_revenue, max(x) OVER so_far AS expanding_max_revenue,
       stddev_samp(x) OVER so_far AS expanding_std_revenue, x = expanding_max_revenue AS at_record
FROM (SELECT *, if(store_id IS NULL, NULL, {finite_or_null("revenue")}) AS x FROM {REPORTS})
WINDOW so_far AS (PARTITION BY store_id ORDER BY received_at, report_id)"""

_PROMOTIONS = f"""(
  SELECT id, min(store_id) AS store_id, min(item_id) AS item_id, min(date) AS promo_start, max(date) AS promo_end,
         coalesce(sum(sales), 0)::BIGINT AS units
  FROM (SELECT *, date - (row_number() OVER (PARTITION BY id ORDER BY date))::INT AS island
        FROM {LATEST_REPORTS} WHERE on_promo)
  GROUP BY id, island)"""

PROMOTION_PRICES = f"""{_WITH_PRICE_SPELLS}
SELECT id, promo_start, promo_end, spell_start, spell_end,
       (least(promo_end, spell_end) - greatest(promo_start, spell_start) + 1)::INT AS shared_days,
       sell_price, 1 - sell_price / previous_price AS discount
FROM {_PROMOTIONS} JOIN spells USING (store_id, item_id) WHERE promo_start <= spell_end AND spell_start <= promo_end"""

COMPETING_PROMOTIONS = f"""
WITH promotions AS {_PROMOTIONS},
days AS (SELECT store_id, date, sum(sales) AS sales FROM {LATEST_REPORTS} GROUP BY ALL),
totals AS (
  SELECT *,
         (SELECT count(*) - 1 FROM promotions o
          WHERE o.store_id = p.store_id AND o.promo_start <= p.promo_end AND p.promo_start <= o.promo_end) AS others,
         (SELECT coalesce(sum(sales), 0)::BIGINT FROM days d
          WHERE d.store_id = p.store_id AND date BETWEEN promo_start AND promo_end) AS sold
  FROM promotions p)
SELECT * EXCLUDE (others, sold), if(store_id IS NULL, NULL, others) AS n_rivals,
       if(store_id IS NULL, NULL, sold) AS store_units, if(sold > 0, units / sold, NULL) AS share
FROM totals"""

ITEM_CAMPAIGNS = f"""
WITH days AS (
  SELECT item_id, day, count(*) AS n_open, count(*) FILTER (day = promo_start) AS n_begun
  FROM (SELECT *, promo_start + unnest(range(promo_end - promo_start + 1))::INT AS day FROM {_PROMOTIONS})
  WHERE item_id IS NOT NULL GROUP BY ALL)
SELECT item_id, min(day) AS promo_start, max(day) AS promo_end, sum(n_begun)::BIGINT AS n_promotions,
       max(n_open) AS most_at_once
FROM (SELECT *, day - (row_number() OVER (PARTITION BY item_id ORDER BY day))::INT AS island FROM days)
GROUP BY item_id, island"""
