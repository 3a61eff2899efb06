"""DuckDB SQL fragments shared by the jobs' reference queries.

The SQL is written for clarity, with plain windows and joins, and shares no logic with the jobs.
"""

LONG_SALES = """(
  SELECT * EXCLUDE (day_name), day_name[3:]::INT AS day, DATE '2011-01-29' + (day_name[3:]::INT - 1) AS date
  FROM sales_wide UNPIVOT INCLUDE NULLS (sales FOR day_name IN (COLUMNS('^d_[0-9]+$'))))"""

PRICES = "(SELECT DISTINCT * FROM sell_prices)"

PREPARED = f"""(
  SELECT line_no, id, item_id, dept_id, cat_id, store_id, state_id, sales, date, wm_yr_wk, weekday, event_name,
         if(isnan(sell_price), NULL, sell_price) AS sell_price_per_week
  FROM {LONG_SALES} LEFT JOIN retail_calendar USING (date) LEFT JOIN {PRICES} USING (item_id, store_id, wm_yr_wk))"""

REPORTS = "(SELECT DISTINCT * FROM daily_sales)"

LATEST_REPORTS = """(
  SELECT * FROM daily_sales
  QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY received_at DESC, report_id DESC) = 1)"""

SNAPSHOT_REPORTS = """(
  SELECT * FROM daily_sales WHERE received_at < TIMESTAMP '2016-11-01'
  QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY received_at DESC, report_id DESC) = 1)"""


def nan_to_null(expr: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"if(isnan({expr}), NULL, {expr})"


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinities with null."""
    return f"if(isfinite({expr}), {expr}, NULL)"


def snap_to_zero(expr: str) -> str:
    """Build an expression that replaces values within 1e-9 of zero with 0."""
    return f"if(abs({expr}) <= 1e-9, 0.0, {expr})"


def group_mean(group_col: str, expr: str) -> str:
    """Build a window expression for the group average, which is null when the group key is null."""
    return f"if({group_col} IS NULL, NULL, avg({expr}) OVER (PARTITION BY {group_col}))"


def rolling_mean(
    expr: str, window: int, window_spec: str = "ORDER BY date, report_id"
) -> str:
    """Build a rolling average expression, which is null unless the frame has `window` non-null values."""
    frame = f"({window_spec} ROWS {window - 1} PRECEDING)"
    return f"if(count({expr}) OVER {frame} = {window}, avg({expr}) OVER {frame}, NULL)"


def daily_trends(relation: str, group_col: str, expr: str, window: int = 30) -> str:
    """Build a subquery with the daily `mean` and its rolling regression slope, `trend`, per `group_col` and `date`."""
    return f"""(
  SELECT {group_col}, date, mean,
         if(count(*) OVER frame > 1 AND count(y) OVER frame = count(*) OVER frame,
            {snap_to_zero("regr_slope(y, x) OVER frame")}, NULL) AS trend
  FROM (SELECT *, {finite_or_null("mean")} AS y, row_number() OVER (PARTITION BY {group_col} ORDER BY date) AS x
        FROM (SELECT {group_col}, date, avg({expr}) AS mean FROM {relation}
              WHERE {group_col} IS NOT NULL AND date IS NOT NULL GROUP BY ALL))
  WINDOW frame AS (PARTITION BY {group_col} ORDER BY date ROWS {window - 1} PRECEDING))"""


def summary_aggregates(expr: str, over: str = "") -> str:
    """Build the `mean`, `max`, `min` and `std` aggregates for `expr`, which must be a double with no NaN values."""
    std = f"if(bool_or(isinf({expr})) {over}, NULL, stddev_samp({finite_or_null(expr)}) {over})"
    aggregates = {
        "mean": nan_to_null(f"avg({expr}) {over}"),
        "max": f"max({expr}) {over}",
        "min": f"min({expr}) {over}",
    }
    return ", ".join(
        f"round({agg_expr}, 9) AS {name}"
        for name, agg_expr in (aggregates | {"std": std}).items()
    )
