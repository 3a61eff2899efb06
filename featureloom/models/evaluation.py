"""Evaluate how well rolling, group and trend features predict future sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    expr,
    get,
    inline,
    lit,
    regr_slope,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from featureloom.functions.columns import all_not_null, snap_to_zero
from featureloom.operators.features import RollingAverage
from featureloom.operators.history import CELLS, LINE, History, level_means
from featureloom.operators.line_frames import with_line_means
from featureloom.operators.lookup import Lookup

TARGET = "next_sales"

# Two predictors count as collinear when 1 minus their squared correlation is below this.
COLLINEARITY_TOLERANCE = 1e-12
# A fraction of unexplained variance below this is treated as floating-point noise.
EXACT_FIT_TOLERANCE = 1e-14


def _build_examples(
    history: History, windows: Sequence[int]
) -> tuple[DataFrame, list[str]]:
    """Return a long-format table of per-series rolling averages and next-day sales, plus the averages' column names."""
    windows_by_name = {
        RollingAverage("sales", window, order_by="date").name: window
        for window in windows
    }
    next_day_sales = get(CELLS, col("day_index") + 1).cast("double")
    return with_line_means(history, windows_by_name, **{TARGET: next_day_sales}), list(
        windows_by_name
    )


def _is_non_constant(column: str | Column) -> Column:
    """Check whether a column varies by comparing its minimum and maximum.

    This is exact, whereas a variance merged across tasks can be non-zero for a constant column.
    """
    return F.min(column) < F.max(column)


def next_day_correlations(
    history: History, windows: Sequence[int], group_cols: Sequence[str]
) -> DataFrame:
    """Return `n_pairs` and the Pearson `correlation` with a series' next-day sales for each rolling and group average.

    The correlation is null if there are fewer than two pairs or either variable is constant.
    """
    history = history.select(*group_cols).stored()
    means_df = level_means(history, group_cols)
    series_df = Lookup.of(means_df, LINE, row_level=True).attach(history.select().lines)
    examples_df, rolling_cols = _build_examples(history.with_lines(series_df), windows)

    def build_feature_stats(name: str) -> Column:
        target = when(col(name).isNotNull(), col(TARGET))
        # Spark's `corr` divides by zero for a constant column before any enclosing condition is evaluated.
        ratio = try_divide(
            covar_pop(name, target), stddev_pop(name) * stddev_pop(target)
        )
        correlation = when(
            _is_non_constant(name) & _is_non_constant(target), ratio
        ).alias("correlation")
        return struct(
            lit(name).alias("feature_name"), count(name).alias("n_pairs"), correlation
        )

    feature_stats = array(
        *map(build_feature_stats, [*rolling_cols, *means_df.columns[1:]])
    )
    return (
        examples_df.filter(all_not_null(TARGET))
        .agg(feature_stats.alias("rows"))
        .select(inline("rows"))
    )


def next_day_regression(
    history: History, group_by: str, short: int, long: int
) -> DataFrame:
    """Fit a least-squares regression per group of daily sales on two rolling averages ending the previous day.

    The fit is derived from each group's covariances, computed in a single aggregation. The coefficients and
    `rmse` are null when the solution is not unique.
    """
    examples_df, (short_col, long_col) = _build_examples(
        history.select(group_by), (short, long)
    )
    variables = {"a": short_col, "b": long_col, "y": TARGET}
    moments_df = (
        examples_df.filter(all_not_null((group_by, short_col, long_col, TARGET)))
        .groupBy(group_by)
        .agg(
            count("*").alias("n_examples"),
            (_is_non_constant(short_col) & _is_non_constant(long_col)).alias("varies"),
            *(avg(column).alias(symbol) for symbol, column in variables.items()),
            *(
                covar_pop(variables[u], variables[v]).alias(u + v)
                for u, v in ("aa", "ab", "bb", "ya", "yb", "yy")
            ),
        )
    )
    determinant = expr("aa * bb - ab * ab")
    safe_determinant = when(
        col("varies") & (determinant > expr("aa * bb") * COLLINEARITY_TOLERANCE),
        determinant,
    )
    coefficients_df = moments_df.withColumns(
        {
            "wa": expr("ya * bb - yb * ab") / safe_determinant,
            "wb": expr("yb * aa - ya * ab") / safe_determinant,
        }
    )
    residual_variance = expr("yy - wa * ya - wb * yb")
    return coefficients_df.select(
        group_by,
        "n_examples",
        expr("y - wa * a - wb * b").alias("intercept"),
        col("wa").alias(f"weight_w{short}"),
        col("wb").alias(f"weight_w{long}"),
        when(residual_variance <= col("yy") * EXACT_FIT_TOLERANCE, 0.0)
        .otherwise(sqrt(residual_variance))
        .alias("rmse"),
    )


def backtest_days(cutoffs: Sequence[int], window: int, horizon: int) -> list[int]:
    """Return the sorted days required by `backtest_trend`."""
    return sorted(
        {
            day
            for cutoff in cutoffs
            for day in range(cutoff - window + 1, cutoff + horizon + 1)
        }
    )


def backtest_trend(
    history: History, group_by: str, cutoffs: Sequence[int], window: int, horizon: int
) -> DataFrame:
    """Compute the RMSE of flat and trend forecasts over the next `horizon` days, per group and `cutoff_day`.

    Both forecasts use the group's last `window` daily means up to the cutoff, and require all of them to be present.
    """
    sales_df = history.unpacked().filter(all_not_null(group_by))
    daily_df = sales_df.groupBy(
        group_by, history.day_at(col("day_index")).alias("day")
    ).agg(avg("sales").alias("y"))
    folds_df = (
        daily_df.withColumn("cutoff_day", explode(lit(list(cutoffs))))
        .withColumn("x", expr("day - cutoff_day"))
        .filter(col("x").between(1 - window, horizon))
    )
    y_train = when(col("x") <= 0, col("y"))
    y_test = when(col("x") > 0, col("y"))
    fold_window = Window.partitionBy(group_by, "cutoff_day")
    flat = when(
        count(y_train).over(fold_window) == window, avg(y_train).over(fold_window)
    )
    trend = flat + regr_slope(y_train, "x").over(fold_window) * (
        col("x") + (window - 1) / 2
    )
    forecasts = {"flat": flat, "trend": trend}
    rmse_exprs = [
        snap_to_zero(sqrt(avg((y_test - col(name)) ** 2))).alias(f"rmse_{name}")
        for name in forecasts
    ]
    grouped_folds = folds_df.withColumns(forecasts).groupBy(group_by, "cutoff_day")
    return grouped_folds.agg(count(y_test).cast("int").alias("n_days"), *rmse_exprs)
