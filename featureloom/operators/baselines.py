"""Time series baselines: outlier scoring over a trailing window, and seasonal decomposition around a centred mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, pmod, unix_date, when

from featureloom.functions.columns import (
    ColumnNames,
    all_not_null,
    col,
    cols,
    finite_or_null,
    names,
    snap_to_zero,
)
from featureloom.functions.times import Duration
from featureloom.operators.features import add_features
from featureloom.operators.time_spans import TimeSpanAverage
from featureloom.sources.workspace import checkpoint


def with_outlier_scores(
    df: DataFrame,
    value_col: str,
    time_col: str,
    span: Duration,
    partition_by: ColumnNames = (),
    lag: Duration = "1us",
) -> DataFrame:
    """Score each row against a baseline of its group's finite values in the `span` ending `lag` before its timestamp.

    Adds the baseline's `usual_count`, `usual_avg`, `usual_std`, `usual_min` and `usual_max`, plus the row's `z_score`
    and `out_of_range` flag. A row is excluded from its own baseline, so an outlier cannot mask itself by inflating the
    variance. The score is null unless the value is finite and the standard deviation is positive. All added columns
    are null if the group key or timestamp is null.
    """
    baseline_features = [
        TimeSpanAverage(
            value_col,
            time_col,
            span,
            partition_by,
            statistic,
            lag=lag,
            output=f"usual_{statistic}",
        )
        for statistic in ("count", "avg", "std", "min", "max")
    ]
    _, mean, stddev, min_value, max_value = cols(
        feature.name for feature in baseline_features
    )
    z_score = snap_to_zero(
        when(stddev > 0, (finite_or_null(value_col) - mean) / stddev)
    )
    is_out_of_range = ~finite_or_null(value_col).between(min_value, max_value)
    return add_features(df, baseline_features).withColumns(
        {"z_score": z_score, "out_of_range": is_out_of_range}
    )


def decompose_seasonal(
    df: DataFrame,
    value_col: str,
    date_col: str,
    partition_by: ColumnNames = (),
    period: int = 7,
) -> DataFrame:
    """Decompose each group's `daily_mean` of finite values into additive `trend`, `season` and `remainder` components.

    The trend is a centred moving average over `period` days, which must be odd. It is null unless all those days have
    a mean, since a partial period would leak seasonality into it. The season is the mean detrended value at each phase
    of the period, centred so that the known phases sum to 0. Rows are aggregated by date first, so group size is
    bounded by the number of calendar days.
    """
    if period < 3 or period % 2 == 0:
        raise ValueError(
            f"the period must be an odd number of days from 3, got {period}"
        )
    keys = names(partition_by)
    by_date = df.filter(all_not_null((*keys, date_col))).groupBy(
        *cols(keys), col(date_col)
    )
    daily = checkpoint(by_date.agg(avg(finite_or_null(value_col)).alias("daily_mean")))
    trend_features = [
        TimeSpanAverage(
            "daily_mean",
            date_col,
            f"{period}d",
            keys,
            statistic,
            lead=f"{period // 2}d",
            output=name,
        )
        for statistic, name in (("avg", "trend"), ("count", "_n_days"))
    ]
    trend_df = add_features(daily, trend_features).withColumns(
        {
            "trend": when(F.col("_n_days") == period, F.col("trend")),
            "_place": pmod(unix_date(col(date_col)), period),
        }
    )
    # Partitioning by the group keys alone lets both windows share one shuffle.
    trend_df = trend_df.repartition(*cols(keys)) if keys else trend_df
    detrended = F.col("daily_mean") - F.col("trend")
    by_phase = Window.partitionBy(*cols(keys), "_place")
    raw = trend_df.withColumns(
        {
            "_raw": avg(detrended).over(by_phase),
            "_first": F.min(col(date_col)).over(by_phase),
        }
    )
    offset = avg(when(col(date_col) == F.col("_first"), F.col("_raw"))).over(
        Window.partitionBy(cols(keys))
    )
    decomposed = raw.withColumn("season", F.col("_raw") - offset).withColumn(
        "remainder", detrended - F.col("season")
    )
    components = [
        snap_to_zero(name).alias(name)
        for name in ("daily_mean", "trend", "season", "remainder")
    ]
    return decomposed.select(*cols(keys), col(date_col), *components)
