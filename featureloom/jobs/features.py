"""Jobs that compute built-in and custom features on the sales tables."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
    transform,
)

from featureloom.functions.columns import finite_or_null, evaluate_once, snap_to_zero
from featureloom.functions.times import Duration
from featureloom.jobs import inputs
from featureloom.operators.baselines import decompose_seasonal, with_outlier_scores
from featureloom.operators.custom import FrameFunction, apply_per_series
from featureloom.operators.expanding import ExpandingAverage
from featureloom.operators.features import (
    DailyTrend,
    GroupAverage,
    RollingAverage,
    add_features,
)
from featureloom.operators.history import (
    ID_COLUMNS,
    LINE,
    level_means,
    mean_line_per_series,
)
from featureloom.operators.line_frames import with_line_means, with_line_trend
from featureloom.operators.lookup import lookup_join
from featureloom.operators.promotions import (
    PROMOTION_PERIOD,
    find_campaigns,
    join_promotion_prices,
    find_promotions,
    with_competition,
)
from featureloom.operators.reports import (
    ARRIVAL_ORDER,
    REPORT_ID,
    SALES_ORDER,
    current_figures,
    deduplicate_reports,
)
from featureloom.operators.spells import (
    PRICE_SERIES_KEY,
    SPELL_END,
    SPELL_START,
    compute_price_spells,
    compute_promotion_lifts,
    with_price_spells,
)
from featureloom.operators.time_spans import TimeSpanAverage
from featureloom.sources.tables import read_table
from featureloom.sources.versioned import VersionedTable
from featureloom.sources.workspace import stage


def rolling_average_global(
    spark: SparkSession, data_dir: str, window: int = 1000
) -> DataFrame:
    """Add a rolling average of sales over the entire report table, across all series and stores."""
    feature = RollingAverage("sales", window, SALES_ORDER)
    return deduplicate_reports(
        inputs.read_raw_reports(spark, data_dir), "date", "sales"
    ).transform(feature)


def rolling_average_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 7-, 28- and 364-day rolling averages for each sales history row to compare window sizes."""
    windows = {
        RollingAverage("sales", window, order_by="date").name: window
        for window in (7, 28, 364)
    }
    return with_line_means(inputs.history(spark, data_dir), windows).select(
        LINE, "date", "sales", *windows
    )


def rolling_average_by_store(
    spark: SparkSession, data_dir: str, window: int = 100
) -> DataFrame:
    """Add a rolling average of revenue per store, handling data skew across stores."""
    feature = RollingAverage("revenue", window, SALES_ORDER, partition_by="store_id")
    rolling_df = feature(
        inputs.stage_deduplicated_reports(spark, data_dir, *feature.inputs).rows
    )
    return rolling_df.select(
        REPORT_ID, "store_id", snap_to_zero(feature.name).alias(feature.name)
    )


def time_span_averages(
    spark: SparkSession,
    data_dir: str,
    by_date: Duration = "28d",
    by_arrival: Duration = "24h",
) -> DataFrame:
    """Add each store's average sales over trailing time windows, by sales date and by arrival time."""
    reports = inputs.stage_deduplicated_reports(
        spark, data_dir, "store_id", "date", "received_at", "sales"
    ).rows
    features, output_columns = [], []
    for time_column, span in (("date", by_date), ("received_at", by_arrival)):
        count, mean = (
            TimeSpanAverage("sales", time_column, span, "store_id", stat)
            for stat in ("count", "avg")
        )
        features += [count, mean]
        output_columns += [
            coalesce(count.name, lit(0)).alias(f"n_values_{count.span}"),
            mean.name,
        ]
    return add_features(reports, features).select(
        REPORT_ID, "store_id", "date", *output_columns
    )


def revenue_outlier_scores(
    spark: SparkSession, data_dir: str, span: Duration = "28d"
) -> DataFrame:
    """Score revenue outliers against the store's mean, standard deviation and range over the preceding days."""
    reports = inputs.stage_deduplicated_reports(
        spark, data_dir, "store_id", "date", "revenue"
    ).rows
    return with_outlier_scores(
        reports, "revenue", "date", span, "store_id", lag="1d"
    ).drop("revenue")


def weekly_seasonal_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each item's mean daily sales into a centred weekly trend, day-of-week seasonality and a residual."""
    sales_df = current_figures(
        inputs.read_raw_reports(spark, data_dir), "item_id", "sales"
    )
    return decompose_seasonal(sales_df, "sales", "date", "item_id", period=7)


def running_revenue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the expanding min, max and standard deviation of revenue per store, and flag reports at the running max."""
    features = [
        ExpandingAverage("revenue", ARRIVAL_ORDER, "store_id", statistic=stat)
        for stat in ("min", "max", "std")
    ]
    stats_df = ExpandingAverage.add_all(
        inputs.stage_deduplicated_reports(spark, data_dir, *features[0].inputs).rows,
        features,
    )
    is_running_max = finite_or_null("revenue") == col("expanding_max_revenue")
    return stats_df.select(
        REPORT_ID,
        "store_id",
        *(feature.name for feature in features),
        is_running_max.alias("at_record"),
    )


def expanding_and_decayed_averages(
    spark: SparkSession, data_dir: str, half_lives: Sequence[Duration] = ("1h", "7d")
) -> DataFrame:
    """Add an expanding average of sales and an exponentially weighted average for each half-life."""
    features = [
        ExpandingAverage("sales", ARRIVAL_ORDER, statistic="count", output="n_values"),
        *(
            ExpandingAverage("sales", ARRIVAL_ORDER, half_life=half_life)
            for half_life in (None, *half_lives)
        ),
    ]
    reports = deduplicate_reports(
        inputs.read_raw_reports(spark, data_dir), "received_at", "sales"
    )
    return ExpandingAverage.add_all(reports, features).drop("received_at", "sales")


def price_spell_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each report's price spell (constant-price period), the days since it started and the previous price."""
    reports = inputs.stage_deduplicated_reports(
        spark, data_dir, *PRICE_SERIES_KEY, "date"
    ).rows
    joined_df = with_price_spells(
        reports, inputs.prices(spark, data_dir), inputs.calendar(spark, data_dir)
    )
    spell_columns = ("first_week", SPELL_START, SPELL_END, "sell_price")
    return joined_df.select(
        REPORT_ID, "date", *spell_columns, "days_at_price", "previous_price"
    )


def promotion_lift(
    spark: SparkSession, data_dir: str, days_before: int = 28
) -> DataFrame:
    """Compute each promotion's sales lift over the preceding non-promotional days in the same series."""
    sales_df = current_figures(
        inputs.read_raw_reports(spark, data_dir), "on_promo", "sales"
    ).drop(*ARRIVAL_ORDER)
    return compute_promotion_lifts(stage(sales_df, "figures"), days_before)


def promotion_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each promotion to overlapping constant-price periods to check whether it included a discount."""
    promotions = stage(
        find_promotions(_load_promotion_sales(spark, data_dir)), "promotions"
    )
    price_spells = stage(
        compute_price_spells(
            inputs.prices(spark, data_dir), inputs.calendar(spark, data_dir)
        ),
        "price-spells",
    )
    period_columns = (
        PROMOTION_PERIOD.start,
        PROMOTION_PERIOD.end,
        SPELL_START,
        SPELL_END,
    )
    return join_promotion_prices(promotions, price_spells).select(
        "id", *period_columns, "shared_days", "sell_price", "discount"
    )


def promotion_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each promotion, count overlapping promotions in the same store and compute its share of store unit sales."""
    sales_df = stage(_load_promotion_sales(spark, data_dir), "figures")
    return with_competition(stage(find_promotions(sales_df), "promotions"), sales_df)


def item_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each item's promotions across stores into contiguous campaigns and count concurrent promotions."""
    return find_campaigns(
        find_promotions(_load_promotion_sales(spark, data_dir)), "item_id"
    )


def _load_promotion_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_figures(
        inputs.read_raw_reports(spark, data_dir), *PRICE_SERIES_KEY, "on_promo", "sales"
    ).drop(*ARRIVAL_ORDER)


def group_average_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the item's average sales to each raw report row."""
    reports = inputs.read_raw_reports(spark, data_dir).select(
        REPORT_ID, "item_id", "sales"
    )
    return reports.transform(GroupAverage("item_id", "sales"))


def group_average_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add average sales at every level of the product and store hierarchies to each sales history row."""
    return level_means(inputs.history(spark, data_dir), ID_COLUMNS)


def group_average_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add average revenue by weekday and by calendar event to each report. Most reports have no event."""
    group_keys = ("weekday", "event_name")
    reports = inputs.stage_deduplicated_reports(spark, data_dir, "date", "revenue").rows
    joined_df = lookup_join(
        reports, inputs.calendar(spark, data_dir).select("date", *group_keys), "date"
    )
    return add_features(
        joined_df, [GroupAverage(key, "revenue") for key in group_keys]
    ).drop("date", "revenue")


def daily_trend_by_store(
    spark: SparkSession, data_dir: str, window: int = 30
) -> DataFrame:
    """Add the rolling trend of each store's mean daily sales to every report."""
    feature = DailyTrend("store_id", "date", "sales", window)
    return feature(
        inputs.stage_deduplicated_reports(spark, data_dir, *feature.inputs).rows
    ).drop("sales")


def daily_trend_by_series(
    spark: SparkSession, data_dir: str, window: int = 30
) -> DataFrame:
    """Compute the sales trend for each series and day in the sales history."""
    trend_column = DailyTrend("id", "date", "sales", window).name
    series = mean_line_per_series(inputs.history(spark, data_dir))
    return with_line_trend(series, window, trend_column).select(
        "id", "date", trend_column
    )


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each user's average value and each event type's daily trend to a table of timestamped events."""
    events = read_table(spark, data_dir, "events")
    dated_events = events.select(
        "event_id",
        "user_id",
        "event_type",
        col("ts").cast("date").alias("date"),
        "value",
    )
    features = [
        GroupAverage("user_id", "value"),
        DailyTrend("event_type", "date", "value", 30),
    ]
    return add_features(dated_events, features).drop("value")


def median_step(frame: Column) -> Column:
    """Return the median first difference of an array, a trend estimate that is robust to outliers."""
    n_diffs = size(frame) - 1
    diffs = transform(
        F.slice(frame, 2, n_diffs), lambda value, index: value - frame[index]
    )
    lower, upper = (shiftright(n_diffs - offset, 1) for offset in (1, 0))
    return evaluate_once(
        sort_array(diffs),
        lambda sorted_diffs: snap_to_zero(
            (sorted_diffs[lower] + sorted_diffs[upper]) / 2
        ),
    )


def custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom window function (median first difference) to each item's last 30 daily means."""
    feature = FrameFunction(
        "median_step_w30", "item_id", "date", "sales", median_step, window=30
    )
    return feature.calculate(
        deduplicate_reports(inputs.read_raw_reports(spark, data_dir), *feature.inputs)
    )


def exponential_smoothing(sales: pd.Series) -> pd.Series:
    """Apply exponential smoothing with alpha=0.1, carrying the smoothed value forward over missing values."""
    return sales.ewm(alpha=0.1, adjust=False, ignore_na=True).mean()


def custom_group_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom grouped function (exponential smoothing) to the current sales values of each full series."""
    sales_df = current_figures(
        inputs.read_raw_reports(spark, data_dir), "sales"
    ).select("id", "date", "sales")
    return apply_per_series(
        sales_df, "id", "date", "sales", exponential_smoothing, "smoothed_sales"
    )


def latest_feature_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the latest feature values for each series as input for scoring."""
    sales_df = current_figures(
        inputs.read_raw_reports(spark, data_dir), "item_id", "store_id", "sales"
    )
    sales_df = stage(
        sales_df.select("id", "date", "item_id", "store_id", "sales"), "figures"
    )
    rolling = RollingAverage("sales", 28, order_by="date", partition_by="id")
    # Spark pushes the row_number limit into each task, so only the latest window of rows per series is shuffled.
    ranked_df = sales_df.withColumn(
        "age", row_number().over(Window.partitionBy("id").orderBy(desc("date")))
    )
    latest_df = (
        rolling(ranked_df.where(col("age") <= rolling.window))
        .where("age = 1")
        .drop("age", "sales")
    )
    group_features = [
        GroupAverage("item_id", "sales"),
        DailyTrend("store_id", "date", "sales", 30),
    ]
    snapshot_table = VersionedTable(
        spark, inputs.resolve_output_dir(spark, output, "snapshot")
    )
    snapshot_table.replace(add_features(sales_df, group_features, to=latest_df))
    return snapshot_table.read()
