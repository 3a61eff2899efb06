"""Data quality checks for the source tables, and coverage metrics for the table built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    size,
    when,
)

from featureloom.functions.columns import (
    all_not_null,
    finite_or_null,
    require_types,
    total,
)
from featureloom.functions.days import day_columns
from featureloom.operators.enrich import (
    DAYS_PER_RUN,
    PRICE,
    PRICE_KEY,
    SERIES_KEY,
    WEEK,
    HistoryEnricher,
)
from featureloom.operators.history import CELLS, ID_COLUMNS, LINE, History
from featureloom.operators.lookup import left_join, lookup_join
from featureloom.sources.retail import CALENDAR_TYPES, PRICE_TYPES
from featureloom.sources.tables import create_small_dataframe
from featureloom.sources.workspace import checkpoint


def run_source_checks(
    wide_df: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the violation count `n_bad` per `check_name`. A missing or mistyped column raises before any job runs."""
    day_types = dict.fromkeys(day_columns(wide_df.columns).values(), "bigint")
    require_types(
        wide_df,
        {LINE: "bigint"} | dict.fromkeys(ID_COLUMNS, "string") | day_types,
        "the sales history",
    )
    require_types(calendar, CALENDAR_TYPES, "the calendar")
    require_types(prices, PRICE_TYPES, "the price table")

    history = History.from_wide(wide_df)
    invalid_cells_df = history.lines.withColumn(
        CELLS, F.filter(CELLS, lambda cell: cell.isNull() | (cell < 0))
    )
    n_invalid = F.sum(size(CELLS))
    n_negative = F.sum(size(array_compact(CELLS)))
    counts = (
        count("*").alias("n_lines"),
        (n_invalid - n_negative).alias("n_null"),
        n_negative.alias("n_negative"),
    )
    series_stats = checkpoint(invalid_cells_df.groupBy(*SERIES_KEY).agg(*counts))
    results = (
        _check_series(series_stats),
        _check_days(history, calendar),
        _check_prices(prices, calendar, series_stats),
    )
    return reduce(DataFrame.unionByName, results)


def _check_series(series_stats: DataFrame) -> DataFrame:
    has_key = all_not_null(SERIES_KEY)
    return _count_violations(
        series_stats,
        null_series_key=when(~has_key, col("n_lines")),
        repeated_series=when(has_key, col("n_lines") - 1),
        null_cell=col("n_null"),
        negative_cell=col("n_negative"),
    )


def _check_days(history: History, calendar: DataFrame) -> DataFrame:
    dates_df = create_small_dataframe(
        calendar.sparkSession,
        ((history.date_of(day),) for day in history.days),
        "date date",
    )
    return _count_violations(
        dates_df.join(calendar, "date", "left_anti"), day_not_in_calendar=lit(1)
    )


def _check_prices(
    prices: DataFrame, calendar: DataFrame, series_stats: DataFrame
) -> DataFrame:
    weeks_df = calendar.select(WEEK, lit(True).alias("known_week")).distinct()
    is_valid_price = coalesce(finite_or_null("sell_price") > 0, lit(False))
    counts_by_key = (
        lookup_join(prices, weeks_df, WEEK)
        .groupBy(*PRICE_KEY)
        .agg(
            count("*").alias("n"),
            count_if(~is_valid_price).alias("n_bad"),
            count("known_week").alias("n_known"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("n", "n_bad", "n_known")]
    counts_by_series = counts_by_key.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_keys"), *sums
    )
    return _count_violations(
        left_join(counts_by_series, series_stats, SERIES_KEY, "merge"),
        repeated_price_key=col("n") - col("n_keys"),
        bad_price=col("n_bad"),
        week_not_in_calendar=col("n") - col("n_known"),
        price_without_series=when(col("n_lines").isNull(), col("n")),
    )


def _count_violations(df: DataFrame, **checks: Column) -> DataFrame:
    totals_df = df.agg(
        *(total(violations).alias(name) for name, violations in checks.items())
    )
    return totals_df.unpivot([], list(checks), "check_name", "n_bad")


def price_coverage(enricher: HistoryEnricher) -> DataFrame:
    """Count the rows of the prepared table that would match a calendar day and a price, per store and year.

    Counts are computed at weekly grain; daily values are inspected only for weeks without a price.
    """
    n_days = size(CELLS)
    has_price = col(PRICE).isNotNull()
    daily_sales = [get(CELLS, day) for day in range(DAYS_PER_RUN)]
    units_sold = [when(sales > 0, sales).otherwise(0) for sales in daily_sales]
    weekly_df = enricher.to_weeks().filter("store_id IS NOT NULL")
    return weekly_df.groupBy("store_id", col("year").alias("sales_year")).agg(
        total(n_days).alias("n_rows"),
        total(when(~col("in_calendar"), n_days)).alias("n_no_calendar"),
        total(when(has_price, n_days)).alias("n_priced"),
        total(
            when(~has_price, sum((units > 0).cast("int") for units in units_sold))
        ).alias("n_sold_unpriced"),
        total(when(~has_price, sum(units_sold))).alias("units_unpriced"),
    )
