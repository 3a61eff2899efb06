"""Prepare sales history as training data for forecasting.

Expected daily sales are the series' *level* times the day's *shape*, a factor for its weekday,
calendar event and price cut. Time is divided into 28-day periods: period 0 follows the last
training day and is the forecast horizon, and each earlier period serves as a training example.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise
from math import ceil, prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    create_map,
    date_sub,
    datediff,
    desc,
    expr,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    log,
    rint,
    signum,
    size,
    sort_array,
    transform,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from featureloom.functions.columns import finite_or_null, evaluate_once, total
from featureloom.operators.enrich import PRICE, HistoryEnricher
from featureloom.operators.history import CELLS, LINE, History
from featureloom.operators.lookup import Lookup, left_join
from featureloom.session import estimate_task_count
from featureloom.sources.tables import BucketSpec, StoredTable
from featureloom.sources.workspace import stage, store

HORIZON = 28
WEEKS_PER_PERIOD = HORIZON // 7

DAY_ATTRIBUTES = ("day_of_week", "has_event", "price_cut")
# Price cuts are binned on a log scale, in steps of about 10% below the period's median price.
PRICE_STEP = 0.1
# Smoothing prior: adding this many units to both actual and expected sales shrinks each day factor towards 1.
PRIOR_UNITS = 20.0
# When spikes are clipped, the threshold is based on the series' Nth-highest daily sales.
SPIKE_RANK = 5
# Number of daily rows that one task aggregates into weeks and sorts in memory.
DAYS_PER_BUCKET = 3_500_000

DayFactors = dict[str, dict[int, float]]


def combined_day_factor(day_factors: DayFactors) -> Column:
    """Return the product of a day's attribute factors, using 1 for values not seen in training."""

    def lookup_factor(attribute: str) -> Column:
        # Unlike a CASE branch per value, a map keeps the generated code small enough for the JVM to compile.
        factor_map = create_map(
            *(lit(part) for entry in day_factors[attribute].items() for part in entry)
        )
        return coalesce(
            try_element_at(factor_map.cast("map<int, double>"), attribute), lit(1.0)
        )

    return prod(map(lookup_factor, DAY_ATTRIBUTES))


@dataclass(frozen=True)
class Demand:
    """Forecasting inputs per series: daily rows with their attributes (`days`) and weekly training totals (`weeks`).

    Each weekly row has its end `date`, the series ids, `units`, and `exposure`, the sum of the day factors
    over days with non-null sales. `weeks_left` is the number of later training weeks. Sums over the next
    28 days (`n`, and `ss`, `sy`, `yy` for products of day factor and sales) give the squared error of any
    level forecast for those days, so models can be fitted and scored without rescanning the daily rows.
    `n_weeks` is the length of the training history, and `n_clipped` is the number of clipped training values.

    The training data covers `n_periods` periods ending on `last_date`.
    `days`, `weeks`, the ids in `lines` and the saved signals in `laid_out` are all co-bucketed by series.
    """

    days: DataFrame
    shape: DayFactors
    weeks: StoredTable
    n_weeks: int
    n_clipped: int
    last_date: date
    n_periods: int
    lines: DataFrame
    laid_out: dict[str, Lookup] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def of(
        cls,
        history: History,
        calendar_df: DataFrame,
        prices_df: DataFrame,
        last_training_day: int,
        spike_factor: float | None = None,
    ) -> Demand:
        """Build the forecasting inputs. Sales after `last_training_day` appear only in period 0 of `days`.

        Training values are not clipped by default. For data with entry errors, set `spike_factor` to clip them at
        `spike_factor * (1 + the series' fifth-highest daily sales)`, so a few outliers cannot skew the shared model.
        """
        last_date = history.date_of(last_training_day)
        n_training_days = sum(day <= last_training_day for day in history.days)
        n_periods = max(
            ceil((last_training_day + 1 - min(history.days, default=1)) / HORIZON), 0
        )
        clip_limit = (
            lit(float("inf"))
            if spike_factor is None
            else spike_factor * (1 + _spike_reference_sales(n_training_days))
        )
        history_with_limit = history.with_lines(
            history.lines.withColumn("limit", clip_limit)
        )
        n_daily_rows = history.lines.count() * n_training_days
        buckets = BucketSpec(
            LINE,
            estimate_task_count(
                history.lines.sparkSession, n_daily_rows, DAYS_PER_BUCKET
            ),
        )
        enricher = HistoryEnricher(history_with_limit, calendar_df, prices_df)
        boundaries = [
            bisect_right(history.days, last_training_day + HORIZON * period)
            for period in range(-n_periods, 2)
        ]

        def unpack(priced_history: History) -> DataFrame:
            """Compute per-period statistics on the packed arrays, then unpack to daily rows.

            Only the packed rows are staged, which avoids sorting or writing daily rows.
            """
            log_prices = transform(
                enricher.daily_prices, lambda price: log(finite_or_null(price))
            )
            period_stats = {
                "_means": _aggregate_per_period(
                    transform(CELLS, _clip_sales), boundaries, _mean
                ),
                "_medians": _aggregate_per_period(
                    log_prices,
                    boundaries,
                    lambda values: evaluate_once(
                        sort_array(values), _sorted_array_median
                    ),
                ),
            }
            with_stats_df = priced_history.lines.repartition(
                buckets.count, LINE
            ).withColumns(period_stats)
            return priced_history.with_lines(
                stage(with_stats_df, "demand-cells", buckets)
            ).unpacked()

        daily_df = _build_daily_table(enricher.to_long(unpack), last_date, n_periods)
        series_df = stage(history.lines.drop(CELLS), "demand-lines", buckets)
        training_df = daily_df.filter("period < 0")
        day_factors = _fit_day_factors(training_df)
        weekly_df = left_join(
            _build_weekly_table(training_df, day_factors, last_date),
            series_df,
            LINE,
            "shuffle_hash",
        )
        n_clipped = (
            0 if spike_factor is None else training_df.filter("units != sales").count()
        )
        weekly_table = store(weekly_df, "demand-weeks", buckets)
        return cls(
            daily_df,
            day_factors,
            weekly_table,
            ceil(n_training_days / 7),
            n_clipped,
            last_date,
            n_periods,
            series_df,
        )


def _spike_reference_sales(n_training_days: int) -> Column:
    sales_descending = sort_array(F.slice(CELLS, 1, n_training_days), asc=False)
    return greatest(get(sales_descending, SPIKE_RANK - 1), lit(0.0))


def _clip_sales(sales: Column) -> Column:
    return signum(finite_or_null(sales)) * least(F.abs(finite_or_null(sales)), "limit")


def _aggregate_per_period(
    values: Column, boundaries: list[int], agg_func: Callable[[Column], Column]
) -> Column:
    """Return an array of `agg_func` applied to the non-null values in each slice between consecutive `boundaries`."""
    slices_json = json.dumps(
        [[start + 1, end - start] for start, end in pairwise(boundaries)]
    )

    def aggregate_slice(array: Column, slice_spec: Column) -> Column:
        return evaluate_once(
            F.filter(
                F.slice(array, slice_spec[0], slice_spec[1]),
                lambda value: value.isNotNull(),
            ),
            agg_func,
        )

    slice_specs = from_json(lit(slices_json), "array<array<int>>")
    return evaluate_once(
        values,
        lambda array: transform(slice_specs, lambda spec: aggregate_slice(array, spec)),
    )


def _mean(values: Column) -> Column:
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, value: acc + value), size(values)
    )


def _sorted_array_median(ordered: Column) -> Column:
    lower, upper = (
        get(ordered, ((size(ordered) - offset) / 2).cast("int")) for offset in (1, 0)
    )
    return (lower + upper) / 2


def _build_daily_table(
    enriched_df: DataFrame, last_date: date, n_periods: int
) -> DataFrame:
    period = floor((datediff("date", lit(last_date)) - 1) / HORIZON).cast("int")
    period_index = col("period") + n_periods
    price_cut = coalesce(
        rint((get("_medians", period_index) - log(finite_or_null(PRICE))) / PRICE_STEP),
        lit(0),
    )
    return (
        enriched_df.withColumn("period", period)
        .filter("period <= 0")
        .select(
            LINE,
            "date",
            "period",
            "sales",
            _clip_sales(col("sales")).alias("units"),
            get("_means", period_index).alias("period_mean"),
            weekday("date").alias("day_of_week"),
            col("event_name").isNotNull().cast("int").alias("has_event"),
            price_cut.cast("int").alias("price_cut"),
        )
    )


def _fit_day_factors(training_df: DataFrame) -> DayFactors:
    """Compute each attribute value's smoothed ratio of actual sales to the sales expected from period means.

    The attributes have low cardinality, so the aggregates are safe to collect.
    """
    agg_exprs = (F.sum("units").alias("sold"), F.sum("period_mean").alias("usual"))
    rows = sorted(
        training_df.filter("units IS NOT NULL AND period_mean > 0")
        .groupBy(*DAY_ATTRIBUTES)
        .agg(*agg_exprs)
        .collect()
    )
    day_factors = {}
    for attribute in DAY_ATTRIBUTES:
        actual, expected = Counter(), Counter()
        for row in rows:
            actual[row[attribute]] += row.sold
            expected[row[attribute]] += row.usual
        day_factors[attribute] = {
            value: (max(actual[value], 0) + PRIOR_UNITS)
            / (expected[value] + PRIOR_UNITS)
            for value in expected
        }
    return day_factors


def _build_weekly_table(
    training_df: DataFrame, day_factors: DayFactors, last_date: date
) -> DataFrame:
    daily_df = training_df.select(
        LINE,
        floor(datediff(lit(last_date), "date") / 7).cast("int").alias("weeks_left"),
        col("units").alias("y"),
        when(col("units").isNotNull(), combined_day_factor(day_factors)).alias("s"),
    )
    sum_terms = {
        "units": "y",
        "exposure": "s",
        "n": "int(y IS NOT NULL)",
        "ss": "s * s",
        "sy": "s * y",
        "yy": "y * y",
    }
    weekly_df = daily_df.groupBy(LINE, "weeks_left").agg(
        *(total(expr(term)).alias(name) for name, term in sum_terms.items())
    )
    next_period_window = (
        Window.partitionBy(LINE)
        .orderBy(desc("weeks_left"))
        .rowsBetween(1, WEEKS_PER_PERIOD)
    )
    next_period_sums = {
        name: F.sum(name).over(next_period_window) for name in ("n", "ss", "sy", "yy")
    }
    return weekly_df.withColumns(
        {**next_period_sums, "date": date_sub(lit(last_date), col("weeks_left") * 7)}
    )
