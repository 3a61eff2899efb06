"""Spell detection (gaps and islands): consecutive periods in which a series has the same price or is on promotion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_set,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    inline,
    lag,
    struct,
    unix_date,
)

from featureloom.functions.columns import (
    ColumnNames,
    all_not_null,
    col,
    cols,
    finite_or_null,
    names,
)
from featureloom.operators.intervals import interval_join
from featureloom.operators.lookup import lookup_join
from featureloom.operators.ordering import rank_small_table
from featureloom.operators.rolling import check_window

SPELL_START = "spell_start"
SPELL_END = "spell_end"
PRICE_SERIES_KEY = ("store_id", "item_id")


def compute_spells(
    periods: DataFrame, key: ColumnNames, number: str, value_col: str, **aggs: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive period `number`s in which a key has the same `value_col`.

    The output has the key, a 1-based `spell_no`, the value, the aggregates in `aggs`, and `previous_value` from the
    key's previous spell, regardless of any gap. Rows are deduplicated, and those with a null key, number or value
    are gaps. After that, a key must have one row per period, so the time range bounds its row count in a task.
    """
    key = names(key)
    non_key_struct = struct(*cols(name for name in periods.columns if name not in key))
    valid_df = periods.filter(all_not_null((*key, number, value_col)))
    # Unlike `distinct`, deduplicating this way leaves the rows partitioned by key, so later steps need no shuffle.
    deduplicated_df = valid_df.groupBy(cols(key)).agg(
        collect_set(non_key_struct).alias("_all")
    )
    window = Window.partitionBy(cols(key)).orderBy(col(number))
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    continues_spell = (lag(col(number)).over(window) + 1 == col(number)) & (
        lag(col(value_col)).over(window) == col(value_col)
    )
    flagged_df = deduplicated_df.select(*cols(key), inline("_all")).withColumn(
        "_begins", ~continues_spell.eqNullSafe(True)
    )
    numbered_df = flagged_df.withColumn(
        "spell_no", count_if("_begins").over(running_window)
    )
    spells = numbered_df.groupBy(*cols(key), "spell_no").agg(
        F.min(col(value_col)).alias(value_col),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return spells.withColumn(
        "previous_value",
        lag(col(value_col)).over(Window.partitionBy(cols(key)).orderBy("spell_no")),
    )


def compute_price_spells(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return `first_week, spell_start, spell_end, sell_price, previous_price` per store, item and price spell.

    Weeks are ordered by their calendar code. A week without a finite, positive price ends a spell, and
    prices for weeks missing from the calendar are ignored.
    """
    weeks = calendar.groupBy("wm_yr_wk").agg(
        F.min("date").alias("_first_day"), F.max("date").alias("_last_day")
    )
    valid_prices = prices.filter(finite_or_null("sell_price") > 0).select(
        *PRICE_SERIES_KEY, "wm_yr_wk", "sell_price"
    )
    dated_prices = lookup_join(
        valid_prices, rank_small_table(weeks, cols("wm_yr_wk"), "_week_no"), "wm_yr_wk"
    )
    boundary_aggs = {
        "first_week": F.min("wm_yr_wk"),
        SPELL_START: F.min("_first_day"),
        SPELL_END: F.max("_last_day"),
    }
    spells = compute_spells(
        dated_prices, PRICE_SERIES_KEY, "_week_no", "sell_price", **boundary_aggs
    )
    return spells.select(
        *PRICE_SERIES_KEY,
        *boundary_aggs,
        "sell_price",
        F.col("previous_value").alias("previous_price"),
    )


def with_price_spells(
    sales: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join the `compute_price_spells` columns by store, item and `date`, and add `days_at_price` since the spell start."""
    joined_df = interval_join(
        sales,
        compute_price_spells(prices, calendar),
        PRICE_SERIES_KEY,
        "date",
        SPELL_START,
        SPELL_END,
    )
    return joined_df.withColumn("days_at_price", datediff("date", SPELL_START))


def compute_promotion_lifts(daily_sales: DataFrame, days_before: int = 28) -> DataFrame:
    """Compute mean sales during and before each `on_promo` spell of a series, and their ratio, `lift`.

    `daily_sales` has one row per `id` and `date`. The baseline covers the `days_before` days preceding the spell,
    excluding days where `on_promo` is true or null. The lift is null unless the baseline mean is positive.
    """
    check_window(days_before, 1)
    promo_days = daily_sales.filter("on_promo").select(
        "id", "date", "on_promo", unix_date("date").alias("day")
    )
    spells = compute_spells(
        promo_days,
        "id",
        "day",
        "on_promo",
        spell_start=F.min("date"),
        spell_end=F.max("date"),
    )
    intervals = spells.select(
        "id", SPELL_START, SPELL_END, date_sub(SPELL_START, days_before).alias("since")
    )
    joined_df = interval_join(
        daily_sales.select("id", "date", "on_promo", "sales"),
        intervals,
        "id",
        "date",
        "since",
        SPELL_END,
    )

    promo_sales = expr(f"if(date >= {SPELL_START}, sales, NULL)")
    baseline_sales = expr("if(NOT on_promo, sales, NULL)")
    spell_stats = (
        joined_df.filter(all_not_null(SPELL_START))
        .groupBy("id", SPELL_START, SPELL_END)
        .agg(
            count(promo_sales).alias("n_during"),
            avg(promo_sales).alias("mean_during"),
            count(baseline_sales).alias("n_before"),
            avg(baseline_sales).alias("mean_before"),
        )
    )
    return spell_stats.withColumn(
        "lift", expr("if(mean_before > 0, mean_during / mean_before, NULL)")
    )
