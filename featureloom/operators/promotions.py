"""Promotion intervals, with their prices, concurrent promotions and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, greatest, least, lit, unix_date

from featureloom.functions.columns import ColumnNames, total
from featureloom.operators.overlaps import (
    Period,
    merge_overlaps,
    overlap_join,
    with_overlap_totals,
)
from featureloom.operators.spells import (
    PRICE_SERIES_KEY,
    SPELL_END,
    SPELL_START,
    compute_spells,
)

PROMOTION_PERIOD = Period("promo_start", "promo_end")


def find_promotions(sales_df: DataFrame) -> DataFrame:
    """Return `id, store_id, item_id, promo_start, promo_end, units` for each run of consecutive `on_promo` days in a series.

    `sales_df` has one row per `id` and `date`. Store and item ids are the minimum values within the run.
    """
    promo_days_df = sales_df.filter("on_promo").select(
        "id", *PRICE_SERIES_KEY, "date", "on_promo", "sales"
    )
    aggregations = {name: F.min(name) for name in PRICE_SERIES_KEY}
    aggregations |= {
        PROMOTION_PERIOD.start: F.min("date"),
        PROMOTION_PERIOD.end: F.max("date"),
        "units": total("sales"),
    }
    indexed_df = promo_days_df.withColumn("day", unix_date("date"))
    return compute_spells(indexed_df, "id", "day", "on_promo", **aggregations).select(
        "id", *aggregations
    )


def join_promotion_prices(
    promotions_df: DataFrame, price_spells_df: DataFrame
) -> DataFrame:
    """Join promotions to their overlapping spells from `compute_price_spells`, adding `shared_days` and `discount`.

    The discount is the fractional decrease from the previous price, and is negative for a price increase.
    """
    joined_df = overlap_join(
        promotions_df,
        price_spells_df,
        PRICE_SERIES_KEY,
        PROMOTION_PERIOD,
        Period(SPELL_START, SPELL_END),
    )
    overlap_days = (
        datediff(
            least(PROMOTION_PERIOD.end, SPELL_END),
            greatest(PROMOTION_PERIOD.start, SPELL_START),
        )
        + 1
    )
    return joined_df.withColumns(
        {
            "shared_days": overlap_days,
            "discount": 1 - col("sell_price") / col("previous_price"),
        }
    )


def with_competition(promotions_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Add `n_rivals` (the store's other concurrent promotions), `store_units` sold during the promotion, and its `share`.

    All three are null if the store is null, and `share` is null unless `store_units` is positive.
    """
    sales_intervals = sales_df.selectExpr(
        "store_id",
        f"date AS {PROMOTION_PERIOD.start}",
        f"date AS {PROMOTION_PERIOD.end}",
        "sales",
    )
    promo_intervals = promotions_df.select(
        "store_id", PROMOTION_PERIOD.start, PROMOTION_PERIOD.end, lit(1).alias("one")
    )
    amounts = {"n_rivals": col("one"), "store_units": col("sales")}
    intervals_df = sales_intervals.unionByName(
        promo_intervals, allowMissingColumns=True
    )
    totals_df = with_overlap_totals(
        promotions_df,
        intervals_df,
        "store_id",
        PROMOTION_PERIOD,
        PROMOTION_PERIOD,
        amounts,
    )
    share = expr("if(store_units > 0, units / store_units, NULL)")
    return totals_df.withColumns({"n_rivals": col("n_rivals") - 1, "share": share})


def find_campaigns(promotions_df: DataFrame, key: ColumnNames) -> DataFrame:
    """Merge each key's overlapping or adjacent promotions into campaigns with start, end, `n_promotions` and `most_at_once`."""
    merged_df = merge_overlaps(promotions_df, key, PROMOTION_PERIOD, gap="1d")
    return merged_df.withColumnsRenamed(
        {"n_intervals": "n_promotions", "peak": "most_at_once"}
    )
