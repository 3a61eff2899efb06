"""Theta sketches for estimating the sizes of set unions, intersections and differences without the source rows.

A sketch retains the smallest hashes of its members, up to `2 ** precision_bits` entries of eight bytes each. Smaller
sets are exact. For larger sets, the standard error of any estimate is at most the union size divided by
`sqrt(2 ** precision_bits)`, or 0.8% of the union size by default.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    exists,
    explode,
    inline_outer,
    lit,
    struct,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from featureloom.functions.columns import ColumnNames, col, cols
from featureloom.operators.history import CELLS, History

SKETCH_COLUMN = "sketch"
PRECISION_BITS = 14


def build_set_sketches(
    df: DataFrame,
    member_col: str,
    group_by: ColumnNames,
    precision_bits: int = PRECISION_BITS,
) -> DataFrame:
    """Build a `sketch` of the non-null members of each group, including null groups. Only sketches are shuffled."""
    # Hash members first so that all data types and empty strings are counted.
    hashed = when(col(member_col).isNotNull(), xxhash64(col(member_col)))
    return df.groupBy(cols(group_by)).agg(
        theta_sketch_agg(hashed, precision_bits).alias(SKETCH_COLUMN)
    )


def build_assortment_sketches(
    history: History, precision_bits: int = PRECISION_BITS
) -> DataFrame:
    """Build a `sketch` of the items with positive sales on any day, per `store_id` and `year`.

    Each history row expands to one row per year, without exploding its daily values.
    """
    yearly_structs, start = [], 1
    for year, days in groupby(history.days, lambda day: history.date_of(day).year):
        n_days = len(list(days))
        has_sales = exists(F.slice(CELLS, start, n_days), lambda cell: cell > 0)
        yearly_structs.append(
            struct(
                lit(year).alias("year"),
                when(has_sales, F.col("item_id")).alias("item_id"),
            )
        )
        start += n_days
    yearly_items = history.lines.select(
        "store_id", inline_outer(array(*yearly_structs))
    )
    return build_set_sketches(
        yearly_items, "item_id", ("store_id", "year"), precision_bits
    )


def estimate_period_overlaps(
    sketches: DataFrame,
    period_col: str,
    periods: Sequence,
    group_by: ColumnNames = (),
    precision_bits: int = PRECISION_BITS,
) -> DataFrame:
    """Estimate the union, intersection and difference sizes for each group and pair of `periods`.

    Pairs are identified by `earlier_<period_col>` and `later_<period_col>`, in the order given. The estimates are
    `approx_either`, `approx_kept`, `approx_dropped` and `approx_added`. Finer-grained sketches are first unioned per
    group, or globally if `group_by` is empty. A period without a sketch is treated as an empty set.
    """
    if len(periods) < 2:
        raise ValueError(f"it takes two periods to compare, got {list(periods)}")
    period_unions = [
        theta_union_agg(
            when(col(period_col) == period, col(SKETCH_COLUMN)), precision_bits
        )
        for period in periods
    ]
    group_sketches = sketches.groupBy(cols(group_by)).agg(
        array(*period_unions).alias("_sets")
    )
    index_pairs = lit([list(pair) for pair in combinations(range(len(periods)), 2)])
    earlier_index = F.col("_pair")[0]
    later_index = F.col("_pair")[1]
    earlier = F.col("_sets")[earlier_index]
    later = F.col("_sets")[later_index]

    def estimate(name: str, sketch: Column) -> Column:
        return theta_sketch_estimate(sketch).alias(f"approx_{name}")

    return group_sketches.withColumn("_pair", explode(index_pairs)).select(
        *cols(group_by),
        lit(list(periods))[earlier_index].alias(f"earlier_{period_col}"),
        lit(list(periods))[later_index].alias(f"later_{period_col}"),
        estimate("either", theta_union(earlier, later, precision_bits)),
        estimate("kept", theta_intersection(earlier, later)),
        estimate("dropped", theta_difference(earlier, later)),
        estimate("added", theta_difference(later, earlier)),
    )
