"""Fixed-size sketches for columns whose cardinality is too high for exact value counts.

Each task builds a sketch of its rows and only sketches are shuffled, so skew does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from featureloom.functions.columns import ColumnNames, col, cols, finite_or_null, names


def approx_distinct(
    df: DataFrame, columns: ColumnNames, precision_bits: int = 15
) -> DataFrame:
    """Return the exact `n_values` and a HyperLogLog estimate of the distinct non-null count for each column.

    The standard error is 1.04 / sqrt(2 ** precision_bits), or 0.6% by default. Values are hashed
    first so that all data types and empty strings are counted.
    """

    def build_column_stats(name: str) -> Column:
        hashed = when(col(name).isNotNull(), xxhash64(col(name)))
        estimate = hll_sketch_estimate(hll_sketch_agg(hashed, precision_bits)).alias(
            "approx_distinct"
        )
        return struct(
            lit(name).alias("column_name"), count(col(name)).alias("n_values"), estimate
        )

    return df.agg(array(*map(build_column_stats, names(columns))).alias("rows")).select(
        inline("rows")
    )


def frequent_values(
    df: DataFrame, columns: ColumnNames, min_support: float = 0.01
) -> DataFrame:
    """Return values that make up at least `min_support` of a string column's non-null rows, with `approx_count`.

    Values below half that fraction are never reported, and those in between may be. The sketch tracks
    enough values to keep every frequency error within an eighth of `min_support`.
    """
    column_structs = [
        struct(lit(name).alias("column_name"), col(name).alias("value"))
        for name in names(columns)
    ]
    unpivoted_df = df.select(inline(array(*column_structs))).filter("value IS NOT NULL")
    top_k = expr(
        f"approx_top_k(value, {ceil(2 / min_support)}, {ceil(32 / min_support)})"
    )
    top_k_df = unpivoted_df.groupBy("column_name").agg(
        count("*").alias("n_values"), top_k.alias("top")
    )
    candidates = top_k_df.select(
        "column_name", "n_values", inline("top").alias("value", "approx_count")
    )
    frequent_df = candidates.filter(
        F.col("approx_count") >= F.col("n_values") * (0.75 * min_support)
    )
    return frequent_df.select("column_name", "value", "n_values", "approx_count")


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    group_by: ColumnNames,
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return `approx_value` per group and percentile: a finite value from the group within `rank_error` of that rank."""
    finite_df = df.select(
        *cols(group_by), finite_or_null(value_col).alias("_value")
    ).filter("_value IS NOT NULL")
    quantiles = percentile_approx(
        "_value", [percentile / 100 for percentile in percentiles], ceil(1 / rank_error)
    )
    quantiles_df = finite_df.groupBy(cols(group_by)).agg(
        count("*").alias("n_values"), quantiles.alias("_quantiles")
    )
    pairs = inline(arrays_zip(lit(list(percentiles)), "_quantiles")).alias(
        "percentile", "approx_value"
    )
    return quantiles_df.select("*", pairs).select(
        *cols(group_by), "percentile", "n_values", "approx_value"
    )
