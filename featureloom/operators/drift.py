"""Distribution drift of features relative to the training baseline.

Drift is measured as the exact Kolmogorov-Smirnov distance. Both datasets are first aggregated to value counts.
Cumulative baseline counts are computed in blocks, once for all periods, so a group's cardinality is not limited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from featureloom.functions.columns import (
    ColumnNames,
    all_not_null,
    col,
    cols,
    names,
    nan_to_null,
    total,
)
from featureloom.operators.scans import Sums, with_scans
from featureloom.sources.workspace import checkpoint


def compute_drift(
    baseline: DataFrame,
    current: DataFrame,
    features: ColumnNames,
    group_by: ColumnNames,
    period: str,
) -> DataFrame:
    """Return `n_history, n_current, distance` for each group, `period` and `feature_name` with values in `current`.

    The distance is the maximum absolute difference between the two empirical CDFs, or null if the baseline has
    no values. Null and NaN values are ignored, as are rows with a null group or period.
    """
    comparison_keys = (*names(group_by), "feature_name")

    def count_values(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        structs = (
            struct(lit(name).alias("feature_name"), nan_to_null(name).alias("_value"))
            for name in names(features)
        )
        unpivoted_df = df.filter(all_not_null(keys)).select(
            *cols(keys), inline(array(*structs))
        )
        return (
            unpivoted_df.filter("_value IS NOT NULL")
            .groupBy(cols(unpivoted_df.columns))
            .agg(F.count("*").alias("_n"))
        )

    count_dfs = count_values(baseline, names(group_by)), count_values(
        current, (*names(group_by), period)
    )
    is_current = col(period).isNotNull()
    counts = (
        DataFrame.unionByName(*count_dfs, allowMissingColumns=True)
        .groupBy(*cols(comparison_keys), "_value")
        .agg(
            total(when(~is_current, F.col("_n"))).alias("_n"),
            collect_list(when(is_current, struct(col(period), "_n"))).alias("_periods"),
        )
    )
    baseline_cdf_df = (
        _with_cumulative_shares(counts, comparison_keys, "history")
        .select("*", inline("_periods"))
        .drop("_periods")
    )
    cdfs_df = _with_cumulative_shares(
        baseline_cdf_df, (*comparison_keys, period), "current"
    )

    # A period's CDF steps only at its own values, so the maximum difference occurs at or just below one of them.
    cdf_diffs = (
        F.abs(F.col(f"_history_{bound}") - F.col(f"_current_{bound}"))
        for bound in ("below", "through")
    )
    sample_sizes = (F.max(name).alias(name) for name in ("n_history", "n_current"))
    return cdfs_df.groupBy(*cols(group_by), col(period), "feature_name").agg(
        *sample_sizes, F.max(greatest(*cdf_diffs)).alias("distance")
    )


def _with_cumulative_shares(
    counts: DataFrame, group_keys: tuple[str, ...], label: str
) -> DataFrame:
    """Replace each value's count `_n` with the group total and the empirical CDF just below and at that value."""
    scans = [Sums(("_up",)), Sums(("_down",), backwards=True)]
    n = F.col("_n")
    cumulative_df = with_scans(
        checkpoint(counts), scans, "_value", group_keys, {"_up": n, "_down": n}
    )
    n_total = F.col("_up") + F.col("_down") - n

    def to_share(count: Column) -> Column:
        return try_divide(count, n_total)

    cdf_columns = {
        f"n_{label}": n_total,
        f"_{label}_below": to_share(F.col("_up") - n),
        f"_{label}_through": to_share(F.col("_up")),
    }
    return cumulative_df.withColumns(cdf_columns).drop("_n", "_up", "_down")
