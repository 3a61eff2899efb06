"""Point-in-interval range joins.

Time is split into bins roughly as wide as the average interval. Each row falls in one bin, and each interval is
replicated to every bin it overlaps, two on average. An equi-join on key and bin then yields each match exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from featureloom.functions.columns import ColumnNames, all_not_null, cols, names
from featureloom.functions.times import floor_div, to_micros
from featureloom.operators.lookup import Lookup
from featureloom.sources.workspace import checkpoint_with_metrics

# Keys with more intervals than this get their own bin width, since the global width may not suit them.
CROWDED_FROM = 1024
# Bins are widened until the longest interval overlaps at most this many.
MAX_BINS_PER_INTERVAL = 1 << 16


def interval_join(
    rows: DataFrame,
    intervals: DataFrame,
    key: ColumnNames,
    time: str,
    start: str,
    end: str,
    include_end: bool = True,
) -> DataFrame:
    """Left-join each row to every interval that has the same `key` and contains its `time`.

    Intervals may overlap, and a null `start` or `end` is unbounded. A null key or time never matches. The key may be
    empty. Intervals outside the time range of `rows` are dropped first. The join picks a strategy from the measured
    size of the rest and salts hot bins; see `Lookup`. `rows` is read more than once, so persist it if it is expensive.
    """
    key = names(key)
    rows = rows.withColumn("_at", to_micros(rows, time))
    min_time, max_time = rows.agg(
        coalesce(F.min("_at"), lit(1)), coalesce(F.max("_at"), lit(0))
    ).first()
    clipped_df = intervals.withColumns(
        {
            "_from": greatest(to_micros(intervals, start), lit(min_time)),
            "_to": least(
                to_micros(intervals, end) - int(not include_end), lit(max_time)
            ),
        }
    )
    clipped_df, metrics = checkpoint_with_metrics(
        clipped_df.filter(all_not_null(key)).filter("_from <= _to"), width=_bin_width()
    )

    key_stats_df = clipped_df.groupBy(cols(key)).agg(
        count("*").alias("_n"), _bin_width().alias("_width")
    )
    hot_key_widths = Lookup.of(
        key_stats_df.filter(col("_n") > CROWDED_FROM).drop("_n"), key
    )
    width = lit(metrics["width"] or 1)
    if key and hot_key_widths.size_bytes:
        rows = hot_key_widths.attach(rows)
        clipped_df = hot_key_widths.attach(clipped_df)
        width = coalesce("_width", width)

    overlapping_bins = explode(
        sequence(floor_div(col("_from"), width), floor_div(col("_to"), width))
    )
    interval_lookup = Lookup.of(
        clipped_df.withColumn("_bin", overlapping_bins).drop("_width"), (*key, "_bin")
    )
    binned_df = rows.withColumn("_bin", floor_div(col("_at"), width))
    joined_df = interval_lookup.attach(
        binned_df, where=expr("_at >= _from AND _at <= _to")
    )
    return joined_df.drop("_at", "_from", "_to", "_bin", "_width")


def _bin_width() -> Column:
    length = col("_to") - col("_from") + 1
    return ceil(greatest(avg(length), F.max(length) / MAX_BINS_PER_INTERVAL))
