"""Interval overlap joins, overlap totals that avoid materializing pairs, and interval merging.

Two intervals overlap if and only if the later one starts within the other, so an overlap join is the union of two
disjoint point-in-interval joins. The intervals overlapping a given one are also those that started by its end, minus
those that ended before its start. Totals and merges therefore use cumulative sums over time (a sweep line), whose
cost does not depend on how many intervals overlap.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    explode,
    expr,
    greatest,
    inline,
    lit,
    nullif,
    posexplode,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType

from featureloom.functions.columns import ColumnNames, all_not_null, col, cols, names
from featureloom.functions.times import (
    Duration,
    from_micros,
    duration_to_micros,
    to_micros,
)
from featureloom.operators.intervals import interval_join
from featureloom.operators.lookup import Lookup
from featureloom.operators.scans import Sums, with_scans
from featureloom.sources.workspace import checkpoint

# Sentinel for an unbounded endpoint: a microsecond value beyond any real timestamp.
_UNBOUNDED_END = 1 << 62


@dataclass(frozen=True)
class Period:
    """The date or timestamp columns that define a table's intervals. A null endpoint is unbounded.

    Without an `end`, each row is the single instant `start`, and a null there means the time is missing. An interval
    that ends before it starts is empty and overlaps nothing.
    """

    start: str
    end: str | None = None
    include_end: bool = True

    def first(self, df: DataFrame) -> Column:
        """Return the first microsecond of each interval."""
        return (
            coalesce(to_micros(df, self.start), lit(-_UNBOUNDED_END))
            if self.end
            else to_micros(df, self.start)
        )

    def last(self, df: DataFrame) -> Column:
        """Return the last microsecond of each interval."""
        if not self.end:
            return self.first(df)
        return coalesce(
            to_micros(df, self.end) - int(not self.include_end), lit(_UNBOUNDED_END)
        )

    def usable(self, df: DataFrame, key: ColumnNames) -> DataFrame:
        """Filter to rows with a non-null key and a non-empty interval."""
        return df.filter(all_not_null(key) & (self.first(df) <= self.last(df)))


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: ColumnNames,
    left_period: Period,
    right_period: Period,
) -> DataFrame:
    """Join rows with the same `key` and overlapping intervals, returning each pair once with both sides' columns.

    The join key may be empty, and null keys never match. Non-key column names must not collide. Both inputs are scanned
    more than once, so materialize them if they are expensive. For totals only, `with_overlap_totals` avoids building pairs.
    """
    key = names(key)
    right_columns = [name for name in right.columns if name not in key]
    if duplicate_columns := sorted(set(right_columns) & set(left.columns)):
        raise ValueError(
            f"both sides have the columns {duplicate_columns}; rename them on one"
        )
    left, right = left_period.usable(left, key), right_period.usable(right, key)
    # Clamp unbounded starts to the earliest finite endpoint on either side so that they do not widen the bins.
    endpoints = [
        df.select(explode(array(period.first(df), period.last(df))).alias("at"))
        for df, period in ((left, left_period), (right, right_period))
    ]
    min_time = (
        endpoints[0]
        .union(endpoints[1])
        .filter(F.abs("at") < _UNBOUNDED_END)
        .agg(F.min("at"))
        .first()[0]
        or 0
    )

    def with_bounds(df: DataFrame, period: Period, prefix: str) -> DataFrame:
        start = greatest(period.first(df), lit(min_time))
        end = nullif(period.last(df), lit(_UNBOUNDED_END))
        return df.withColumns(
            {
                f"_{prefix}_from": timestamp_micros(start),
                f"_{prefix}_to": timestamp_micros(end),
            }
        )

    output_columns, left, right = (
        [*left.columns, *right_columns],
        with_bounds(left, left_period, "left"),
        with_bounds(right, right_period, "right"),
    )
    left_starts_in_right = interval_join(
        left, right, key, "_left_from", "_right_from", "_right_to"
    )
    right_starts_in_left = interval_join(
        right, left, key, "_right_from", "_left_from", "_left_to"
    )
    pairs_df = left_starts_in_right.filter("_left_from >= _right_from").unionByName(
        right_starts_in_left.filter("_left_from < _right_from")
    )
    return pairs_df.select(cols(output_columns))


def with_overlap_totals(
    df: DataFrame,
    other_df: DataFrame,
    key: ColumnNames,
    period: Period,
    other_period: Period,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the sums of `amounts` over the overlapping rows of `other_df` with the same `key`, or 0 if there are none.

    Either side may hold instants, e.g. units sold during each promotion, or promotions active at each sale. Amounts
    must be integers or decimals so that cumulative sums subtract exactly; nulls count as 0. Rows with a null key or
    an empty interval get null totals.
    """
    key = names(key)
    amounts_df = other_df.select(
        *(amount.alias(name) for name, amount in amounts.items())
    )
    if inexact_columns := [
        field.name
        for field in amounts_df.schema
        if not isinstance(field.dataType, (IntegralType, DecimalType))
    ]:
        raise TypeError(f"the amounts {inexact_columns} must be integers or decimals")
    other_df = other_period.usable(other_df, key)
    valid_df = period.usable(df, key)
    started_columns, ended_columns = (
        {f"_{prefix}_{name}": name for name in amounts} for prefix in ("begun", "over")
    )

    bounds = other_period.first(other_df).alias("_from"), (
        other_period.last(other_df) + 1
    ).alias("_past")
    interval_totals = other_df.groupBy(*cols(key), *bounds).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    events_df = interval_totals.select(
        "*", posexplode(array("_from", "_past")).alias("_side", "_at")
    ).select(
        *cols(key),
        "_at",
        *(
            when(F.col("_side") == side, col(source)).alias(name)
            for side, column_map in enumerate((started_columns, ended_columns))
            for name, source in column_map.items()
        ),
    )
    query_points = valid_df.select(
        *cols(key),
        explode(array(period.first(valid_df), period.last(valid_df))).alias("_at"),
    )
    timeline = events_df.unionByName(
        query_points.withColumn("_asked", lit(True)), allowMissingColumns=True
    )
    sums = [F.sum(col(name)).alias(name) for name in (*started_columns, *ended_columns)]
    timeline = checkpoint(
        timeline.groupBy(*cols(key), "_at").agg(
            bool_or("_asked").alias("_asked"), *sums
        )
    )
    cumulative_df = (
        with_scans(timeline, [Sums((*started_columns, *ended_columns))], "_at", key)
        .filter("_asked")
        .drop("_asked")
    )
    cumulative_lookup = Lookup.of(cumulative_df, (*key, "_at"))

    start, end = period.first(df), period.last(df)
    at_start_df = cumulative_lookup.attach(
        df.withColumn("_at", when(start <= end, start))
    )
    at_start_df = at_start_df.withColumnsRenamed(
        {name: f"_before{name}" for name in ended_columns}
    )
    at_end_df = cumulative_lookup.attach(
        at_start_df.withColumn("_at", end), keys_like=df.withColumn("_at", end)
    )
    totals = {
        name: col(f"_begun_{name}") - col(f"_before_over_{name}") for name in amounts
    }
    return at_end_df.withColumns(totals).select(
        cols(dict.fromkeys([*df.columns, *amounts]))
    )


def merge_overlaps(
    df: DataFrame, key: ColumnNames, period: Period, gap: Duration = "0s"
) -> DataFrame:
    """Merge overlapping intervals per key, returning the key, the period's columns, `n_intervals` and `peak`.

    An interval extends a merged interval (an island) if it starts at most `gap` after its end; "1d" merges consecutive
    dates. `peak` is the maximum number of concurrent intervals. Rows with a null key or an empty interval are
    ignored, and duplicate rows are counted separately.
    """
    if not period.end:
        raise ValueError(
            "merging needs intervals with an end; `Sessions` groups single moments"
        )
    key, df = names(key), period.usable(df, key)
    expiry_offset = duration_to_micros(gap, may_be_zero=True) + 1
    start = period.first(df)
    end_exclusive = period.last(df) + 1
    gap_expiry = end_exclusive - int(period.include_end) + expiry_offset

    def make_event(
        micros: Column, n_starts: int, active_delta: int, mergeable_delta: int
    ) -> Column:
        deltas = {
            "_begins": n_starts,
            "_held": active_delta,
            "_reached": mergeable_delta,
        }
        return struct(
            micros.alias("_at"),
            *(lit(delta).alias(name) for name, delta in deltas.items()),
        )

    events = array(
        make_event(start, 1, 1, 1),
        make_event(end_exclusive, 0, -1, 0),
        make_event(gap_expiry, 0, 0, -1),
    )
    timeline = df.select(*cols(key), inline(events)).groupBy(*cols(key), "_at")
    sums = [F.sum(name).alias(name) for name in ("_begins", "_held", "_reached")]
    timeline = checkpoint(timeline.agg(*sums, F.sum("_reached").alias("_step")))
    cumulative_df = with_scans(timeline, [Sums(("_held", "_reached"))], "_at", key)
    # An island starts where no earlier interval is within the gap. A cumulative count of these starts gives its id.
    flagged_df = checkpoint(
        cumulative_df.withColumn("_stretch", expr("bigint(_reached = _step)"))
    )
    islands = with_scans(flagged_df, [Sums(("_stretch",))], "_at", key).groupBy(
        *cols(key), "_stretch"
    )

    def to_time_column(micros: Column, name: str) -> Column:
        return from_micros(
            when(F.abs(micros) < _UNBOUNDED_END, micros), df.schema[name].dataType
        ).alias(name)

    return islands.agg(
        to_time_column(F.min("_at"), period.start),
        to_time_column(F.max("_at") - expiry_offset, period.end),
        F.sum("_begins").alias("n_intervals"),
        F.max("_held").alias("peak"),
    ).drop("_stretch")
