"""Cumulative aggregates (prefix scans) over groups of any size, up to a whole table.

The ordered rows are split into blocks that are scanned independently. The final states, one row per block, are then
scanned in the same way, and each block is merged with the carry-in state from the preceding blocks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    try_divide,
    when,
)

from featureloom.functions.columns import ColumnNames, col, cols, distinct_names, names
from featureloom.functions.times import floor_div
from featureloom.operators.keys import raise_error_with_key
from featureloom.operators.lookup import left_join
from featureloom.operators.ordering import BLOCK, Blocks, in_blocks
from featureloom.operators.rolling import has_null_or_tied_order
from featureloom.sources.workspace import checkpoint

# Weights double with every half-life, so they are stored relative to an epoch short enough to avoid overflow.
HALF_LIVES_PER_EPOCH = 512


class Scan(ABC):
    """An associative aggregate whose state is stored in `columns`, initialised with each row's own contribution."""

    columns: tuple[str, ...]
    backwards: bool = False

    @abstractmethod
    def along(
        self, rows: DataFrame, partition_by: tuple[str, ...], order_by: tuple[str, ...]
    ) -> DataFrame:
        """Replace each row's state with the cumulative state within its partition."""

    @abstractmethod
    def continued(self, carry_in: Mapping[str, Column]) -> dict[str, Column]:
        """Merge the current state with the preceding `carry_in` state, whose columns may be null."""

    def window(self, partition_by: ColumnNames, order_by: ColumnNames) -> WindowSpec:
        """Return a window ordered in the scan direction."""
        sort_cols = [
            column.desc() if self.backwards else column for column in cols(order_by)
        ]
        return Window.partitionBy(cols(partition_by)).orderBy(sort_cols)

    def so_far(self, partition_by: ColumnNames, order_by: ColumnNames) -> WindowSpec:
        """Return the window frame from the start of the scan through the current row."""
        return self.window(partition_by, order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )


@dataclass(frozen=True)
class Sums(Scan):
    """Cumulative sum of each column, in reverse order if `backwards` is set. Nulls count as 0."""

    columns: tuple[str, ...]
    backwards: bool = False

    def along(
        self, rows: DataFrame, partition_by: tuple[str, ...], order_by: tuple[str, ...]
    ) -> DataFrame:
        running_window = self.so_far(partition_by, order_by)
        return rows.withColumns(
            {
                name: _coalesce_zero(F.sum(col(name)).over(running_window))
                for name in self.columns
            }
        )

    def continued(self, carry_in: Mapping[str, Column]) -> dict[str, Column]:
        return {
            name: col(name) + _coalesce_zero(carry_in[name]) for name in self.columns
        }


@dataclass(frozen=True)
class Extremes(Scan):
    """Running minimum of the first column and running maximum of the second. Nulls are ignored."""

    columns: tuple[str, ...]
    backwards: bool = False

    def along(
        self, rows: DataFrame, partition_by: tuple[str, ...], order_by: tuple[str, ...]
    ) -> DataFrame:
        (min_col, max_col), running_window = self.columns, self.so_far(
            partition_by, order_by
        )
        return rows.withColumns(
            {
                min_col: F.min(col(min_col)).over(running_window),
                max_col: F.max(col(max_col)).over(running_window),
            }
        )

    def continued(self, carry_in: Mapping[str, Column]) -> dict[str, Column]:
        min_col, max_col = self.columns
        return {
            min_col: least(col(min_col), carry_in[min_col]),
            max_col: greatest(col(max_col), carry_in[max_col]),
        }


@dataclass(frozen=True)
class Moments(Scan):
    """Running count, mean and sum of squared deviations from the mean (M2), stored in three columns.

    Values are shifted by the first non-null mean in the scan, which contributes to every later state. This avoids
    precision loss for values far from zero and gives identical values a variance of exactly 0.
    """

    columns: tuple[str, ...]
    backwards: bool = False

    def along(
        self, rows: DataFrame, partition_by: tuple[str, ...], order_by: tuple[str, ...]
    ) -> DataFrame:
        (count, mean, m2), running_window = cols(self.columns), self.so_far(
            partition_by, order_by
        )
        rows = rows.withColumn(
            "_origin", first(mean, ignorenulls=True).over(running_window)
        )
        origin = F.col("_origin")
        shifted_terms = (
            count,
            count * (mean - origin),
            m2 + count * (mean - origin) * (mean - origin),
        )
        sums = (
            _coalesce_zero(F.sum(term).over(running_window)) for term in shifted_terms
        )
        rows = rows.withColumns(dict(zip(self.columns, sums, strict=True)))
        offset = try_divide(mean, count)
        centred = (count, origin + offset, greatest(m2 - mean * offset, lit(0.0)))
        return rows.withColumns(dict(zip(self.columns, centred, strict=True))).drop(
            "_origin"
        )

    def continued(self, carry_in: Mapping[str, Column]) -> dict[str, Column]:
        count, mean, m2 = cols(self.columns)
        prev_count, prev_mean, prev_m2 = (carry_in[name] for name in self.columns)
        merged_count = count + _coalesce_zero(prev_count)
        delta = prev_mean - mean
        prev_fraction = try_divide(prev_count, merged_count)
        merged_mean = coalesce(mean + delta * prev_fraction, mean, prev_mean)
        merged_m2 = (
            m2
            + _coalesce_zero(prev_m2)
            + _coalesce_zero(delta * delta * count * prev_fraction)
        )
        return dict(
            zip(self.columns, (merged_count, merged_mean, merged_m2), strict=True)
        )


@dataclass(frozen=True)
class DecayedMean(Scan):
    """Exponentially weighted mean in which a row's weight halves every half-life. Time must be non-decreasing.

    Only weight ratios matter, so newer rows are scaled up instead of decaying older ones, which reduces the recurrence
    to two running sums. Rows two epochs back have under 2 ** -512 of the newest row's weight and are given weight 0.
    """

    name: str

    @property
    def columns(self) -> tuple[str, ...]:
        return f"_era_{self.name}", f"_weight_{self.name}", f"_weighted_{self.name}"

    def contribution(
        self, value: Column, time: Column, half_life: int
    ) -> dict[str, Column]:
        """Return the initial state of a row. A null value has a null state, so it does not decay other rows."""
        half_lives = when(value.isNotNull(), floor_div(time, half_life))
        exponent = (
            pmod(half_lives, lit(HALF_LIVES_PER_EPOCH)) - HALF_LIVES_PER_EPOCH // 2
        )
        weight = F.pow(2.0, exponent) * F.pow(
            2.0, pmod(time, lit(half_life)) / half_life
        )
        return dict(
            zip(
                self.columns,
                (floor_div(half_lives, HALF_LIVES_PER_EPOCH), weight, weight * value),
                strict=True,
            )
        )

    @property
    def mean(self) -> Column:
        """The weighted mean, or null before the first non-null value."""
        _, total_weight, weighted_sum = cols(self.columns)
        return try_divide(weighted_sum, total_weight)

    def along(
        self, rows: DataFrame, partition_by: tuple[str, ...], order_by: tuple[str, ...]
    ) -> DataFrame:
        epoch_col, *sum_cols = self.columns
        rows = rows.withColumn(
            epoch_col, F.max(col(epoch_col)).over(self.so_far(partition_by, order_by))
        )
        epoch_window = self.so_far((*partition_by, epoch_col), order_by)
        # This frame is the same for all rows in an epoch, so Spark computes its sum only once.
        prev_epoch_window = self.window(partition_by, epoch_col).rangeBetween(-1, -1)

        def running_sum(name: str) -> Column:
            return _coalesce_zero(F.sum(col(name)).over(epoch_window)) + _apply_decay(
                F.sum(col(name)).over(prev_epoch_window), lit(1)
            )

        return rows.withColumns({name: running_sum(name) for name in sum_cols})

    def continued(self, carry_in: Mapping[str, Column]) -> dict[str, Column]:
        epoch_col, *sum_cols = self.columns
        latest_epoch = greatest(col(epoch_col), carry_in[epoch_col])
        return {epoch_col: latest_epoch} | {
            name: col(name)
            + _apply_decay(carry_in[name], latest_epoch - carry_in[epoch_col])
            for name in sum_cols
        }


def _apply_decay(value: Column, n_epochs: Column) -> Column:
    return _coalesce_zero(value * F.pow(0.5, n_epochs * float(HALF_LIVES_PER_EPOCH)))


def _coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))


def with_scans(
    rows: DataFrame,
    scans: Sequence[Scan],
    order_by: ColumnNames,
    partition_by: ColumnNames = (),
    contributions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Replace each scan's columns with its running state. All scans share a single shuffle of the rows.

    Columns in `contributions` are added only after that shuffle.
    `order_by` must be unique and non-null within each group, or the job fails.
    """
    order_by = names(order_by)
    partition_by = names(partition_by)
    contributions = dict(contributions or {})
    output_cols = cols(distinct_names(*rows.columns, *contributions))
    blocks = in_blocks(rows, partition_by, order_by, reach=1)
    order_error = raise_error_with_key(
        "the order is null or not unique at", partition_by + order_by
    )
    validated_df = blocks.rows.withColumn("_unplaced", has_null_or_tied_order(blocks))
    validated_df = validated_df.filter(
        when(F.col("_unplaced"), order_error).otherwise(True)
    ).withColumns(contributions)
    if not blocks.is_split:
        return _apply_window_scans(validated_df, scans, partition_by, order_by).select(
            output_cols
        )

    is_boundary = (
        lag(BLOCK).over(blocks.window).isNull()
        | lead(BLOCK).over(blocks.window).isNull()
    )
    original_rows = validated_df.filter("NOT _copy").withColumn("_at_edge", is_boundary)
    scanned_df = checkpoint(
        _apply_window_scans(original_rows, scans, blocks.partition_by, order_by)
    )
    joined_df = left_join(
        scanned_df,
        _compute_carry_in_states(scanned_df.filter("_at_edge"), scans, blocks),
        blocks.partition_by,
        "broadcast",
    )
    for scan in scans:
        joined_df = joined_df.withColumns(
            scan.continued({name: col(f"_earlier{name}") for name in scan.columns})
        )
    return joined_df.select(output_cols)


def _apply_window_scans(
    rows: DataFrame, scans: Sequence[Scan], partition_by: tuple, order_by: tuple
) -> DataFrame:
    for scan in scans:
        rows = scan.along(rows, partition_by, order_by)
    return rows


def _compute_carry_in_states(
    boundary_rows: DataFrame, scans: Sequence[Scan], blocks: Blocks
) -> DataFrame:
    """Compute the carry-in state per group and block. Only a block's first and last groups can span multiple blocks."""
    group_cols = tuple(name for name in blocks.partition_by if name != BLOCK)
    sort_key = struct(*cols(blocks.order_by))
    scan_columns = [(scan, name) for scan in scans for name in scan.columns]
    final_states = boundary_rows.groupBy(cols(blocks.partition_by)).agg(
        *(
            (min_by if scan.backwards else max_by)(col(name), sort_key).alias(name)
            for scan, name in scan_columns
        )
    )
    carry_in_states = _apply_window_scans(
        final_states, scans, group_cols, (BLOCK,)
    ).select(
        *cols(blocks.partition_by),
        F.count("*").over(Window.partitionBy(cols(group_cols))).alias("_n_blocks"),
        *(
            lag(col(name)).over(scan.window(group_cols, BLOCK)).alias(f"_earlier{name}")
            for scan, name in scan_columns
        ),
    )
    return carry_in_states.filter("_n_blocks > 1")
