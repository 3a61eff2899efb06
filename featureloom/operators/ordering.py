"""Ordered window operations on groups of any size, up to a whole table.

A Spark window processes each group in a single task. This module instead splits the sort order into
equal-sized blocks and assigns rows to them in one shuffle. Each block is prefixed with copies of the
immediately preceding rows (its overlap), and the window is evaluated per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DateType, IntegralType

from featureloom.functions.columns import ColumnNames, col, cols, names, quote, total
from featureloom.operators.lookup import left_join
from featureloom.session import get_shuffle_partitions, estimate_task_count
from featureloom.sources.tables import create_small_dataframe
from featureloom.sources.workspace import checkpoint, checkpoint_with_metrics

BLOCK = "_block"

MIN_BLOCK_ROWS = 4096
# Target block size. Blocks are sorted in memory, so larger tables get more blocks.
ROWS_PER_BLOCK = 500_000
# Minimum ratio of block size to the number of overlap rows prepended to it.
MIN_BLOCK_TO_REACH = 4
# Rows are assigned to blocks by narrow sort-key ranges. The bounds are sent to every task, so their number is capped.
RANGES_PER_BLOCK, MAX_RANGES = 48, 1 << 18


class NumberedRows(NamedTuple):
    """A DataFrame with a row index column, and its row count."""

    rows: DataFrame
    n_rows: int


@dataclass(frozen=True)
class Blocks:
    """Rows partitioned so that no window partition is too large for one task."""

    rows: DataFrame
    partition_by: tuple[str, ...]
    order_by: tuple[str, ...]

    @property
    def is_split(self) -> bool:
        """Whether a group may span multiple blocks."""
        return BLOCK in self.partition_by

    @property
    def window(self) -> WindowSpec:
        """The window spec for one group within one block."""
        return Window.partitionBy(cols(self.partition_by)).orderBy(cols(self.order_by))

    def over(self, frame: str = "") -> str:
        """Return `window` as a SQL OVER clause, with an optional frame."""
        partition_by, order_by = (
            ", ".join(map(quote, columns))
            for columns in (self.partition_by, self.order_by)
        )
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"

    def without_copies(self, windowed_df: DataFrame) -> DataFrame:
        """Drop the overlap rows and helper columns, leaving each original row once."""
        return (
            windowed_df.filter("NOT _copy").drop(BLOCK, "_copy")
            if self.is_split
            else windowed_df
        )


def in_blocks(
    rows: DataFrame,
    partition_by: ColumnNames,
    order_by: ColumnNames,
    reach: int = 0,
    is_stored: bool = False,
) -> Blocks:
    """Partition rows into blocks so that a window can look back `reach` rows within each group.

    Groups known to be small are not split, which saves a shuffle. That applies when they are ordered by
    a single date column (at most one row per day), or when a count shows that each fits in a block.
    Splitting scans the input several times, so it is checkpointed first unless `is_stored` is set.
    """
    partition_by, order_by = names(partition_by), names(order_by)

    def compute_block_size(n_rows: int) -> int:
        n_tasks = estimate_task_count(rows.sparkSession, n_rows, ROWS_PER_BLOCK)
        return max(ceil(n_rows / n_tasks), MIN_BLOCK_ROWS, MIN_BLOCK_TO_REACH * reach)

    if partition_by:
        if [rows.schema[name].dataType for name in order_by] == [DateType()]:
            return Blocks(rows, partition_by, order_by)
        group_sizes = rows.groupBy(cols(partition_by)).agg(count("*").alias("_n"))
        n_rows, max_group_size = group_sizes.agg(total("_n"), F.max("_n")).first()
        if (max_group_size or 0) <= compute_block_size(n_rows):
            n_tasks = estimate_task_count(rows.sparkSession, n_rows, ROWS_PER_BLOCK)
            if n_tasks > get_shuffle_partitions(rows.sparkSession):
                rows = rows.repartition(n_tasks, *cols(partition_by))
            return Blocks(rows, partition_by, order_by)

    sort_columns = partition_by + order_by
    if consecutive := _number_if_consecutive(rows, sort_columns, "_position"):
        rows, n_rows = consecutive
    elif is_stored:
        rows, n_rows = (
            rows.withColumn("_id", monotonically_increasing_id()),
            rows.count(),
        )
    else:
        rows, metrics = checkpoint_with_metrics(
            rows.withColumn("_id", monotonically_increasing_id()), n=count("*")
        )
        n_rows = metrics["n"]
    block_size = compute_block_size(n_rows)
    n_blocks = max(ceil(n_rows / block_size), 1)

    def repartition_by_block(df: DataFrame, first_col: str, last_col: str) -> DataFrame:
        block_ids_sql = f"sequence(int({first_col} div {block_size}), least(int(({last_col} + {reach}) div {block_size}), {n_blocks - 1}))"
        n_tasks = max(n_blocks, get_shuffle_partitions(rows.sparkSession))
        return df.withColumn(BLOCK, explode(expr(block_ids_sql))).repartitionById(
            n_tasks, BLOCK
        )

    if consecutive:
        partitioned_df = repartition_by_block(rows, "_position", "_position")
    else:
        # Each block receives whole ranges. Sort them to get exact row positions, then filter out the excess rows.
        block_window = (
            Window.partitionBy(BLOCK)
            .orderBy(*cols(sort_columns), "_id")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        partitioned_df = repartition_by_block(
            _with_range_positions(rows, sort_columns, n_rows, n_blocks),
            "_first",
            "_last",
        )
        partitioned_df = partitioned_df.withColumn(
            "_position",
            first("_first").over(block_window) + row_number().over(block_window) - 1,
        )
        partitioned_df = partitioned_df.filter(
            f"_position - {BLOCK} * {block_size}L BETWEEN {-reach} AND {block_size - 1}"
        )
    flagged_df = partitioned_df.withColumn(
        "_copy", expr(f"{BLOCK} != _position div {block_size}")
    )
    return Blocks(
        flagged_df.drop("_position", "_first", "_last", "_id"),
        (BLOCK, *partition_by),
        order_by,
    )


def _with_range_positions(
    rows: DataFrame, order_by: tuple[str, ...], n_rows: int, n_blocks: int
) -> DataFrame:
    """Add the `_first` and `_last` position of each row's sort-key range, without shuffling the rows.

    Range bounds are sampled keys. Rows are assigned by binary search, and cumulative range counts give the positions.
    The sample only affects how many excess rows are shuffled later, never the result.
    """
    n_bounds = min(n_blocks * RANGES_PER_BLOCK, MAX_RANGES)
    sort_key = struct(*cols(order_by))
    sample_df = rows.sample(min(n_bounds / max(n_rows, 1), 1.0), seed=0)
    bounds_df, metrics = checkpoint_with_metrics(
        sample_df.agg(sort_array(collect_list(sort_key)).alias("bounds")),
        n=F.max(F.size("bounds")),
    )
    ranged_df = rows.withColumns(
        {"_bounds": bounds_df.scalar(), "_key": sort_key, "_range": lit(0)}
    )
    for step in (2**power for power in reversed(range(metrics["n"].bit_length()))):
        bound_condition = f"_key >= get(_bounds, _range + {step - 1})"
        ranged_df = ranged_df.withColumn(
            "_range", expr(f"_range + if({bound_condition}, {step}, 0)")
        )
    ranged_df = ranged_df.drop("_bounds", "_key")

    range_sizes = ranged_df.groupBy("_range").count().toArrow().sort_by("_range")
    ends = pc.cumulative_sum(range_sizes["count"])
    starts = pc.subtract(ends, range_sizes["count"])
    range_positions = pa.table(
        {"_range": range_sizes["_range"], "_first": starts, "_last": pc.add(ends, -1)}
    )
    return left_join(
        ranged_df,
        rows.sparkSession.createDataFrame(range_positions),
        "_range",
        "broadcast",
    ).drop("_range")


def number_rows(rows: DataFrame, order_by: ColumnNames, name: str) -> NumberedRows:
    """Add a consecutive, zero-based row index ordered by `order_by`.

    Spark's ids are consecutive within each sorted range partition, so one offset per partition converts them
    to global positions. The checkpoint pins the partitions, whose bounds Spark samples randomly.
    """
    partitioned_df = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *cols(order_by)
    )
    id_columns = {"_range": spark_partition_id(), name: monotonically_increasing_id()}
    indexed_df = checkpoint(
        partitioned_df.sortWithinPartitions(cols(order_by)).withColumns(id_columns)
    )

    offsets, n_rows = [], 0
    for range_id, first_id, size in sorted(
        indexed_df.groupBy("_range").agg(F.min(name), count("*")).collect()
    ):
        offsets.append((range_id, n_rows - first_id))
        n_rows += size
    offsets_df = create_small_dataframe(
        rows.sparkSession, offsets, "_range int, _offset bigint"
    )
    joined_df = left_join(indexed_df, offsets_df, "_range", "broadcast")
    return NumberedRows(
        joined_df.withColumn(name, F.col(name) + F.col("_offset")).drop(
            "_range", "_offset"
        ),
        n_rows,
    )


def rank_small_table(
    rows: DataFrame, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a one-based rank to a table known to be small, such as a top-k result or per-label totals."""
    sorted_rows = sort_array(
        collect_list(struct(struct(*order_by), struct("*").alias("row")))
    )
    ranked_df = rows.agg(sorted_rows.alias("rows")).select(
        posexplode("rows.row").alias("position", "row")
    )
    return ranked_df.select("row.*", (F.col("position") + 1).alias(name))


def period_number(rows: DataFrame, time: str, n_periods: int) -> Column:
    """Return each row's zero-based period index, splitting the range of `time` into `n_periods` equal periods."""
    min_time, max_time = rows.agg(F.min(col(time)), F.max(col(time))).first()
    bounds = (
        []
        if min_time is None
        else [
            min_time + (max_time - min_time) / n_periods * i
            for i in range(1, n_periods)
        ]
    )
    conditions = (
        col(time) > lit(str(bound)).cast(rows.schema[time].dataType) for bound in bounds
    )
    return sum(
        (when(is_after_bound, 1).otherwise(0) for is_after_bound in conditions), lit(0)
    )


def _number_if_consecutive(
    rows: DataFrame, order_by: tuple[str, ...], name: str
) -> NumberedRows | None:
    """Number rows without sorting if the sort key is one column of consecutive integers; otherwise return None."""
    if len(order_by) > 1 or not isinstance(
        rows.schema[order_by[0]].dataType, IntegralType
    ):
        return None
    key = col(order_by[0]).cast("long")
    n_rows, n_keys, min_key, max_key = rows.agg(
        count("*"), count(key), F.min(key), F.max(key)
    ).first()
    is_consecutive = 0 < n_keys == n_rows == max_key - min_key + 1
    return (
        NumberedRows(rows.withColumn(name, key - min_key), n_rows)
        if is_consecutive
        else None
    )
