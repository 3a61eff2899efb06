"""Deduplication by key. Rows are partially aggregated before the shuffle, unless they are repartitioned first."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat,
    count,
    lit,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from featureloom.functions.columns import ColumnNames, cols, names
from featureloom.session import estimate_task_count
from featureloom.sources.tables import BucketSpec

# Number of rows that a task can comfortably group, join or sort in memory.
ROWS_PER_TASK = 500_000
# At or above this ratio of distinct keys to rows, partial aggregation is not worth the cost.
NEARLY_UNIQUE_RATIO = 0.8


def repartition_by_key(
    rows: DataFrame, key: ColumnNames, n_other_rows: int = 0
) -> DataFrame:
    """Repartition a large table by a nearly unique key into partitions of bounded size. Triggers a count.

    Partial aggregation on such a key saves almost nothing, yet buffers or sorts every row of a file split.
    Later aggregations or joins on the key need no further shuffle. `n_other_rows` counts the other side of a join.
    """
    if rows.isStreaming or (n_rows := rows.count() + n_other_rows) <= ROWS_PER_TASK:
        return rows
    return rows.repartition(
        estimate_task_count(rows.sparkSession, n_rows, ROWS_PER_TASK), *cols(key)
    )


def repartition_if_nearly_unique(rows: DataFrame, key: ColumnNames) -> DataFrame:
    """Like `repartition_by_key`, but a no-op if the key has many duplicates, where partial aggregation works better."""
    n_rows, n_keys = rows.agg(
        count("*"), approx_count_distinct(xxhash64(*cols(key)))
    ).first()
    if n_rows <= ROWS_PER_TASK or n_keys < NEARLY_UNIQUE_RATIO * n_rows:
        return rows
    return rows.repartition(
        estimate_task_count(rows.sparkSession, n_rows, ROWS_PER_TASK), *cols(key)
    )


def buckets_for(rows: DataFrame, column: str) -> BucketSpec:
    """Return a bucket spec matching `repartition_by_key` on this column, so the write needs no further shuffle."""
    return BucketSpec(
        column, estimate_task_count(rows.sparkSession, rows.count(), ROWS_PER_TASK)
    )


def last_per_key(rows: DataFrame, key: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _select_row_per_key(rows, names(key), names(order_by), F.max)


def first_per_key(
    rows: DataFrame, key: ColumnNames, order_by: ColumnNames
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _select_row_per_key(rows, names(key), names(order_by), F.min)


def _select_row_per_key(
    rows: DataFrame, key: tuple, order_by: tuple, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in key + order_by]
    # Put string keys last: this is a sort-based aggregation, which is slow if leading strings share a prefix.
    group_columns = sorted(
        key, key=lambda name: isinstance(rows.schema[name].dataType, StringType)
    )
    deduped_df = rows.groupBy(cols(group_columns)).agg(
        agg_fn(struct(*cols(order_by), *cols(other_columns))).alias("_row")
    )
    return deduped_df.select(*cols(key), "_row.*").select(cols(rows.columns))


def deduplicate_or_fail(rows: DataFrame, key: ColumnNames, label: str) -> DataFrame:
    """Drop exact duplicates, and fail the job if two different rows share a key."""
    row = struct(*cols(rows.columns))
    min_max_df = rows.groupBy(cols(key)).agg(
        F.min(row).alias("_low"), F.max(row).alias("_high")
    )
    rows_match = when(col("_low") == col("_high"), True).otherwise(
        raise_error_with_key(f"conflicting {label} rows for", key)
    )
    return min_max_df.filter(rows_match).select("_low.*")


def raise_error_with_key(message: str, key: ColumnNames) -> Column:
    """Return an expression that fails the job with `message` and the current row's key."""
    return raise_error(concat(lit(f"{message} "), to_json(struct(*cols(key)))))
