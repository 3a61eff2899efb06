"""Rolling means and trends over trailing windows of ordered rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Collection, Iterator, Mapping
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    explode,
    expr,
    least,
    lit,
    row_number,
    try_divide,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from featureloom.functions.columns import (
    ColumnNames,
    all_not_null,
    col,
    cols,
    finite_or_null,
    names,
    nan_to_null,
    quote,
    snap_to_zero,
)
from featureloom.operators.keys import raise_error_with_key
from featureloom.operators.ordering import Blocks, in_blocks, number_rows
from featureloom.session import estimate_task_count
from featureloom.sources.workspace import checkpoint

# Partial sums cover 1, 10, 100, ... rows, so a frame's cost is roughly the digit sum of its length.
RADIX = 10
# A block must fit several frames, so frames longer than this are assembled from segments.
PIECE_ROWS = 100_000
# For frames across packed rows: array elements per block, and per chunk that a task processes at once.
CELLS_PER_BLOCK = 20_000_000
CELLS_PER_PORTION = 100_000


class Frame(NamedTuple):
    """A window frame over the last `window` values of a column, including the current row."""

    value: str
    window: int


def check_window(window: int, min_size: int) -> None:
    """Raise ValueError unless `window` is an integer of at least `min_size`."""
    if isinstance(window, bool) or not isinstance(window, int) or window < min_size:
        raise ValueError(
            f"the window must be an integer of at least {min_size}, got {window!r}"
        )


def with_rolling_means(
    rows: DataFrame,
    frames: Mapping[str, Frame],
    order_by: ColumnNames,
    partition_by: ColumnNames = (),
    keep_strays: bool = True,
    is_stored: bool = False,
) -> DataFrame:
    """Add a rolling mean for each named frame. All frames share one shuffle and one sort.

    A mean is null unless the frame is full and every value in it is finite. Within a group `order_by`
    must be unique and non-null, or the job fails. Rows with a null in `partition_by` get null means.
    With `keep_strays=False` they are dropped, so later operations on the same groups can reuse the shuffle.
    If `is_stored` is set, the input is rescanned instead of checkpointed.

    Spark recomputes a sliding frame's sum for every row, so sliding frames are avoided to keep long
    windows cheap. A very large value causes no precision loss once it leaves the frame, and results
    are bit-identical regardless of partitioning.
    """
    order_by = names(order_by)
    partition_by = names(partition_by)
    for frame in frames.values():
        check_window(frame.window, 1)
    reach = max(frame.window for frame in frames.values()) - 1
    if reach >= PIECE_ROWS:
        return _with_means_from_pieces(
            rows, frames, order_by, partition_by, keep_strays
        )

    has_key = all_not_null(partition_by)
    if partition_by and keep_strays:
        blocks = _blocks_with_salted_null_keys(
            rows, partition_by, order_by, reach, is_stored
        )
    else:
        blocks = in_blocks(
            rows.where(has_key), partition_by, order_by, reach, is_stored
        )

    integer_columns = _integer_columns(rows)
    partial_sums_df = _with_partial_sums(
        blocks,
        [frame for frame in frames.values() if frame.value not in integer_columns],
    )
    sums = {
        name: (_integer_sum_sql if f.value in integer_columns else _float_sum_sql)(
            f, blocks
        )
        for name, f in frames.items()
    }
    means = {
        name: when(has_key, expr(sums[name]) / frame.window)
        for name, frame in frames.items()
    }

    means_df = partial_sums_df.withColumns(
        {**means, "_unplaced": has_key & has_null_or_tied_order(blocks)}
    )
    order_error = raise_error_with_key(
        "the order is null or not unique at", partition_by + order_by
    )
    validated_df = means_df.where(when(F.col("_unplaced"), order_error).otherwise(True))
    return blocks.without_copies(validated_df).select(
        cols(dict.fromkeys([*rows.columns, *frames]))
    )


def with_mean_across_lines(
    lines: DataFrame, name: str, frame: Frame, rank_col: str, n_lines: int, n_days: int
) -> DataFrame:
    """Add an array of rolling means to packed rows that each hold an array of `n_days` daily integers.

    Values are ordered by day, then by `rank_col`, a zero-based row index. The result matches `with_rolling_means`
    on long-format data, but only packed rows are shuffled. Each block is prefixed with the preceding
    `window - 1` rows; the lookback wraps from the first row to the last rows of the previous day.
    """
    n_lines, reach = max(n_lines, 1), frame.window - 1
    n_tasks = estimate_task_count(lines.sparkSession, n_lines * n_days, CELLS_PER_BLOCK)
    block_size = max(ceil(n_lines / n_tasks), ceil(reach / 2))
    n_blocks = ceil(n_lines / block_size)
    block_ids_sql = f"sequence(greatest(_turn, 0) div {block_size}, least((_turn + {reach}) div {block_size}, {n_blocks - 1}))"
    partitioned_df = (
        lines.withColumn(
            "_lag",
            explode(expr(f"sequence(0L, ({quote(rank_col)} + {reach}) div {n_lines})")),
        )
        .withColumn("_turn", col(rank_col) - F.col("_lag") * n_lines)
        .withColumn("_block", explode(expr(block_ids_sql).cast("array<int>")))
        .withColumn("_own", expr(f"_turn >= _block * {block_size}L"))
        .repartitionById(n_blocks, "_block")
        .sortWithinPartitions("_block", "_turn")
    )
    schema = StructType([*lines.schema, StructField(name, ArrayType(DoubleType()))])
    return partitioned_df.mapInArrow(
        _make_sliding_mean(lines.columns, name, *frame, n_days), schema
    )


def _make_sliding_mean(
    kept: list[str], name: str, value_col: str, window: int, n_days: int
) -> Callable:
    """Build a `mapInArrow` sliding mean, vectorized across days. Sums use 32-bit halves to avoid overflow."""

    def compute_sliding_means(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        window_buffer = deque()
        sums = np.zeros((3, n_days), np.int64)
        chunk_size = ceil(CELLS_PER_PORTION / n_days)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            flat_values = chunk[value_col].flatten().cast(pa.int64())
            means = np.empty((len(chunk), n_days))
            values = flat_values.fill_null(0).to_numpy().reshape(means.shape)
            valid_mask = (
                flat_values.is_valid()
                .to_numpy(zero_copy_only=False)
                .reshape(means.shape)
            )
            for i, lag in enumerate(chunk["_lag"].to_pylist()):
                terms = np.stack(
                    [values[i] >> 32, values[i] & (2**32 - 1), valid_mask[i]]
                )
                if lag:
                    terms = np.roll(terms, lag, axis=1)
                    terms[:, :lag] = 0
                window_buffer.append(terms)
                sums += (
                    terms - window_buffer.popleft()
                    if len(window_buffer) > window
                    else terms
                )
                high, low, n_values = sums
                means[i] = np.where(
                    n_values == window, (high * 2.0**32 + low) / window, np.nan
                )
            offsets = pa.array(np.arange(len(chunk) + 1) * n_days, pa.int32())
            mean_arrays = pa.ListArray.from_arrays(
                offsets, pa.array(means.ravel(), from_pandas=True)
            )
            yield chunk.select(kept).append_column(name, mean_arrays).filter(
                chunk["_own"]
            )

    return compute_sliding_means


def _with_means_from_pieces(
    rows: DataFrame,
    frames: Mapping[str, Frame],
    order_by: tuple,
    partition_by: tuple,
    keep_strays: bool,
) -> DataFrame:
    """Compute `with_rolling_means` for frames as long as the table, without holding a full frame in one task.

    A long frame is a leading remainder followed by full segments. Their last rows are `PIECE_ROWS` apart,
    so they are adjacent once rows are partitioned by phase (row position modulo `PIECE_ROWS`).
    """
    splits = {
        name: divmod(frame.window - 1, PIECE_ROWS) for name, frame in frames.items()
    }
    remainder_frames = {
        f"_rest_{name}": Frame(frames[name].value, remainder + 1)
        for name, (_, remainder) in splits.items()
    }
    strided_frames = {
        name: Frame(f"_piece_{frames[name].value}", n_segments)
        for name, (n_segments, _) in splits.items()
        if n_segments
    }
    segment_frames = {
        frame.value: Frame(frames[name].value, PIECE_ROWS)
        for name, frame in strided_frames.items()
    }

    indexed_df = number_rows(rows, partition_by + order_by, "_place").rows
    segment_means_df = checkpoint(
        with_rolling_means(
            indexed_df,
            remainder_frames | segment_frames,
            order_by,
            partition_by,
            keep_strays,
        )
    )
    phased_df = segment_means_df.withColumn("_phase", F.col("_place") % PIECE_ROWS)
    blocks = in_blocks(
        phased_df,
        ("_phase", *partition_by),
        "_place",
        max(frame.window for frame in strided_frames.values()),
    )

    def combine_means(name: str) -> Column:
        remainder_col = f"_rest_{name}"
        if name not in strided_frames:
            return col(remainder_col)
        remainder_sum = (
            F.lag(col(remainder_col), strided_frames[name].window).over(blocks.window)
            * remainder_frames[remainder_col].window
        )
        return (
            remainder_sum
            + expr(_float_sum_sql(strided_frames[name], blocks)) * PIECE_ROWS
        ) / frames[name].window

    means_df = _with_partial_sums(blocks, strided_frames.values()).withColumns(
        {name: combine_means(name) for name in frames}
    )
    return blocks.without_copies(means_df).select(
        cols(dict.fromkeys([*rows.columns, *frames]))
    )


def _blocks_with_salted_null_keys(
    rows: DataFrame, partition_by: tuple, order_by: tuple, reach: int, is_stored: bool
) -> Blocks:
    """Build blocks with null partition keys salted to avoid skew, since those rows need no frame."""
    salt = when(all_not_null(partition_by), 0).otherwise(F.hash(*cols(order_by)))
    return in_blocks(
        rows.withColumn("_stray", salt),
        (*partition_by, "_stray"),
        order_by,
        reach,
        is_stored,
    )


def has_null_or_tied_order(blocks: Blocks) -> Column:
    """Return whether a row's sort key contains a null or equals that of the previous row."""
    same_as_previous = (
        f"lag({name}) {blocks.over()} <=> {name}"
        for name in map(quote, blocks.order_by)
    )
    return ~all_not_null(blocks.order_by) | expr(" AND ".join(same_as_previous))


def _integer_sum_sql(frame: Frame, blocks: Blocks) -> str:
    """Build SQL for a rolling integer sum by subtracting cumulative sums, using 32-bit halves to avoid overflow."""
    through_current_row, before_frame = (
        blocks.over(f"ROWS BETWEEN UNBOUNDED PRECEDING AND {offset} PRECEDING")
        for offset in (0, frame.window)
    )

    def aggregate_over_frame(aggregate: str) -> str:
        return f"({aggregate} {through_current_row} - coalesce({aggregate} {before_frame}, 0))"

    value = f"bigint({quote(frame.value)})"
    high = aggregate_over_frame(f"sum(shiftright({value}, 32))")
    low = aggregate_over_frame(f"sum({value} & {2**32 - 1})")
    return f"if({aggregate_over_frame(f'count({value})')} = {frame.window}, {high} * {2**32}D + {low}, NULL)"


def _float_sum_sql(frame: Frame, blocks: Blocks) -> str:
    """Build SQL for a rolling sum of doubles from lagged partial sums, longest first, as subtraction would lose precision."""
    span = 1
    while span * RADIX < frame.window:
        span *= RADIX
    terms, offset = [], 0
    while offset < frame.window:
        while offset + span > frame.window:
            span //= RADIX
        partial_sum = quote(_partial_sum_name(frame.value, span))
        terms.append(
            f"lag({partial_sum}, {offset}) {blocks.over()}" if offset else partial_sum
        )
        offset += span
    return " + ".join(terms)


def _with_partial_sums(blocks: Blocks, frames: Collection[Frame]) -> DataFrame:
    """Add the sums over 1, 10, 100, ... rows that `_float_sum_sql` needs. Any missing value makes a sum null."""
    df = blocks.rows.withColumns(
        {
            _partial_sum_name(frame.value, 1): finite_or_null(frame.value)
            for frame in frames
        }
    )
    span = RADIX
    while value_columns := sorted(
        {frame.value for frame in frames if frame.window > span}
    ):
        df = df.withColumns(
            {
                _partial_sum_name(name, span): expr(
                    _float_sum_sql(Frame(name, span), blocks)
                )
                for name in value_columns
            }
        )
        span *= RADIX
    return df


def _partial_sum_name(value_col: str, span: int) -> str:
    return f"_sum_{span}_{value_col}"


def daily_means(
    rows: DataFrame, group_by: ColumnNames, date: str, values: Mapping[str, str]
) -> DataFrame:
    """Compute means per observed group and date. `values` maps output names to source columns.

    Means ignore null and NaN. Rows with a null group or date are dropped.
    """
    grain = (*names(group_by), date)
    means = [
        nan_to_null(avg(nan_to_null(source))).alias(name)
        for name, source in values.items()
    ]
    return rows.where(all_not_null(grain)).groupBy(cols(grain)).agg(*means)


def with_trends(
    daily_df: DataFrame, frames: Mapping[str, Frame], group_by: ColumnNames, date: str
) -> DataFrame:
    """Add the least-squares slope against 0, 1, 2, ... for each named frame. Expects one row per group and date.

    Frames count observed dates, so gaps are ignored. A group's first frames are shorter than
    the window. A slope is null if its frame has a single date or any non-finite value.
    """
    blocks = frame_blocks(daily_df, frames.values(), group_by, date)
    integer_columns = _integer_columns(daily_df)
    slopes = {
        name: _slope(frame, blocks, frame.value in integer_columns)
        for name, frame in frames.items()
    }
    indexed_df = blocks.rows.withColumn(
        "_step", row_number().over(blocks.window).cast("double")
    )
    trends_df = blocks.without_copies(indexed_df.withColumns(slopes)).drop("_step")
    return trends_df.withColumns({name: snap_to_zero(name) for name in frames})


def _slope(frame: Frame, blocks: Blocks, is_integer: bool) -> Column:
    """Compute the rolling slope. Integers use cheaper plain sums; other types need stable covariance to avoid cancellation."""
    window_spec = blocks.window.rowsBetween(1 - frame.window, 0)
    # Aggregates skip nulls, so use NaN to propagate missing values to the result.
    x = F.col("_step")
    y = coalesce(finite_or_null(frame.value), lit(float("nan")))
    length = least(x, lit(frame.window))
    if is_integer:
        covariance = (
            F.sum(x * y).over(window_spec)
            - (x - (length - 1) / 2) * F.sum(y).over(window_spec)
        ) / length
    else:
        covariance = covar_pop(x, y).over(window_spec)
    return nan_to_null(try_divide(covariance * 12, length * length - 1))


def _integer_columns(rows: DataFrame) -> set[str]:
    return {
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (IntegralType, BooleanType))
    }


def frame_blocks(
    daily_df: DataFrame, frames: Collection[Frame], group_by: ColumnNames, date: str
) -> Blocks:
    """Validate that every frame spans at least two dates, and build blocks with enough lookback for the longest."""
    for frame in frames:
        check_window(frame.window, 2)
    return in_blocks(
        daily_df, group_by, date, reach=max(frame.window for frame in frames) - 1
    )
