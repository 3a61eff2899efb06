"""Convert long-format rows back to the wide history format, with one column per day.

A pivot would aggregate each of thousands of columns separately. Instead, a series' daily sales are collected into
one list, merged into its cell array, and expanded into columns only when written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    datediff,
    expr,
    flatten,
    get,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
)

from featureloom.functions.columns import all_not_null, col, cols, evaluate_once, quote
from featureloom.operators.history import CELLS, LINE, History

# The highest day number allowed in a day column name.
MAX_DAY_NUMBER = 99_999


def merge_figures(
    history: History, daily_sales: DataFrame, series_col: str = "id"
) -> History:
    """Upsert `daily_sales` into the history's cells in a single shuffle, returning one row per series.

    `daily_sales` has one row per series and `date`, with `sales` and the history's other columns. Incoming values
    overwrite cells even when null; those dated before day 1 are dropped. Output days are contiguous from 1 to the last
    day of either input. Duplicate history rows resolve to the last one, which also supplies the other columns. A new
    series takes them from its latest sales row and has a null `line_no`. Rows with a null series key are dropped.
    """
    attributes = struct(
        *cols(name for name in history.lines.columns if name not in (series_col, CELLS))
    )
    day = datediff("date", lit(history.first_day)) + 1
    cell_type = history.lines.schema[CELLS].dataType.elementType
    daily_sales = daily_sales.filter(all_not_null(series_col) & (day >= 1)).withColumn(
        LINE, lit(None).cast("long")
    )
    n_days = max([*history.days, daily_sales.agg(F.max(day)).first()[0] or 0])
    if n_days > MAX_DAY_NUMBER:
        raise ValueError(
            f"a figure is dated on day {n_days}, for which there can be no column"
        )

    history_df = history.lines.filter(all_not_null(series_col))
    old_df = history_df.select(
        col(series_col), struct(LINE, attributes.alias("about"), CELLS).alias("line")
    )
    change = struct(day.alias("day"), F.col("sales").cast(cell_type).alias("sales"))
    new_df = daily_sales.select(
        col(series_col), attributes.alias("about"), change.alias("change")
    )
    grouped_df = (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(col(series_col))
        .agg(
            max_by("line", f"line.{LINE}").alias("line"),
            max_by("about", "change.day").alias("about"),
            sort_array(collect_list("change")).alias("changes"),
        )
    )
    existing_cells = _fill_missing_days(
        F.col("line")[CELLS], history.days, n_days, lit(None).cast(cell_type)
    )
    updated_cells = evaluate_once(
        existing_cells,
        lambda cells: _apply_cell_updates(cells, F.col("changes"), n_days),
    )
    merged_df = grouped_df.select(
        col(series_col),
        coalesce("line.about", "about").alias("about"),
        updated_cells.alias(CELLS),
    )
    history_df = merged_df.select(col(series_col), "about.*", CELLS).select(
        cols(history.lines.columns)
    )
    return History(history_df, tuple(range(1, n_days + 1)), history.first_day)


def to_wide(history: History) -> DataFrame:
    """Expand the cell array into one `d_N` column per day, after the other columns. Inverse of `History.from_wide`."""
    other_cols = [quote(name) for name in history.lines.columns if name != CELLS]
    return history.lines.selectExpr(
        *other_cols,
        *(f"{CELLS}[{index}] AS d_{day}" for index, day in enumerate(history.days)),
    )


def _fill_missing_days(
    cells: Column, days: tuple[int, ...], n_days: int, null_cell: Column
) -> Column:
    """Reindex `cells` from `days` to days 1 through `n_days`, filling gaps with nulls. A null array gives all nulls."""
    if days != tuple(range(1, len(days) + 1)):
        index_by_day = {day: index for index, day in enumerate(days)}
        source_indices = expr(
            f"array({', '.join(str(index_by_day.get(day, -1)) for day in range(1, n_days + 1))})"
        )
        return transform(source_indices, lambda index: get(cells, index))
    return coalesce(
        concat(cells, array_repeat(null_cell, n_days - len(days))),
        array_repeat(null_cell, n_days),
    )


def _apply_cell_updates(cells: Column, changes: Column, n_days: int) -> Column:
    """Apply `changes`, sorted by day, by interleaving unchanged slices with the new values. Avoids per-cell searches."""

    def get_change_day(index: Column) -> Column:
        return coalesce(get(changes, index)["day"], lit(0))

    def build_segment(change: Column, index: Column) -> Column:
        prev_day = get_change_day(index - 1)
        return concat(
            F.slice(cells, prev_day + 1, change["day"] - prev_day - 1),
            array(change["sales"]),
        )

    return concat(
        flatten(transform(changes, build_segment)),
        F.slice(cells, get_change_day(size(changes) - 1) + 1, n_days),
    )
