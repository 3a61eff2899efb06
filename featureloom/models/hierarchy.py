"""Forecast evaluation at every level of the product and store hierarchy.

Each group's error is scaled by its historical day-to-day change in sales, so groups of different sizes are comparable,
and weighted by its recent revenue. The full history is never exploded into daily rows. A group's arrays are summed
element-wise before the shuffle, very long arrays in several chunks, and each summed chunk is reduced to four numbers.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    coalesce,
    collect_list,
    concat,
    count,
    datediff,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from featureloom.functions.columns import (
    ColumnNames,
    all_not_null,
    col,
    cols,
    distinct_names,
    finite_or_null,
    names,
    snap_to_zero,
    total,
)
from featureloom.operators.array_sums import reduce_sums
from featureloom.operators.enrich import PRICE, SERIES_KEY, Enricher
from featureloom.operators.history import CELLS, LINE, History
from featureloom.operators.lookup import Lookup, lookup_join
from featureloom.operators.packed import ARRAY_INDEX, pack_into_arrays
from featureloom.session import estimate_task_count
from featureloom.sources.workspace import checkpoint, checkpoint_with_metrics

LEVELS = {
    "total": (),
    "state": ("state_id",),
    "store": ("store_id",),
    "cat": ("cat_id",),
    "dept": ("dept_id",),
    "item": ("item_id",),
    "state_cat": ("state_id", "cat_id"),
    "state_dept": ("state_id", "dept_id"),
    "store_cat": ("store_id", "cat_id"),
    "store_dept": ("store_id", "dept_id"),
    "state_item": ("state_id", "item_id"),
    "store_item": ("store_id", "item_id"),
}
# Each chunk has one extra cell that overlaps the next chunk, so no daily change spans a chunk boundary.
CHANGES_PER_CHUNK = 4095
# Summed cells per task in the worst case, where every line forms its own group at every level.
CELLS_PER_TASK = 50_000_000


def score_forecast(
    history: History,
    forecast: DataFrame,
    enricher: Enricher,
    last_training_day: int,
    levels: Mapping[str, ColumnNames] = LEVELS,
    revenue_days: int = 28,
) -> DataFrame:
    """Return each group's `level`, grouping columns, `scaled_error` and `weight`. Other levels' columns are null.

    `forecast` has `line_no, date, forecast` for the history's days after `last_training_day`. Missing forecasts and
    cells count as 0, and each level excludes lines with a null grouping key. The scaled error (RMSSE) is the RMSE
    divided by the root mean squared daily change in training, starting at the group's first nonzero day. It is null
    if there was no change. The weight is the group's share of its level's revenue in the last `revenue_days` of
    training, and is null if the level had no revenue.
    """
    days = history.days
    if last_training_day not in days[:-1] or days != tuple(
        range(days[0], days[-1] + 1)
    ):
        raise ValueError(
            "the history must run without gaps from its training days into those of the forecast"
        )
    n_training = days.index(last_training_day) + 1
    columns = distinct_names(
        *(name for level in levels.values() for name in names(level))
    )
    history = history.select(*distinct_names(*columns, *SERIES_KEY)).stored()
    group_keys = ("level", *columns)
    n_recent = max(min(revenue_days, n_training), 0)
    recent = _slice_history(history, n_training - n_recent, len(days))
    lines, metrics = checkpoint_with_metrics(recent.lines, n_lines=count("*"))
    recent = recent.with_lines(lines)
    n_tasks = estimate_task_count(
        lines.sparkSession, metrics["n_lines"] * len(days) * len(levels), CELLS_PER_TASK
    )

    def build_groups(*extra_columns: str) -> Column:
        def build_group_key(level: str, group_by: tuple[str, ...]) -> Column:
            ids = (
                when(lit(name in group_by), col(name)).alias(name) for name in columns
            )
            return struct(
                when(all_not_null(group_by), level).alias("level"), *ids, *extra_columns
            )

        groups = array(
            *(
                build_group_key(level, names(group_by))
                for level, group_by in levels.items()
            )
        )
        return F.filter(groups, lambda group: group["level"].isNotNull())

    errors = _mean_squared_errors(
        _slice_history(recent, n_recent, len(recent.days)),
        forecast,
        build_groups(),
        n_tasks,
    )
    chunks = _chunk_changes(history.lines, build_groups("_start"), n_training, n_tasks)
    sales = enricher(
        _slice_history(recent, 0, n_recent).unpacked().filter("sales > 0")
    ).filter(finite_or_null(PRICE) > 0)
    revenues = sales.groupBy(cols(columns)).agg(
        F.sum(F.col("sales") * col(PRICE)).alias("_revenue")
    )
    revenues = revenues.filter("_revenue IS NOT NULL").select(
        inline(build_groups()), "_revenue"
    )

    grouped = (
        chunks.unionByName(errors, True)
        .unionByName(revenues, True)
        .groupBy(cols(group_keys))
    )
    group_stats = grouped.agg(
        avg("_miss").alias("_miss"),
        total("_revenue").alias("_revenue"),
        sort_array(collect_list("_chunk")).alias("_chunks"),
    )
    first_chunk = get("_chunks", 0)
    later_chunks = F.slice("_chunks", 2, n_training)
    sum_squared_diffs = aggregate(
        later_chunks, first_chunk["since_onset"], lambda acc, chunk: acc + chunk["all"]
    )
    rmsse = sqrt(
        try_divide(
            F.col("_miss") * (n_training - 1 - first_chunk["onset"]), sum_squared_diffs
        )
    )
    scores = checkpoint(
        group_stats.select(*cols(group_keys), rmsse.alias("scaled_error"), "_revenue")
    )

    with_totals = lookup_join(
        scores,
        scores.groupBy("level").agg(F.sum("_revenue").alias("_of_level")),
        "level",
    )
    weight = try_divide("_revenue", "_of_level").alias("weight")
    return with_totals.select(
        *cols(group_keys), snap_to_zero("scaled_error").alias("scaled_error"), weight
    )


def level_errors(scores: DataFrame) -> DataFrame:
    """Return each level's `n_groups`, `scored_weight` (total weight of scored groups) and `weighted_error`."""
    scored_weight = F.sum(when(F.col("scaled_error").isNotNull(), F.col("weight")))
    return scores.groupBy("level").agg(
        count("*").alias("n_groups"),
        scored_weight.alias("scored_weight"),
        try_divide(F.sum(F.col("scaled_error") * F.col("weight")), scored_weight).alias(
            "weighted_error"
        ),
    )


def mean_forecast(history: History, last_training_day: int) -> DataFrame:
    """Return a baseline that predicts each line's training mean for every later day. Null cells count as 0."""
    n_training = history.days.index(last_training_day) + 1
    units = aggregate(
        F.slice(CELLS, 1, n_training),
        lit(0.0),
        lambda acc, cell: acc + _finite_or_zero(cell),
    )
    lines = history.lines.select(LINE, CELLS, (units / n_training).alias("forecast"))
    holdout = _slice_history(history.with_lines(lines), n_training, len(history.days))
    return holdout.unpacked().select(LINE, "date", "forecast")


def _slice_history(history: History, start: int, stop: int) -> History:
    lines = history.lines.withColumn(CELLS, F.slice(CELLS, start + 1, stop - start))
    return replace(history, lines=lines, days=history.days[start:stop])


def _mean_squared_errors(
    holdout: History, forecast: DataFrame, groups: Column, n_tasks: int
) -> DataFrame:
    """Return each group's mean squared error between daily forecast and actual totals, as `_miss`."""
    n_days = len(holdout.days)
    day_index = datediff("date", lit(holdout.date_of(holdout.days[0])))
    indexed = forecast.filter(day_index.between(0, n_days - 1)).select(
        LINE, day_index.alias(ARRAY_INDEX), "forecast"
    )
    lines = Lookup.of(
        pack_into_arrays(indexed, LINE, n_days), LINE, row_level=True
    ).attach(holdout.lines)
    predicted = coalesce(
        F.col("forecast").cast("array<double>"), array_repeat(lit(0.0), n_days)
    )

    def compute_mse(sums: np.ndarray) -> tuple:
        return (np.mean((sums[:n_days] - sums[n_days:]) ** 2),)

    return reduce_sums(
        lines,
        groups,
        concat(predicted, _finite_cells(lines)),
        compute_mse,
        "_miss double",
        n_tasks,
    )


def _chunk_changes(
    lines: DataFrame, groups: Column, n_training: int, n_tasks: int
) -> DataFrame:
    """Summarise daily changes per group and chunk in a `_chunk` struct, which is null for all-zero chunks.

    `onset` is the index of the first nonzero day. `since_onset` sums the squared changes from that day on, and `all`
    sums them over the whole chunk.
    """
    length = min(CHANGES_PER_CHUNK + 1, n_training)
    start = F.col("_start")
    starts = explode(sequence(lit(0), lit(n_training - 1), lit(CHANGES_PER_CHUNK)))
    chunked = lines.withColumn(CELLS, _finite_cells(lines)).withColumn("_start", starts)
    # Pad the last chunk with the last training day's value, so the padding adds no change.
    n_valid = least(lit(length), n_training - start)
    cells = concat(
        F.slice(CELLS, start + 1, n_valid),
        array_repeat(get(CELLS, n_training - 1), length - n_valid),
    )
    stats = reduce_sums(
        chunked,
        groups,
        cells,
        _summarise_changes,
        "_onset int, _since_onset double, _all double",
        n_tasks,
    )
    chunk = expr(
        "struct(_start, _start + _onset AS onset, _since_onset AS since_onset, _all AS all)"
    )
    summaries = stats.withColumn("_chunk", when(F.col("_onset") >= 0, chunk))
    return summaries.drop("_start", "_onset", "_since_onset", "_all")


def _summarise_changes(sums: np.ndarray) -> tuple:
    if not sums.any():
        return None, 0.0, 0.0
    first_nonzero = int(np.argmax(sums != 0))
    squared_diffs = np.diff(sums) ** 2
    return first_nonzero, squared_diffs[first_nonzero:].sum(), squared_diffs.sum()


def _finite_cells(lines: DataFrame) -> Column:
    is_integral = isinstance(lines.schema[CELLS].dataType.elementType, IntegralType)
    return F.col(CELLS) if is_integral else transform(CELLS, _finite_or_zero)


def _finite_or_zero(cell: Column) -> Column:
    return coalesce(finite_or_null(cell), lit(0.0))
