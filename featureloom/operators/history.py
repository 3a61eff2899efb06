"""Wide sales history: one row (a "line") per series, one column per day.

Thousands of columns make query plans slow, and a long table repeats the series IDs for every day.
The daily values of each line are therefore packed into one array right after the scan. Filters,
joins and shuffles operate on packed lines, and the arrays are exploded last.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from featureloom.functions.columns import (
    ColumnNames,
    all_not_null,
    cols,
    distinct_names,
    names,
    nan_to_null,
    quote,
    require_columns,
)
from featureloom.functions.days import FIRST_DAY, date_of_day, day_columns
from featureloom.functions.digests import digest
from featureloom.operators.lookup import Lookup, lookup_join
from featureloom.operators.ordering import number_rows, rank_small_table
from featureloom.session import estimate_task_count
from featureloom.sources.tables import BucketSpec, GridLayout
from featureloom.sources.workspace import checkpoint

LINE = "line_no"
CELLS = "cells"
ROW_POSITION = "row_pos"
RANK = "_rank"
# The series ID, followed by the product and store hierarchy columns.
ID_COLUMNS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")

# Maximum number of items to rank with a single-task top-k.
MAX_TOP_ITEMS = 1000
# In-memory size of one (line number, rank) row.
RANK_BYTES = 24
# Target number of exploded rows per task, unless the task is sized to fill a bucket.
LONG_ROWS_PER_TASK = 20_000_000
# For date-partitioned long output: days covered per task, and rows sorted in memory per task.
DAYS_PER_PIECE = 128
DATED_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class History:
    """Packed sales history. Each line has a unique `line_no` and a `cells` array aligned with the day numbers in `days`."""

    lines: DataFrame
    days: tuple[int, ...]
    first_day: date = FIRST_DAY

    @classmethod
    def from_wide(
        cls,
        wide_df: DataFrame,
        days: Iterable[int] | None = None,
        first_day: date = FIRST_DAY,
    ) -> History:
        """Pack a wide table's day columns into an array, reading only those in `days` (all by default)."""
        columns = wide_df.columns
        column_by_day = day_columns(columns)
        days = tuple(column_by_day if days is None else days)
        require_columns(
            (f"d_{day}" for day in column_by_day),
            (f"d_{day}" for day in days),
            "the sales history",
        )
        day_column_names = set(column_by_day.values())
        other_columns = [
            quote(name) for name in columns if name not in day_column_names
        ]
        cells_sql = (
            f"array({', '.join(column_by_day[day] for day in days)})"
            if days
            else "CAST(array() AS ARRAY<BIGINT>)"
        )
        # Inside `transform` the array is built in a loop, which is faster than generated code for this many columns.
        return cls(
            wide_df.selectExpr(
                *other_columns, f"transform({cells_sql}, cell -> cell) AS {CELLS}"
            ),
            days,
            first_day,
        )

    def date_of(self, day: int) -> date:
        """Convert a day number to a date."""
        return self.first_day + timedelta(day - 1)

    def spans(self, date_col: Column) -> Column:
        """Return whether a date falls within the history's date range, inclusive."""
        return date_col.between(
            *(self.date_of(bound_fn(self.days, default=1)) for bound_fn in (min, max))
        )

    def with_lines(self, lines: DataFrame) -> History:
        """Return a copy with the same days and new lines, e.g. after filtering or enrichment."""
        return replace(self, lines=lines)

    def select(self, *columns: str) -> History:
        """Select the given columns along with `line_no` and `cells`."""
        return self.with_lines(self.lines.select(LINE, *cols(columns), CELLS))

    def stored(self) -> History:
        """Checkpoint the lines so that repeated reads scan the wide table only once."""
        return self.with_lines(checkpoint(self.lines))

    def to_long(self) -> DataFrame:
        """Explode to one row per line and day with zero-based `day_index`, `sales` and `date`, keeping nulls.

        Lines are repartitioned while still packed. The result is partitioned and sorted by
        `line_no`, so per-line operations need no further shuffle and later sorts are cheap.
        """
        return self.spread().unpacked()

    def to_long_by_date(self) -> DataFrame:
        """Like `to_long`, but arranged so each task writes a few large files to a date-partitioned table.

        The packed arrays are sliced into chunks of consecutive days. Each task explodes one chunk for a subset
        of the lines, or several adjacent chunks for all lines if there are few lines.
        """
        n_chunks = max(ceil(len(self.days) / DAYS_PER_PIECE), 1)
        n_rows = self.lines.count() * n_chunks * min(len(self.days), DAYS_PER_PIECE)
        n_tasks = estimate_task_count(
            self.lines.sparkSession, n_rows, DATED_ROWS_PER_TASK
        )
        slices = array(
            *(
                F.slice(CELLS, chunk * DAYS_PER_PIECE + 1, DAYS_PER_PIECE)
                for chunk in range(n_chunks)
            )
        )
        other_columns = cols(name for name in self.lines.columns if name != CELLS)
        chunks_df = self.lines.select(
            *other_columns, posexplode_outer(slices).alias("_piece", CELLS)
        )
        partition_id = expr(
            f"int((_piece * {n_tasks}L + pmod(xxhash64({LINE}), {n_tasks})) div {n_chunks})"
        )
        long_df = self.with_lines(
            chunks_df.repartitionById(n_tasks, partition_id)
        ).unpacked()
        day_index = col("_piece") * DAYS_PER_PIECE + col("day_index")
        dated_df = long_df.withColumns(
            {
                "day_index": day_index,
                "date": date_of_day(self.day_at(day_index), self.first_day),
            }
        )
        return dated_df.drop("_piece")

    def spread(self, n_lines: int = 0, rows_per_task: int | None = None) -> History:
        """Repartition and sort within partitions by `line_no`. Passing `n_lines` may increase the partition count."""
        n_tasks = estimate_task_count(
            self.lines.sparkSession,
            n_lines * len(self.days),
            rows_per_task or LONG_ROWS_PER_TASK,
        )
        return self.with_lines(
            self.lines.repartition(n_tasks, LINE).sortWithinPartitions(LINE)
        )

    def unpacked(self, **derived_columns: Column) -> DataFrame:
        """Explode to long format like `to_long`, without repartitioning.

        `derived_columns` are extra columns that can reference other days through `cells` and `day_index`.
        """
        # With plain `posexplode`, Spark would build every array a second time to check that it is not empty.
        exploded_df = self.lines.select(
            "*", posexplode_outer(CELLS).alias("day_index", "sales")
        )
        date_col = date_of_day(self.day_at(col("day_index")), self.first_day)
        long_df = exploded_df.withColumns({"date": date_col, **derived_columns}).drop(
            CELLS
        )
        return long_df if self.days else long_df.limit(0)

    def day_at(self, index: Column) -> Column:
        """Return the day number for an index into `cells`."""
        start = self.days[0] if self.days else 1
        if self.days == tuple(range(start, start + len(self.days))):
            return index + start
        return expr(f"array({', '.join(map(str, self.days))})")[index]


class RowPositions:
    """Zero-based row numbers for a long-format history, ordered by date, then `line_no` or another unique line column.

    Only the lines are ranked; each row number is derived from the line's rank and the day index.
    """

    def __init__(
        self, history: History, rows_per_task: int | None = None, order_by: str = LINE
    ) -> None:
        ranks_df, self.n_lines = number_rows(
            history.lines.select(cols(distinct_names(LINE, order_by))), order_by, RANK
        )
        self.ranks = Lookup(
            ranks_df.select(LINE, RANK),
            (LINE,),
            self.n_lines * RANK_BYTES,
            row_level=True,
        )
        self.n_rows = self.n_lines * len(history.days)
        self._history = history
        self._rows_per_task = rows_per_task or LONG_ROWS_PER_TASK

    def buckets(self) -> BucketSpec:
        """Return the bucket spec that matches the partitioning of `to_long`, so a bucketed write needs no shuffle."""
        lines = self._history.lines.drop(CELLS)
        n_days = len(self._history.days)
        (order_digest,) = (
            self.ranks.table.select(xxhash64(LINE, RANK).alias("hash"))
            .agg(digest("hash"))
            .first()
        )
        grid = GridLayout(
            ROW_POSITION, "date", self.n_lines, n_days, lines.columns, order_digest
        )
        return BucketSpec(
            LINE,
            estimate_task_count(lines.sparkSession, self.n_rows, self._rows_per_task),
            grid,
        )

    def to_long(self, history: History) -> DataFrame:
        """Return `History.to_long` with `row_pos` added. The repartition and the rank join share one shuffle."""
        repartitioned = history.spread(self.n_lines, self._rows_per_task)
        long_df = history.with_lines(self.ranks.attach(repartitioned.lines)).unpacked()
        position = col("day_index").cast("long") * self.n_lines + col(RANK)
        return long_df.withColumn(ROW_POSITION, position).drop(RANK)


class FirstItems:
    """Filter for a history's first `n_items` items in file order (all by default). Null counts as an item."""

    def __init__(
        self, lines: DataFrame, n_items: int | None = None, item: str = "item_id"
    ) -> None:
        if n_items is not None and n_items < 0:
            raise ValueError(f"the item count must not be negative, got {n_items}")
        # Wrap the join key in a struct for null-safe equality.
        self._item = struct(*cols(item)).alias("_item")
        items_df = lines.groupBy(self._item).agg(F.min(LINE).alias("_first_line"))
        if n_items is not None and n_items <= MAX_TOP_ITEMS:
            ranked_df = rank_small_table(
                items_df.orderBy("_first_line").limit(n_items),
                cols("_first_line"),
                "item_rank",
            )
        else:
            ranked_df, n_distinct_items = number_rows(items_df, "_first_line", "_rank")
            ranked_df = ranked_df.filter(col("_rank") < (n_items or n_distinct_items))
            ranked_df = ranked_df.withColumn(
                "item_rank", (col("_rank") + 1).cast("int")
            )
        self._ranks = Lookup.of(ranked_df.select("_item", "item_rank"), "_item")

    def keep(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to the selected items and add a one-based `item_rank`."""
        return (
            self._ranks.attach(rows.select("*", self._item))
            .filter("item_rank IS NOT NULL")
            .drop("_item")
        )


def deduplicate_series(history: History, series_key: str = "id") -> History:
    """Keep the last line of each series in file order, identified without shuffling the `cells` arrays."""
    last_lines = (
        history.lines.groupBy(series_key)
        .agg(F.max(LINE).alias(LINE))
        .select(LINE, lit(True).alias("_last"))
    )
    flagged_df = Lookup.of(last_lines, LINE, row_level=True).attach(history.lines)
    return history.with_lines(flagged_df.filter("_last").drop("_last"))


def level_means(history: History, levels: ColumnNames) -> DataFrame:
    """Compute `group_avg_<level>_sales` for each line: the mean of all values in its group at each hierarchy level.

    Each line is pre-aggregated to a sum and a count, so the daily values are never shuffled.
    """
    levels = names(levels)
    valid_cells = F.filter(CELLS, lambda cell: nan_to_null(cell).isNotNull())
    totals_df = history.lines.withColumn(CELLS, valid_cells).select(
        LINE,
        aggregate(CELLS, lit(0.0), lambda acc, cell: acc + cell).alias("units"),
        size(CELLS).alias("n_cells"),
        array(*(level.cast("string") for level in cols(levels))).alias("members"),
    )
    members_df = checkpoint(totals_df).select(
        "*", posexplode("members").alias("level", "member")
    )
    means_df = members_df.groupBy("level", "member").agg(
        try_divide(F.sum("units"), F.sum("n_cells")).alias("mean")
    )
    mean_columns = [
        F.max(when(col("level") == position, nan_to_null("mean"))).alias(
            f"group_avg_{level}_sales"
        )
        for position, level in enumerate(levels)
    ]
    return (
        lookup_join(members_df, means_df, ("level", "member"))
        .groupBy(LINE)
        .agg(*mean_columns)
    )


def mean_line_per_series(history: History, series_key: str = "id") -> History:
    """Merge the lines of each series into one line of daily means. Lines with a null series key are dropped.

    Almost every series has a single line and needs no aggregation. Only series with duplicate lines,
    however many, are exploded, aggregated to one row per day and packed again.
    """
    lines = checkpoint(
        history.select(series_key).lines.filter(all_not_null(series_key))
    )
    counts_df = lines.groupBy(series_key).agg(
        count("*").alias("_n_lines"), F.min(LINE).alias("_merged_into")
    )
    lines = lookup_join(
        lines, counts_df.filter("_n_lines > 1").drop("_n_lines"), series_key
    )
    unique_df = lines.filter("_merged_into IS NULL").select(
        LINE, series_key, col(CELLS).cast("array<double>")
    )
    duplicates_df = lines.filter("_merged_into IS NOT NULL").select(
        col("_merged_into").alias(LINE),
        series_key,
        posexplode(CELLS).alias("day_index", "sales"),
    )
    means_df = duplicates_df.groupBy(LINE, series_key, "day_index").agg(
        avg(nan_to_null("sales")).alias("sales")
    )
    ordered_sales = sort_array(collect_list(struct("day_index", "sales")))["sales"]
    return history.with_lines(
        unique_df.unionByName(
            means_df.groupBy(LINE, series_key).agg(ordered_sales.alias(CELLS))
        )
    )
