"""Means over sliding event-time windows that close as event time advances.

Open windows are held in Spark's aggregation state and evicted by the watermark when they close. Each batch appends
its updated windows to a table. Rows that arrive after a window closes are counted rather than silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from featureloom.functions.columns import all_not_null, col, finite_or_null, total
from featureloom.functions.times import (
    MICROS_PER_DAY,
    Duration,
    from_micros,
    duration_to_micros,
    to_micros,
)
from featureloom.sources.versioned import VersionedTable, partition_by_period
from featureloom.streaming.clock import (
    EVENT_TIME_COLUMN,
    EventTimeClock,
    foreach_batch_with_clock,
)

WINDOW_START = "window_start"

# Spark's initial watermark is the Unix epoch and would drop earlier rows, so event times are shifted forward by this.
_EPOCH_OFFSET = date(1970, 1, 1).toordinal() * MICROS_PER_DAY


@dataclass(frozen=True)
class SlidingMean:
    """Computes the mean of each group's finite values over windows of `length` that start every `slide`.

    A window closes for all groups after the batch in which event time reaches the window's end plus `lateness`.
    Rows with a null group or time are ignored entirely.
    """

    group_by: str
    time: str
    value: str
    length: Duration
    slide: Duration
    lateness: Duration

    def __post_init__(self) -> None:
        duration_to_micros(self.lateness, may_be_zero=True)
        if duration_to_micros(self.slide) > duration_to_micros(self.length):
            raise ValueError(
                "windows that slide by more than their length would miss rows"
            )

    def keep(self, stream_df: DataFrame, folder: str) -> DataStreamWriter:
        """Maintain the table that `read` returns. The mean of a closed window never changes."""
        time_type = stream_df.schema[self.time].dataType
        slide_micros = duration_to_micros(self.slide)
        if isinstance(time_type, DateType) and slide_micros % MICROS_PER_DAY:
            raise ValueError("windows of dates must slide by whole days")
        table = _table(stream_df.sparkSession, folder)
        clock = EventTimeClock(stream_df.sparkSession, folder)
        offset_micros = (_EPOCH_OFFSET // slide_micros + 1) * slide_micros
        lateness_micros = duration_to_micros(self.lateness, may_be_zero=True)
        window = F.window(
            "_time",
            f"{duration_to_micros(self.length)} microseconds",
            f"{slide_micros} microseconds",
        )

        def aggregate_by_window(df: DataFrame, *aggregates: Column) -> DataFrame:
            start = unix_micros("window.start") - offset_micros
            return (
                df.groupBy("_group", window)
                .agg(*aggregates)
                .withColumn("_start", start)
                .drop("window")
            )

        def process_batch(
            updates_df: DataFrame, arrivals_df: DataFrame, batch_id: int
        ) -> None:
            changes_df = updates_df.withColumn("n_late", lit(0).cast("long"))
            if (previous_time := clock.after(batch_id - 1)) is not None:
                is_closed = (
                    F.col("_start") + duration_to_micros(self.length)
                    <= previous_time - lateness_micros
                )
                late_counts_df = aggregate_by_window(
                    arrivals_df.filter(
                        col(EVENT_TIME_COLUMN) < previous_time - lateness_micros
                    ),
                    count("*").alias("n_late"),
                )
                changes_df = changes_df.filter(~is_closed).unionByName(
                    late_counts_df.filter(is_closed), allowMissingColumns=True
                )
            key_columns = F.col("_group").alias(self.group_by), from_micros(
                F.col("_start"), time_type
            ).alias(WINDOW_START)
            table.append(
                changes_df.select(*key_columns, "n_on_time", "n_late", col(self.name)),
                batch_id,
            )
            table.compact(self._merged)

        valid_df = stream_df.filter(all_not_null((self.group_by, self.time)))
        valid_df = valid_df.select(
            col(self.group_by),
            to_micros(stream_df, self.time),
            finite_or_null(self.value),
        )
        events_df = valid_df.toDF("_group", EVENT_TIME_COLUMN, "_value").withColumn(
            "_time", timestamp_micros(col(EVENT_TIME_COLUMN) + offset_micros)
        )
        watermarked_df = events_df.withWatermark(
            "_time", f"{-(-lateness_micros // 1000)} milliseconds"
        )
        open_windows_df = aggregate_by_window(
            watermarked_df,
            count("*").alias("n_on_time"),
            avg("_value").alias(self.name),
        )
        return foreach_batch_with_clock(
            open_windows_df, events_df.drop("_value"), clock, process_batch
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return `n_on_time`, `n_late` and the on-time mean for each group's non-empty windows, open or closed."""
        return self._merged(_table(spark, folder).read())

    @property
    def name(self) -> str:
        """The name of the output mean column."""
        return f"mean_{self.value}"

    def _merged(self, updates_df: DataFrame) -> DataFrame:
        """Merge each window's updates. On-time aggregates are cumulative, while late counts are per-batch deltas."""
        return updates_df.groupBy(col(self.group_by), WINDOW_START).agg(
            coalesce(F.max("n_on_time"), lit(0)).alias("n_on_time"),
            total("n_late").alias("n_late"),
            max_by(col(self.name), "n_on_time").alias(self.name),
        )


def _table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, partition_by_period(WINDOW_START, "quarter"))
