"""Detect series that stop reporting, without waiting for them to resume.

Each series has one row of streaming state, its last arrival, with an event-time timeout. Before the shuffle, tasks
pre-aggregate rows into time buckets too short to contain an inactivity gap, so a hot series shuffles only a few rows.
All series in a batch are processed together, using a single window over their buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lead, lit, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from featureloom.functions.columns import all_not_null, col
from featureloom.functions.times import (
    Duration,
    floor_div,
    from_micros,
    duration_to_micros,
    to_micros,
)
from featureloom.operators.keys import ROWS_PER_TASK
from featureloom.session import estimate_task_count
from featureloom.sources.versioned import VersionedTable, partition_by_period
from featureloom.streaming.clock import (
    EVENT_TIME_COLUMN,
    EventTimeClock,
    foreach_batch_with_clock,
)
from featureloom.streaming.latest import LatestRows

SINCE, RESUMED = "silent_since", "resumed_at"


@dataclass(frozen=True)
class InactivityDetector:
    """Detects gaps longer than `patience` in each series' `arrival` times. Batches must be ordered by `arrival`.

    Timeouts use event time, never processing time. Rows with a null series or arrival are ignored.
    """

    series: str
    arrival: str
    patience: Duration

    def __post_init__(self) -> None:
        duration_to_micros(self.patience)

    def keep(self, stream_df: DataFrame, folder: str) -> DataStreamWriter:
        """Maintain the table that `read` returns. A gap is written when its timeout fires and again when it ends."""
        spark = stream_df.sparkSession
        time_type = stream_df.schema[self.arrival].dataType
        table = self._table(spark, folder)
        clock = EventTimeClock(spark, folder)
        # Streaming state emits only updated series, and only their new value, so it is also persisted as a table.
        last_seen = LatestRows(
            VersionedTable(spark, f"{folder}/last_seen"), "series", "last"
        )

        def process_batch(
            updates_df: DataFrame, arrivals_df: DataFrame, batch_id: int
        ) -> None:
            clock_times = clock.after(batch_id - 1), clock.after(batch_id)
            gaps_df = _detect_inactivity_gaps(
                last_seen.log.read(like=updates_df),
                arrivals_df,
                *clock_times,
                duration_to_micros(self.patience),
            )
            gap_bounds = (
                from_micros(col(name), time_type).alias(name)
                for name in (SINCE, RESUMED)
            )
            # Commit gaps first, so a replayed batch finds either the gaps or the arrivals needed to recompute them.
            table.add(
                gaps_df.select(F.col("series").alias(self.series), *gap_bounds),
                batch_id,
            )
            last_seen.add(updates_df, batch_id)

        events_df = stream_df.filter(all_not_null((self.series, self.arrival))).select(
            col(self.series).alias("series"),
            to_micros(stream_df, self.arrival).alias(EVENT_TIME_COLUMN),
        )
        return foreach_batch_with_clock(
            events_df.groupBy("series").agg(F.max(EVENT_TIME_COLUMN).alias("last")),
            events_df,
            clock,
            process_batch,
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return `resumed_at` and `status` per series and `silent_since` (the last arrival before the gap).

        `status` is `silent` while `resumed_at` is null, and `resumed` otherwise.
        """
        gaps_df = self._table(spark, folder).read()
        # An out-of-order row can shorten a gap that was already recorded.
        exceeds_timeout = to_micros(gaps_df, RESUMED) - to_micros(
            gaps_df, SINCE
        ) > duration_to_micros(self.patience)
        status = when(col(RESUMED).isNull(), "silent").otherwise("resumed")
        return gaps_df.filter(col(RESUMED).isNull() | exceeds_timeout).withColumn(
            "status", status
        )

    def _table(self, spark: SparkSession, folder: str) -> LatestRows:
        return LatestRows(
            VersionedTable(spark, folder, partition_by_period(SINCE, "month")),
            (self.series, SINCE),
            RESUMED,
        )


def _detect_inactivity_gaps(
    seen_df: DataFrame,
    arrivals_df: DataFrame,
    previous_time: int | None,
    current_time: int | None,
    timeout_micros: int,
) -> DataFrame:
    """Return the gaps ended by this batch and those that time out between `previous_time` and `current_time`.

    `seen_df` contains each series' `last` arrival before the batch, and may also contain older arrivals.
    """
    buckets = arrivals_df.groupBy(
        "series", floor_div(col(EVENT_TIME_COLUMN), timeout_micros).alias("stretch")
    )
    buckets = buckets.agg(
        F.min(EVENT_TIME_COLUMN).alias("first"), F.max(EVENT_TIME_COLUMN).alias("last")
    ).drop("stretch")
    n_tasks = estimate_task_count(
        arrivals_df.sparkSession, arrivals_df.count() + seen_df.count(), ROWS_PER_TASK
    )
    latest_df = seen_df.groupBy("series").agg(F.max("last").alias("last"))
    combined_df = buckets.unionByName(latest_df, allowMissingColumns=True).repartition(
        n_tasks, "series"
    )

    last_arrival = F.col("last")
    is_seen = F.col("first").isNull()
    # Sort by hash first, since sorting is slow when the leading key is a string with a common prefix.
    series_window = Window.partitionBy("_hash", "series").orderBy(last_arrival)
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hashed_df = combined_df.withColumn("_hash", xxhash64("series"))
    with_last_seen_df = hashed_df.withColumn(
        "_known", F.max(when(is_seen, last_arrival)).over(unbounded_window)
    )
    current_df = with_last_seen_df.filter(
        is_seen | expr("_known IS NULL OR last > _known")
    )
    gaps_df = current_df.withColumn(RESUMED, lead("first").over(series_window))

    gap_micros = coalesce(col(RESUMED), lit(current_time)) - last_arrival
    is_recorded = is_seen & (
        lit(previous_time).cast("long") - last_arrival > timeout_micros
    )
    should_emit = when(is_recorded, col(RESUMED).isNotNull()).otherwise(
        gap_micros > timeout_micros
    )
    return gaps_df.filter(should_emit).select(
        "series", last_arrival.alias(SINCE), RESUMED
    )
