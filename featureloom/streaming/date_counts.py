"""Find the quarterly trend partitions a batch can affect. Window frames count observed dates, not calendar days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, least, lit, when

from featureloom.functions.columns import col, cols
from featureloom.operators.features import DailyTrend
from featureloom.sources.versioned import VersionedTable, partition_by_period
from featureloom.streaming.latest import TREND_PARTITION_PERIOD


class DateCounts:
    """Distinct date counts per group and partition of a trend table, stored in a subdirectory of that table.

    Add each batch here before committing it to the trend table. If the job fails in between, the batch is retried,
    and any dates that are counted but not yet stored belong to that batch.
    """

    def __init__(self, trend_table: VersionedTable, feature: DailyTrend) -> None:
        self.feature = feature
        self.table = VersionedTable(
            trend_table.spark, f"{trend_table.folder}/date_counts"
        )
        if trend_table.version and not self.table.version:
            self.add(
                trend_table.read().select(cols(feature.grain)).distinct(),
                trend_table.batch_id,
            )

    def add(self, new_dates_df: DataFrame, batch_id: int) -> None:
        """Add counts for (group, date) pairs that were not previously stored."""
        self.table.append(
            _sum_date_counts(self._placed(new_dates_df, n_dates=1)), batch_id
        )
        self.table.compact(_sum_date_counts)

    def parts_within_reach(self, incoming_df: DataFrame) -> list[str]:
        """Return partitions that have incoming rows or are within a window frame of one, counting dates per group."""
        counts = (
            self.table.read()
            .union(self._placed(incoming_df, n_dates=0))
            .groupBy("group", "part")
        )
        counts = counts.agg(
            F.sum("n_dates").alias("n_dates"),
            (F.min("n_dates") == 0).alias("has_arrival"),
        )
        distance_exprs = []
        for sort_order in (asc("part"), desc("part")):
            running_window = Window.partitionBy("group").orderBy(sort_order)
            running_count = F.sum("n_dates").over(running_window)
            distance_exprs.append(
                running_count
                - F.col("n_dates")
                - F.max(when(F.col("has_arrival"), running_count)).over(running_window)
            )
        distances_df = counts.select("part", least(*distance_exprs).alias("in_between"))
        affected_parts_df = (
            distances_df.filter(F.col("in_between") < self.feature.window - 1)
            .select("part")
            .distinct()
        )
        return [str(part) for (part,) in affected_parts_df.collect()]

    def _placed(self, dates_df: DataFrame, n_dates: int) -> DataFrame:
        partition_expr = partition_by_period(
            self.feature.date, TREND_PARTITION_PERIOD
        ).alias("part")
        return dates_df.select(
            col(self.feature.group_by).alias("group"),
            partition_expr,
            lit(n_dates).alias("n_dates"),
        )


def _sum_date_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("group", "part").agg(F.sum("n_dates").alias("n_dates"))
