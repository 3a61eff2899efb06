"""Merge-on-read tables that append updates, so each batch writes only the rows it changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from featureloom.functions.columns import ColumnNames
from featureloom.operators.features import DailyTrend
from featureloom.operators.keys import last_per_key
from featureloom.operators.reports import ARRIVAL_ORDER, RECORD_KEY
from featureloom.sources.versioned import VersionedTable, partition_by_period

TREND_PARTITION_PERIOD = "quarter"


@dataclass(frozen=True)
class LatestRows:
    """A view of the latest row per `key` in `log`, ordered by `newest_by`. Compaction removes superseded rows."""

    log: VersionedTable
    key: ColumnNames
    newest_by: ColumnNames

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch and compact the partitions that have accumulated many appends."""
        self.log.append(df, batch_id)
        self.log.compact(self.latest)

    def read(self) -> DataFrame:
        """Read the latest stored row for each key."""
        return self.latest(self.log.read())

    def latest(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df`, keeping the latest row for each key."""
        return last_per_key(df, self.key, self.newest_by)


def figure_table(spark: SparkSession, folder: str) -> LatestRows:
    """Open the table that stores the latest report per series and day."""
    return LatestRows(
        VersionedTable(spark, folder, partition_by_period("date", "month")),
        RECORD_KEY,
        ARRIVAL_ORDER,
    )


def trend_table(spark: SparkSession, folder: str, feature: DailyTrend) -> LatestRows:
    """Open the table of `units`, `n_values`, mean, trend and the last update's `batch_id` per group and date."""
    return LatestRows(
        VersionedTable(
            spark, folder, partition_by_period(feature.date, TREND_PARTITION_PERIOD)
        ),
        feature.grain,
        "batch_id",
    )
