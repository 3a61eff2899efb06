"""Incremental updates to a stored rolling average for new days, late-arriving data and corrections."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, struct, when

from featureloom.functions.columns import ColumnNames, col, cols, names, require_types
from featureloom.operators import upsert
from featureloom.operators.features import RollingAverage
from featureloom.operators.lookup import Lookup
from featureloom.sources.versioned import VersionedTable

# End date of the last window frame that includes the row; null while future frames will still include it.
LAST_FRAME = "last_frame"


@dataclass(frozen=True)
class StoredRollingAverage:
    """A table with one record per series and date, plus the rolling average within each series.

    Records are deduplicated by series and date, keeping the latest by `newest_by`. Rows with a null
    series key are dropped.
    """

    table: VersionedTable
    feature: RollingAverage
    newest_by: ColumnNames

    def __post_init__(self) -> None:
        if not self.feature.partition_by or len(self.feature.order_by) > 1:
            raise ValueError(
                "only an average within series, ordered by their dates, can be updated in place"
            )

    def load(self, df: DataFrame) -> None:
        """Run a full load, computing and storing the rolling average for all records."""
        upsert.load(self.table, self._with_frames(df))

    def update(self, updates_df: DataFrame) -> DataFrame:
        """Upsert incoming records and return the table, with an `action` describing the change to each row's mean.

        For each series, only rows in window frames from its earliest incoming date onward are shuffled, and
        only changed rows are merged. The cost scales with the updates, not the length of the history.
        """
        recomputed_df = self._with_frames(self._old_and_new(updates_df))
        is_lookback = col(self._date) < F.col("_since")
        mean = when(is_lookback, F.col("_old_mean")).otherwise(col(self.feature.name))
        mean_unchanged = mean.eqNullSafe(F.col("_old_mean"))
        other_fields_unchanged = expr(
            f"_figure <=> _old_figure AND {LAST_FRAME} <=> _old_last_frame"
        )
        action = when(F.col("_old_figure").isNull(), upsert.INSERTED).when(
            mean_unchanged, upsert.KEPT
        )
        changes_df = recomputed_df.filter(
            ~(mean_unchanged & other_fields_unchanged)
        ).select(
            *cols(updates_df.columns),
            mean.alias(self.feature.name),
            LAST_FRAME,
            action.otherwise(upsert.UPDATED).alias(upsert.ACTION_COLUMN),
        )
        return upsert.upsert(self.table, changes_df, self.feature.grain).drop(
            LAST_FRAME
        )

    @property
    def _date(self) -> str:
        return self.feature.order_by[0]

    def _with_frames(self, df: DataFrame) -> DataFrame:
        require_types(df, {self._date: "date"}, "the figures")
        series_window = Window.partitionBy(cols(self.feature.partition_by)).orderBy(
            col(self._date)
        )
        last_frame = lead(col(self._date), self.feature.window - 1).over(series_window)
        return RollingAverage.add_all(df, [self.feature], keep_strays=False).withColumn(
            LAST_FRAME, last_frame
        )

    def _within_reach(self, updates_df: DataFrame) -> DataFrame:
        """Read stored rows that share a frame with an update or follow one. `_since` is the series' earliest update date."""
        series_key = self.feature.partition_by
        start_dates = Lookup.of(
            updates_df.groupBy(cols(series_key)).agg(
                F.min(col(self._date)).alias("_since")
            ),
            series_key,
        )
        min_date = start_dates.table.agg(F.min("_since")).first()[0]
        is_open = F.col(LAST_FRAME).isNull()
        last_frame = F.col(LAST_FRAME)
        # The first filter is pushed down to the scan, which skips row groups with older dates.
        recent_df = start_dates.attach(
            self.table.read().filter(is_open | (last_frame >= min_date))
        )
        return recent_df.filter(
            F.col("_since").isNotNull() & (is_open | (last_frame >= F.col("_since")))
        )

    def _old_and_new(self, updates_df: DataFrame) -> DataFrame:
        """Return the latest record alongside the stored values for each series and date in the affected range."""
        grain = self.feature.grain
        newest_by = names(self.newest_by)
        record = struct(
            *cols(newest_by),
            *(
                col(name)
                for name in updates_df.columns
                if name not in grain + newest_by
            ),
        )
        versions_df = self._within_reach(updates_df).unionByName(
            updates_df, allowMissingColumns=True
        )
        merged_df = versions_df.groupBy(cols(grain)).agg(
            F.max(record).alias("_figure"),
            F.max(when(F.col("_since").isNotNull(), record)).alias("_old_figure"),
            F.max(col(self.feature.name)).alias("_old_mean"),
            F.max(LAST_FRAME).alias("_old_last_frame"),
            F.max("_since").alias("_since"),
        )
        return merged_df.select("*", "_figure.*")
