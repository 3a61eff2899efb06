"""Rolling, group and trend features over `Demand.weeks`, used to predict a series' next level.

All features use trailing windows and are output only for the last week of each period.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, tanh, try_divide

from featureloom.functions.columns import col, cols
from featureloom.models.demand import WEEKS_PER_PERIOD
from featureloom.operators.features import SharedPassFeature
from featureloom.operators.history import LINE
from featureloom.operators.rolling import (
    Frame,
    daily_means,
    with_rolling_means,
    with_trends,
)

IS_PERIOD_END = f"weeks_left % {WEEKS_PER_PERIOD} = 0"

# The next coarser grouping in the product and store hierarchies.
PARENT_GROUP = {"item_id": "dept_id", "dept_id": "cat_id", "store_id": "state_id"}


class Signal(SharedPassFeature):
    """A feature computed over a window of `weeks` and used as a predictor in a level model."""

    weeks: int
    shortest_window = 1

    @property
    @abstractmethod
    def predictor(self) -> Column:
        """The model's input, in units per day and never null."""

    def neighbours(self, max_window: int) -> list[Self]:
        """Return similar signals to evaluate if this one is selected."""
        windows = (self.weeks // 2, self.weeks * 2)
        return [
            replace(self, weeks=weeks)
            for weeks in windows
            if self.shortest_window <= weeks <= max_window
        ]


@dataclass(frozen=True)
class Level(Signal):
    """A line's seasonally adjusted rolling average of sales. Uses an expanding average until the window is full."""

    weeks: int

    inputs = (LINE, "date", "weeks_left", "units", "exposure")
    grain = (LINE, "date")
    row_level = True

    @property
    def name(self) -> str:
        return f"level_w{self.weeks * 7}"

    @property
    def predictor(self) -> Column:
        return col(self.name)

    @classmethod
    def calculate_together(cls, df: DataFrame, features: Sequence[Self]) -> DataFrame:
        frames = {
            f"{value}_{f.weeks}": Frame(value, f.weeks)
            for f in features
            for value in ("units", "exposure")
        }
        cumulative = (
            Window.partitionBy(LINE)
            .orderBy("date")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        expanding_mean = try_divide(
            F.sum("units").over(cumulative), F.sum("exposure").over(cumulative)
        )
        levels = {
            f.name: coalesce(
                try_divide(f"units_{f.weeks}", f"exposure_{f.weeks}"),
                expanding_mean,
                lit(0.0),
            )
            for f in features
        }
        rolling_df = with_rolling_means(
            df, frames, order_by="date", partition_by=LINE, keep_strays=False
        )
        return (
            rolling_df.withColumns(levels)
            .filter(IS_PERIOD_END)
            .select(*cls.grain, *levels)
        )


BASE_LEVEL = Level(WEEKS_PER_PERIOD)


@dataclass(frozen=True)
class _GroupSignal(Signal):
    """A relative change in a group's weekly level, which the model applies to each line's own level."""

    group_by: str
    weeks: int

    shortest_window = 2

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.group_by, "date", "weeks_left", "units", "exposure"

    @property
    def grain(self) -> tuple[str, ...]:
        return self.group_by, "date"

    @property
    def predictor(self) -> Column:
        return coalesce(col(self.name), lit(0.0)) * BASE_LEVEL.predictor

    def neighbours(self, max_window: int) -> list[Self]:
        coarser = (
            [replace(self, group_by=PARENT_GROUP[self.group_by])]
            if self.group_by in PARENT_GROUP
            else []
        )
        return super().neighbours(max_window) + coarser

    @classmethod
    @abstractmethod
    def _with_movements(cls, weekly: DataFrame, features: Sequence[Self]) -> DataFrame:
        """Add each feature's unnormalised change to a DataFrame with `level` and its rolling `mean_<weeks>`."""

    @classmethod
    def calculate_together(cls, df: DataFrame, features: Sequence[Self]) -> DataFrame:
        group_by = features[0].group_by
        weekly = daily_means(
            df,
            group_by,
            "date",
            {name: name for name in ("weeks_left", "units", "exposure")},
        )
        levels = weekly.withColumn("level", try_divide("units", "exposure"))
        frames = {f"mean_{f.weeks}": Frame("level", f.weeks) for f in features}
        changes = cls._with_movements(
            with_rolling_means(levels, frames, "date", group_by, keep_strays=False),
            features,
        )
        # tanh barely affects small changes, but bounds the ratio when a group's mean is near zero.
        relative_changes = [
            tanh(try_divide(col(f.name), f"mean_{f.weeks}")).alias(f.name)
            for f in features
        ]
        return changes.filter(IS_PERIOD_END).select(
            *cols(features[0].grain), *relative_changes
        )


@dataclass(frozen=True)
class GroupLift(_GroupSignal):
    """The lift of the group's latest weekly average over its rolling average."""

    @property
    def name(self) -> str:
        return f"lift_w{self.weeks * 7}_{self.group_by}"

    @classmethod
    def _with_movements(cls, weekly: DataFrame, features: Sequence[Self]) -> DataFrame:
        return weekly.withColumns(
            {f.name: expr(f"level - mean_{f.weeks}") for f in features}
        )


@dataclass(frozen=True)
class GroupTrend(_GroupSignal):
    """The weekly slope of the group's average over the window."""

    @property
    def name(self) -> str:
        return f"trend_w{self.weeks * 7}_{self.group_by}"

    @classmethod
    def _with_movements(cls, weekly: DataFrame, features: Sequence[Self]) -> DataFrame:
        return with_trends(
            weekly,
            {f.name: Frame("level", f.weeks) for f in features},
            features[0].group_by,
            "date",
        )
