"""Lagged features: values as of the previous day, which a model can use without target leakage."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, try_divide

from featureloom.functions.columns import (
    all_not_null,
    col,
    cols,
    distinct_names,
    nan_to_null,
    require_types,
)
from featureloom.operators.features import Feature


@dataclass(frozen=True)
class GroupAverageToDate(Feature):
    """Cumulative group average over the rows up to and including each date."""

    group_by: str
    date: str
    value: str

    @property
    def name(self) -> str:
        return f"group_avg_to_date_{self.group_by}_{self.value}"

    @property
    def inputs(self) -> tuple[str, ...]:
        return distinct_names(self.group_by, self.date, self.value)

    @property
    def grain(self) -> tuple[str, ...]:
        return self.group_by, self.date

    def calculate(self, df: DataFrame) -> DataFrame:
        value = nan_to_null(self.value)
        grouped = df.filter(all_not_null(self.grain)).groupBy(cols(self.grain))
        daily_df = grouped.agg(F.sum(value).alias("_sum"), count(value).alias("_count"))
        cumulative_window = _date_ordered_window(daily_df, self.grain).rowsBetween(
            Window.unboundedPreceding, 0
        )
        mean = nan_to_null(
            try_divide(
                F.sum("_sum").over(cumulative_window),
                F.sum("_count").over(cumulative_window),
            )
        )
        return daily_df.select(*cols(self.grain), mean.alias(self.name))


@dataclass(frozen=True)
class Previous(Feature):
    """Another feature lagged to the previous date present in its group. The date must be the last grain column."""

    feature: Feature

    @property
    def name(self) -> str:
        return f"previous_{self.feature.name}"

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.feature.inputs

    @property
    def grain(self) -> tuple[str, ...]:
        return self.feature.grain

    @property
    def row_level(self) -> bool:
        return self.feature.row_level

    @property
    def parameters(self) -> dict[str, Any]:
        return {"feature": self.feature.definition}

    def calculate(self, df: DataFrame) -> DataFrame:
        current_df = self.feature.calculate(df)
        previous_value = lag(col(self.feature.name)).over(
            _date_ordered_window(current_df, self.grain)
        )
        return current_df.select(*cols(self.grain), previous_value.alias(self.name))


def _date_ordered_window(df: DataFrame, grain: tuple[str, ...]) -> WindowSpec:
    """Build a date-ordered window for a table that is unique on `grain`. The number of dates bounds partition size."""
    *group_columns, date_column = grain
    require_types(df, {date_column: "date"}, "the feature's grain")
    return Window.partitionBy(cols(group_columns)).orderBy(col(date_column))
