"""Expanding window features, with optional exponential decay."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame

from featureloom.functions.columns import (
    ColumnNames,
    all_not_null,
    cols,
    distinct_names,
    finite_or_null,
    names,
    snap_to_zero,
)
from featureloom.functions.times import (
    Duration,
    format_duration,
    duration_to_micros,
    to_micros,
)
from featureloom.operators.features import BuiltInFeature
from featureloom.operators.frame_statistics import check_statistic, frame_statistic
from featureloom.operators.scans import DecayedMean, with_scans


@dataclass(frozen=True)
class ExpandingAverage(BuiltInFeature):
    """The mean, or another `statistic`, of a column's finite values up to and including the current row.

    The other supported statistics are `sum`, `count`, `min`, `max` and `std`.
    Rows are ordered by `order_by`, which must be unique and non-null, globally or within each `partition_by`
    group. With a `half_life`, the first ordering column must be a date or timestamp, and a value's weight
    in the mean halves with each elapsed half-life. A row with a missing value carries the previous result forward.
    """

    value: str
    order_by: ColumnNames
    partition_by: ColumnNames = ()
    half_life: Duration | None = None
    statistic: str = "avg"

    kind = "expanding_avg"
    row_level = True

    def __post_init__(self) -> None:
        check_statistic(self.statistic)
        object.__setattr__(self, "order_by", names(self.order_by))
        object.__setattr__(self, "partition_by", names(self.partition_by))
        if not self.order_by:
            raise ValueError("an expanding average needs columns to order by")
        if self.half_life is not None:
            object.__setattr__(self, "half_life", format_duration(self.half_life))
            if self.statistic != "avg":
                raise ValueError("only the mean can have a half-life")

    @property
    def name(self) -> str:
        prefix = (
            f"decayed_avg_{self.half_life}"
            if self.half_life
            else f"expanding_{self.statistic}"
        )
        return self.output or f"{prefix}_{self.value}"

    @property
    def inputs(self) -> tuple[str, ...]:
        return distinct_names(self.value, *self.grain)

    @property
    def grain(self) -> tuple[str, ...]:
        return distinct_names(*self.partition_by, *self.order_by)

    @property
    def family(self) -> Hashable:
        return self.partition_by, self.order_by

    @classmethod
    def calculate_together(cls, df: DataFrame, features: Sequence[Self]) -> DataFrame:
        output_columns = distinct_names(
            *features[0].grain, *(feature.name for feature in features)
        )
        return _with_expanding_features(df, features).select(cols(output_columns))

    @staticmethod
    def add_all(df: DataFrame, features: Sequence[ExpandingAverage]) -> DataFrame:
        """Add features with the same ordering and partitioning in one pass, without a join."""
        result_df = _with_expanding_features(df, features)
        partition_by = features[0].partition_by
        if not partition_by:
            return result_df
        null_key_df = df.filter(~all_not_null(partition_by)).drop(
            *(feature.name for feature in features)
        )
        return result_df.unionByName(null_key_df, allowMissingColumns=True)

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.add_all(df, [self])


def _with_expanding_features(
    df: DataFrame, features: Sequence[ExpandingAverage]
) -> DataFrame:
    ((partition_by, order_by),) = {feature.family for feature in features}
    states: dict[str, Column] = {}
    scans, results = [], {}
    for feature in features:
        if feature.half_life:
            scans.append(decay := DecayedMean(feature.name))
            states |= decay.contribution(
                finite_or_null(feature.value),
                to_micros(df, order_by[0]),
                duration_to_micros(feature.half_life),
            )
            results[feature.name] = decay.mean
        else:
            statistic = frame_statistic(feature.statistic, feature.value)
            scans.append(statistic.scan)
            states |= statistic.of_row
            results[feature.name] = statistic.result
    valid_df = df.filter(all_not_null(partition_by))
    cumulative_df = with_scans(
        valid_df, list(dict.fromkeys(scans)), order_by, partition_by, states
    )
    means = {
        feature.name: snap_to_zero(feature.name)
        for feature in features
        if feature.statistic == "avg"
    }
    return (
        cumulative_df.withColumns(results)
        .withColumns(means)
        .select(cols(distinct_names(*df.columns, *results)))
    )
