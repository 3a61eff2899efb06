"""Features: named columns derived from a table, which a registry can save and reload.

All three built-in features include the current row or date, and the group average uses the whole
table. To avoid target leakage when predicting their input column, use the variants in `featureloom.operators.lagged`.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass
from functools import partial
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg
from pyspark.sql.types import DataType, IntegralType

from featureloom.functions.columns import (
    ColumnNames,
    all_not_null,
    cols,
    distinct_names,
    names,
    nan_to_null,
)
from featureloom.functions.exact import to_json_value, qualified_name
from featureloom.operators.lookup import Lookup
from featureloom.operators.rolling import (
    Frame,
    check_window,
    daily_means,
    with_mean_across_lines,
    with_rolling_means,
    with_trends,
)
from featureloom.session import run_concurrently

_NON_PARAMETER_METADATA = {"parameter": False}

# Maximum cells per frame when averaging across packed lines, since each task holds a full frame in memory.
MAX_FRAME_CELLS = 5_000_000


class Feature(ABC):
    """Base class for features. Subclass it, preferably as a frozen dataclass, to define your own.

    A feature is calculated as a table of its `grain` columns and its value, and joined to the data
    on the grain. Only that table is saved, so a store-level feature takes one row per store.
    Instances are callable: `df.transform(feature)` adds the column without a registry.
    """

    kind: ClassVar[str] = "custom"
    version: ClassVar[int] = 1
    """Increment this when the calculation changes, to invalidate previously saved results."""
    row_level: ClassVar[bool] = False
    """Whether the grain uniquely identifies each input row."""

    @property
    @abstractmethod
    def name(self) -> str:
        """The output column name. An existing column with this name is replaced."""

    @property
    @abstractmethod
    def inputs(self) -> tuple[str, ...]:
        """All input columns, including the grain. Only these are passed to the calculation."""

    @property
    @abstractmethod
    def grain(self) -> tuple[str, ...]:
        """The key columns that determine the feature's value."""

    @abstractmethod
    def calculate(self, df: DataFrame) -> DataFrame:
        """Return the grain columns and the feature column, with at most one row per grain key."""

    @property
    def parameters(self) -> dict[str, Any]:
        """The settings that distinguish instances of this class: dataclass fields, or else instance attributes."""
        if not is_dataclass(self):
            return dict(vars(self))
        return {
            f.name: getattr(self, f.name)
            for f in fields(self)
            if f.metadata != _NON_PARAMETER_METADATA
        }

    @property
    def definition(self) -> dict[str, Any]:
        """A description of the calculation, independent of the input data."""
        definition = {
            "name": self.name,
            "kind": self.kind,
            "version": self.version,
            "parameters": self.parameters,
        }
        # Built-in class names are unique, so omit the module to keep definitions stable when a class moves.
        is_built_in = type(self).__module__.startswith(f"{__package__}.")
        return definition | {
            "class": (
                type(self).__qualname__ if is_built_in else qualified_name(type(self))
            )
        }

    def identifier(self, fingerprints: Mapping[str, str], **row_metadata: Any) -> str:
        """Return a JSON identifier for this feature on a dataset: its definition and each input's fingerprint.

        Raises TypeError for a parameter that cannot be serialised exactly.
        """
        inputs = [
            {"name": name, "fingerprint": fingerprints[name]} for name in self.inputs
        ]
        return json.dumps(
            to_json_value({**self.definition, "inputs": inputs, **row_metadata}),
            sort_keys=True,
        )

    @property
    def family(self) -> Hashable | None:
        """Grouping key: features of the same class and family are passed to `calculate_together` and saved as one table."""
        return None

    @classmethod
    def calculate_together(cls, df: DataFrame, features: Sequence[Self]) -> DataFrame:
        """Calculate features of the same family as a single DataFrame."""
        (feature,) = features
        return feature.calculate(df)

    def __call__(self, df: DataFrame) -> DataFrame:
        return add_features(df, [self])


def add_features(
    df: DataFrame, features: Sequence[Feature], to: DataFrame | None = None
) -> DataFrame:
    """Calculate features from `df` concurrently, without a registry. No feature may depend on another's output.

    Results are joined to `df` or, if given, to `to`, which must have their grain columns (e.g. rows to score).
    Consecutive features of the same family share one pass and one join.
    """

    def build_lookup(family: list[Feature]) -> Lookup:
        first = family[0]
        inputs = distinct_names(
            *(name for feature in family for name in feature.inputs)
        )
        feature_df = first.calculate_together(df.select(cols(inputs)), family)
        output_columns = (*first.grain, *(feature.name for feature in family))
        return Lookup.of(
            feature_df.select(cols(output_columns)), first.grain, first.row_level
        )

    result_df = df if to is None else to
    for lookup in run_concurrently(
        df.sparkSession,
        [partial(build_lookup, family) for family in _group_by_family(features)],
    ):
        result_df = lookup.attach(result_df)
    return result_df


def _group_by_family(features: Sequence[Feature]) -> list[list[Feature]]:
    def can_share_pass(left: Feature, right: Feature) -> bool:
        is_same_family = (
            type(left) is type(right)
            and left.family is not None
            and left.family == right.family
        )
        return is_same_family and left.name != right.name

    families: list[list[Feature]] = []
    for feature in features:
        if families and all(can_share_pass(feature, other) for other in families[-1]):
            families[-1].append(feature)
        else:
            families.append([feature])
    return families


class SharedPassFeature(Feature):
    """A feature that shares its scan and shuffle with all features of the same class and grain."""

    @property
    def family(self) -> Hashable:
        return self.grain

    @classmethod
    @abstractmethod
    def calculate_together(cls, df: DataFrame, features: Sequence[Self]) -> DataFrame:
        """Return the grain columns and one column per feature."""

    def calculate(self, df: DataFrame) -> DataFrame:
        return self.calculate_together(df, [self])


@dataclass(frozen=True)
class BuiltInFeature(SharedPassFeature):
    """Base class for built-in features. Set `output` to override the default column name and avoid collisions."""

    output: str | None = field(
        default=None, kw_only=True, metadata=_NON_PARAMETER_METADATA
    )


@dataclass(frozen=True)
class RollingAverage(BuiltInFeature):
    """The mean of a column over the current row and the `window - 1` preceding rows.

    Rows are ordered by `order_by`, globally or within each `partition_by` group.
    The mean is null unless the frame is full and all its values are finite.
    """

    value: str
    window: int
    order_by: ColumnNames
    partition_by: ColumnNames = ()

    kind = "rolling_avg"
    row_level = True

    def __post_init__(self) -> None:
        check_window(self.window, 1)
        object.__setattr__(self, "order_by", names(self.order_by))
        object.__setattr__(self, "partition_by", names(self.partition_by))
        if not self.order_by:
            raise ValueError("a rolling average needs columns to order by")

    @property
    def name(self) -> str:
        return self.output or f"rolling_avg_w{self.window}_{self.value}"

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
        return cls.add_all(df, features, keep_strays=False).select(cols(output_columns))

    @staticmethod
    def add_all(
        df: DataFrame,
        features: Sequence[RollingAverage],
        keep_strays: bool = True,
        is_stored: bool = False,
    ) -> DataFrame:
        """Add rolling averages with the same ordering and partitioning in one pass, without a join."""
        ((partition_by, order_by),) = {feature.family for feature in features}
        frames = {
            feature.name: Frame(feature.value, feature.window) for feature in features
        }
        return with_rolling_means(
            df, frames, order_by, partition_by, keep_strays, is_stored
        )

    def fits_lines(self, cell_type: DataType, n_days: int) -> bool:
        """Return whether `add_to_lines` supports this cell type and line length. Otherwise, use long format."""
        is_integral = isinstance(cell_type, IntegralType)
        return (
            is_integral
            and not self.partition_by
            and 0 < n_days * self.window <= MAX_FRAME_CELLS
        )

    def add_to_lines(
        self, lines_df: DataFrame, cells: str, rank: str, n_lines: int, n_days: int
    ) -> DataFrame:
        """Add the average to packed lines as an array column, assuming `order_by` sorts by day, then by line `rank`."""
        return with_mean_across_lines(
            lines_df, self.name, Frame(cells, self.window), rank, n_lines, n_days
        )

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.add_all(df, [self])


@dataclass(frozen=True)
class GroupAverage(BuiltInFeature):
    """The mean of a column per group, ignoring null and NaN values. Rows with a null group key are excluded."""

    group_by: str
    value: str

    kind = "group_avg"

    @property
    def name(self) -> str:
        return self.output or f"group_avg_{self.group_by}_{self.value}"

    @property
    def inputs(self) -> tuple[str, ...]:
        return distinct_names(self.group_by, self.value)

    @property
    def grain(self) -> tuple[str, ...]:
        return (self.group_by,)

    @classmethod
    def calculate_together(cls, df: DataFrame, features: Sequence[Self]) -> DataFrame:
        grain = features[0].grain
        means = [
            nan_to_null(avg(nan_to_null(feature.value))).alias(feature.name)
            for feature in features
        ]
        return df.filter(all_not_null(grain)).groupBy(cols(grain)).agg(*means)


@dataclass(frozen=True)
class DailyTrend(BuiltInFeature):
    """The least-squares slope of a group's daily means over its last `window` observed dates.

    Gaps between dates are ignored. The slope is null on a group's first date and wherever the frame
    contains a day without a finite mean. Dates are grouped by exact value, so truncate timestamps first.
    """

    group_by: str
    date: str
    value: str
    window: int

    kind = "daily_trend"

    def __post_init__(self) -> None:
        check_window(self.window, 2)

    @property
    def name(self) -> str:
        return (
            self.output
            or f"daily_rolling_w{self.window}_trend_grouped_{self.group_by}_{self.date}_{self.value}"
        )

    @property
    def inputs(self) -> tuple[str, ...]:
        return distinct_names(self.group_by, self.date, self.value)

    @property
    def grain(self) -> tuple[str, ...]:
        return self.group_by, self.date

    @classmethod
    def calculate_together(cls, df: DataFrame, features: Sequence[Self]) -> DataFrame:
        group_by, date = features[0].grain
        daily_df = daily_means(
            df,
            group_by,
            date,
            {f"_mean_{feature.value}": feature.value for feature in features},
        )
        frames = {
            feature.name: Frame(f"_mean_{feature.value}", feature.window)
            for feature in features
        }
        return with_trends(daily_df, frames, group_by, date).select(
            cols((group_by, date, *frames))
        )
