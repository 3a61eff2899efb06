"""Features computed by a user-defined function over a DataFrame or over a group's daily means.

For daily means, rows are aggregated to one per group and date before the function is applied, so its
input size is bounded by the number of dates regardless of how many rows a group has.
"""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    pandas_udf,
    row_number,
    size,
    when,
)
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from featureloom.functions.columns import (
    ColumnNames,
    col,
    cols,
    distinct_names,
    finite_or_null,
    names,
    nan_to_null,
)
from featureloom.functions.exact import to_json_value, qualified_name
from featureloom.functions.hidden_inputs import find_hidden_inputs
from featureloom.operators.features import Feature
from featureloom.operators.rolling import Frame, check_window, daily_means, frame_blocks
from featureloom.session import get_shuffle_partitions


@dataclass(frozen=True)
class UserFunction:
    """A function that a registry can identify by its module, name, `version` and `arguments`.

    Increment the version whenever the function, or code that it calls, changes. Every value it depends on must
    be passed as a keyword argument. Lambdas, closures and functions that read module or class state therefore
    raise TypeError, as do arguments that cannot be serialised exactly. `namespace` overrides the module name,
    for a function that has moved or is defined in a notebook.
    """

    function: Callable
    version: int
    arguments: Mapping[str, Any] = field(default_factory=dict)
    namespace: str | None = None

    def __post_init__(self) -> None:
        function = inspect.unwrap(self.function)
        if not inspect.isfunction(function) or function.__name__ == "<lambda>":
            raise TypeError(f"{function!r} has no name of its own; define it with def")
        if hidden_inputs := find_hidden_inputs(function):
            raise TypeError(
                f"{function.__name__} reads {hidden_inputs} from outside; pass them as arguments"
            )
        to_json_value(self.definition)

    @property
    def definition(self) -> dict[str, Any]:
        """The function's name, version and arguments, including defaults. Stable across sessions."""
        function = inspect.unwrap(self.function)
        bound = inspect.signature(function).bind_partial(**self.arguments)
        bound.apply_defaults()
        return {
            "name": qualified_name(function, self.namespace),
            "version": self.version,
            "arguments": bound.arguments,
        }

    def __call__(self, values: Any) -> Any:
        return self.function(values, **self.arguments)


class _FromFunction(Feature):
    """Base class for features computed by any callable. Saving the feature requires a `UserFunction`."""

    output: str
    function: Callable

    @property
    def name(self) -> str:
        return self.output

    @property
    def parameters(self) -> dict[str, Any]:
        is_user_function = isinstance(self.function, UserFunction)
        return super().parameters | {
            "function": self.function.definition if is_user_function else self.function
        }


@dataclass(frozen=True)
class TableFunction(_FromFunction):
    """A feature whose function maps the `by` and `reads` columns to one row per `by` key, with the value column last."""

    output: str
    by: ColumnNames
    reads: ColumnNames
    function: Callable[[DataFrame], DataFrame]

    @property
    def inputs(self) -> tuple[str, ...]:
        return distinct_names(*self.grain, *names(self.reads))

    @property
    def grain(self) -> tuple[str, ...]:
        return names(self.by)

    def calculate(self, df: DataFrame) -> DataFrame:
        result_df = self.function(df)
        return result_df.select(
            *cols(self.grain), col(result_df.columns[-1]).alias(self.name)
        )


@dataclass(frozen=True)
class _DailyFunction(_FromFunction):
    output: str
    group_by: str
    date: str
    value: str
    function: Callable

    @property
    def inputs(self) -> tuple[str, ...]:
        return distinct_names(self.group_by, self.date, self.value)

    @property
    def grain(self) -> tuple[str, ...]:
        return self.group_by, self.date

    def _daily(self, df: DataFrame) -> DataFrame:
        return daily_means(df, self.group_by, self.date, {"_mean": self.value})


@dataclass(frozen=True)
class FrameFunction(_DailyFunction):
    """A feature that applies a function to a group's last `window` daily means.

    `function` maps an array column, oldest mean first, to a number. Write it with Spark's array
    functions, or wrap NumPy code in `on_arrays`. As with `DailyTrend`, the result is null if the frame
    has only one date or contains a day without a finite mean.
    """

    window: int

    def __post_init__(self) -> None:
        check_window(self.window, 2)

    def calculate(self, df: DataFrame) -> DataFrame:
        daily_df = self._daily(df)
        if daily_df.schema[self.date].dataType == DateType():
            daily_df = _repartition_by_series(daily_df, self.group_by)
        blocks = frame_blocks(
            daily_df, [Frame("_mean", self.window)], self.group_by, self.date
        )
        frame = blocks.window.rowsBetween(1 - self.window, 0)
        means = collect_list(finite_or_null("_mean")).over(frame)
        is_valid_frame = (size(means) == count("*").over(frame)) & (size(means) > 1)
        frames_df = blocks.without_copies(
            blocks.rows.withColumn("_frame", when(is_valid_frame, means))
        )
        result = when(
            F.col("_frame").isNotNull(), nan_to_null(self.function(F.col("_frame")))
        )
        return frames_df.select(*cols(self.grain), result.alias(self.name))


@dataclass(frozen=True)
class SeriesFunction(_DailyFunction):
    """A feature that applies a function to a group's full series of daily means; see `apply_per_series`."""

    def calculate(self, df: DataFrame) -> DataFrame:
        result_df = apply_per_series(
            self._daily(df), self.group_by, self.date, "_mean", self.function, self.name
        )
        return result_df.drop("_mean")


def on_arrays(function: Callable[..., float]) -> Callable[..., Column]:
    """Wrap a NumPy function of one frame as a pandas UDF for `FrameFunction`. Frames are sent in Arrow batches."""
    register_library_pickle_by_value()

    def apply_to_column(frames: Column, **arguments: Any) -> Column:
        def apply_to_batch(batch: pd.Series) -> pd.Series:
            return batch.map(partial(function, **arguments), na_action="ignore").astype(
                "float64"
            )

        return pandas_udf(apply_to_batch, DoubleType())(frames)

    apply_to_column.__wrapped__ = function
    return apply_to_column


def apply_per_series(
    daily_df: DataFrame,
    series: str,
    date: str,
    value: str,
    function: Callable[[pd.Series], pd.Series],
    name: str,
) -> DataFrame:
    """Add a column by applying `function` to each full series of a DataFrame with one row per series and date.

    The function receives floats in date order, with NaN for missing values, and must return one result per value.
    """
    if daily_df.schema[date].dataType != DateType():
        raise TypeError(
            f"{date} must be a DATE, so that the calendar bounds the length of a series"
        )
    register_library_pickle_by_value()
    daily_df = daily_df.drop(name)

    def apply_to_complete_series(table: pa.Table) -> list[pa.RecordBatch]:
        offsets = np.flatnonzero(table["_starts"].to_numpy())
        results = [
            function(pd.Series(values))
            for values in np.split(table["_value"].to_numpy().copy(), offsets[1:])
        ]
        result_array = pa.array(np.concatenate(results), pa.float64(), from_pandas=True)
        return (
            table.drop_columns(["_value", "_starts"])
            .append_column(name, result_array)
            .to_batches()
        )

    def apply_to_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Process the series in each batch, buffering the last one because it may continue in the next batch."""
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            if last_offset := np.flatnonzero(table["_starts"].to_numpy())[-1]:
                yield from apply_to_complete_series(table.slice(0, last_offset))
            buffered = table.slice(last_offset).to_batches()
        if buffered:
            yield from apply_to_complete_series(pa.Table.from_batches(buffered))

    is_start = (
        row_number().over(Window.partitionBy(col(series)).orderBy(col(date))) == 1
    )
    flagged_df = _repartition_by_series(daily_df, series).withColumns(
        {"_value": nan_to_null(value), "_starts": is_start}
    )
    schema = StructType([*daily_df.schema, StructField(name, DoubleType())])
    return flagged_df.sortWithinPartitions(cols((series, date))).mapInArrow(
        apply_to_partition, schema
    )


def _repartition_by_series(daily_df: DataFrame, series: str) -> DataFrame:
    """Repartition by series with a fixed count to prevent AQE coalescing: shuffle size is a poor proxy for UDF cost."""
    return daily_df.repartition(
        get_shuffle_partitions(daily_df.sparkSession), col(series)
    )


def register_library_pickle_by_value() -> None:
    """Serialise the library's own functions by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
