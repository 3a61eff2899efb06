"""Helpers for column name quoting, missing numeric values and schema validation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, nanvl, transform, when

ColumnNames = str | Iterable[str]

ZERO_TOLERANCE = 1e-9


def names(columns: ColumnNames) -> tuple[str, ...]:
    """Normalize one or more column names to a tuple."""
    return (columns,) if isinstance(columns, str) else tuple(columns)


def distinct_names(*columns: str) -> tuple[str, ...]:
    """Deduplicate column names, preserving order."""
    return tuple(dict.fromkeys(columns))


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def col(column: str | Column) -> Column:
    """Reference a column by its literal name. A Column is returned unchanged."""
    return F.col(quote(column)) if isinstance(column, str) else column


def cols(columns: ColumnNames) -> list[Column]:
    """Reference columns by their literal names."""
    return [col(name) for name in names(columns)]


def all_not_null(columns: ColumnNames) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(and_, (column.isNotNull() for column in cols(columns)), lit(True))


def nan_to_null(column: str | Column) -> Column:
    """Cast to double and replace NaN with null, because Spark aggregates skip only nulls."""
    return nanvl(col(column).cast("double"), lit(None))


def finite_or_null(column: str | Column) -> Column:
    """Cast to double and replace NaN and infinite values with null."""
    value = col(column).cast("double")
    return when(F.abs(value) < float("inf"), value)


def snap_to_zero(column: str | Column, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Replace values within `tolerance` of zero with 0 to remove floating-point noise."""
    return when(F.abs(col(column)) <= tolerance, 0.0).otherwise(col(column))


def total(column: str | Column) -> Column:
    """Sum a column, returning 0 when it has no non-null values."""
    return coalesce(F.sum(col(column)), lit(0))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. Spark re-evaluates array functions at every reference."""
    return transform(array(value), func)[0]


def require_columns(
    available: Iterable[str], required: ColumnNames, table_label: str
) -> None:
    """Raise ValueError if any required column is missing."""
    missing = sorted(set(names(required)) - set(available))
    if missing:
        raise ValueError(f"{table_label} lacks the required columns {missing}")


def require_types(df: DataFrame, types: Mapping[str, str], table_label: str) -> None:
    """Validate the schema, raising ValueError for missing columns and TypeError for mismatched SQL types."""
    actual = dict(df.dtypes)
    require_columns(actual, types, table_label)
    mismatches = [
        f"{name} is {actual[name]}, not {expected}"
        for name, expected in types.items()
        if actual[name] != expected
    ]
    if mismatches:
        raise TypeError(f"in {table_label}, " + "; ".join(mismatches))
