"""Represent times and durations as integer microseconds for exact, time-zone-independent arithmetic."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from featureloom.functions.columns import col

# An integer with a unit suffix, such as "28d" or "30min", or a timedelta.
Duration = str | timedelta

MICROS_PER_SECOND = 10**6
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_UNIT = {
    "d": MICROS_PER_DAY,
    "h": 3600 * MICROS_PER_SECOND,
    "min": 60 * MICROS_PER_SECOND,
    "s": MICROS_PER_SECOND,
    "ms": 1000,
    "us": 1,
}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def duration_to_micros(duration: Duration, may_be_zero: bool = False) -> int:
    """Convert a duration to microseconds. Raise ValueError if it is negative, or zero without `may_be_zero`."""
    if isinstance(duration, timedelta):
        micros = duration // timedelta(microseconds=1)
    elif isinstance(duration, str) and (
        match := re.fullmatch(rf"(-?[0-9]+)({'|'.join(MICROS_PER_UNIT)})", duration)
    ):
        micros = int(match[1]) * MICROS_PER_UNIT[match[2]]
    else:
        raise ValueError(
            f"expected a timedelta, or a number with one of the units {list(MICROS_PER_UNIT)}, got {duration!r}"
        )
    if micros < (0 if may_be_zero else 1):
        raise ValueError(f"the duration must be positive, got {duration!r}")
    return micros


def format_duration(duration: Duration) -> str:
    """Format a positive duration for use in column names.

    Strings are returned unchanged. A timedelta uses the largest unit that divides it evenly.
    """
    micros = duration_to_micros(duration)
    if isinstance(duration, str):
        return duration
    return next(
        f"{micros // factor}{unit}"
        for unit, factor in MICROS_PER_UNIT.items()
        if micros % factor == 0
    )


def to_micros(df: DataFrame, time_column: str) -> Column:
    """Convert a date or timestamp column to microseconds since the Unix epoch. Dates are treated as midnight."""
    data_type = df.schema[time_column].dataType
    if isinstance(data_type, DateType):
        return unix_date(col(time_column)).cast("long") * MICROS_PER_DAY
    if isinstance(data_type, TimestampType):
        return unix_micros(col(time_column))
    if isinstance(data_type, TimestampNTZType):
        return call_function("div", col(time_column) - expr(_EPOCH), expr(_MICROSECOND))
    raise TypeError(
        f"{time_column} is {data_type.simpleString()}, not a date or timestamp"
    )


def from_micros(value: Column, data_type: DataType) -> Column:
    """Convert epoch microseconds to the given date or timestamp type. Inverse of `to_micros`."""
    if isinstance(data_type, DateType):
        return date_from_unix_date(floor_div(value, MICROS_PER_DAY).cast("int"))
    if isinstance(data_type, TimestampType):
        return timestamp_micros(value)
    return expr(_EPOCH) + expr(_MICROSECOND) * value


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
