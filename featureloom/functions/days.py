"""Helpers for day columns in wide sales tables, where `d_1` is the first day of history and `d_2` the second."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_add, lit

# The date of d_1, and the column name pattern that captures the day number.
FIRST_DAY = date(2011, 1, 29)
DAY_COLUMN_PATTERN = r"d_([0-9]{1,5})"


def day_columns(columns: Iterable[str]) -> dict[int, str]:
    """Return a mapping from day number to column name, sorted by day."""
    columns_by_day: dict[int, str] = {}
    for name in columns:
        if match := re.fullmatch(DAY_COLUMN_PATTERN, name):
            day = int(match[1])
            if columns_by_day.setdefault(day, name) != name:
                raise ValueError(f"{columns_by_day[day]} and {name} name the same day")
    return dict(sorted(columns_by_day.items()))


def take_first_fraction(days: Iterable[int], ratio: float | None) -> list[int]:
    """Return the leading fraction of `days`, rounding the count down, or all days if `ratio` is None."""
    days = list(days)
    if ratio is None:
        return days
    if not ratio >= 0:
        raise ValueError(f"the day ratio must not be negative, got {ratio}")
    return days[: int(len(days) * min(ratio, 1))]


def date_of_day(day: Column, first_day: date = FIRST_DAY) -> Column:
    """Convert a 1-based day number to a date."""
    return date_add(lit(first_day), day - 1)
