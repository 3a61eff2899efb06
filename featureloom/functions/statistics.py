"""Summary statistics for numeric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, stddev_samp

from featureloom.functions.columns import nan_to_null

# Statistics reported for a numeric column, and the number of decimal places they are rounded to.
STATISTICS = ("mean", "max", "min", "std")
DECIMALS = 9


def format_statistics(
    mean: Column, maximum: Column, minimum: Column, std: Column
) -> list[Column]:
    """Alias the four statistics, round them to nine decimal places and replace NaN with null."""
    values = (mean, maximum, minimum, std)
    return [
        bround(nan_to_null(value), DECIMALS).alias(name)
        for name, value in zip(STATISTICS, values)
    ]


def summary_aggregates(column: str | Column) -> list[Column]:
    """Build aggregates for mean, maximum, minimum and sample standard deviation, ignoring null and NaN."""
    value = nan_to_null(column)
    return format_statistics(avg(value), F.max(value), F.min(value), stddev_samp(value))
