"""Line-by-line parsers for raw CSV deliveries in which each file has its own header.

The input columns are `line_id`, `file_name` and `line`. The line with a file's lowest `line_id` is its
header. Each header is reduced to a small layout record and joined to the lines, so even a very large
file never has to be processed by a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    get,
    inline,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    regexp_extract,
    struct,
    transform,
    when,
)

from featureloom.functions import csv_fields
from featureloom.functions.columns import all_not_null
from featureloom.functions.csv_fields import (
    matches_pattern,
    split_fields,
    missing_to_null,
)
from featureloom.functions.days import DAY_COLUMN_PATTERN, date_of_day
from featureloom.operators.lookup import lookup_join
from featureloom.session import run_concurrently
from featureloom.sources.retail import PRICE_TYPES
from featureloom.sources.tables import write_table
from featureloom.sources.workspace import checkpoint

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
MISSING_KEY = "missing_key"

_PRICE_KEY = ("store_id", "item_id", "wm_yr_wk")
_SALES_ID_COLUMNS = ("id", "item_id", "store_id")
_RAW_LINE_COLUMNS = ("line_id", "file_name", "line")


@dataclass(frozen=True)
class ParsedDelivery:
    """Parse result holding typed `rows` from valid lines and `rejected` lines with their `reason`."""

    rows: DataFrame
    rejected: DataFrame

    def write(self, folder: str) -> ParsedDelivery:
        """Write the `rows` and `quarantine` tables under `folder`, then read both back."""
        writes = [
            lambda: write_table(self.rows, f"{folder}/rows"),
            lambda: write_table(self.rejected, f"{folder}/quarantine"),
        ]
        return ParsedDelivery(*run_concurrently(self.rows.sparkSession, writes))


def parse_prices(lines_df: DataFrame) -> ParsedDelivery:
    """Parse weekly price files. Store, item and week are required; price is nullable."""
    fields_df = _extract_fields(lines_df, tuple(PRICE_TYPES))
    has_invalid_value = ~matches_pattern(
        col("wm_yr_wk"), csv_fields.UNSIGNED_INTEGER
    ) | ~matches_pattern(col("sell_price"), csv_fields.DECIMAL_NUMBER)
    valid_df, rejected_df = _split_valid_and_rejected(
        fields_df, has_invalid_value, _PRICE_KEY, tuple(PRICE_TYPES)
    )
    return ParsedDelivery(
        valid_df.select(
            "line_id", *(col(name).cast(dtype) for name, dtype in PRICE_TYPES.items())
        ),
        rejected_df,
    )


def parse_sales(lines_df: DataFrame) -> ParsedDelivery:
    """Parse wide sales files and unpivot to one row per line and day. Any invalid cell rejects the whole line."""
    fields_df = _extract_fields(
        lines_df, _SALES_ID_COLUMNS, days=_day_numbers_by_position
    ).withColumn(
        "cells",
        transform(
            map_keys("days"), lambda position: missing_to_null(get("fields", position))
        ),
    )
    has_invalid_value = exists(
        "cells", lambda cell: ~matches_pattern(cell, csv_fields.SIGNED_INTEGER)
    )
    valid_df, rejected_df = _split_valid_and_rejected(
        fields_df, has_invalid_value, ("id",), (*_SALES_ID_COLUMNS, "days", "cells")
    )
    unpivoted_df = valid_df.select(
        "*", inline(arrays_zip(map_values("days"), "cells")).alias("day", "cell")
    )
    daily_columns = (
        date_of_day(col("day")).alias("date"),
        col("cell").cast("bigint").alias("sales"),
    )
    return ParsedDelivery(
        unpivoted_df.select("line_id", *_SALES_ID_COLUMNS, *daily_columns), rejected_df
    )


def _extract_fields(
    lines_df: DataFrame,
    columns: tuple[str, ...],
    **header_extractors: Callable[[Column], Column],
) -> DataFrame:
    """Return the non-empty lines after each header, with `fields`, `well_shaped` and `columns` as strings."""
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min(struct("line_id", "line")).alias("first")
    )
    header = col("header")
    layouts_df = first_lines_df.withColumn(
        "header", split_fields(col("first.line"))
    ).select(
        "file_name",
        col("first.line_id").alias("header_id"),
        array_size(header).alias("n_fields"),
        *(
            (array_position(header, name) - 1).cast("int").alias(f"{name}_at")
            for name in columns
        ),
        *(
            extractor(header).alias(name)
            for name, extractor in header_extractors.items()
        ),
    )
    records_df = lookup_join(
        lines_df.filter("line != ''"), layouts_df, "file_name"
    ).filter("line_id > header_id")
    field_exprs = {
        name: missing_to_null(get("fields", col(f"{name}_at"))) for name in columns
    }
    field_count_matches = coalesce(array_size("fields") == col("n_fields"), lit(False))
    return records_df.withColumn("fields", split_fields(col("line"))).withColumns(
        {**field_exprs, "well_shaped": field_count_matches}
    )


def _day_numbers_by_position(header: Column) -> Column:
    """Map each day column's position to its day number, using the first occurrence of a duplicate name."""

    def make_map_entry(name: Column) -> Column:
        position = (array_position(header, name) - 1).cast("int")
        return struct(position, regexp_extract(name, DAY_COLUMN_PATTERN, 1).cast("int"))

    day_columns = array_distinct(
        F.filter(header, lambda name: matches_pattern(name, DAY_COLUMN_PATTERN))
    )
    return map_from_entries(transform(day_columns, make_map_entry))


def _split_valid_and_rejected(
    fields_df: DataFrame, has_invalid_value: Column, key_columns: tuple, kept: tuple
) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid and rejected DataFrames, checkpointing so that each line is parsed only once."""
    status = (
        when(~col("well_shaped"), BAD_SHAPE)
        .when(has_invalid_value, BAD_VALUE)
        .when(~all_not_null(key_columns), MISSING_KEY)
    )
    classified_df = checkpoint(
        fields_df.select(
            *_RAW_LINE_COLUMNS, status.otherwise(OK).alias("reason"), *kept
        )
    )
    return classified_df.filter(col("reason") == OK), classified_df.filter(
        col("reason") != OK
    ).select(*_RAW_LINE_COLUMNS, "reason")
