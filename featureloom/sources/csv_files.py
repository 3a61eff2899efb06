"""Read and write CSV files with headers, resolving columns by name."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id, nullif

from featureloom.functions.columns import col, require_columns
from featureloom.functions.csv_fields import MISSING_TOKENS, missing_to_null
from featureloom.operators.lookup import Lookup
from featureloom.operators.ordering import number_rows
from featureloom.sources.workspace import stage

# Fields use double quotes, embedded quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_READ_ORDER_COLUMNS = ("_file", "_split_start", "_read_order")


def export_csv(rows: DataFrame, path: str) -> str:
    """Export a stored table to a new directory as CSV with headers, in enough files to read on all cores."""
    rows_per_file = max(
        ceil(rows.count() / rows.sparkSession.sparkContext.defaultParallelism), 1
    )
    rows.write.options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)
    return path


def read_text_columns(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read all CSV columns as strings, taking column names from the header.

    The job fails on a malformed line or a header that differs from the first file's. Files are split
    across tasks unless `multiline` is set to allow line breaks in quoted fields.
    """
    return spark.read.options(
        **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST", multiLine=multiline
    ).csv(path)


def cast_columns(
    df: DataFrame,
    types: Mapping[str, str],
    source_name: str,
    null_tokens: Collection[str] = MISSING_TOKENS,
) -> DataFrame:
    """Replace `null_tokens` with null in all string columns and cast the required columns to their `types`."""
    require_columns(df.columns, types, source_name)
    fields = {
        name: missing_to_null(col(name), null_tokens)
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    return df.withColumns(
        {name: field.cast(types.get(name, "string")) for name, field in fields.items()}
    )


def infer_numeric_types(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Cast each given string column to BIGINT or DOUBLE if it has non-null values and all of them can be cast."""
    if not columns:
        return rows
    candidates = [(name, dtype) for dtype in ("double", "bigint") for name in columns]
    cast_checks = [
        (count(col(name).try_cast(dtype)) == nullif(count(col(name)), lit(0)))
        for name, dtype in candidates
    ]
    results = rows.agg(*cast_checks).first()
    return rows.withColumns(
        {
            name: col(name).cast(dtype)
            for (name, dtype), can_cast in zip(candidates, results)
            if can_cast
        }
    )


def with_read_order(scan_df: DataFrame) -> DataFrame:
    """Add the file path, split offset and read order to a file scan, for use by `number_by_read_order`."""
    order_exprs = (
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    )
    return scan_df.withColumns(dict(zip(_READ_ORDER_COLUMNS, order_exprs)))


def number_by_read_order(rows: DataFrame, output_column: str) -> DataFrame:
    """Assign zero-based row numbers by file name and position in the file, regardless of input splits.

    The rows are staged once, and only the read-order columns are sorted.
    """
    staged_df = stage(rows, "csv-rows")
    row_numbers_df = number_rows(
        staged_df.select(*_READ_ORDER_COLUMNS), _READ_ORDER_COLUMNS, output_column
    ).rows.select("_read_order", output_column)
    return (
        Lookup.of(row_numbers_df, "_read_order", row_level=True)
        .attach(staged_df)
        .drop(*_READ_ORDER_COLUMNS)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw files into the `line_id`, `file_name` and `line` columns that the delivery parsers expect."""
    lines_df = with_read_order(spark.read.text(path)).withColumn(
        "file_name", F.col("_file")
    )
    return number_by_read_order(lines_df, "line_id").select(
        "line_id", "file_name", F.col("value").alias("line")
    )
