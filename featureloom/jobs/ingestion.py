"""Jobs that ingest raw files and daily reports into persisted tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, lit

from featureloom.jobs import inputs
from featureloom.operators import upsert
from featureloom.operators.enrich import PRICE_KEY
from featureloom.operators.history import (
    CELLS,
    ID_COLUMNS,
    LINE,
    History,
    deduplicate_series,
)
from featureloom.operators.keys import last_per_key, repartition_by_key
from featureloom.operators.reports import RECORD_KEY, REPORT_ID, current_figures
from featureloom.operators.widening import merge_figures, to_wide
from featureloom.sources.deliveries import OK, parse_prices, parse_sales
from featureloom.sources.tables import read_table, write_table
from featureloom.sources.versioned import VersionedTable, partition_by_period
from featureloom.sources.workspace import stage

# `wm_yr_wk div 100` is the year. Years map to this many partitions, whichever week codes the input contains.
PRICE_PARTS = 32


def ingest_price_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw price files into a typed table, quarantine invalid lines, and return each line with its status."""
    parsed = parse_prices(read_table(spark, data_dir, "price_csv_lines"))
    stored = parsed.write(inputs.resolve_output_dir(spark, output, "price-files"))
    valid_df = stored.rows.select(
        "line_id", lit(OK).alias("status"), *stored.rows.columns[1:]
    )
    return valid_df.unionByName(
        stored.rejected.selectExpr("line_id", "reason AS status"),
        allowMissingColumns=True,
    )


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw wide sales files with differing headers into one long table, and quarantine invalid lines."""
    parsed = parse_sales(read_table(spark, data_dir, "sales_csv_lines"))
    return parsed.write(inputs.resolve_output_dir(spark, output, "sales-files")).rows


def upsert_daily_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected reports into the long-format history, running the initial load if needed."""
    table = VersionedTable(
        spark,
        inputs.resolve_output_dir(spark, output, "sales"),
        partition_by_period("date", "month"),
    )
    if not table.version:
        long_df = deduplicate_series(
            inputs.history(spark, data_dir).select("id")
        ).to_long_by_date()
        upsert.load(
            table,
            long_df.select(
                *RECORD_KEY, "sales", lit(None).cast("long").alias(REPORT_ID)
            ),
        )
    updates_df = current_figures(
        inputs.read_raw_reports(spark, data_dir), "sales"
    ).select(*RECORD_KEY, "sales", REPORT_ID)
    return upsert.upsert(table, updates_df, RECORD_KEY)


def republish_wide_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the latest reported sales into the history and republish it as a source table with one column per day."""
    output_dir = inputs.resolve_output_dir(spark, output, "wide-history")
    history = inputs.history(spark, data_dir).select(*ID_COLUMNS)
    reports_df = inputs.read_raw_reports(spark, data_dir)
    write_table(
        reports_df.filter(col("date") < lit(history.first_day)),
        f"{output_dir}/before_first_day",
    )
    merged = merge_figures(
        history, stage(current_figures(reports_df, *ID_COLUMNS, "sales"), "figures")
    )
    published = History.from_wide(
        write_table(to_wide(merged).drop(LINE), f"{output_dir}/sales_wide")
    )
    sales_csv = array_join(col(CELLS).cast("array<string>"), ",", null_replacement="")
    return published.lines.select(
        *ID_COLUMNS,
        lit(len(published.days)).alias("n_days"),
        sales_csv.alias("day_cells"),
    )


def upsert_weekly_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert raw price files into the weekly price table, keeping the last valid line per key."""
    output_dir = inputs.resolve_output_dir(spark, output, "prices")
    table = VersionedTable(
        spark, output_dir, expr(f"pmod(wm_yr_wk div 100, {PRICE_PARTS})")
    )
    if not table.version:
        upsert.load(
            table,
            repartition_by_key(inputs.prices(spark, data_dir), PRICE_KEY).distinct(),
        )
    parsed = parse_prices(read_table(spark, data_dir, "price_csv_lines"))
    write_table(parsed.rejected, f"{output_dir}/quarantine/{uuid.uuid4().hex}")
    merged_df = upsert.upsert(
        table,
        last_per_key(parsed.rows, PRICE_KEY, "line_id").drop("line_id"),
        PRICE_KEY,
    )
    return merged_df.select(
        "store_id", "item_id", "wm_yr_wk", "sell_price", upsert.ACTION_COLUMN
    )
