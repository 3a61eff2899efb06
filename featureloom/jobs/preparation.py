"""Jobs that unpivot the wide history into the long sales table and validate both."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from featureloom.jobs import inputs
from featureloom.operators.enrich import HistoryEnricher
from featureloom.operators.history import LINE, ROW_POSITION, FirstItems, RowPositions
from featureloom.operators.lookup import rows_with_keys
from featureloom.operators.quality import price_coverage, run_source_checks
from featureloom.operators.reports import current_figures
from featureloom.operators.sampling import weighted_sample
from featureloom.plans.prepare import prepared_table
from featureloom.session import run_concurrently
from featureloom.sources.csv_files import export_csv
from featureloom.sources.retail import SOURCE_TABLES, CsvSources, ParquetSources
from featureloom.sources.tables import read_table, write_table


def prepare_sales_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export history, calendar and prices as CSV files, and build the long Parquet table from those files."""
    output_dir = inputs.resolve_output_dir(spark, output, "prepared")
    exports = [
        partial(
            export_csv, read_table(spark, data_dir, name), f"{output_dir}/csv/{name}"
        )
        for name in SOURCE_TABLES
    ]
    sources = CsvSources(*run_concurrently(spark, exports), multiline=True)
    return prepared_table(spark, sources, output_dir).rows.drop(ROW_POSITION)


def prepare_sales_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day_ratio: float | None = 1 / 50,
    n_items: int | None = 500,
) -> DataFrame:
    """Build a small prepared table for experiments, from the first days and the first items."""
    output_dir = inputs.resolve_output_dir(spark, output, "prepared")
    return prepared_table(
        spark, ParquetSources.in_folder(data_dir), output_dir, day_ratio, n_items
    ).rows.drop(ROW_POSITION)


def validate_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, value and referential integrity violations in history, calendar and prices before downstream use."""
    return run_source_checks(
        *(read_table(spark, data_dir, name) for name in SOURCE_TABLES)
    )


def unpivot_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the history into daily rows, numbered in the order used by unpartitioned rolling features."""
    history = inputs.history(spark, data_dir).select("id")
    return (
        RowPositions(history)
        .to_long(history)
        .select(ROW_POSITION, LINE, "id", "date", "sales")
    )


def first_items_subset(
    spark: SparkSession, data_dir: str, n_items: int = 3
) -> DataFrame:
    """Deterministically select all series of the first `n_items` items in file order."""
    series_df = read_table(spark, data_dir, "sales_wide").select(
        LINE, "id", "item_id", "store_id"
    )
    return FirstItems(series_df, n_items).keep(series_df)


def price_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prepared table's calendar and price join coverage per store and year."""
    return price_coverage(HistoryEnricher(*inputs.sources(spark, data_dir)))


def weighted_series_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Sample series from each store, weighted by revenue, and write their latest reports for experiments."""
    output_dir = inputs.resolve_output_dir(spark, output, "series-sample")
    reports_df = inputs.read_raw_reports(spark, data_dir)
    sample_df = weighted_sample(
        current_figures(reports_df, "store_id", "revenue"),
        "id",
        "revenue",
        "store_id",
        size,
        seed,
    )
    sample_df = write_table(sample_df, f"{output_dir}/series")
    # Shuffle full rows only for the sampled series. Filter by store after applying corrections, which can change it.
    latest_df = current_figures(
        rows_with_keys(reports_df, sample_df, "id"), *reports_df.columns
    ).select(reports_df.columns)
    write_table(
        rows_with_keys(latest_df, sample_df, ("store_id", "id")),
        f"{output_dir}/figures",
    )
    return sample_df
