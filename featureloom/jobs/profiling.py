"""Profiling jobs that compute fingerprints and sketches of the sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from featureloom.jobs import inputs
from featureloom.operators import fingerprints, set_sketches, sketches
from featureloom.operators.drift import compute_drift
from featureloom.operators.features import RollingAverage
from featureloom.operators.history import CELLS, deduplicate_series
from featureloom.operators.line_frames import with_line_means
from featureloom.operators.reports import changed_store_days, current_figures
from featureloom.sources.tables import write_table


def fingerprint_prepared_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fingerprint the four feature input columns of the long-format history by type and save their value counts."""
    long_df = (
        inputs.history(spark, data_dir)
        .select("item_id", "store_id")
        .spread()
        .stored()
        .unpacked()
    )
    return fingerprints.profile(
        long_df, ("sales", "date", "item_id", "store_id"), output
    ).summary


def fingerprint_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the integer, floating-point and boolean report columns."""
    raw_reports = inputs.read_raw_reports(spark, data_dir)
    return fingerprints.numeric_statistics(
        raw_reports, ("sales", "revenue", "on_promo")
    ).drop("n_null")


def fingerprint_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full value counts for the string report columns."""
    return fingerprints.value_counts(
        inputs.read_raw_reports(spark, data_dir), ("id", "item_id", "store_id", "note")
    )


def fingerprint_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full value counts for the date and timestamp report columns, with values formatted as strings."""
    return fingerprints.value_counts(
        inputs.read_raw_reports(spark, data_dir), ("date", "received_at")
    )


def fingerprint_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile every report column, including full value counts, as JSON documents for manual comparison."""
    raw_reports = inputs.read_raw_reports(spark, data_dir)
    return fingerprints.profile(raw_reports, raw_reports.columns, output).documents()


def fingerprint_day_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each day column of the history to detect outages and modified days."""
    history = inputs.history(spark, data_dir)
    return fingerprints.element_statistics(
        history.lines, CELLS, [f"d_{day}" for day in history.days]
    )


def fingerprint_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative statistics for the sales column as of the end of each arrival day."""
    raw_reports = inputs.read_raw_reports(spark, data_dir)
    arrival_day = col("received_at").cast("date")
    return fingerprints.running_statistics(
        raw_reports, "sales", arrival_day, "arrival_day"
    ).drop("column_name")


def changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which (store, date) partitions changed since the snapshot; only their features need recomputing."""
    return changed_store_days(
        inputs.read_raw_reports(spark, data_dir), inputs.SNAPSHOT_TIME
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinalities to identify where full value counts would be too large."""
    columns = ("report_id", "id", "item_id", "store_id", "date", "note", "received_at")
    return sketches.approx_distinct(inputs.read_raw_reports(spark, data_dir), columns)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 1% per string column, as a compact alternative to full value counts."""
    return sketches.frequent_values(
        inputs.read_raw_reports(spark, data_dir), ("item_id", "store_id", "note")
    )


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per store to reveal distribution shifts that the mean and standard deviation miss."""
    prices = inputs.prices(spark, data_dir).distinct()
    quantiles = sketches.approx_quantiles(
        prices, "sell_price", "store_id", (1, 25, 50, 75, 99)
    )
    return quantiles.withColumnRenamed("approx_value", "approx_price")


def approx_assortment_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate from stored sketches how many items were kept, dropped and added between years, per store and overall."""
    history = inputs.history(spark, data_dir)
    path = f"{inputs.resolve_output_dir(spark, output, 'assortments')}/sketches"
    sketch_df = write_table(set_sketches.build_assortment_sketches(history), path)
    years = sorted({history.date_of(day).year for day in history.days})
    store_df = set_sketches.estimate_period_overlaps(
        sketch_df.filter("store_id IS NOT NULL"), "year", years, "store_id"
    )
    chain_df = set_sketches.estimate_period_overlaps(
        sketch_df, "year", years
    ).withColumn("level", lit("chain"))
    return store_df.select(lit("store").alias("level"), "*").unionByName(
        chain_df, allowMissingColumns=True
    )


def feature_drift_report(
    spark: SparkSession, data_dir: str, window: int = 28
) -> DataFrame:
    """Measure drift in sales and their rolling average against the historical baseline, per store and month."""
    rolling_avg = RollingAverage("sales", window, order_by="date", partition_by="id")
    series = deduplicate_series(
        inputs.history(spark, data_dir).select("id", "store_id")
    )
    current_df = rolling_avg(
        current_figures(inputs.read_raw_reports(spark, data_dir), "store_id", "sales")
    )
    monthly_df = current_df.withColumn("month_start", trunc("date", "month"))
    baseline = with_line_means(series, {rolling_avg.name: window})
    return compute_drift(
        baseline, monthly_df, ("sales", rolling_avg.name), "store_id", "month_start"
    )
