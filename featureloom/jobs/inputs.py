"""Input readers and output directory resolution shared by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from featureloom.operators.history import History
from featureloom.operators.keys import buckets_for
from featureloom.operators.reports import REPORT_ID, deduplicate_reports
from featureloom.sources.tables import StoredTable, read_table
from featureloom.sources.workspace import is_local, make_unique_path, store

OUTPUT_DIR_CONF_KEY = "spark.featureloom.output.dir"

# As-of timestamp of the older snapshot in jobs that compare two snapshots.
SNAPSHOT_TIME = datetime(2016, 11, 1)


def history(
    spark: SparkSession, data_dir: str, days: Iterable[int] | None = None
) -> History:
    """Read the wide sales history, optionally limited to `days`."""
    return History.from_wide(read_table(spark, data_dir, "sales_wide"), days)


def read_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily reports, including duplicates."""
    return read_table(spark, data_dir, "daily_sales")


def stage_deduplicated_reports(
    spark: SparkSession, data_dir: str, *columns: str, in_buckets: bool = False
) -> StoredTable:
    """Deduplicate the daily reports and stage `report_id` and `columns` for jobs that read them repeatedly.

    With `in_buckets`, the table is bucketed by `report_id` so that repeated feature joins do not shuffle it.
    """
    raw_df = read_raw_reports(spark, data_dir)
    buckets = buckets_for(raw_df, REPORT_ID) if in_buckets else None
    return store(deduplicate_reports(raw_df, *columns), "reports", buckets)


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retail calendar."""
    return read_table(spark, data_dir, "retail_calendar")


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weekly prices, including duplicates."""
    return read_table(spark, data_dir, "sell_prices")


def sources(spark: SparkSession, data_dir: str) -> tuple[History, DataFrame, DataFrame]:
    """Read the sales history, calendar and prices."""
    return history(spark, data_dir), calendar(spark, data_dir), prices(spark, data_dir)


def resolve_output_dir(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return the directory for persistent results: `output`, or a unique path under the `OUTPUT_DIR_CONF_KEY` root.

    If neither is set, local runs use the work directory. Clusters use the warehouse directory instead, because the
    work directory is meant to expire.
    """
    if output:
        return output
    root = spark.conf.get(OUTPUT_DIR_CONF_KEY, None)
    if not root and is_local(spark):
        return make_unique_path(spark, prefix)
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir')}/featureloom"
    return f"{root}/{prefix}-{uuid.uuid4().hex}"
