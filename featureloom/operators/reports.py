"""Handle duplicate, late-arriving and corrected daily sales reports from stores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from featureloom.functions.columns import distinct_names
from featureloom.operators.keys import first_per_key, last_per_key, repartition_by_key

REPORT_ID = "report_id"
# Each report covers one series and day. If several share this key, the latest to arrive takes precedence.
RECORD_KEY = ("id", "date")
ARRIVAL_ORDER = ("received_at", REPORT_ID)
# Sort order of reports for features computed across series.
SALES_ORDER = ("date", REPORT_ID)


def deduplicate_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Select `report_id` and the given columns, dropping duplicate deliveries. Corrections remain separate rows."""
    return repartition_by_key(
        reports.select(*distinct_names(REPORT_ID, *columns)), REPORT_ID
    ).distinct()


def current_figures(
    reports: DataFrame, *columns: str, by_series: bool = False
) -> DataFrame:
    """Return the given columns of the latest report received for each series and day.

    With `by_series`, a large table is partitioned by series for downstream per-series operations.
    """
    return last_per_key(
        _repartition_keyed_reports(reports, columns, by_series),
        RECORD_KEY,
        ARRIVAL_ORDER,
    )


def original_figures(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the first report received for each series and day."""
    return first_per_key(
        _repartition_keyed_reports(reports, columns), RECORD_KEY, ARRIVAL_ORDER
    )


def _repartition_keyed_reports(
    reports: DataFrame, columns: tuple[str, ...], by_series: bool = False
) -> DataFrame:
    selected_df = reports.select(*distinct_names(*RECORD_KEY, *ARRIVAL_ORDER, *columns))
    return repartition_by_key(selected_df, RECORD_KEY[:1] if by_series else RECORD_KEY)


def received_before(cutoff: datetime) -> Column:
    """Return whether a report arrived before the wall-clock `cutoff`, regardless of the session time zone."""
    return col("received_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")


def changed_store_days(reports: DataFrame, since: datetime) -> DataFrame:
    """Compare the current records with the snapshot as of `since`, per store and date.

    `status` is added, removed, same or changed. A single aggregation finds the old and new version of each
    record for an exact comparison. Each version then counts toward the store it was reported under.
    """
    report = struct(*ARRIVAL_ORDER, "store_id", "sales")
    versions_df = reports.groupBy(*RECORD_KEY).agg(
        F.max(when(received_before(since), report)).alias("old"),
        F.max(report).alias("new"),
    )
    exploded_df = versions_df.select(
        "date",
        expr(
            "old IS NULL OR NOT (old.store_id <=> new.store_id AND old.sales <=> new.sales)"
        ).alias("differs"),
        posexplode(array("old", "new")).alias("is_new", "version"),
    ).filter("version IS NOT NULL")
    n_old, n_new = (
        count_if(col("is_new") == version_index) for version_index in (0, 1)
    )
    status = (
        when(n_old == 0, "added")
        .when(n_new == 0, "removed")
        .when(bool_or("differs"), "changed")
    )
    return exploded_df.groupBy(col("version.store_id").alias("store_id"), "date").agg(
        n_old.alias("n_old"),
        n_new.alias("n_new"),
        status.otherwise("same").alias("status"),
    )
