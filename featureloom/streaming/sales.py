"""Sales tables maintained from a stream of daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, try_divide
from pyspark.sql.streaming import DataStreamWriter

from featureloom.operators.enrich import Enricher
from featureloom.operators.reports import ARRIVAL_ORDER, REPORT_ID
from featureloom.session import run_concurrently
from featureloom.sources.versioned import VersionedTable, partition_by_period
from featureloom.sources.workspace import checkpoint
from featureloom.streaming.batches import add_to_totals
from featureloom.streaming.latest import figure_table


def _open_arrival_partitioned_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, partition_by_period("received_at", "month"))


def _deduplicate_reports(batch_df: DataFrame, seen_table: VersionedTable) -> DataFrame:
    """Return the batch's distinct reports that are not yet in `seen_table`, which is partitioned by arrival time.

    Duplicates can arrive arbitrarily far apart, so streaming state would have to retain every report ID forever.
    A duplicate has the same arrival time as its original, so only the IDs in the batch's monthly partitions are
    read. Duplicates within the batch are collapsed before the shuffle, however many there are.
    """
    seen_ids_df = seen_table.read(
        seen_table.stored_parts_for(batch_df), like=batch_df
    ).select(REPORT_ID)
    return checkpoint(
        batch_df.distinct().join(seen_ids_df.hint("merge"), REPORT_ID, "left_anti")
    )


def append_enriched_reports(
    reports: DataFrame, enrich: Enricher, folder: str
) -> DataStreamWriter:
    """Append deduplicated reports enriched with calendar columns and the weekly price."""
    table = _open_arrival_partitioned_table(reports.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(enrich(_deduplicate_reports(batch_df, table)), batch_id)
        table.compact()

    return reports.writeStream.foreachBatch(process_batch)


def maintain_latest_sales(reports: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain the `figure_table` from reports in any order. Batches append their latest rows without reading it."""
    table = figure_table(reports.sparkSession, folder)
    return reports.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.add(table.latest(batch_df), batch_id)
    )


def maintain_daily_means(
    reports: DataFrame,
    folder: str,
    late_folder: str,
    seen_folder: str,
    allowed_lateness_days: int = 7,
) -> DataStreamWriter:
    """Maintain `n_reports` and `mean_sales` per store and day, routing late reports to a separate table.

    Lateness is based on a report's own dates rather than a watermark, so results do not depend on batch boundaries
    and each day is available as soon as its first report arrives. A third table tracks processed reports.
    It is committed last, so a batch replayed after a failure identifies the same reports as new.
    """
    spark = reports.sparkSession
    means_table = VersionedTable(spark, folder, partition_by_period("date", "quarter"))
    late_table = VersionedTable(spark, late_folder)
    seen_table = _open_arrival_partitioned_table(spark, seen_folder)
    is_late = datediff(col("received_at").cast("date"), "date") > allowed_lateness_days

    def update_means(stored_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        totals_df = add_to_totals(stored_df, deltas_df, ("store_id", "date"))
        return totals_df.withColumn("mean_sales", try_divide("units", "n_values"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = _deduplicate_reports(batch_df, seen_table)
        deltas_df = new_df.filter(~is_late & col("store_id").isNotNull()).selectExpr(
            "store_id",
            "date",
            "1L AS n_reports",
            "bigint(sales IS NOT NULL) AS n_values",
            "double(sales) AS units",
        )
        writes = [
            lambda: late_table.append(new_df.filter(is_late), batch_id),
            lambda: means_table.merge(deltas_df, update_means, batch_id),
        ]
        run_concurrently(batch_df.sparkSession, writes)
        seen_table.append(new_df.select(*ARRIVAL_ORDER), batch_id)
        seen_table.compact()

    return reports.writeStream.foreachBatch(process_batch)
