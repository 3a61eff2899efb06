"""Incrementally maintain features and fingerprints over a stream of daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    dense_rank,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from featureloom.functions.columns import (
    all_not_null,
    col,
    cols,
    distinct_names,
    finite_or_null,
    nan_to_null,
    total,
)
from featureloom.functions.statistics import summary_aggregates
from featureloom.operators.features import DailyTrend, GroupAverage, RollingAverage
from featureloom.operators.keys import raise_error_with_key
from featureloom.operators.lookup import Lookup
from featureloom.operators.reports import ARRIVAL_ORDER, RECORD_KEY
from featureloom.operators.rolling import Frame, with_trends
from featureloom.sources.versioned import VersionedTable
from featureloom.sources.workspace import checkpoint
from featureloom.streaming.batches import add_to_totals, foreach_update_batch
from featureloom.streaming.date_counts import DateCounts
from featureloom.streaming.latest import figure_table, trend_table


def keep_group_average(
    reports: DataFrame, feature: GroupAverage, folder: str, figures_folder: str
) -> DataStreamWriter:
    """Maintain a group average over the latest reports, retracting values that are later corrected.

    A second table stores the latest report per series and day. Each batch looks up its keys in the affected
    monthly partitions and applies only changed reports to that table and to the totals. Finite values are
    summed as decimals, so retractions are exact. Totals are committed first: if the job fails between the
    two commits, the replayed batch still sees the previous reports.
    """
    averages_table = VersionedTable(reports.sparkSession, folder)
    latest_reports = figure_table(reports.sparkSession, figures_folder)
    report_columns = distinct_names(
        *ARRIVAL_ORDER, *(name for name in feature.inputs if name not in RECORD_KEY)
    )
    report_struct = struct(*cols(report_columns))

    def compute_deltas(changes_df: DataFrame, version: str, sign: int) -> DataFrame:
        version_df = changes_df.filter(f"{version} IS NOT NULL").select(
            *RECORD_KEY, f"{version}.*"
        )
        value = finite_or_null(feature.value)
        return version_df.filter(all_not_null(feature.grain)).select(
            col(feature.group_by),
            lit(sign).cast("long").alias("n_reports"),
            (value.isNotNull().cast("long") * sign).alias("n_values"),
            (when(value.isNotNull(), col(feature.value)) * sign)
            .cast("decimal(38, 9)")
            .alias("units"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = Lookup.of(
            batch_df.select(*RECORD_KEY, lit(True).alias("_stored")).distinct(),
            RECORD_KEY,
            True,
        )
        stored_df = batch_keys.attach(
            latest_reports.log.read(
                latest_reports.log.stored_parts_for(batch_df), like=batch_df
            )
        ).filter("_stored")
        changes_df = checkpoint(
            stored_df.unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*RECORD_KEY)
            .agg(
                F.max(when(F.col("_stored"), report_struct)).alias("old"),
                F.max(report_struct).alias("new"),
            )
            .filter("NOT old <=> new")
        )
        deltas_df = compute_deltas(changes_df, "new", 1).unionByName(
            compute_deltas(changes_df, "old", -1)
        )
        totals_df = add_to_totals(
            averages_table.read(like=deltas_df), deltas_df, feature.grain
        ).filter("n_reports > 0")
        mean = try_divide(F.col("units").cast("double"), "n_values")
        averages_table.replace(
            totals_df.withColumn(feature.name, mean), batch_id=batch_id
        )
        latest_reports.add(changes_df.select(*RECORD_KEY, "new.*"), batch_id)

    return reports.select(*RECORD_KEY, *cols(report_columns)).writeStream.foreachBatch(
        process_batch
    )


def keep_daily_trend(
    rows: DataFrame, feature: DailyTrend, folder: str
) -> DataStreamWriter:
    """Maintain the `trend_table`, with daily means as `mean_<value>`. Late rows update every affected window frame.

    The stored sums and counts are the only state. Each group is recomputed from its earliest date in the batch,
    with one frame of lookback, and only dates whose frame changed are written. A small table of date counts
    per group and quarter is used to prune partitions that are more than one frame away from any new row.
    """
    trends_table = trend_table(rows.sparkSession, folder, feature)
    group, date, value, mean_name = (
        *cols(feature.grain),
        nan_to_null(feature.value),
        f"mean_{feature.value}",
    )
    date_counts = DateCounts(trends_table.log, feature)
    date_window = Window.partitionBy(group).orderBy(date)

    def read_with_lookback(incoming_df: DataFrame, quarters: list[str]) -> DataFrame:
        start_dates = Lookup.of(
            incoming_df.groupBy(group).agg(F.min(date).alias("_since")),
            feature.group_by,
        )
        stored_df = start_dates.attach(trends_table.log.read(quarters))
        # Spark pushes the rank limit down into each task, so older dates are not shuffled.
        recency_rank = dense_rank().over(Window.partitionBy(group).orderBy(date.desc()))
        lookback_df = (
            stored_df.filter(date < F.col("_since"))
            .withColumn("_age", recency_rank)
            .filter(F.col("_age") < feature.window)
        )
        return trends_table.latest(
            stored_df.filter(date >= F.col("_since"))
            .union(lookback_df.drop("_age"))
            .repartition(group)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily = batch_df.filter(all_not_null(feature.grain)).groupBy(group, date)
        daily = daily.agg(
            total(value).alias("units"),
            count(value).alias("n_values"),
            count("*").alias("_arrived"),
        )
        daily = daily.withColumn("_stored", lit(0))
        if trends_table.log.version:
            daily = checkpoint(daily)
            stored_df = read_with_lookback(daily, date_counts.parts_within_reach(daily))
            daily = add_to_totals(
                stored_df.withColumns({"_arrived": lit(0), "_stored": lit(1)}),
                daily,
                feature.grain,
            )
        is_revised = (
            F.max("_arrived").over(date_window.rowsBetween(1 - feature.window, 0)) > 0
        )
        daily = daily.withColumns(
            {
                mean_name: nan_to_null(try_divide("units", "n_values")),
                "_revised": is_revised,
            }
        )
        daily = with_trends(
            daily, {feature.name: Frame(mean_name, feature.window)}, *feature.grain
        ).filter("_revised")
        daily = checkpoint(
            daily.drop("_revised").withColumn("batch_id", lit(batch_id).cast("long"))
        )
        date_counts.add(daily.filter("_stored = 0"), batch_id)
        trends_table.add(daily.drop("_arrived", "_stored"), batch_id)

    return rows.select(cols(feature.inputs)).writeStream.foreachBatch(process_batch)


def maintain_statistics(
    rows: DataFrame, value: str, group_by: str, folder: str
) -> DataStreamWriter:
    """Maintain `n_rows` and a column's summary statistics per group. Each batch emits only the updated groups."""
    table = VersionedTable(rows.sparkSession, folder)

    def upsert_groups(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _upsert_rows(stored_df, updates_df, (group_by,))

    grouped = rows.filter(all_not_null(group_by)).groupBy(col(group_by))
    stats_df = grouped.agg(count("*").alias("n_rows"), *summary_aggregates(value))
    return foreach_update_batch(
        stats_df,
        lambda updates_df, batch_id: table.merge(updates_df, upsert_groups, batch_id),
    )


def _upsert_rows(
    stored_df: DataFrame, updates_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    return (
        stored_df.join(updates_df, list(key), "left_anti")
        .select(cols(updates_df.columns))
        .unionByName(updates_df)
    )


def append_rolling_average(
    rows: DataFrame, feature: RollingAverage, folder: str, lookback_folder: str
) -> DataStreamWriter:
    """Append deduplicated rows with their rolling average. Batches must arrive in the feature's sort order.

    A second table stores each group's latest rows as lookback for the next batch, so window frames can span
    batches. Unlike per-key streaming state, this allows a skewed group to be split across tasks.
    A new row that sorts before its group's latest row fails the query instead of producing an incorrect mean.
    """
    output_table, lookback_table = (
        VersionedTable(rows.sparkSession, path) for path in (folder, lookback_folder)
    )
    newest_first = Window.partitionBy(cols(feature.partition_by)).orderBy(
        [c.desc() for c in cols(feature.order_by)]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if lookback_table.holds(batch_id):
            return
        lookback_df = lookback_table.read(like=batch_df).withColumn("_seen", lit(True))
        combined_df = lookback_df.unionByName(batch_df.withColumn("_seen", lit(False)))
        deduped_df = checkpoint(
            combined_df.groupBy(cols(batch_df.columns)).agg(
                F.max("_seen").alias("_seen")
            )
        )
        _require_in_order(deduped_df, feature)
        output_table.append(
            feature(deduped_df).filter("NOT _seen").drop("_seen"), batch_id
        )
        # Spark applies the row_number limit in each task before the shuffle, so a hot key does not cause skew.
        ranked_df = deduped_df.withColumn("_age", row_number().over(newest_first))
        lookback_table.replace(
            ranked_df.filter(F.col("_age") <= feature.window).drop("_seen", "_age"),
            batch_id=batch_id,
        )

    return rows.writeStream.foreachBatch(process_batch)


def _require_in_order(df: DataFrame, feature: RollingAverage) -> None:
    sort_key = struct(*cols(feature.order_by))
    is_out_of_order = F.min(when(~F.col("_seen"), sort_key)) < F.max(
        when(F.col("_seen"), sort_key)
    )
    groups_df = df.groupBy(cols(feature.partition_by)).agg(
        is_out_of_order.alias("_overtaken")
    )
    groups_df.filter("_overtaken").select(
        raise_error_with_key("rows arrived out of order for", feature.partition_by)
    ).collect()
