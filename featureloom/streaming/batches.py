"""Helpers for processing micro-batches and replaying a stored table as a stream."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from featureloom.functions.columns import ColumnNames, cols, names, total
from featureloom.operators.ordering import period_number
from featureloom.sources import filesystem
from featureloom.sources.tables import SUCCESS_MARKER, WRITE_OPTIONS

_DELIVERY_COLUMN = "delivery"


def foreach_update_batch(
    aggregated_df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call `handler` with each micro-batch's updated aggregate rows, persisted to avoid recomputation.

    The batch is always fully consumed, even if `handler` skips it, because Spark commits the
    aggregation state only after all rows have been read.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            batch_df.write.format("noop").mode("append").save()
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch)


def add_to_totals(
    totals_df: DataFrame, increments_df: DataFrame, key_columns: ColumnNames
) -> DataFrame:
    """Add each non-key column of `increments_df` to the totals by key. Derived columns in `totals_df` are dropped."""
    key_columns = names(key_columns)
    sum_exprs = [
        total(name).alias(name)
        for name in increments_df.columns
        if name not in key_columns
    ]
    return (
        totals_df.select(cols(increments_df.columns))
        .unionByName(increments_df)
        .groupBy(cols(key_columns))
        .agg(*sum_exprs)
    )


def run_available_now(writer: DataStreamWriter, checkpoint_location: str) -> None:
    """Start a query from its checkpoint, process all available data, and stop."""
    writer.option("checkpointLocation", checkpoint_location).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(
    df: DataFrame,
    arrival: str | Column,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    folder: str,
    n_deliveries: int = 3,
) -> None:
    """Replay a table through a streaming query in consecutive, equal-length intervals of `arrival` time.

    `arrival` is either the name of the time column or an integer expression giving each row's delivery number.

    Deliveries are moved into an inbox directory under `folder` one at a time. For each, the query is rebuilt
    by `build_writer`, resumes from its checkpoint and stops, as a scheduled job would. Rerunning
    an interrupted replay with the same `folder` processes the remaining deliveries.
    """
    spark = df.sparkSession
    inbox_dir = f"{folder}/inbox"

    def process_inbox() -> None:
        run_available_now(
            build_writer(spark.readStream.schema(df.schema).parquet(f"{inbox_dir}/*")),
            f"{folder}/checkpoint",
        )

    staging_dir = _split_by_arrival(df, arrival, f"{folder}/outbox", n_deliveries)
    pending_paths = filesystem.glob(spark, f"{staging_dir}/{_DELIVERY_COLUMN}=*")
    if not pending_paths and not filesystem.exists(spark, inbox_dir):
        # Replay an empty table as one empty delivery, so that the query still runs and creates its tables.
        df.limit(0).write.parquet(f"{inbox_dir}/0")
    if filesystem.glob(spark, f"{inbox_dir}/*"):
        process_inbox()
    for delivery_number in sorted(
        int(path.rpartition("=")[2]) for path in pending_paths
    ):
        filesystem.move(
            spark,
            f"{staging_dir}/{_DELIVERY_COLUMN}={delivery_number}",
            f"{inbox_dir}/{delivery_number}",
        )
        process_inbox()


def _split_by_arrival(
    df: DataFrame, arrival: str | Column, folder: str, n_deliveries: int
) -> str:
    """Write `df` partitioned by delivery and return the directory, reusing a completed earlier write if one exists."""
    if marker_path := filesystem.find_last_match(
        df.sparkSession, f"{folder}/*/{SUCCESS_MARKER}"
    ):
        return marker_path.removesuffix(f"/{SUCCESS_MARKER}")
    staging_dir = f"{folder}/{uuid.uuid4().hex}"
    delivery_number = (
        period_number(df, arrival, n_deliveries)
        if isinstance(arrival, str)
        else arrival
    )
    writer = df.withColumn(_DELIVERY_COLUMN, delivery_number).write.partitionBy(
        _DELIVERY_COLUMN
    )
    writer.options(**WRITE_OPTIONS).parquet(staging_dir)
    return staging_dir
