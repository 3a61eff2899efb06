"""Incremental sessionization of an event stream with unbounded lateness.

Without a lateness bound, streaming state could never be evicted, and Spark would emit all of it in every batch.
Sessions are instead stored in a table partitioned by the weeks they span. Each batch reads the partitions within the
session gap of its events and appends only the changed sessions, plus a tombstone for each session they replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    collect_list,
    collect_set,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from featureloom.functions.columns import all_not_null, col
from featureloom.functions.times import from_micros, duration_to_micros, to_micros
from featureloom.operators.lookup import rows_with_keys
from featureloom.operators.sessions import END, START, Sessions
from featureloom.sources.versioned import VersionedTable, partition_by_period
from featureloom.sources.workspace import checkpoint, checkpoint_with_metrics
from featureloom.streaming.latest import LatestRows

# Exceeds the days between any two dates, so one integer can encode both the start week and the offset to the end week.
_DAYS_PER_PARTITION = 1 << 23


class _LatestRowsWithTombstones(LatestRows):
    def latest(self, df: DataFrame) -> DataFrame:
        return super().latest(df).filter("n_events IS NOT NULL")


def maintain_sessions(
    events: DataFrame, sessions: Sessions, folder: str, quarantine_folder: str
) -> DataStreamWriter:
    """Maintain the table read by `read_sessions`, quarantining rows with a null key or time in a separate table.

    However late it arrives, an event can extend a session or merge two. The result matches `sessions` on all events.
    """
    table = _table(events.sparkSession, folder, sessions)
    quarantine_table = VersionedTable(events.sparkSession, quarantine_folder)
    time_type = events.schema[sessions.time].dataType
    gap_micros = duration_to_micros(sessions.gap)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(
            batch_df.filter(~all_not_null((sessions.key, sessions.time))), batch_id
        )
        quarantine_table.compact()
        new_df = sessions.fragments(batch_df)
        time_bounds = from_micros(
            to_micros(new_df, START) - gap_micros, time_type
        ), from_micros(to_micros(new_df, END) + gap_micros, time_type)
        new_df, metrics = checkpoint_with_metrics(
            new_df,
            weeks=collect_set(
                struct(*(partition_by_period(t, "week") for t in time_bounds))
            ),
        )
        partitions = [
            partition
            for partition in table.log.parts
            if _partition_overlaps_weeks(partition, metrics["weeks"])
        ]
        stored_df = table.latest(
            rows_with_keys(
                table.log.read(partitions, like=_with_batch_id(new_df)),
                new_df,
                sessions.key,
            )
        )

        was_stored = F.col("batch_id").isNotNull()
        merged_df = sessions.merged(
            stored_df.unionByName(new_df, allowMissingColumns=True),
            bool_and(was_stored).alias("_unchanged"),
            collect_list(when(was_stored, struct(START, END))).alias("_replaces"),
        )
        changed_df = checkpoint(merged_df.filter("NOT _unchanged").drop("_unchanged"))
        tombstones_df = changed_df.select(col(sessions.key), inline("_replaces"))
        updates_df = changed_df.drop("_replaces").unionByName(
            tombstones_df, allowMissingColumns=True
        )
        table.add(_with_batch_id(updates_df, batch_id), batch_id)

    return events.writeStream.foreachBatch(process_batch)


def read_sessions(spark: SparkSession, folder: str, sessions: Sessions) -> DataFrame:
    """Return all sessions so far, including those that may still be extended."""
    return sessions.summarised(_table(spark, folder, sessions).read())


def _table(spark: SparkSession, folder: str, sessions: Sessions) -> LatestRows:
    start_week, end_week = (
        partition_by_period(name, "week").cast("long") for name in (START, END)
    )
    log = VersionedTable(
        spark, folder, start_week * _DAYS_PER_PARTITION + end_week - start_week
    )
    return _LatestRowsWithTombstones(
        log, (sessions.key, START, END), ("batch_id", "n_events")
    )


def _partition_overlaps_weeks(
    partition: str, week_ranges: list[tuple[int, int]]
) -> bool:
    start_week, end_offset = divmod(int(partition), _DAYS_PER_PARTITION)
    return any(
        earliest <= start_week + end_offset and start_week <= latest
        for earliest, latest in week_ranges
    )


def _with_batch_id(df: DataFrame, batch_id: int | None = None) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("long"))
