"""Track the maximum event time seen in a stream.

Spark's watermark controls state eviction and timeouts, but it has only millisecond precision and its lag
depends on the trigger. Late data and inactivity are therefore detected with this exact clock.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from featureloom.functions.columns import col, cols
from featureloom.sources import filesystem
from featureloom.streaming.batches import foreach_update_batch

EVENT_TIME_COLUMN = "_moment"


@dataclass(frozen=True)
class EventTimeClock:
    """The running maximum event time in microseconds, persisted as one small file per batch."""

    spark: SparkSession
    folder: str

    def after(self, batch_id: int) -> int | None:
        """Return the maximum event time up to and including a batch, or None if no rows had arrived."""
        return (
            json.loads(filesystem.read_text(self.spark, self._file(batch_id)))
            if batch_id >= 0
            else None
        )

    def advance(self, batch_id: int, max_event_time: int | None) -> None:
        """Update the clock with a batch's maximum event time, unless an earlier attempt already recorded that batch."""
        if not filesystem.exists(self.spark, self._file(batch_id)):
            event_times = [
                time
                for time in (self.after(batch_id - 1), max_event_time)
                if time is not None
            ]
            filesystem.publish_text(
                self.spark,
                self._file(batch_id),
                json.dumps(max(event_times, default=None)),
            )

    def _file(self, batch_id: int) -> str:
        return f"{self.folder}/clock/{batch_id:012}.json"


def foreach_batch_with_clock(
    updates_df: DataFrame,
    events_df: DataFrame,
    clock: EventTimeClock,
    handler: Callable[[DataFrame, DataFrame, int], None],
) -> DataStreamWriter:
    """Advance the clock from each batch's events, then call `handler` with the stateful operator's updates and the events.

    Only `events_df` contains `EVENT_TIME_COLUMN`. The handler is skipped for empty batches, except for batch 0.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        n_rows, max_event_time = batch_df.agg(
            count("*"), F.max(EVENT_TIME_COLUMN)
        ).first()
        clock.advance(batch_id, max_event_time)
        if n_rows or batch_id == 0:
            batch_updates_df = batch_df.filter(col(EVENT_TIME_COLUMN).isNull())
            batch_events_df = batch_df.filter(col(EVENT_TIME_COLUMN).isNotNull())
            handler(
                batch_updates_df.select(cols(updates_df.columns)),
                batch_events_df.select(cols(events_df.columns)),
                batch_id,
            )

    return foreach_update_batch(
        updates_df.unionByName(events_df, allowMissingColumns=True), process_batch
    )
