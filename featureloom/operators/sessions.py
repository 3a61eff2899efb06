"""Sessionization: group each key's events into sessions separated by an inactivity gap.

Events are pre-aggregated into fragments, one per time bucket. Buckets are as long as the gap, so all events in one
belong to the same session. This happens before the shuffle, so the rows a task receives for a key are bounded by the
time range, even for hot keys. Fragments and sessions share a schema and are merged by the same session window.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    make_interval,
    session_window,
    timestamp_micros,
    try_divide,
)

from featureloom.functions.columns import all_not_null, col, finite_or_null
from featureloom.functions.times import (
    MICROS_PER_SECOND,
    Duration,
    floor_div,
    duration_to_micros,
    to_micros,
)

START, END = "session_start", "session_end"
ADDITIVE_COLUMNS = ("n_events", "n_values", "units")


@dataclass(frozen=True)
class Sessions:
    """Split each key's events into sessions after inactivity longer than `gap`. Rows with a null key or time are dropped."""

    key: str
    time: str
    value: str
    gap: Duration

    def __post_init__(self) -> None:
        duration_to_micros(self.gap)

    def __call__(self, events: DataFrame) -> DataFrame:
        """Return `session_start`, `session_end`, `n_events` and the mean of the finite values per key and session."""
        return self.summarised(self.merged(self.fragments(events)))

    def fragments(self, events: DataFrame) -> DataFrame:
        """Aggregate events by time bucket into partial sessions with the key, `START`, `END` and `ADDITIVE_COLUMNS`."""
        bucket = floor_div(
            to_micros(events, self.time), duration_to_micros(self.gap)
        ).alias("_slot")
        value = finite_or_null(self.value)
        aggs = (
            F.min(col(self.time)),
            F.max(col(self.time)),
            count("*"),
            count(value),
            F.sum(value),
        )
        aliased_aggs = (
            agg.alias(name)
            for agg, name in zip(aggs, (START, END, *ADDITIVE_COLUMNS), strict=True)
        )
        return (
            events.filter(all_not_null((self.key, self.time)))
            .groupBy(col(self.key), bucket)
            .agg(*aliased_aggs)
            .drop("_slot")
        )

    def merged(self, fragments: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Merge fragments or sessions that are within `gap` of each other, also computing `extra_aggs`."""
        start = to_micros(fragments, START)
        window_seconds = (
            to_micros(fragments, END) - start + duration_to_micros(self.gap)
        ).cast("decimal(20, 0)") * (Decimal(1) / MICROS_PER_SECOND)
        window = session_window(
            timestamp_micros(start), make_interval(secs=window_seconds)
        )
        sums = (F.sum(name).alias(name) for name in ADDITIVE_COLUMNS)
        grouped = fragments.groupBy(col(self.key), window)
        return grouped.agg(
            F.min(START).alias(START), F.max(END).alias(END), *sums, *extra_aggs
        ).drop("session_window")

    def summarised(self, sessions: DataFrame) -> DataFrame:
        """Replace each session's value sum and count with the mean."""
        mean = try_divide("units", "n_values").alias(f"mean_{self.value}")
        return sessions.select(col(self.key), START, END, "n_events", mean)
