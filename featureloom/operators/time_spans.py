"""Time-based rolling window features, such as the last 28 days, for any number of rows per window.

Time is split into buckets as long as the span. Each window frame is then a prefix of the bucket it ends in plus a
suffix of the previous bucket, split at the same offset, so it is computed by merging a forward and a backward scan.
The cost per row is independent of the span, and no task needs to hold a whole frame. Nothing is subtracted, so this
supports min and max as well as sums.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, when

from featureloom.functions.columns import (
    ColumnNames,
    all_not_null,
    col,
    cols,
    distinct_names,
    names,
)
from featureloom.functions.times import (
    Duration,
    floor_div,
    from_micros,
    format_duration,
    duration_to_micros,
    to_micros,
)
from featureloom.operators.features import BuiltInFeature
from featureloom.operators.frame_statistics import check_statistic, frame_statistic
from featureloom.operators.keys import repartition_if_nearly_unique
from featureloom.operators.scans import Scan, with_scans
from featureloom.sources.workspace import checkpoint

# Row roles, in sort order within a timestamp. `_ECHO` is a copy delayed by one span, which sorts just before the first
# frame that excludes the row. `_OWN` is the original row. `_PROBE` is a copy placed at the end of the row's own frame.
_ECHO, _OWN, _PROBE = _ROLES = range(3)


@dataclass(frozen=True)
class TimeSpanAverage(BuiltInFeature):
    """Rolling mean, or another `statistic`, of a column's finite values over the interval `(time - span, time]`.

    The other statistics are `sum`, `count`, `min`, `max` and `std`. `lag` shifts the frame back, excluding the current
    row, and `lead` shifts it forward: a span of "7d" with a lead of "3d" is the week centred on a date.

    `time` is a date or timestamp. Rows with the same time share a frame, gaps never extend a frame, and a single
    value is enough for a result. Rows with a null in `time` or `partition_by` have no frame and get null.
    """

    value: str
    time: str
    span: Duration
    partition_by: ColumnNames = ()
    statistic: str = "avg"
    lag: Duration | None = field(default=None, kw_only=True)
    lead: Duration | None = field(default=None, kw_only=True)

    kind = "time_span_avg"

    def __post_init__(self) -> None:
        check_statistic(self.statistic)
        if self.lag is not None and self.lead is not None:
            raise ValueError("a frame can have a lag or a lead, not both")
        object.__setattr__(self, "span", format_duration(self.span))
        object.__setattr__(self, "partition_by", names(self.partition_by))
        for field_name in ("lag", "lead"):
            if getattr(self, field_name) is not None:
                object.__setattr__(
                    self, field_name, format_duration(getattr(self, field_name))
                )

    @property
    def name(self) -> str:
        shift_suffix = (
            f"_lag_{self.lag}"
            if self.lag
            else f"_lead_{self.lead}" if self.lead else ""
        )
        return (
            self.output
            or f"rolling_{self.statistic}_{self.span}{shift_suffix}_{self.value}"
        )

    @property
    def inputs(self) -> tuple[str, ...]:
        return distinct_names(self.value, *self.grain)

    @property
    def grain(self) -> tuple[str, ...]:
        return distinct_names(*self.partition_by, self.time)

    @property
    def family(self) -> Hashable:
        shift = (
            -duration_to_micros(self.lag)
            if self.lag
            else duration_to_micros(self.lead) if self.lead else 0
        )
        return self.partition_by, self.time, duration_to_micros(self.span), shift

    @classmethod
    def calculate_together(cls, df: DataFrame, features: Sequence[Self]) -> DataFrame:
        grain, (partition_by, time_col, span, shift) = (
            features[0].grain,
            features[0].family,
        )
        statistics = {
            feature.name: frame_statistic(feature.statistic, feature.value)
            for feature in features
        }
        state_aggs = {
            name: agg
            for stat in statistics.values()
            for name, agg in stat.of_rows.items()
        }
        states_by_time = repartition_if_nearly_unique(
            df.filter(all_not_null(grain)), grain
        ).groupBy(cols(grain))
        states_by_time = checkpoint(
            states_by_time.agg(*(agg.alias(name) for name, agg in state_aggs.items()))
        )
        scans = list(dict.fromkeys(stat.scan for stat in statistics.values()))
        windowed_df = aggregate_over_span(
            states_by_time, scans, time_col, span, partition_by, shift
        )
        return windowed_df.select(
            *cols(grain),
            *(stat.result.alias(name) for name, stat in statistics.items()),
        )


def aggregate_over_span(
    df: DataFrame,
    scans: Sequence[Scan],
    time_col: str,
    span: int,
    partition_by: ColumnNames = (),
    shift: int = 0,
) -> DataFrame:
    """Replace each row's scan states with their aggregate over the `span` ending `shift` after the row's time.

    `df` must have one row per group and time. `span` and `shift` are in microseconds. Each scan must be a dataclass
    with the fields `columns` and `backwards`.
    """
    role, output_role = F.col("_role"), _PROBE if shift else _OWN
    shifted_micros = to_micros(df, time_col) + when(role == _ECHO, span).when(
        role == _PROBE, shift
    ).otherwise(0)
    state_cols = [name for scan in scans for name in scan.columns]
    exploded_df = df.withColumn(
        "_role", explode(lit(list(range(output_role + 1))))
    ).withColumns(
        {
            "_lap": floor_div(shifted_micros, span),
            "_phase": len(_ROLES) * pmod(shifted_micros, lit(span)) + role,
        }
    )
    # Time and role can be recovered from the bucket (`_lap`) and offset (`_phase`), so neither is shuffled,
    # nor are the states derived from the role.
    exploded_df, role = exploded_df.drop(
        "_role", *{time_col} - {*names(partition_by)}
    ), F.col("_phase") % len(_ROLES)
    contributions = {
        **{f"_echo{name}": when(role == _ECHO, col(name)) for name in state_cols},
        **{name: when(role == _OWN, col(name)) for name in state_cols},
    }
    backward_scans = [
        replace(
            scan, columns=tuple(f"_echo{name}" for name in scan.columns), backwards=True
        )
        for scan in scans
    ]
    windowed_df = with_scans(
        exploded_df,
        [*scans, *backward_scans],
        "_phase",
        (*names(partition_by), "_lap"),
        contributions,
    )
    original_micros = (
        F.col("_lap") * span + floor_div(F.col("_phase"), len(_ROLES)) - shift
    )
    windowed_df = windowed_df.filter(role == output_role).withColumn(
        time_col, from_micros(original_micros, df.schema[time_col].dataType)
    )
    for scan in scans:
        windowed_df = windowed_df.withColumns(
            scan.continued({name: col(f"_echo{name}") for name in scan.columns})
        )
    return windowed_df.select(cols(df.columns))
