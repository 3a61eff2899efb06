"""Point-in-time correct training sets that account for late-arriving reports and corrections.

Recomputing every feature for each forecast origin would scan the reports once per origin. Instead, each record version
gets the range of origins at which it is valid. Means are updated incrementally between origins using running sums,
and a daily mean is replicated only to the few origins whose trailing window can contain it. The reports are shuffled
once, by series, and each series' window frames are computed from its versions within the partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    count,
    date_sub,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    weekday,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import IntegralType, StructType

from featureloom.functions.columns import (
    all_not_null,
    col,
    cols,
    distinct_names,
    finite_or_null,
    snap_to_zero,
)
from featureloom.operators.custom import register_library_pickle_by_value
from featureloom.operators.features import (
    DailyTrend,
    Feature,
    GroupAverage,
    RollingAverage,
)
from featureloom.operators.keys import buckets_for
from featureloom.operators.lookup import Lookup, lookup_join
from featureloom.operators.reports import ARRIVAL_ORDER, RECORD_KEY
from featureloom.operators.rolling import check_window
from featureloom.sources.workspace import checkpoint, stage

SERIES, DATE = RECORD_KEY

# Approximate limit on the number of (version, origin) pairs that a task compares at once.
PAIRS_PER_CHUNK = 1_000_000


def mondays_with_reports(reports: DataFrame) -> list[date]:
    """Return the distinct Mondays on which a report was received, in ascending order."""
    day = F.col("received_at").cast("date")
    return sorted(
        monday
        for (monday,) in reports.where(weekday(day) == 0)
        .select(day)
        .distinct()
        .collect()
    )


def build_training_set(
    reports: DataFrame,
    origins: Iterable[date],
    features: Sequence[Feature],
    target: str,
    horizon: int,
) -> DataFrame:
    """Return one row per `origin` and series that has a record both dated and received before that day.

    Features take the latest value known at the origin, and grouping columns come from the series' latest known record.
    Supported features are group averages, daily trends by `date`, and rolling averages over the dates of each `id`.
    `n_target` and `target_<target>` count and sum the final values for the `horizon` days starting at the origin.
    """
    check_window(horizon, 1)
    if unsupported := [
        feature.name for feature in features if not _supports_point_in_time(feature)
    ]:
        raise ValueError(f"these features have no point-in-time form: {unsupported}")
    rolling_features = [
        feature for feature in features if isinstance(feature, RollingAverage)
    ]
    group_features = [
        feature for feature in features if feature not in rolling_features
    ]
    keys = distinct_names(SERIES, *(feature.group_by for feature in group_features))
    records = _VersionedRecords(
        reports,
        sorted(set(origins)),
        (target, *(name for f in features for name in f.inputs)),
    )

    df = checkpoint(records.series(keys[1:], rolling_features))
    for feature in group_features:
        values = (
            records.daily_trend(feature)
            if isinstance(feature, DailyTrend)
            else records.group_average(feature)
        )
        df = lookup_join(df, values, (feature.group_by, "_origin"))
    df = Lookup.of(
        records.targets(target, horizon), (SERIES, "_origin"), row_level=True
    ).attach(df)
    return df.select(
        lit(records.origins).cast("array<date>")[F.col("_origin")].alias("origin"),
        *cols((*keys, *(feature.name for feature in features))),
        coalesce("n_target", lit(0)).cast("int").alias("n_target"),
        col(f"target_{target}"),
    )


def _supports_point_in_time(feature: Feature) -> bool:
    if isinstance(feature, RollingAverage):
        return feature.family == ((SERIES,), (DATE,))
    return isinstance(feature, GroupAverage) or (
        isinstance(feature, DailyTrend) and feature.date == DATE
    )


class _VersionedRecords:
    """The version history of every record. Each version is valid for the origin indices in [`_since`, `_until`).

    A final version has a null `_until`. Those that became known after the last origin are kept for the targets.
    """

    def __init__(
        self, reports: DataFrame, origins: list[date], columns: tuple[str, ...]
    ) -> None:
        self.origins = origins
        known_on = greatest(DATE, F.col("received_at").cast("date"))
        dated = reports.select(
            *cols(distinct_names(*RECORD_KEY, *ARRIVAL_ORDER, *columns)),
            known_on.alias("_since"),
        )
        indexed = dated.withColumn(
            "_since", _count_origins_through(F.col("_since"), origins)
        )
        buckets = buckets_for(reports, SERIES)
        # Sort by a hash first, because sorting strings with a common prefix is slow.
        partitioned = indexed.repartition(buckets.count, SERIES).withColumn(
            "_hash", xxhash64(SERIES)
        )
        sort_keys = distinct_names(
            DATE,
            "_since",
            *ARRIVAL_ORDER,
            *(name for name in columns if name != SERIES),
        )
        window_spec = Window.partitionBy("_hash", SERIES).orderBy(cols(sort_keys))
        until = when(
            lead(DATE).over(window_spec).eqNullSafe(F.col(DATE)),
            lead("_since").over(window_spec),
        )
        valid_versions = partitioned.withColumn("_until", until).where(
            "_until IS NULL OR _until > _since"
        )
        self.versions = stage(
            valid_versions.drop("_hash", *set(ARRIVAL_ORDER) - {*columns}),
            "figure-versions",
            buckets,
        )

    def series(
        self, group_columns: tuple[str, ...], averages: Sequence[RollingAverage]
    ) -> DataFrame:
        """Return the latest record's grouping columns and the rolling averages for each series and origin."""
        register_library_pickle_by_value()
        key_columns = (SERIES, *group_columns)
        n_origins = len(self.origins)
        known = self.versions.where(F.col("_since") < n_origins).withColumn(
            "_hash", xxhash64(SERIES)
        )
        newest_first = Window.partitionBy("_hash", SERIES).orderBy(desc(DATE))
        ordered = known.select(
            *cols(key_columns),
            "_since",
            coalesce("_until", lit(n_origins)).alias("_until"),
            *(
                finite_or_null(average.value).alias(f"_value_{i}")
                for i, average in enumerate(averages)
            ),
            lead("_since").over(newest_first).isNull().alias("_is_oldest"),
        )
        schema = StructType([known.schema[name] for name in key_columns]).add(
            "_origin", "integer"
        )
        for average in averages:
            schema.add(average.name, "double")
        windows = {average.name: average.window for average in averages}
        return ordered.mapInArrow(
            partial(_series_at_origins, kept=key_columns, windows=windows), schema
        )

    def group_average(self, feature: GroupAverage) -> DataFrame:
        """Compute the average for each group and origin."""
        means = self._at_each_origin(
            self._means(feature.grain, feature.value), F.col("_until")
        )
        return means.select(
            col(feature.group_by), "_origin", F.col("_mean").alias(feature.name)
        )

    def daily_trend(self, feature: DailyTrend) -> DataFrame:
        """Compute the slope per group and origin from differences of means equidistant from the frame's midpoint."""
        frames = self._frames(
            self._means(feature.grain, feature.value),
            feature.group_by,
            ("_mean",),
            feature.window,
        )
        means = F.col("_frame._mean")
        n = size("_frame").cast("double")
        diffs = zip_with(means, reverse(means), lambda newer, older: newer - older)
        moments = transform(diffs, lambda diff, i: diff * ((n - 1) / 2 - i))
        slope = try_divide(
            6 * aggregate(moments, lit(0.0), lambda acc, x: acc + x), n * (n * n - 1)
        )
        return frames.select(
            col(feature.group_by), "_origin", slope.alias(feature.name)
        ).withColumn(feature.name, snap_to_zero(feature.name))

    def targets(self, target: str, horizon: int) -> DataFrame:
        """Count and sum the final target values within the horizon, for each series and origin that has any."""
        since, until = (
            _count_origins_through(day, self.origins)
            for day in (date_sub(DATE, horizon), F.col(DATE))
        )
        in_horizon = self._at_each_origin(
            self.versions.where("_until IS NULL").withColumn("_since", since), until
        )
        return in_horizon.groupBy(SERIES, "_origin").agg(
            count(col(target)).alias("n_target"),
            F.sum(col(target)).alias(f"target_{target}"),
        )

    def _means(self, grain: tuple[str, ...], value_col: str) -> DataFrame:
        """Return the versions of each group's `_mean`. Sums use decimals, so retractions leave no rounding error."""
        is_finite = finite_or_null(value_col).isNotNull()
        sign = F.col("_sign")
        changes = self.versions.where(all_not_null(grain)).select(
            *cols(grain),
            F.expr(
                "inline(array(struct(_since AS at, 1 AS by), struct(_until AS at, -1 AS by))) AS (_since, _sign)"
            ),
            when(is_finite, col(value_col)).alias("_value"),
        )
        if isinstance(changes.schema["_value"].dataType, IntegralType):
            # Integers sum much faster than decimals. Sum the high and low 32 bits separately to avoid overflow.
            halves = ("shiftright(bigint(_value), 32)", f"bigint(_value) & {2**32 - 1}")
            high, low = (
                F.sum(F.expr(half) * sign).cast("decimal(19, 0)") for half in halves
            )
            value_sum = high * 2**32 + low
        else:
            value_sum = F.sum(
                F.col("_value").cast("decimal(36, 9)") * sign.cast("decimal(1, 0)")
            )
        n_values = F.sum(F.col("_value").isNotNull().cast("int") * sign)
        aggs = {"_units": value_sum, "_n_values": n_values, "_n_figures": F.sum(sign)}
        deltas = changes.where(F.col("_since") < len(self.origins)).groupBy(
            *cols(grain), "_since"
        )
        deltas = deltas.agg(*(expr.alias(name) for name, expr in aggs.items()))
        cumulative = Window.partitionBy(cols(grain)).orderBy("_since")
        totals = _with_valid_until(deltas, grain).withColumns(
            {name: F.sum(name).over(cumulative) for name in aggs}
        )
        return totals.where("_n_figures > 0").withColumn(
            "_mean", F.expr("try_divide(double(_units), _n_values)")
        )

    def _frames(
        self, versions: DataFrame, key: str, columns: tuple[str, ...], window: int
    ) -> DataFrame:
        """Collect `columns` for each key's last `window` dates as of each origin into `_frame`, newest first."""
        newest_first = Window.partitionBy(col(key)).orderBy(desc(DATE))
        final_since = when(F.col("_until").isNull(), F.col("_since"))
        counted = versions.withColumn(
            "_n_settled", count(final_since).over(newest_first)
        )
        # A date is permanently evicted from the frame once `window` later dates have their final versions.
        later = (
            Window.partitionBy(col(key)).orderBy("_n_settled").rangeBetween(-window, -1)
        )
        bounded = counted.withColumn(
            "_pushed_out",
            when(F.col("_n_settled") > window, F.max(final_since).over(later)),
        )
        candidates = sort_array(
            collect_list(struct(*cols(distinct_names(DATE, *columns)))), asc=False
        )
        exploded = self._at_each_origin(bounded, least("_until", "_pushed_out"))
        return exploded.groupBy(col(key), "_origin").agg(
            F.slice(candidates, 1, window).alias("_frame")
        )

    def _at_each_origin(self, versions: DataFrame, until: Column) -> DataFrame:
        bounded = versions.withColumn(
            "_last", least(until, lit(len(self.origins))) - 1
        ).where("_since <= _last")
        return bounded.withColumn("_origin", explode(sequence("_since", "_last")))


def _series_at_origins(
    batches: Iterator[pa.RecordBatch], kept: tuple[str, ...], windows: dict[str, int]
) -> Iterator[pa.RecordBatch]:
    """Yield each series' `kept` columns and rolling means at each origin. Its versions must be sorted newest first."""
    for versions in _rebatch_by_series(batches):
        since = versions["_since"].to_numpy()
        until = versions["_until"].to_numpy()
        values = [versions[f"_value_{i}"].to_numpy() for i in range(len(windows))]
        latest_indices = []
        origins = []
        means = {name: [] for name in windows}
        for start, stop in pairwise(
            [0, *np.flatnonzero(versions["_is_oldest"].to_numpy()) + 1]
        ):
            series_slice, step = slice(start, stop), max(
                PAIRS_PER_CHUNK // (stop - start), 1
            )
            origin_range = np.arange(
                since[series_slice].min(), until[series_slice].max(), dtype=np.int32
            )
            for origin_chunk in (
                origin_range[i : i + step, None]
                for i in range(0, len(origin_range), step)
            ):
                is_valid = (since[series_slice] <= origin_chunk) & (
                    origin_chunk < until[series_slice]
                )
                n_dates = is_valid.cumsum(axis=1, dtype=np.int32)
                latest_indices.append(start + is_valid.argmax(axis=1))
                origins.append(origin_chunk[:, 0])
                for (name, window), value in zip(windows.items(), values, strict=True):
                    sums = np.where(
                        is_valid & (n_dates <= window), value[series_slice], 0.0
                    ).cumsum(axis=1)[:, -1]
                    means[name].append(
                        np.where(n_dates[:, -1] >= window, sums / window, np.nan)
                    )
        result = versions.select(kept).take(np.concatenate(latest_indices))
        for name, parts in {"_origin": origins, **means}.items():
            result = result.append_column(
                name, pa.array(np.concatenate(parts), from_pandas=True)
            )
        yield from result.to_batches()


def _rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables so that no series is split across tables."""
    pending = []
    for batch in batches:
        if len(
            series_ends := np.flatnonzero(
                batch["_is_oldest"].to_numpy(zero_copy_only=False)
            )
        ):
            yield pa.Table.from_batches([*pending, batch.slice(0, series_ends[-1] + 1)])
            pending = []
            batch = batch.slice(series_ends[-1] + 1)
        pending.append(batch)


def _with_valid_until(versions: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return versions.withColumn(
        "_until", lead("_since").over(Window.partitionBy(cols(key)).orderBy("_since"))
    )


def _count_origins_through(day: Column, origins: list[date], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted origins on or before `day`."""
    if not origins:
        return lit(offset)
    middle = len(origins) // 2
    earlier = _count_origins_through(day, origins[:middle], offset)
    later = _count_origins_through(day, origins[middle + 1 :], offset + middle + 1)
    return when(day < lit(origins[middle]), earlier).otherwise(later)
