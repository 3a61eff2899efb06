"""Run a feature list against a registry: load registered features, then calculate and save the rest."""

from __future__ import annotations

import json
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from featureloom.functions.columns import ColumnNames, cols, distinct_names, names
from featureloom.operators.features import Feature
from featureloom.operators.line_table import LineTable
from featureloom.operators.lookup import BucketLookup, Lookup
from featureloom.operators.packed import DatedLookup
from featureloom.plans.identity import FeatureIdentity, identify
from featureloom.registry.store import (
    CALCULATED,
    LOADED,
    RegistryEntry,
    FeatureRegistry,
)
from featureloom.session import get_broadcast_threshold, run_concurrently
from featureloom.sources.tables import (
    BucketSpec,
    StoredTable,
    read_bucket_spec,
    as_dataframe,
    create_small_dataframe,
)


@dataclass(frozen=True)
class FeatureStep:
    """The result of loading or calculating one feature.

    `table` is the saved table, which may include other features of the same family. `lookup` joins it to the data.
    """

    identity: FeatureIdentity
    method: str
    entry: RegistryEntry
    table: DataFrame
    lookup: Lookup
    seconds: float

    @property
    def feature(self) -> Feature:
        """The feature's definition."""
        return self.identity.feature

    @property
    def values(self) -> DataFrame:
        """The grain columns and the feature column."""
        return self.table.select(cols((*self.feature.grain, self.feature.name)))


@dataclass(frozen=True)
class FeatureRun:
    """The result of `run_features`, with one step per feature in list order."""

    source: DataFrame
    steps: tuple[FeatureStep, ...]

    @cached_property
    def data(self) -> DataFrame:
        """The input data with one column per feature, joined by key from the saved tables."""
        feature_names = distinct_names(*(step.feature.name for step in self.steps))
        return _join_features(self.source, self.steps).select(
            cols(distinct_names(*self.source.columns, *feature_names))
        )

    def step(self, feature: Feature) -> FeatureStep:
        """Return the last step with this feature's name."""
        return {step.feature.name: step for step in self.steps}[feature.name]

    def count(self, method: str) -> int:
        """Count the features with the given method, `calculated` or `loaded`."""
        return sum(step.method == method for step in self.steps)

    def delivered(
        self, action: Callable[[DataFrame], object] | None = None
    ) -> FeatureRun:
        """Materialize the features for every row and return the run with the elapsed time added.

        `action` is run on `data`, for example to write it. By default the feature values go to a no-op sink.
        """
        started = time.perf_counter()
        if action:
            action(self.data)
        else:
            values = self.data.select(cols({step.feature.name for step in self.steps}))
            values.write.format("noop").mode("append").save()
        return self._charged(time.perf_counter() - started)

    def _charged(self, seconds: float) -> FeatureRun:
        return replace(
            self,
            steps=tuple(
                replace(s, seconds=s.seconds + seconds / len(self.steps))
                for s in self.steps
            ),
        )

    def log(self) -> DataFrame:
        """Return the seconds spent per feature, including the registry lookup. Shared time is split across features."""
        rows = [
            (step.feature.name, step.seconds, step.method, step.identity.n_rows)
            for step in self.steps
        ]
        schema = "feature_label string, time double, method string, data_length bigint"
        return create_small_dataframe(self.source.sparkSession, rows, schema)


def run_features(
    data: DataFrame | StoredTable,
    features: Sequence[Feature],
    registry: FeatureRegistry,
    row_key: ColumnNames = (),
    *,
    force: bool = False,
    at_once: int = 4,
) -> FeatureRun:
    """Load or calculate each feature for `data`. A feature may read the output of an earlier one.

    `data` is read several times and must not change between reads; stage it if it is expensive to compute.
    A stored table is not scanned if it was already run with the same features. If it is bucketed by
    `row_key`, features are joined without shuffling its rows. With a (series, date) row key and
    bucketing by series, the same applies to per-series features.
    With `force`, registered features are recalculated and saved as their latest copy.
    Up to `at_once` independent batches run concurrently.
    """
    run_started = time.perf_counter()
    source_df = as_dataframe(data)
    identities = identify(data, features, row_key, registry.digest_folder)
    registered = (
        {} if force else registry.find(identity.identifier for identity in identities)
    )
    lookup_seconds = time.perf_counter() - run_started
    buckets = data.buckets if isinstance(data, StoredTable) else None
    line_table = LineTable(source_df, buckets) if buckets and buckets.grid else None
    steps: dict[int, FeatureStep] = {}

    def run_batch(indices: list[int]) -> None:
        started = time.perf_counter()
        batch = [identities[i] for i in indices]
        entry = registered.get(batch[0].identifier)
        method = LOADED if entry else CALCULATED
        if entry is None:
            with_ancestors = _join_features(
                source_df, [steps[i] for i in batch[0].ancestors]
            )
            entry = _compute_and_save(
                with_ancestors, batch, registry, buckets, line_table
            )
        feature = batch[0].feature
        lookup = saved_lookup = _load_lookup(
            registry, entry, feature.grain, feature.row_level
        )
        if (
            line_table
            and read_bucket_spec(registry.spark, registry.path_of(entry)) == buckets
        ):
            lookup = line_table.lookup(
                registry.read_stored(entry)[0], saved_lookup.keys
            )
        elif (
            buckets and names(row_key) == (buckets.row_key,) and not batch[0].ancestors
        ):
            lookup = _build_shuffle_free_lookup(
                saved_lookup, entry, source_df, buckets, registry, line_table
            )
        elif _is_bucketed_by_series(
            names(row_key), source_df, buckets
        ) and _is_group_date_key(saved_lookup.keys, saved_lookup.table):
            lookup = _build_group_lookup(saved_lookup, entry, buckets, registry)
        seconds = (time.perf_counter() - started) / len(indices)
        steps.update(
            {
                i: FeatureStep(
                    identities[i], method, entry, saved_lookup.table, lookup, seconds
                )
                for i in indices
            }
        )

    for wave in _plan_waves(identities, registered):
        wave_started = time.perf_counter()
        run_concurrently(
            source_df.sparkSession,
            [partial(run_batch, indices) for indices in wave],
            at_once,
        )
        steps.update(
            _apportion_elapsed_time(
                time.perf_counter() - wave_started, {i: steps[i] for i in chain(*wave)}
            )
        )
    return FeatureRun(
        source_df, tuple(steps[i] for i in range(len(identities)))
    )._charged(lookup_seconds)


def _apportion_elapsed_time(
    elapsed: float, steps: dict[int, FeatureStep]
) -> dict[int, FeatureStep]:
    """Scale step durations to sum to the wall-clock time, since concurrent batches overlap and wait on each other."""
    overlap_factor = sum(step.seconds for step in steps.values()) / elapsed
    return {
        i: replace(step, seconds=step.seconds / overlap_factor)
        for i, step in steps.items()
    }


def _plan_waves(
    identities: Sequence[FeatureIdentity], registered: dict[str, RegistryEntry]
) -> list[list[list[int]]]:
    """Group feature indices into batches that share a table, and batches into waves that depend only on earlier waves."""
    depths: list[int] = []
    waves: dict[int, dict] = defaultdict(lambda: defaultdict(list))
    for index, identity in enumerate(identities):
        feature = identity.feature
        depths.append(
            max((depths[ancestor] + 1 for ancestor in identity.ancestors), default=0)
        )
        if identity.identifier in registered:
            batch_key = registered[identity.identifier].filename
        elif feature.family is None:
            batch_key = identity.identifier
        else:
            batch_key = (type(feature), feature.family, identity.ancestors)
        waves[depths[index]][batch_key].append(index)
    return [list(waves[depth].values()) for depth in sorted(waves)]


def _compute_and_save(
    data: DataFrame,
    batch: Sequence[FeatureIdentity],
    registry: FeatureRegistry,
    buckets: BucketSpec | None,
    line_table: LineTable | None,
) -> RegistryEntry:
    features_by_identifier = {
        identity.identifier: identity.feature for identity in batch
    }
    features = list(features_by_identifier.values())
    grain_is_row_key = buckets is not None and features[0].grain == (buckets.row_key,)
    if (
        grain_is_row_key
        and line_table
        and not batch[0].ancestors
        and all(map(line_table.can_average, features))
    ):
        return registry.save(
            features_by_identifier, line_table.averaged(features), buckets
        )
    inputs = distinct_names(*(name for feature in features for name in feature.inputs))
    table = features[0].calculate_together(data.select(cols(inputs)), features)
    output_df = table.select(
        cols((*features[0].grain, *(feature.name for feature in features)))
    )
    if grain_is_row_key and line_table:
        output_df = line_table.of_rows(output_df)
    should_bucket = grain_is_row_key or (
        buckets is not None and not line_table and buckets.column in features[0].grain
    )
    return registry.save(
        features_by_identifier, output_df, buckets if should_bucket else None
    )


def _is_group_date_key(key: tuple[str, ...], table: DataFrame) -> bool:
    return len(key) == 2 and table.schema[key[1]].dataType == DateType()


def _is_bucketed_by_series(
    key: tuple[str, ...], table: DataFrame, buckets: BucketSpec | None
) -> bool:
    """Return whether the key is (series, date) and the table is bucketed by the series column."""
    return (
        buckets is not None
        and not buckets.grid
        and _is_group_date_key(key, table)
        and key[0] == buckets.column
    )


def _build_group_lookup(
    lookup: Lookup, entry: RegistryEntry, buckets: BucketSpec, registry: FeatureRegistry
) -> Lookup:
    """Build a lookup for a saved (group, date) table that keeps the rows of each series co-located."""
    if lookup.size_bytes <= get_broadcast_threshold(registry.spark):
        return lookup
    is_co_bucketed = (
        lookup.keys[0] == buckets.column
        and read_bucket_spec(registry.spark, registry.path_of(entry)) == buckets
    )
    return DatedLookup(
        lookup.table,
        lookup.keys,
        lookup.size_bytes,
        n_buckets=buckets.count if is_co_bucketed else None,
    )


def _load_lookup(
    registry: FeatureRegistry,
    entry: RegistryEntry,
    keys: tuple[str, ...],
    row_level: bool,
) -> Lookup:
    table = registry.read(entry)
    buckets = read_bucket_spec(registry.spark, registry.path_of(entry))
    if entry.bytes_in_memory is None:
        return Lookup.of(table, keys, row_level)
    n_buckets = (
        buckets.count
        if buckets and not buckets.grid and keys == (buckets.column,)
        else None
    )
    return Lookup(table, keys, entry.bytes_in_memory, row_level, n_buckets)


def _build_shuffle_free_lookup(
    lookup: Lookup,
    entry: RegistryEntry,
    source_df: DataFrame,
    buckets: BucketSpec,
    registry: FeatureRegistry,
    line_table: LineTable | None,
) -> Lookup:
    """Build a lookup that joins a saved table to the bucketed source without shuffling the source.

    A table that is too large to broadcast and not co-bucketed is joined once to the source rows or line table, then
    saved with the source's bucketing. That copy is valid for any data with the same identity, because the identity
    hashes each input with its row key.
    """
    if lookup.keys == (buckets.column,) or lookup.size_bytes <= get_broadcast_threshold(
        registry.spark
    ):
        return lookup
    if (
        not line_table
        and buckets.column in lookup.keys
        and read_bucket_spec(registry.spark, registry.path_of(entry)) == buckets
    ):
        return BucketLookup(
            lookup.table, lookup.keys, lookup.size_bytes, column=buckets.column
        )
    layouts = registry.layouts
    identifier = json.dumps({"copy_of": entry.filename, "in_buckets": asdict(buckets)})
    if not (layout_entry := layouts.find([identifier]).get(identifier)):
        if line_table:
            table = line_table.laid_out(lookup)
        else:
            joined = lookup.attach(
                source_df.select(cols(distinct_names(buckets.column, *lookup.keys)))
            )
            table = joined.drop(*set(lookup.keys) - {buckets.column})
        layout_entry = layouts.save(identifier, table, buckets)
    if line_table:
        return line_table.lookup(layouts.read_stored(layout_entry)[0], lookup.keys)
    return _load_lookup(layouts, layout_entry, (buckets.column,), row_level=True)


def _join_features(data: DataFrame, steps: Sequence[FeatureStep]) -> DataFrame:
    """Join saved features to the data, using as few joins per table as the feature order allows."""
    joined, replaced_columns = data, set()
    for group in _group_steps_by_join(steps):
        lookup = group[0].lookup
        feature_names = distinct_names(*(step.feature.name for step in group))
        lookup = replace(
            lookup, table=lookup.table.select(cols((*lookup.keys, *feature_names)))
        )
        joined = lookup.attach(
            joined, keys_like=data if replaced_columns.isdisjoint(lookup.keys) else None
        )
        replaced_columns.update(feature_names)
    return joined


def _group_steps_by_join(steps: Iterable[FeatureStep]) -> list[list[FeatureStep]]:
    """Group steps that share a table into one join, unless an intervening step conflicts on a feature or grain column."""
    groups: list[list[FeatureStep]] = []
    for step in steps:
        for group in reversed(groups):
            if group[0].entry.filename == step.entry.filename:
                group.append(step)
                break
            if any(_has_name_conflict(step.feature, other.feature) for other in group):
                groups.append([step])
                break
        else:
            groups.append([step])
    return groups


def _has_name_conflict(left: Feature, right: Feature) -> bool:
    return left.name in (right.name, *right.grain) or right.name in left.grain
