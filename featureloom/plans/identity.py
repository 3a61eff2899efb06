"""Feature identifiers, used to match a feature to a previously saved result.

An identifier covers the feature's class, version and parameters, the fingerprint of each input,
and a digest of the input rows. Fingerprints alone are not enough: permuting one column relative to
another changes the feature without changing any column's value counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from featureloom.functions.columns import ColumnNames, names, require_columns
from featureloom.functions.digests import feature_key
from featureloom.operators.features import Feature
from featureloom.operators.fingerprints import fingerprint
from featureloom.sources.tables import StoredTable, as_dataframe, create_small_dataframe


@dataclass(frozen=True)
class FeatureIdentity:
    """The identity of one feature in a feature list, for a specific dataset.

    `ancestors` holds the list indices of its transitive dependencies. `fingerprinted` holds the
    input columns that had to be scanned to identify it.
    """

    feature: Feature
    identifier: str
    ancestors: tuple[int, ...]
    n_rows: int
    fingerprinted: frozenset[str]

    @property
    def key(self) -> str:
        """The registry key for the identifier."""
        return feature_key(self.identifier)


@dataclass(frozen=True)
class _FeatureDependencies:
    producers: dict[str, int]
    ancestors: tuple[int, ...]
    raw_columns: tuple[str, ...]


def identify(
    data: DataFrame | StoredTable,
    features: Sequence[Feature],
    row_key: ColumnNames = (),
    digest_folder: str | None = None,
) -> list[FeatureIdentity]:
    """Compute the identity of each feature on `data`, scanning the input columns at most once.

    An input produced by an earlier feature is identified by that feature's key. If `row_key` is given, it is
    included in the row digest, so moving a value to another row always changes the identity.
    Raises ValueError, before reading any data, if an input would be unavailable when its feature runs.
    """
    row_key, columns = names(row_key), as_dataframe(data).columns
    require_columns(columns, row_key, "the table")
    dependencies = _resolve_dependencies(columns, features)
    table_key = data.key if isinstance(data, StoredTable) else ()
    require_columns(columns, table_key, "the table")

    def get_digest_groups(column_set: tuple[str, ...]) -> list[tuple[str, ...]]:
        """Return the column groups to hash. Hashing each column with the table key also captures their row alignment."""
        return (
            [tuple(sorted({*table_key, name})) for name in column_set]
            if table_key
            else [column_set]
        )

    column_sets = [
        tuple(sorted({*row_key, *deps.raw_columns})) for deps in dependencies
    ]
    raw_columns = sorted({name for deps in dependencies for name in deps.raw_columns})
    fingerprints = fingerprint(
        data,
        raw_columns,
        [
            group
            for column_set in column_sets
            for group in get_digest_groups(column_set)
        ],
        digest_folder,
    )

    identities: list[FeatureIdentity] = []
    for feature, deps, column_set in zip(features, dependencies, column_sets):
        upstream_keys = {
            name: identities[index].key for name, index in deps.producers.items()
        }
        row_digest = {
            "columns": column_set,
            "digest": ",".join(
                fingerprints.combinations[group]
                for group in get_digest_groups(column_set)
            ),
        }
        identifier = feature.identifier(
            fingerprints.columns | upstream_keys,
            n_rows=fingerprints.n_rows,
            rows=row_digest,
        )
        scanned = fingerprints.scanned.intersection(deps.raw_columns)
        identities.append(
            FeatureIdentity(
                feature, identifier, deps.ancestors, fingerprints.n_rows, scanned
            )
        )
    return identities


def _resolve_dependencies(
    columns: Sequence[str], features: Sequence[Feature]
) -> list[_FeatureDependencies]:
    """Resolve each input to the latest preceding feature with that name, falling back to a raw column."""
    latest_index: dict[str, int] = {}
    dependencies: list[_FeatureDependencies] = []
    for index, feature in enumerate(features):
        require_columns(
            feature.inputs, feature.grain, f"the input list of {feature.name}"
        )
        producers = {
            name: latest_index[name] for name in feature.inputs if name in latest_index
        }
        raw_columns = set(feature.inputs) - set(producers)
        if unknown := sorted(raw_columns - set(columns)):
            raise ValueError(
                f"{feature.name} reads {unknown}, which neither the data nor an earlier feature provides"
            )
        ancestors = set(producers.values())
        for producer in producers.values():
            ancestors.update(dependencies[producer].ancestors)
            raw_columns.update(dependencies[producer].raw_columns)
        dependencies.append(
            _FeatureDependencies(
                producers, tuple(sorted(ancestors)), tuple(raw_columns)
            )
        )
        latest_index[feature.name] = index
    return dependencies


def build_identity_table(
    data: DataFrame, features: Sequence[Feature], row_key: ColumnNames = ()
) -> DataFrame:
    """Return the result of `identify` as a DataFrame. `inputs` excludes columns used only for ordering."""

    def to_row(identity: FeatureIdentity) -> tuple:
        feature = identity.feature
        parameters = identity.feature.parameters
        order_columns = set(parameters.get("order_by", ())) - {parameters.get("value")}
        inputs = ",".join(name for name in feature.inputs if name not in order_columns)
        window = parameters.get("window")
        return (
            feature.name,
            feature.kind,
            inputs,
            window,
            identity.n_rows,
            identity.identifier,
            identity.key,
        )

    return create_small_dataframe(
        data.sparkSession,
        map(to_row, identify(data, features, row_key)),
        "feature_name string, kind string, inputs string, window_size int, n_rows bigint, identifier string,"
        " feature_key string",
    )
