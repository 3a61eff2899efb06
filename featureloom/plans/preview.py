"""Dry run that reports which features would be loaded or calculated, and why."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    from_json,
    size,
    struct,
    when,
)

from featureloom.functions.columns import ColumnNames
from featureloom.operators.features import Feature
from featureloom.operators.keys import last_per_key
from featureloom.operators.lookup import lookup_join
from featureloom.plans.identity import identify
from featureloom.registry.store import CALCULATED, LOADED, SAVE_ORDER, FeatureRegistry
from featureloom.sources.tables import StoredTable, create_small_dataframe

# Identifier fields that define the calculation. Parsing them as strings leaves nested JSON intact.
_DEFINITION_FIELDS = ("class", "kind", "version", "parameters")
_IDENTIFIER_SCHEMA = (
    "inputs array<struct<name: string, fingerprint: string>>, "
    + ", ".join(f"{field} string" for field in ("name", *_DEFINITION_FIELDS))
)


def preview_run(
    data: DataFrame | StoredTable,
    features: Sequence[Feature],
    registry: FeatureRegistry,
    row_key: ColumnNames = (),
) -> DataFrame:
    """Return each feature's 1-based position (`place`), the `method` that `run_features` would use, and the `reason`.

    Registered features are `unchanged`. Others are compared with the latest save of the same name. The reason is
    `new` if there is none, `redefined` if the class, version or parameters differ, `other_values` if input values
    differ (see `changed_inputs`), or `other_rows` if the same values are in different rows. No feature is saved or registered.
    """
    identities = identify(data, features, row_key, registry.digest_folder)
    registered = registry.find(identity.identifier for identity in identities)
    requested = create_small_dataframe(
        registry.spark,
        (
            (position, identity.identifier, identity.identifier in registered)
            for position, identity in enumerate(identities, start=1)
        ),
        "place int, identifier string, registered boolean",
    )
    saves = _parse_identifier(
        registry.saves().select("identifier", *SAVE_ORDER), "saved"
    )
    matching_saves = saves.filter(
        col("feature_name").isin([feature.name for feature in features])
    )
    latest_saves = last_per_key(matching_saves, "feature_name", SAVE_ORDER)

    requested_definition, saved_definition = (
        struct(*(f"{side}.{field}" for field in _DEFINITION_FIELDS))
        for side in ("wanted", "saved")
    )
    changed_inputs = array_except("wanted.inputs", "saved.inputs")["name"]
    reason = (
        when(col("registered"), "unchanged")
        .when(col("saved").isNull(), "new")
        .when(requested_definition != saved_definition, "redefined")
        .when(size(changed_inputs) > 0, "other_values")
        .otherwise("other_rows")
    )
    return lookup_join(
        _parse_identifier(requested, "wanted"), latest_saves, "feature_name"
    ).select(
        "place",
        "feature_name",
        when(col("registered"), LOADED).otherwise(CALCULATED).alias("method"),
        reason.alias("reason"),
        when(reason == "other_values", array_join(changed_inputs, ",")).alias(
            "changed_inputs"
        ),
    )


def _parse_identifier(df: DataFrame, output_column: str) -> DataFrame:
    parsed = df.withColumn(
        output_column, from_json("identifier", _IDENTIFIER_SCHEMA)
    ).drop("identifier")
    return parsed.withColumn("feature_name", col(output_column)["name"])
