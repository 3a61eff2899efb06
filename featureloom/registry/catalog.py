"""Catalogs of previously saved features, parsed from their identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    nanvl,
    struct,
    transform,
    when,
)

from featureloom.functions.columns import evaluate_once
from featureloom.functions.digests import feature_key_column
from featureloom.operators.keys import first_per_key
from featureloom.registry.store import FeatureRegistry

# Fields of imported identifiers. VALUE_FIELDS maps each kind to the fields holding the value column's name
# and its JSON-encoded fingerprint. GROUP_FIELDS may name the group column. Earlier entries take precedence.
VALUE_FIELDS = {
    "rolling_avg": ("source_feature_name", "source_identifier"),
    "group_avg": ("feature_to_average_name", "feature_to_average_identifier"),
    "daily_trend": (
        "source_feature_name_for_trend",
        "data_identifier_feature_for_trend",
    ),
}
GROUP_FIELDS = ("feature_to_group_by_name", "source_feature_name_to_group")

# NaN and Infinity are still accepted, since fingerprints use them for undefined statistics.
_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def build_catalog(registry: FeatureRegistry) -> DataFrame:
    """Return one row per feature saved to this registry, with its name, kind, inputs, parameters and input row count."""
    schema = "name string, kind string, inputs array<struct<name:string>>, parameters map<string,string>, n_rows bigint"
    parsed = _deduplicate_identifiers(registry.saves()).withColumn(
        "parsed", from_json("identifier", schema)
    )
    return parsed.selectExpr(
        "feature_key",
        "parsed.name AS feature_name",
        "parsed.kind",
        "parsed.inputs.name AS inputs",
        "parsed.parameters",
        "parsed.n_rows AS input_rows",
    )


def build_imported_catalog(saves: DataFrame) -> DataFrame:
    """Return one row per identifier in an imported log, where the JSON schema varies by feature kind.

    Each nesting level is parsed separately, so a malformed part becomes null without affecting the rest.
    Identifiers that are not JSON get the kind `custom`.
    """
    parsed = (
        _deduplicate_identifiers(saves)
        .select("feature_key", _parse_json_object(col("identifier")).alias("top"))
        .withColumn(
            "input", _parse_json_object(get(_parse_json_array(col("top")["inputs"]), 0))
        )
        .withColumn(
            "parameters",
            transform(_parse_json_array(col("top")["parameters"]), _parse_json_object),
        )
    )
    first_input = col("input")
    candidates = (
        when(
            first_input[name_field].isNotNull(),
            struct(
                lit(kind).alias("kind"),
                first_input[name_field].alias("name"),
                first_input[fingerprint_field].alias("text"),
            ),
        )
        for kind, (name_field, fingerprint_field) in VALUE_FIELDS.items()
    )
    with_value = parsed.withColumn("value", coalesce(*candidates)).withColumn(
        "figures", _parse_json_object(col("value.text"))
    )
    window = get(
        F.filter("parameters", lambda parameter: parameter["param_name"] == "window"), 0
    )
    return with_value.select(
        "feature_key",
        coalesce(col("top")["name"], col("top")["label"]).alias("feature_name"),
        coalesce("value.kind", lit("custom")).alias("kind"),
        col("value.name").alias("value_column"),
        coalesce(*(first_input[field] for field in GROUP_FIELDS)).alias("group_column"),
        _parse_json_integer(window["param_value"], "int").alias("window_size"),
        _parse_json_integer(col("figures")["n_rows"], "bigint").alias("input_rows"),
        nanvl(col("figures")["mean"].try_cast("double"), lit(None)).alias("input_mean"),
    )


def _deduplicate_identifiers(saves: DataFrame) -> DataFrame:
    return first_per_key(
        saves.select(feature_key_column(), "identifier"), "feature_key", "identifier"
    )


def _parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a string map. It is wrapped in an array because the parser ignores trailing content."""
    wrapped = from_json(
        concat(lit("["), text, lit(",null]")),
        "array<map<string, string>>",
        _JSON_OPTIONS,
    )
    return evaluate_once(
        wrapped, lambda elements: when(array_size(elements) == 2, elements[0])
    )


def _parse_json_integer(text: Column, data_type: str) -> Column:
    """Parse a JSON number in any notation as an integer, or return null if it is not a whole number."""
    return evaluate_once(
        text.try_cast("decimal(38, 18)"),
        lambda value: when(value % 1 == 0, value.try_cast(data_type)),
    )


def _parse_json_array(text: Column) -> Column:
    return from_json(text, "array<string>", _JSON_OPTIONS)
