"""List the saved copies that a registry no longer needs. Deleting them is left to the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    current_timestamp,
    expr,
    get_json_object,
    greatest,
    lit,
    unix_micros,
    when,
)

from featureloom.functions.times import Duration, duration_to_micros, to_micros
from featureloom.operators.lookup import lookup_join
from featureloom.registry.store import FeatureRegistry
from featureloom.sources.workspace import checkpoint

CURRENT = "current"
SUPERSEDED = "superseded"
ABANDONED = "abandoned"


def plan_cleanup(registry: FeatureRegistry, min_age: Duration = "1d") -> DataFrame:
    """Return `path, size_bytes, status, removable` for every saved copy on disk, including partial writes.

    A copy is `current` while any feature's latest entry references it, `superseded` afterwards, and `abandoned` if it
    was never registered. Row-level layouts inherit the status of their source table. A copy is `removable` once it has
    been neither current nor modified for `min_age`. This retention period must exceed the duration of any in-progress
    save and any run that reads an older copy.
    """
    cutoff_micros = unix_micros(current_timestamp()) - duration_to_micros(
        min_age, may_be_zero=True
    )
    # List files before reading the logs, so a save that commits in between is seen as registered.
    files = checkpoint(
        DataFrame.union(
            *(
                _with_path(store.files(), store)
                for store in (registry, registry.layouts)
            )
        )
    )

    entries = registry.entries()
    latest_entries = entries.select(
        "feature_key", "filename", to_micros(entries, "creation_timestamp")
    )
    saves = lookup_join(
        registry.saves(),
        latest_entries.toDF("feature_key", "_newest", "_at"),
        "feature_key",
    )
    copies = saves.groupBy("filename").agg(
        bool_or(expr("filename = _newest")).alias("_is_current"),
        F.max("_at").alias("_replaced_at"),
    )

    source_filename = get_json_object("identifier", "$.copy_of").alias("filename")
    layouts = (
        _with_path(registry.layouts.saves(), registry.layouts)
        .select("path", source_filename)
        .distinct()
    )
    registered = (
        _with_path(copies, registry)
        .unionByName(lookup_join(layouts, copies, "filename"))
        .drop("filename")
    )

    is_current = col("_is_current")
    status = (
        when(is_current, CURRENT).when(~is_current, SUPERSEDED).otherwise(ABANDONED)
    )
    is_removable = (status != CURRENT) & (
        greatest(to_micros(files, "modified_at"), "_replaced_at") <= cutoff_micros
    )
    joined = lookup_join(files, registered, "path")
    return joined.select(
        "path", "size_bytes", status.alias("status"), is_removable.alias("removable")
    )


def _with_path(df: DataFrame, registry: FeatureRegistry) -> DataFrame:
    return df.withColumn("path", concat(lit(f"{registry.feature_folder}/"), "filename"))
